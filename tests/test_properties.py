"""Property tests over generated rows: laws the operators must keep."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strata.operators.cleaning import dedup_by_key, standardize_text
from strata.operators.joins import salted_join
from strata.operators.merge import upsert_by_key
from strata.operators.revenue import daily_state_revenue
from strata.plans import gold
from strata.sources.readers import read_path
from strata.sources.schemas import GOLD
from tests.helpers import spark_rows

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

keys = st.sampled_from(["s1", "s2", "s3", "S1", "s1 ", None])
lines = st.lists(st.tuples(st.text("ab", max_size=3), keys, st.floats(-5, 5, allow_nan=False)), max_size=40)
sellers = st.lists(st.tuples(keys, st.sampled_from(["Recife", "Natal", None])), max_size=8)


@SETTINGS
@given(lines=lines, sellers=sellers, how=st.sampled_from(["left", "inner"]), seed=st.integers(0, 99),
       share=st.sampled_from([0.01, 0.3, None]))
def test_salted_join_equals_plain_join(spark, lines, sellers, how, seed, share):
    f = spark.createDataFrame(lines, "order_id string, seller_id string, price double")
    d = spark.createDataFrame(sellers, "seller_id string, seller_city string")
    plain = f.join(d, ["seller_id"], how)
    salted = salted_join(f, d, "seller_id", how, 8, seed=seed, hot_share=share)
    assert spark_rows(salted) == spark_rows(plain)


texts = st.text(alphabet=" \taBcß-'ãé", max_size=8) | st.none()


@SETTINGS
@given(rows=st.lists(st.tuples(keys, texts, texts), max_size=25))
def test_dedup_and_standardize_are_idempotent(spark, rows):
    df = spark.createDataFrame(rows, "k string, city string, state string")
    rules = {"city": "title", "state": "upper"}
    once = standardize_text(dedup_by_key(df, ["k"], ["city", "state"]), rules)
    twice = standardize_text(dedup_by_key(once, ["k"], ["city", "state"]), rules)
    assert spark_rows(once) == spark_rows(twice)
    assert once.count() == df.select("k").distinct().count()


days = st.dates(dt.date(2021, 1, 1), dt.date(2021, 1, 6)) | st.none()
states = st.sampled_from(["SP", "RJ", None])
values = st.floats(0, 100, allow_nan=False) | st.none()
gold_rows = st.lists(st.tuples(days, states, values), max_size=15, unique_by=lambda r: (r[0], r[1]))


@SETTINGS
@given(target=gold_rows, source=gold_rows)
def test_upsert_law_and_idempotence(spark, tmp_path_factory, target, source):
    folder = str(tmp_path_factory.mktemp("upsert"))
    path = f"{folder}/gold"
    if target:
        gold.write_gold(spark.createDataFrame(target, GOLD), path)
    src = spark.createDataFrame(source, GOLD)
    upsert_by_key(spark, path, src, ["order_date", "customer_state"], "order_date", GOLD, f"{folder}/s1")
    want = {(d, s): v for d, s, v in target}
    want.update({(d, s): v for d, s, v in source})
    got = {(r[0], r[1]): r[2] for r in read_path(spark, path, GOLD).collect()}
    assert got == want
    upsert_by_key(spark, path, src, ["order_date", "customer_state"], "order_date", GOLD, f"{folder}/s2")
    assert {(r[0], r[1]): r[2] for r in read_path(spark, path, GOLD).collect()} == want


ORDERS = "order_id string, customer_id string, order_purchase_timestamp string, loaded_at timestamp_ntz"
PAYMENTS = "order_id string, payment_value double, loaded_at timestamp_ntz"


@SETTINGS
@given(n_orders=st.integers(1, 12), data=st.data())
def test_refresh_after_in_order_appends_equals_full_build(spark, tmp_path_factory, n_orders, data):
    """Orders land in purchase order with their payments; a refresh then equals a full build."""
    base = dt.datetime(2021, 1, 1)
    orders, payments = [], []
    for i in range(n_orders):
        when = base + dt.timedelta(hours=data.draw(st.integers(0, 96)))
        orders.append((f"o{i}", data.draw(st.sampled_from(["c1", "c2", "c3"])), f"{when:%Y-%m-%d %H:%M:%S}", when))
        for _ in range(data.draw(st.integers(0, 2))):
            payments.append((f"o{i}", data.draw(st.floats(0, 50, allow_nan=False)), when))
    orders.sort(key=lambda r: r[3])
    cut = orders[len(orders) // 2][3]
    customers = spark.createDataFrame([("c1", "SP"), ("c2", "RJ")], "customer_id string, customer_state string")
    o = spark.createDataFrame(orders, ORDERS)
    p = spark.createDataFrame(payments, PAYMENTS)
    folder = str(tmp_path_factory.mktemp("refresh"))
    path = f"{folder}/gold"
    first_o = o.where(o.loaded_at <= cut)
    first_p = p.where(p.loaded_at <= cut)
    gold.write_gold(daily_state_revenue(first_o, customers, first_p), path)
    gold.refresh_gold(spark, path, o, customers, p, f"{folder}/run")
    full = daily_state_revenue(o, customers, p)
    assert spark_rows(gold.read_gold(spark, path)) == spark_rows(full)


# Made-up orders and payments, each with a landing day among three cuts.
land_days = st.sampled_from([1, 2, 3])
order_gen = st.lists(
    st.tuples(
        st.sampled_from(["o1", "o2", "o3", "o4"]),
        st.sampled_from(["c1", "c2", "c9"]),
        st.sampled_from(["2021-01-01 10:00:00", "2021-01-02 00:00:00", "2021-01-03 23:59:59", "bad", None]),
        land_days,
    ),
    max_size=10,
)
payment_gen = st.lists(
    st.tuples(st.sampled_from(["o1", "o2", "o3", "o4", "o5"]), values, land_days), max_size=10
)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(orders=order_gen, payments=payment_gen)
def test_touched_replay_is_exact_for_any_landing_order(spark, tmp_path_factory, orders, payments):
    folder = str(tmp_path_factory.mktemp("touched"))
    at = [dt.datetime(2021, 2, d) for d in (1, 2, 3)]
    o = spark.createDataFrame(
        [(i, c, t, at[d - 1]) for i, c, t, d in orders],
        "order_id string, customer_id string, order_purchase_timestamp string, loaded_at timestamp_ntz",
    )
    p = spark.createDataFrame(
        [(i, v, at[d - 1]) for i, v, d in payments], "order_id string, payment_value double, loaded_at timestamp_ntz"
    )
    c = spark.createDataFrame([("c1", "sp"), ("c2", "RJ")], "customer_id string, customer_state string")
    gold.replay_touched(spark, f"{folder}/gold", o, c, p, at, f"{folder}/runs")
    got = gold.read_gold(spark, f"{folder}/gold")
    assert spark_rows(got) == spark_rows(daily_state_revenue(o, c, p))


rewrite_rows = st.lists(st.tuples(days, states, values), max_size=40)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=rewrite_rows, cap=st.sampled_from([1, 3, 50]))
def test_rewrites_keep_the_same_rows(spark, tmp_path_factory, rows, cap):
    import glob
    import os

    import pyarrow.parquet as pq

    from strata.operators.upkeep import compact, zorder
    from strata.sources.writers import write_path

    folder = str(tmp_path_factory.mktemp("rewrite"))
    df = spark.createDataFrame(rows, GOLD)
    write_path(df.repartition(3), f"{folder}/src", ["order_date"], max_rows_per_file=2, layout="keep")
    src = read_path(spark, f"{folder}/src", GOLD)
    compact(src, f"{folder}/compact", "order_date", cap)
    zorder(src, f"{folder}/z", "order_date", ["customer_state", "daily_revenue"], cap)
    for out in ("compact", "z"):
        assert spark_rows(read_path(spark, f"{folder}/{out}", GOLD)) == spark_rows(df)
    per_date = {}
    for f in glob.glob(f"{folder}/compact/*/*.parquet"):
        assert pq.ParquetFile(f).metadata.num_rows <= cap
        per_date.setdefault(os.path.dirname(f), []).append(f)
    if cap >= 40:
        assert all(len(files) == 1 for files in per_date.values())
