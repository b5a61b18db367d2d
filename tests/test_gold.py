"""Gold build, incremental refresh, replay and reconciliation."""

from __future__ import annotations

import datetime as dt
import glob

import pytest

from strata.operators.revenue import daily_state_revenue
from strata.plans import gold

ORDERS = "order_id string, customer_id string, order_purchase_timestamp string, loaded_at timestamp_ntz"
CUSTOMERS = "customer_id string, customer_state string"
PAYMENTS = "order_id string, payment_value double, loaded_at timestamp_ntz"
T0 = dt.datetime(2019, 7, 10)
D1, D2 = dt.date(2019, 7, 4), dt.date(2019, 7, 9)

# Made-up rows: one group of two orders, an unknown customer and a payment without an order.
ORDER_ROWS = [
    ("k1", "mia", "2019-07-04 18:20:00", T0),
    ("k2", "mia", "2019-07-04 19:45:00", T0),
    ("k3", "noor", "2019-07-09 06:10:00", T0),
    ("k4", "ghost", "2019-07-09 22:30:00", T0),
]
CUSTOMER_ROWS = [("mia", "CE"), ("noor", "GO")]
PAYMENT_ROWS = [
    ("k1", 40.0, T0), ("k1", 2.0, T0), ("k2", 8.0, T0), ("k3", 31.0, T0), ("k4", 6.0, T0), ("none", 99.0, T0),
]


def frames(spark, orders=ORDER_ROWS, customers=CUSTOMER_ROWS, payments=PAYMENT_ROWS):
    return (
        spark.createDataFrame(orders, ORDERS),
        spark.createDataFrame(customers, CUSTOMERS),
        spark.createDataFrame(payments, PAYMENTS),
    )


def stored(spark, path):
    return {(r[0], r[1]): r[2] for r in gold.read_gold(spark, path).collect()}


def build(spark, path, **kw):
    gold.write_gold(daily_state_revenue(*frames(spark, **kw)), path)


def test_refresh_keeps_midnight_orders(spark, folder):
    path = f"{folder}/gold"
    orders = ORDER_ROWS + [("k5", "noor", "2019-07-09 00:00:00", T0)]
    payments = PAYMENT_ROWS + [("k5", 10.0, T0)]
    build(spark, path, orders=orders, payments=payments)
    assert stored(spark, path)[(D2, "GO")] == 41.0
    gold.refresh_gold(spark, path, *frames(spark, orders=orders, payments=payments), f"{folder}/r1")
    assert stored(spark, path)[(D2, "GO")] == 41.0


def test_null_state_group_is_upserted_not_repeated(spark, folder):
    path = f"{folder}/gold"
    build(spark, path)
    for run in ("r1", "r2"):
        gold.refresh_gold(spark, path, *frames(spark), f"{folder}/{run}")
    rows = gold.read_gold(spark, path).where("customer_state IS NULL").collect()
    assert [(r.order_date, r.daily_revenue) for r in rows] == [(D2, 6.0)]


def test_missing_target_gets_a_full_build(spark, folder):
    path = f"{folder}/gold"
    gold.refresh_gold(spark, path, *frames(spark), f"{folder}/r1")
    assert stored(spark, path) == {(D1, "CE"): 50.0, (D2, "GO"): 31.0, (D2, None): 6.0}


def test_late_payment_needs_a_lookback(spark, folder):
    late = PAYMENT_ROWS + [("k1", 25.0, T0)]
    for lookback, want in ((0, 50.0), (5, 75.0)):
        path = f"{folder}/gold{lookback}"
        build(spark, path)
        gold.refresh_gold(spark, path, *frames(spark, payments=late), f"{folder}/r{lookback}", lookback)
        assert stored(spark, path)[(D1, "CE")] == want


def test_second_refresh_changes_nothing(spark, folder):
    path = f"{folder}/gold"
    build(spark, path)
    gold.refresh_gold(spark, path, *frames(spark), f"{folder}/r1")
    first = stored(spark, path)
    gold.refresh_gold(spark, path, *frames(spark), f"{folder}/r2")
    assert stored(spark, path) == first


def test_finished_run_is_not_applied_again(spark, folder):
    path = f"{folder}/gold"
    build(spark, path)
    more = PAYMENT_ROWS + [("k3", 1.0, T0)]
    gold.refresh_gold(spark, path, *frames(spark, payments=more), f"{folder}/r1")
    after = stored(spark, path)
    gold.refresh_gold(spark, path, *frames(spark, payments=more + [("k3", 50.0, T0)]), f"{folder}/r1")
    assert stored(spark, path) == after


def test_month_end_cuts():
    cuts = gold.month_end_cuts(dt.datetime(2021, 3, 1, 0, 0, 0), dt.date(2021, 1, 1))
    assert cuts == [
        dt.datetime(2021, 1, 31, 23, 59, 59),
        dt.datetime(2021, 2, 28, 23, 59, 59),
        dt.datetime(2021, 3, 31, 23, 59, 59),
    ]


def test_replay_matches_a_brute_force_simulation(spark, folder):
    # Made-up landing history: orders and payments arrive over three months.
    t = dt.datetime
    orders = [
        ("a", "c1", "2021-01-10 10:00:00", t(2021, 1, 10)),
        ("b", "c2", "2021-01-20 10:00:00", t(2021, 1, 21)),
        ("c", "c1", "2021-02-05 00:00:00", t(2021, 2, 5)),
        ("d", "c3", "2021-01-25 09:00:00", t(2021, 2, 10)),
        ("e", "c2", "2021-03-02 08:00:00", t(2021, 3, 2)),
    ]
    payments = [
        ("a", 10.0, t(2021, 1, 10)), ("b", 20.0, t(2021, 2, 2)), ("c", 30.0, t(2021, 2, 5)),
        ("d", 40.0, t(2021, 2, 10)), ("a", 5.0, t(2021, 3, 1)), ("e", 7.0, t(2021, 3, 3)),
    ]
    customers = [("c1", "SP"), ("c2", "RJ")]
    o, c, p = frames(spark, orders=orders, customers=customers, payments=payments)
    cuts = gold.month_end_cuts(t(2021, 3, 3), dt.date(2021, 1, 1))
    gold.replay_refreshes(spark, f"{folder}/gold", o, c, p, cuts, f"{folder}/runs")

    expected: dict = {}
    for cut in cuts:
        seen_o = [r for r in orders if r[3] <= cut]
        seen_p = [r for r in payments if r[2] <= cut]
        mark = max((k[0] for k in expected if k[0] is not None), default=None)
        totals: dict = {}
        for oid, value, _ in seen_p:
            totals[oid] = totals.get(oid, 0.0) + value
        groups: dict = {}
        for oid, cid, ts, _ in seen_o:
            day = dt.datetime.fromisoformat(ts)
            if oid not in totals or (mark is not None and day < dt.datetime.combine(mark, dt.time())):
                continue
            key = (day.date(), dict(customers).get(cid))
            groups[key] = groups.get(key, 0.0) + totals[oid]
        expected.update(groups)
    assert stored(spark, f"{folder}/gold") == expected


def test_reconcile_reports_only_differences(spark):
    a = spark.createDataFrame(
        [(D1, "SP", 1.0), (D1, None, 2.0), (D2, "SP", None), (D2, "RJ", 3.0)], gold.GOLD
    )
    b = spark.createDataFrame(
        [(D1, "SP", 1.0 + 1e-12), (D1, None, 2.5), (D2, "SP", 4.0), (D2, "MG", 5.0)], gold.GOLD
    )
    got = {(r[0], r[1]): (r[2], r[3]) for r in gold.reconcile(a, b).collect()}
    assert got == {
        (D1, None): (2.0, 2.5), (D2, "SP"): (None, 4.0), (D2, "RJ"): (3.0, None), (D2, "MG"): (None, 5.0),
    }


def test_late_arrivals(spark):
    t = dt.datetime
    orders = [
        ("a", "c1", "2023-06-01 10:00:00", t(2023, 6, 1)),
        ("b", "c1", "2023-06-20 10:00:00", t(2023, 6, 21)),
        ("c", "c1", "2023-06-02 10:00:00", t(2023, 7, 5)),
        ("c", "c1", "2023-06-01 09:00:00", t(2023, 6, 2)),
        ("x", "c1", "junk", t(2023, 7, 5)),
    ]
    payments = [("a", 1.0, t(2023, 7, 1)), ("c", 2.0, t(2023, 7, 9)), ("b", 3.0, t(2023, 7, 1))]
    o, _, p = frames(spark, orders=orders, payments=payments)
    got = {r[0]: (r[1], r[2]) for r in gold.late_arrivals(o, p, t(2023, 6, 30, 12)).collect()}
    assert got == {dt.date(2023, 6, 1): (0, 2), dt.date(2023, 6, 2): (1, 0)}


def test_touched_refresh_repairs_old_dates_exactly(spark, folder):
    t1, t2 = dt.datetime(2019, 9, 1), dt.datetime(2019, 10, 1)
    orders = ORDER_ROWS + [
        ("k1", "mia", "2019-07-04 18:20:00", t1),  # re-sent order row: counts again
        ("k6", "noor", "2019-08-10 08:00:00", t1),  # new date
        ("k7", "noor", "2019-8-10 08:00:00", t1),  # malformed time: NULL date
        ("k8", "mia", "2019-09-01 08:00:00", t2),  # lands after the second cut
    ]
    payments = PAYMENT_ROWS + [
        ("k3", 7.0, t1),  # late payment for an old date
        ("k6", None, t1),
        ("k7", 3.0, t1),
        ("k8", 4.0, t2),
        ("k2", 1.0, t2),
    ]
    o, c, p = frames(spark, orders=orders, payments=payments)
    path = f"{folder}/gold"
    gold.refresh_touched(spark, path, o, c, p, None, T0, f"{folder}/r0")
    untouched = sorted(glob.glob(f"{path}/order_date=2019-07-04/*.parquet"))
    gold.refresh_touched(spark, path, o, c, p, T0, t1, f"{folder}/r1")
    assert sorted(glob.glob(f"{path}/order_date=2019-07-04/*.parquet")) != untouched
    after_t1 = sorted(glob.glob(f"{path}/order_date=2019-07-09/*.parquet"))
    landed = o.where(o.loaded_at <= t1), p.where(p.loaded_at <= t1)
    assert stored(spark, path) == {
        (r[0], r[1]): r[2] for r in daily_state_revenue(landed[0], c, landed[1]).collect()
    }
    gold.refresh_touched(spark, path, o, c, p, t1, t2, f"{folder}/r2")
    assert sorted(glob.glob(f"{path}/order_date=2019-07-09/*.parquet")) == after_t1
    assert stored(spark, path) == {(r[0], r[1]): r[2] for r in daily_state_revenue(o, c, p).collect()}


def test_touched_dates_of_a_window(spark):
    orders = ORDER_ROWS + [("k9", "mia", "junk", dt.datetime(2019, 8, 1))]
    payments = PAYMENT_ROWS + [("k2", 1.0, dt.datetime(2019, 8, 1)), ("zz", 1.0, dt.datetime(2019, 8, 1))]
    o, _, p = frames(spark, orders=orders, payments=payments)
    got = {r[0] for r in gold.touched_dates(o, p, T0, dt.datetime(2019, 9, 1)).collect()}
    assert got == {D1, None}


def test_strict_bound_drops_midnight_orders_from_the_recomputed_group(spark, folder):
    path = f"{folder}/gold"
    orders = ORDER_ROWS + [("k5", "noor", "2019-07-09 00:00:00", T0)]
    payments = PAYMENT_ROWS + [("k5", 10.0, T0)]
    build(spark, path, orders=orders, payments=payments)
    gold.refresh_gold(spark, path, *frames(spark, orders=orders, payments=payments), f"{folder}/r1",
                      inclusive=False)
    assert stored(spark, path)[(D2, "GO")] == 31.0


def test_plain_key_equality_repeats_the_null_state_group(spark, folder):
    path = f"{folder}/gold"
    build(spark, path)
    for run in ("r1", "r2"):
        gold.refresh_gold(spark, path, *frames(spark), f"{folder}/{run}",
                          null_safe=False)
    rows = gold.read_gold(spark, path).where("customer_state IS NULL").collect()
    assert [(r.order_date, r.daily_revenue) for r in rows] == [(D2, 6.0)] * 3
    assert stored(spark, path)[(D2, "GO")] == 31.0


def test_touched_replay_equals_full_build_after_every_cut(spark, folder):
    cuts = [T0, dt.datetime(2019, 9, 1), dt.datetime(2019, 10, 1)]
    orders = ORDER_ROWS + [("k6", "noor", "2019-08-10 08:00:00", cuts[1]), ("k1", "mia", "2019-07-04 18:20:00", cuts[2])]
    payments = PAYMENT_ROWS + [("k6", 2.0, cuts[2]), ("k3", 7.0, cuts[1]), ("zz", 1.0, cuts[1])]
    o, c, p = frames(spark, orders=orders, payments=payments)
    for n in range(1, len(cuts) + 1):
        path = f"{folder}/gold{n}"
        gold.replay_touched(spark, path, o, c, p, cuts[:n], f"{folder}/runs{n}")
        hi = cuts[n - 1]
        want = daily_state_revenue(o.where(o.loaded_at <= hi), c, p.where(p.loaded_at <= hi))
        assert stored(spark, path) == {(r[0], r[1]): r[2] for r in want.collect()}


def test_touched_replay_goes_on_with_more_cuts(spark, folder):
    cuts = [T0, dt.datetime(2019, 9, 1)]
    o, c, p = frames(spark, payments=PAYMENT_ROWS + [("k3", 7.0, cuts[1])])
    for n in (1, 2):
        gold.replay_touched(spark, f"{folder}/gold", o, c, p, cuts[:n], f"{folder}/runs")
    assert stored(spark, f"{folder}/gold") == {(D1, "CE"): 50.0, (D2, "GO"): 38.0, (D2, None): 6.0}


@pytest.mark.parametrize(("replay", "refresh"), [("replay_touched", "refresh_touched"), ("replay_refreshes", "refresh_gold")])
def test_replayed_refreshes_do_not_read_every_order(spark, folder, monkeypatch, replay, refresh):
    # Made-up orders: 300 of one date and state, so each refresh needs a single row.
    orders = [(f"n{i}", "mia", "2019-07-04 10:00:00", T0) for i in range(300)]
    o, c, p = frames(spark, orders=orders, payments=[(row[0], 1.0, T0) for row in orders])
    read = []
    monkeypatch.setattr(gold, refresh, lambda spark, path, orders, customers, payments, *rest: read.append((orders.count(), payments.count())))
    getattr(gold, replay)(spark, f"{folder}/gold", o, c, p, [T0, dt.datetime(2019, 9, 1)], f"{folder}/runs")
    assert read == [(1, 1), (1, 1)]


def test_orders_of_dates_prunes_month_folders(spark, folder):
    from strata.operators.columns import add_month_key
    from strata.sources.readers import read_path
    from strata.sources.writers import write_path
    from tests.helpers import plan_text

    orders = ORDER_ROWS + [("k6", "noor", "2019-08-10 08:00:00", T0), ("k7", "noor", "junk", T0)]
    o = add_month_key(frames(spark, orders=orders)[0], "order_purchase_timestamp")
    write_path(o, f"{folder}/o", ["order_month"])
    stored_orders = read_path(spark, f"{folder}/o")
    dates = spark.createDataFrame([(D2,), (None,)], "order_date date")
    chosen = gold.orders_of_dates(stored_orders, dates)
    assert sorted(r.order_id for r in chosen.collect()) == ["k3", "k4", "k7"]
    partition_filters = plan_text(chosen).split("PartitionFilters:")[1].split("\n")[0]
    assert "2019-07" in partition_filters and "2019-08" not in partition_filters


def test_touched_refresh_drops_groups_that_are_gone(spark, folder):
    # The unknown customer's row arrives after the first build, then a late payment touches the date.
    path, late = f"{folder}/gold", dt.datetime(2019, 9, 1)
    o, c, p = frames(spark, payments=PAYMENT_ROWS + [("k3", 1.0, late)])
    gold.refresh_touched(spark, path, o, c, p, None, T0, f"{folder}/r0")
    assert stored(spark, path)[(D2, None)] == 6.0
    known = frames(spark, customers=CUSTOMER_ROWS + [("ghost", "GO")])[1]
    gold.refresh_touched(spark, path, o, known, p, T0, late, f"{folder}/r1")
    assert stored(spark, path) == {(D1, "CE"): 50.0, (D2, "GO"): 38.0}
