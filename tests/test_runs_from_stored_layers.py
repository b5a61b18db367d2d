"""CSV extracts, batches added to silver, the refresh from silver, and the status history. All rows are made up."""

from __future__ import annotations

import datetime as dt
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from strata import jobs
from strata.__main__ import main
from strata.operators.joins import enrich
from strata.operators.revenue import orders_since
from strata.plans import silver
from strata.plans.gold import read_gold
from strata.plans.history import merge_statuses, read_history
from strata.plans.specs import SPECS
from strata.sources.readers import read_extract, read_source
from strata.sources.schemas import SOURCES
from strata.sources.writers import write_csv
from tests.helpers import plan_text, spark_rows


def at(day: int, micro: int = 0) -> dt.datetime:
    return dt.datetime(2023, 1, day, 10, 0, 0, micro)


def test_extracts_keep_every_value(spark, folder):
    odd = ["01001", " outer \t", "a\nb", "a\r\nb\rc", 'say "x", y', "back\\slash\\", "\\N", "NULL", "", None, "ção", "'", "#", "\n"]
    payments = [(f"o{i}", i, v, 1, 0.1 * i, at(1, i)) for i, v in enumerate(odd)] + [("", 1, "x", 1, None, at(2))] * 2
    df = spark.createDataFrame(payments, SOURCES["payments"])
    write_csv(df.repartition(3), f"{folder}/payments.csv")
    assert spark_rows(read_extract(spark, folder, "payments")) == spark_rows(df)


def test_commands_build_gold_from_extracts_and_refresh_it(spark, sf001, folder):
    for name in SPECS:
        write_csv(read_source(spark, sf001, name), f"{folder}/extracts/{name}.csv")
    main(["load-csv", f"{folder}/extracts", f"{folder}/run"])
    want = spark_rows(jobs.daily_revenue(spark, sf001))
    assert spark_rows(read_gold(spark, f"{folder}/run/gold")) == want
    main(["refresh-silver", f"{folder}/run/gold", f"{folder}/refresh", "--lookback-days", "3"])
    assert spark_rows(read_gold(spark, f"{folder}/run/gold")) == want


def test_a_batch_added_again_replaces_itself(spark, sf001, folder):
    orders = read_source(spark, sf001, "purchases")
    half = F.crc32("order_id") % 2 == 0
    for batch, rows in (("a", orders.where(half)), ("b", orders.where(~half)), ("b", orders.where(~half))):
        stored = silver.add_batch(spark, rows, SPECS["purchases"], folder, batch)
    got = stored.drop("order_month", "landed_batch")
    assert spark_rows(got) == spark_rows(silver.curate(orders, SPECS["purchases"]))
    recent = orders_since(stored, dt.date(2023, 6, 1))
    filters = next(line for line in plan_text(recent).splitlines() if "PartitionFilters" in line)
    assert "order_month" in filters and "2023-06" in filters
    with pytest.raises(ValueError, match="one row per key"):
        silver.add_batch(spark, read_source(spark, sf001, "shoppers"), SPECS["shoppers"], folder, "a")


def history_of(rows) -> set:
    """The intervals by a plain loop over each order's rows."""
    out = set()
    for order in {r[0] for r in rows}:
        seen: dict = {}
        for _, status, time in (r for r in rows if r[0] == order):
            status = None if status is None else status.strip(" ").lower()
            seen[time] = max(seen.get(time, status), status, key=lambda s: (s is not None, s or ""))
        runs = []
        for time in sorted(seen):
            if not runs or runs[-1][0] != seen[time]:
                runs.append((seen[time], time))
        out |= {(order, s, t, runs[i + 1][1] if i + 1 < len(runs) else None) for i, (s, t) in enumerate(runs)}
    return out


def test_history_is_the_same_however_rows_land(spark, folder):
    batches = [
        [("a", "created", at(1)), ("a", "created", at(5)), ("b", None, at(2)), ("c", " Shipped", at(3))],
        [("a", "approved", at(3)), ("b", None, at(2)), ("b", "x", at(2)), ("b", None, at(4))],  # splits a's interval
        [("a", "created", at(3)), ("c", "shipped", at(9)), ("d", "created", at(1)), ("a", "done", at(7))],
    ]
    want = history_of([row for batch in batches for row in batch])
    for n, order in enumerate(list(permutations(range(3)))[::2]):
        for run, i in enumerate([*order, order[0]]):  # the first batch comes once more
            rows = spark.createDataFrame(batches[i], "order_id string, order_status string, loaded_at timestamp_ntz")
            merge_statuses(spark, f"{folder}/{n}/history", rows, f"{folder}/{n}/run-{run}")
        got = [tuple(r) for r in read_history(spark, f"{folder}/{n}/history").collect()]
        assert set(got) == want and len(got) == len(want)


@pytest.mark.parametrize("job", [jobs.lines_sellers_hash_salted, jobs.lines_sellers_random_salted])
def test_the_busiest_seller_is_joined_by_eight_tasks(spark, sf001, job):
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    busiest = jobs.seller_line_counts(spark, sf001).where("seller_id IS NOT NULL").orderBy(F.desc("line_count")).first()["seller_id"]
    tasks = job(spark, sf001).select("seller_id", F.spark_partition_id().alias("task")).where(F.col("seller_id") == busiest)
    assert tasks.distinct().count() >= 8


def test_enriched_lines_have_the_values_of_their_own_keys(spark):
    lines = spark.createDataFrame([("o1", "p1", "s2"), ("o2", "p2", "s1"), ("o3", "p9", None)], "order_id string, product_id string, seller_id string")
    products = spark.createDataFrame([("p1", "toys"), ("p2", "books"), ("s1", "wrong")], "product_id string, category string")
    sellers = spark.createDataFrame([("s1", "SP"), ("s2", "RJ"), ("p1", "wrong")], "seller_id string, state string")
    got = enrich(lines, [(products, "product_id"), (sellers, "seller_id")]).select("order_id", "category", "state")
    assert {tuple(r) for r in got.collect()} == {("o1", "toys", "RJ"), ("o2", "books", "SP"), ("o3", None, None)}
