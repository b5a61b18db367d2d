"""Revenue forecasts: accuracy on held-out days, and what has no influence on them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from strata import jobs
from strata.operators.forecast import forecast_revenue
from tests.helpers import spark_rows

SCHEMA = "order_date date, customer_state string, daily_revenue double"
FIRST = dt.date(2023, 12, 4)


def test_forecast_is_no_worse_than_repeating_the_last_weeks(spark, data_root):
    source = f"{data_root}/sf0.1"
    gold = jobs.daily_revenue(spark, source).where("customer_state IS NOT NULL")

    def by_state(rows, first, value="daily_revenue"):
        days = F.datediff("order_date", F.lit(first)).between(0, 27)
        return {r[0]: r[1] for r in rows.where(days).groupBy("customer_state").agg(F.sum(value)).collect()}

    actual, repeated = by_state(gold, FIRST), by_state(gold, FIRST - dt.timedelta(days=28))
    forecast = by_state(jobs.revenue_forecast(spark, source), FIRST, "forecast_revenue")
    error, naive = (sum(abs(actual.get(s, 0) - f.get(s, 0)) for s in forecast) for f in (forecast, repeated))
    assert error <= naive


def test_growth_and_season_carry_over(spark):
    """Revenue doubles each year and is threefold in the forecast's season."""
    days = [FIRST - dt.timedelta(days=n) for n in range(1, 3 * 364 + 1)]
    rows = []
    for n, day in enumerate(days):
        season = 3.0 if n % 364 >= 336 else 1.0
        rows.append((day, "AA", 8.0 / 2 ** (n // 364) * season))
    out = forecast_revenue(spark.createDataFrame(rows, SCHEMA), FIRST).collect()
    assert {r.order_date for r in out} == {FIRST + dt.timedelta(days=n) for n in range(28)}
    assert all(abs(r.forecast_revenue - 48.0) < 1e-6 for r in out)


def test_later_rows_have_no_influence_and_odd_rows_a_defined_result(spark):
    past = [(FIRST - dt.timedelta(days=1), "AA", 28.0), (FIRST - dt.timedelta(days=900), "BB", 5.0), (FIRST, "CC", 9.0),
            (None, "DD", 9.0), (FIRST - dt.timedelta(days=2), None, 9.0), (FIRST - dt.timedelta(days=3), "EE", None)]
    later = [(FIRST + dt.timedelta(days=n), "AA", 1e6) for n in range(5)]
    without, with_later = (forecast_revenue(spark.createDataFrame(r, SCHEMA), FIRST) for r in (past, past + later))
    assert spark_rows(without) == spark_rows(with_later)
    values = without.groupBy("customer_state").agg(F.sum("forecast_revenue"), F.count("forecast_revenue"))
    assert {r[0]: (round(r[1], 6), r[2]) for r in values.collect()} == {"AA": (28.0, 28), "BB": (0.0, 28), "EE": (0.0, 28)}
    assert forecast_revenue(spark.createDataFrame([], SCHEMA), FIRST).count() == 0
