"""Forecasts of daily revenue per customer state."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Days of a year in whole weeks, so that weekdays fall on weekdays.
YEAR = 364


def forecast_revenue(gold: DataFrame, first_day: dt.date, days: int = 28) -> DataFrame:
    """(order_date, customer_state, forecast_revenue) for ``days`` days from ``first_day`` and every state known before.

    The level is the revenue of the same days one year earlier, times the growth from the year before last to the last
    one. With less than two years of history it is the revenue of the latest ``days`` days. It is shared out by each
    state's and each weekday's part of the last year's revenue, since one state's few sales of a month say little.
    Rows from ``first_day`` on, and rows without a date or state, have no influence. ``gold`` is read twice.
    """
    ago = F.datediff(F.lit(first_day), "order_date")
    history = gold.where((F.col("order_date") < F.lit(first_day)) & F.col("customer_state").isNotNull())
    history = history.select("customer_state", "daily_revenue", F.weekday("order_date").alias("weekday"), ago.alias("ago"))

    def revenue(first: int, last: int):
        return F.sum(F.when(F.col("ago").between(first, last), F.col("daily_revenue")))

    last_year = revenue(1, YEAR)
    seasonal = revenue(YEAR - days + 1, YEAR) * F.try_divide(last_year, revenue(YEAR + 1, 2 * YEAR))
    level = F.coalesce(F.when(F.max("ago") >= 2 * YEAR, seasonal), revenue(1, days))
    of_weekday = (F.sum(F.when((F.col("weekday") == d) & (F.col("ago") <= YEAR), F.col("daily_revenue"))) for d in range(7))
    whole = history.select(
        F.struct(
            level.alias("level"), last_year.alias("year"),
            F.array(*(F.coalesce(F.try_divide(r, last_year), F.lit(0.0)) for r in of_weekday)).alias("weekdays"),
        )
    ).scalar()

    dates = F.sequence(F.lit(first_day), F.lit(first_day + dt.timedelta(days=days - 1)))
    states = history.groupBy("customer_state").agg(last_year.alias("revenue")).select("*", whole.alias("whole"))
    expected = (
        F.col("whole.level") * F.try_divide("revenue", "whole.year")
        * F.get("whole.weekdays", F.weekday("order_date")) * 7 / days
    )
    return states.withColumn("order_date", F.explode(dates)).select(
        "order_date", "customer_state", F.greatest(F.coalesce(expected, F.lit(0.0)), F.lit(0.0)).alias("forecast_revenue")
    )
