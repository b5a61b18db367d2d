"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import io
import math
from collections import Counter
from contextlib import redirect_stdout


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def duck_rows(con, sql: str) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in con.execute(sql).fetchall())


def assert_same_rows(got: Counter, want: Counter) -> None:
    if got != want:
        only_got = list((got - want).elements())[:5]
        only_want = list((want - got).elements())[:5]
        raise AssertionError(
            f"{sum(got.values())} rows vs {sum(want.values())} expected; "
            f"unexpected {only_got}; missing {only_want}"
        )


def plan_text(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()
