"""Column expressions: text rules, strict time parsing, hashing and casts."""

from __future__ import annotations

import datetime as dt

import pytest
import xxhash
from pyspark.sql import functions as F

from strata.functions import (
    apply_rule,
    cast_int,
    day_of,
    hash_bucket,
    hash_key,
    lower_text,
    month_of,
    parse_wallclock,
    positive_mod,
    random_scaled,
    title_text,
    trim_spaces,
    upper_text,
)


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_trim_removes_only_spaces(spark):
    values = ["  a b  ", "\ta\t", " x ", "   ", None, ""]
    got = [r[0] for r in one_col(spark, values).select(trim_spaces("v")).collect()]
    assert got == ["a b", "\ta\t", " x ", "", None, ""]


def test_title_case_breaks_words_on_spaces_only(spark):
    values = ["mogi-guacu", "d'oeste", "SÃO PAULO", "", None, "a\tb c", "  x  y "]
    got = [r[0] for r in one_col(spark, values).select(title_text("v")).collect()]
    assert got == ["Mogi-guacu", "D'oeste", "São Paulo", "", None, "A\tb C", "  X  Y "]


def test_case_mapping_is_full_unicode(spark):
    df = one_col(spark, ["straße", "ÉCOLE"])
    assert [r[0] for r in df.select(upper_text("v")).collect()] == ["STRASSE", "ÉCOLE"]
    assert [r[0] for r in df.select(lower_text("v")).collect()] == ["straße", "école"]


def test_rules_trim_first_and_are_idempotent(spark):
    df = one_col(spark, ["  rio DE janeiro ", " sp", None])
    once = df.select(apply_rule("v", "title").alias("v"))
    twice = once.select(apply_rule("v", "title").alias("v"))
    assert [r[0] for r in once.collect()] == ["Rio De Janeiro", "Sp", None]
    assert once.collect() == twice.collect()


def test_unknown_rule_is_rejected():
    with pytest.raises(ValueError):
        apply_rule("v", "snake")


def test_parse_is_strict(spark):
    # Made-up purchase times, most deliberately malformed.
    values = [
        "2022-03-04 10:11:12", "2022/03/04 10:11:12", "2022-06-15", "2022-02-30 10:00:00",
        "2022-01-01 24:00:00", "2022-01-01 23:59:60", "2022-1-01 10:00:00", " 2022-01-01 10:00:00",
        "2022-01-01 10:00:00\n", "2022-01-01T10:00:00", None, "", "N/A", "2022-01-01 10:00:00Z",
        "15 Jun 2022 14:03", "2024-02-29 00:00:00",
    ]
    got = [r[0] for r in one_col(spark, values).select(parse_wallclock("v")).collect()]
    assert got[0] == dt.datetime(2022, 3, 4, 10, 11, 12)
    assert got[-1] == dt.datetime(2024, 2, 29)
    assert all(v is None for v in got[1:-1])


def test_parse_gives_wallclock_type(spark):
    df = one_col(spark, ["2022-03-04 10:11:12"]).select(parse_wallclock("v").alias("t"))
    assert df.schema["t"].dataType.typeName() == "timestamp_ntz"


def test_month_and_day_of_wallclock(spark):
    df = one_col(spark, ["2021-01-31 23:59:59", None]).select(parse_wallclock("v").alias("t"))
    rows = df.select(month_of("t"), day_of("t")).collect()
    assert rows[0][0] == "2021-01" and rows[0][1] == dt.date(2021, 1, 31)
    assert rows[1][0] is None and rows[1][1] is None


def _signed(u: int) -> int:
    return u - (1 << 64) if u >= 1 << 63 else u


def test_hash_is_xxh64_seed_42(spark):
    # Made-up order ids.
    ids = ["5a849a7de9f28c7454729b67f2729d3d", "", "ação"]
    got = [r[0] for r in one_col(spark, ids).select(hash_key("v")).collect()]
    want = [_signed(xxhash.xxh64_intdigest(s.encode("utf-8"), seed=42)) for s in ids]
    assert got == want


def test_positive_mod_handles_negative_values(spark):
    df = one_col(spark, [-17, -8, -1, 0, 7, 9], "bigint")
    got = [r[0] for r in df.select(positive_mod("v", 8)).collect()]
    assert got == [7, 0, 7, 0, 7, 1]


def test_hash_bucket_in_range(spark):
    df = spark.range(1000).select(F.col("id").cast("string").alias("v"))
    got = {r[0] for r in df.select(hash_bucket("v", 8)).collect()}
    assert got == set(range(8))


def test_cast_int_truncates_toward_zero(spark):
    df = one_col(spark, [2.99, -2.99, 0.0, None, 1e12], "double")
    got = [r[0] for r in df.select(cast_int("v")).collect()]
    assert got == [2, -2, 0, None, None]


def test_random_scaled_is_seeded_and_in_range(spark):
    df = spark.range(0, 20000, 1, 4)
    a = [r[0] for r in df.select(random_scaled(8, 7)).collect()]
    b = [r[0] for r in df.select(random_scaled(8, 7)).collect()]
    assert a == b
    assert all(0 <= x < 8 for x in a)
    shares = [sum(1 for x in a if int(x) == k) / len(a) for k in range(8)]
    assert all(0.11 <= s <= 0.14 for s in shares)
