"""Equi-joins: planned shuffles, size-checked broadcasts, enrichment and salting.

Joins by column name emit each key once, first, followed by the left
columns and then the right columns. NULL keys never match and duplicate
keys multiply rows.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.salt import hash_bucket, random_scaled
from strata.operators.aggregates import hot_keys

log = logging.getLogger(__name__)

# Largest side, in bytes of row data, that a join broadcasts to every task.
DEFAULT_MAX_BROADCAST_BYTES = 128 * 1024 * 1024

# Fewest buckets a hot join key is spread over, as the pipeline fixes it.
SALT_BUCKETS = 8

# A key holding at least this share of the fact rows counts as hot, and so does
# every key with more rows than a task gets on average.
DEFAULT_HOT_SHARE = 0.01

# Values a row's salt is drawn from before it is reduced to the key's buckets.
_DRAWS = 1 << 20


def _keys(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


# Bytes a fixed-width value takes in Spark's row format.
_FIXED_WIDTH = {
    "boolean": 1, "byte": 1, "short": 2, "integer": 4, "long": 8, "float": 4, "double": 8,
    "date": 4, "timestamp": 8, "timestamp_ntz": 8,
}


def row_bytes(df: DataFrame) -> int:
    """Bytes of row data in ``df``, measured with one aggregation over it.

    Strings and binaries count their actual length; other types their fixed
    width; each value adds 8 bytes of row overhead, as in Spark's row format.
    """
    parts: list[Column] = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.StringType, T.BinaryType)):
            parts.append(F.coalesce(F.octet_length(F.col(f"`{f.name}`")), F.lit(0)) + F.lit(8))
        else:
            parts.append(F.lit(_FIXED_WIDTH.get(f.dataType.typeName(), 16) + 8))
    if not parts:
        return 0
    size = parts[0]
    for p in parts[1:]:
        size = size + p
    total = df.agg(F.sum(size.cast("long")).alias("b")).first()["b"]
    return int(total or 0)


def min_row_bytes(df: DataFrame) -> int:
    """Fewest bytes a row of ``df`` can take in Spark's row format."""
    return sum(_FIXED_WIDTH.get(f.dataType.typeName(), 0) + 8 for f in df.schema.fields)


def broadcast_if_small(
    df: DataFrame, max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES
) -> tuple[DataFrame, bool]:
    """Mark ``df`` for broadcast when its measured size is within ``max_bytes``.

    The row count comes first (Parquet answers it from file footers): when
    even the narrowest rows would exceed the bound, no value is read. Only a
    side that could fit is measured value by value. Returns the frame and
    whether it will be broadcast; beyond the bound the frame is returned
    unmarked and the join falls back to a shuffle.
    """
    rows = df.count()
    if rows * min_row_bytes(df) > max_bytes:
        log.warning("not broadcasting a %d-row side (limit %d bytes); shuffling instead", rows, max_bytes)
        return df, False
    size = row_bytes(df)
    if size <= max_bytes:
        return F.broadcast(df), True
    log.warning("not broadcasting a %d-byte side (limit %d); shuffling instead", size, max_bytes)
    return df, False


def keyed_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    strategy: str = "auto",
    max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Equi-join on column names with a chosen strategy for the right side.

    ``auto`` leaves the choice to Spark and adaptive execution, which switches
    to a broadcast at run time when a side turns out small. ``shuffle`` plans
    a sort-merge join that broadcasts neither side. ``broadcast`` sends the
    right side to every task when its measured size is within the bound, and
    otherwise shuffles.
    """
    if strategy == "shuffle":
        right = right.hint("merge")
    elif strategy == "broadcast":
        right, _ = broadcast_if_small(right, max_broadcast_bytes)
    elif strategy != "auto":
        raise ValueError(f"unknown join strategy {strategy!r}")
    return left.join(right, _keys(on), how)


def join_preaggregated(
    parent: DataFrame,
    child: DataFrame,
    key: str,
    value: str,
    name: str,
    how: str = "inner",
) -> DataFrame:
    """Attach one sum of ``child.value`` per key to every ``parent`` row.

    The child is totalled before the join, so the join sees one row per key
    on that side and parent rows are never multiplied.
    """
    totals = child.groupBy(key).agg(F.sum(value).alias(name))
    return parent.join(totals, [key], how)


def enrich(
    fact: DataFrame,
    lookups: Sequence[tuple[DataFrame, str]],
    max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Left-join each dimension in turn on its key.

    Every dimension whose measured size is within the bound is broadcast, so
    the fact side is never shuffled for it; larger ones are shuffled.
    """
    out = fact
    for dim, key in lookups:
        out = keyed_join(out, dim, key, "left", "broadcast", max_broadcast_bytes)
    return out


def replicate_over_salts(dim: DataFrame, buckets: int = SALT_BUCKETS, name: str = "salt") -> DataFrame:
    """Every row once per salt value 0 to ``buckets - 1`` (bigint), by a generator.

    No join is involved: each row expands in place into ``buckets`` rows.
    """
    salts = F.sequence(F.lit(0).cast("long"), F.lit(buckets - 1).cast("long"))
    return dim.withColumn(name, F.explode(salts))


def _spread_labels(hot: DataFrame, key: str, buckets: int, partitions: int) -> DataFrame:
    """Per hot key, salt labels that hash to distinct partitions.

    A key gets one label for each average task that its ``share`` of the rows
    would fill, ``buckets`` at least and ``partitions`` at most, so all keys together
    have at most ``(buckets + 1) * partitions`` labels or, if ``hot_share`` is lower
    than an average task's share, ``buckets / hot_share + partitions``. A shuffle on
    (key, label) places a row in partition ``pmod(hash(key, label), partitions)``,
    the same Murmur3 hash ``F.hash`` computes. Among 32 times as many
    candidates, the smallest label for each partition is kept.
    """
    wanted = F.least(F.lit(partitions), F.greatest(F.lit(buckets), F.ceil(F.col("share") * partitions))).cast("int")
    candidates = hot.select(key, wanted.alias("_wanted")).select(
        key, "_wanted", F.explode(F.sequence(F.lit(0), F.col("_wanted") * 32)).alias("_label")
    )
    placed = candidates.withColumn("_pid", F.pmod(F.hash(F.col(key), F.col("_label")), F.lit(partitions)))
    first = placed.groupBy(key, "_wanted", "_pid").agg(F.min("_label").alias("_label"))
    labels = first.groupBy(key, "_wanted").agg(F.array_sort(F.collect_list("_label")).alias("_all"))
    return labels.select(key, F.slice("_all", F.lit(1), F.col("_wanted")).alias("_labels"))


def salted_join(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    how: str = "left",
    buckets: int = SALT_BUCKETS,
    spread_by: str | None = None,
    seed: int | None = None,
    hot_share: float | None = DEFAULT_HOT_SHARE,
    partitions: int | None = None,
) -> DataFrame:
    """Shuffle join that spreads each hot key's fact rows over several tasks.

    Hot keys are those with at least ``hot_share`` of the fact rows or more rows
    than an average task; they are found once and stored through the checkpoint
    folder, so both sides use them without counting the fact again. Each is
    spread over ``buckets`` tasks, or more if its rows would overfill them. A
    fact row draws its bucket by a hash of ``spread_by`` when given, else by a
    seeded uniform draw; dimension rows of hot keys are replicated once per
    bucket. Rows without a key match nothing and are spread over all tasks.
    Hot rows are joined apart from the others, in ``partitions`` tasks (the session's shuffle
    width by default, at least ``buckets``); all other rows are joined on the key
    alone, as Spark plans it. ``hot_share=None`` salts every key with labels 0 to
    ``buckets - 1`` instead.

    The result equals the plain join on ``key`` whatever bucket each row
    draws. Only inner and left joins are allowed: other types would emit
    unmatched replicas.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted joins support only inner and left joins")
    if buckets < 1:
        raise ValueError("buckets must be positive")
    if spread_by is None and seed is None:
        raise ValueError("give spread_by for a hash salt or seed for a random salt")
    n = max(partitions or int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions")), buckets)
    salt = "_salt"
    draw = (
        hash_bucket(spread_by, _DRAWS)
        if spread_by is not None
        else F.floor(random_scaled(_DRAWS, seed))
    ).cast("int")
    if hot_share is None:
        picked = F.pmod(draw, F.lit(buckets))
        dim_s = replicate_over_salts(dim, buckets, salt).withColumn(salt, F.col(salt).cast("int"))
    else:
        hot = hot_keys(fact, key, min(hot_share, 1 / n))
        labels = F.broadcast(_spread_labels(hot, key, buckets, n).checkpoint())
        marked = fact.join(labels, [key], "left")
        hot_row = F.col("_labels").isNotNull() | F.col(key).isNull()
        pick = F.element_at(F.col("_labels"), F.pmod(draw, F.size("_labels")) + 1)
        spread = marked.where(hot_row).withColumn(salt, F.when(F.col("_labels").isNull(), draw).otherwise(pick)).drop("_labels")
        copies = dim.join(labels, [key]).withColumn(salt, F.explode("_labels")).drop("_labels")
        # a stated number of partitions keeps adaptive execution from merging the buckets again
        spread, copies = (side.repartition(n, key, salt) for side in (spread, copies))
        plain = marked.where(~hot_row).drop("_labels").join(dim.hint("merge"), [key], how)
        return plain.unionByName(spread.join(copies.hint("merge"), [key, salt], how).drop(salt))
    fact_s = fact.withColumn(salt, F.when(F.col(key).isNull(), draw).otherwise(picked))
    if partitions:
        fact_s, dim_s = fact_s.repartition(n, key, salt), dim_s.repartition(n, key, salt)
    joined = fact_s.join(dim_s.hint("merge"), [key, salt], how)
    return joined.drop(salt)
