"""Keyed upsert into a date-partitioned Parquet table.

Matched keys take the source's values (replaced, not added; a NULL source
value overwrites), new keys are inserted and nothing is deleted. Keys compare
NULL-safe. Only partitions that the source touches are rewritten.

The merged rows of the touched partitions are first written to a staging
folder and marked complete; only then are they swapped into the target with a
dynamic partition overwrite. A run stopped at any point can be repeated with
the same staging folder: a completed stage is reused as it is, so the target
ends up the same as after one uninterrupted run.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.sources.readers import read_path
from strata.sources.writers import write_path


def try_read(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The stored table at ``path``, or None when nothing is stored there."""
    try:
        return read_path(spark, path, schema)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise


def mark_done(spark: SparkSession, path: str, note: str = "") -> None:
    """Record that a step finished, as a one-row table at ``path``."""
    spark.createDataFrame([(note,)], "note string").write.mode("overwrite").parquet(path)


def is_done(spark: SparkSession, path: str) -> bool:
    """True when ``mark_done`` completed for ``path``."""
    return try_read(spark, path) is not None


def null_safe_match(left: DataFrame, right: DataFrame, keys: Sequence[str], null_safe: bool = True):
    """Join condition equating ``keys`` of two aliased frames, NULL equal to
    NULL (with ``null_safe=False``, plain equality: NULL matches nothing)."""
    cond = None
    for k in keys:
        lk, rk = F.col(f"l.`{k}`"), F.col(f"r.`{k}`")
        c = lk.eqNullSafe(rk) if null_safe else lk == rk
        cond = c if cond is None else cond & c
    return left.alias("l"), right.alias("r"), cond


def reject_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise ValueError if any key occurs twice in ``df``."""
    dup = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).limit(1)
    rows = dup.collect()
    if rows:
        raise ValueError(f"source has repeated keys, for example {rows[0].asDict()}")


def check_and_list_partitions(
    source: DataFrame, keys: Sequence[str], partition_col: str, limit: int
) -> list | None:
    """Reject repeated keys and return the distinct partition values of
    ``source`` (None when there are more than ``limit``), in one job.

    Rows are counted per key, then per partition value; only one row per
    partition value reaches the driver.
    """
    per_key = source.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    per_part = per_key.groupBy(partition_col).agg(F.max("_n").alias("_most")).limit(limit + 1)
    rows = per_part.collect()
    repeated = [r for r in rows if r["_most"] > 1]
    if repeated:
        raise ValueError(
            f"source has repeated keys, for example in partition {repeated[0][partition_col]!r}"
        )
    if len(rows) > limit:
        reject_duplicate_keys(source, keys)
        return None
    return [r[partition_col] for r in rows]


def in_partitions(df: DataFrame, partition_col: str, values: list) -> DataFrame:
    """Rows of ``df`` whose partition value is one of ``values`` (NULL included
    when listed); a literal filter, so only those partition folders are read."""
    c = F.col(partition_col)
    known = [v for v in values if v is not None]
    cond = c.isin(known) if known else F.lit(False)
    if len(known) < len(values):
        cond = cond | c.isNull()
    return df.where(cond)


def merge_rows(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    partition_col: str,
    touched: list | None = None,
    null_safe: bool = True,
) -> DataFrame:
    """Rows of the touched partitions after the upsert: all source rows plus the
    target rows of those partitions whose key the source does not have (keys
    compared NULL-safe, or with plain equality when ``null_safe`` is False, so
    a row with a NULL key is never replaced and comes back once more).

    With ``touched`` (the source's partition values) the target is pruned to
    those partition folders before the join; otherwise a NULL-safe semi join
    on the partition column selects them.
    """
    if touched is not None:
        in_touched = in_partitions(target, partition_col, touched)
    else:
        t, p, cond = null_safe_match(target, source.select(partition_col).distinct(), [partition_col])
        in_touched = t.join(p, cond, "left_semi")
    t, s, cond = null_safe_match(in_touched, source, keys, null_safe)
    kept = t.join(s, cond, "left_anti")
    return source.unionByName(kept.select(*source.columns))


# Most partition values an upsert lists literally to prune the target scan.
MAX_LISTED_PARTITIONS = 100_000


def upsert_by_key(
    spark: SparkSession,
    target_path: str,
    source: DataFrame | Callable[[DataFrame | None], DataFrame],
    keys: Sequence[str],
    partition_col: str,
    schema: StructType,
    staging_path: str,
    max_rows_per_file: int | None = None,
    layout: str = "rebalance",
    null_safe: bool = True,
    whole_partitions: bool = False,
) -> None:
    """Upsert ``source`` into the table at ``target_path``, replayably.

    ``partition_col`` must be one of ``keys``, so each touched partition is
    rewritten whole from the target's kept rows and the source's rows.
    Repeated source keys are rejected before the target is touched.
    ``source`` may be a function building the source from the current target
    (None when nothing is stored yet); it is called only when no completed
    stage exists, so a repeated run reuses the stage instead, and the target
    is listed once for both.

    Steps: the source is written once to the staging folder (cutting its
    lineage, so it is computed once); its keys are checked; its distinct
    partition values (bounded by the partition grain, such as calendar days)
    prune the target scan; the merged rows of those partitions are staged and
    marked complete; finally they replace the touched partitions of the
    target with a dynamic partition overwrite.

    ``layout`` is how rows reach the writer tasks (see ``write_path``): the
    default lets adaptive execution split a hot partition over several tasks;
    ``"cluster"`` writes each partition whole from one task, one file per
    partition, for tables whose partitions are known to stay small.
    ``null_safe=False`` compares keys with plain equality, as a SQL
    ``MERGE ... ON a.k = b.k`` does: a source row with a NULL key is then
    inserted beside the stored one. ``whole_partitions=True`` says that the
    source holds all rows of its partitions: they replace the stored ones, so
    keys that the source lacks go.
    """
    if partition_col not in keys:
        raise ValueError("the partition column must be one of the merge keys")
    columns = schema.fieldNames()
    staged_mark = f"{staging_path}/_staged"
    rows_path = f"{staging_path}/rows"
    if not is_done(spark, staged_mark):
        target = try_read(spark, target_path, schema)
        source = (source(target) if callable(source) else source).select(*columns)
        source_path = f"{staging_path}/source"
        write_path(source, source_path)
        source = read_path(spark, source_path, schema)
        touched = check_and_list_partitions(source, keys, partition_col, MAX_LISTED_PARTITIONS)
        if target is None or whole_partitions:
            merged = source
        else:
            merged = merge_rows(target, source, keys, partition_col, touched, null_safe)
        write_path(merged, rows_path)
        mark_done(spark, staged_mark)
    staged = read_path(spark, rows_path, schema)
    write_path(staged, target_path, [partition_col], max_rows_per_file, dynamic=True, layout=layout)
