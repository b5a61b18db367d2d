"""Sinks: whole-table overwrite, partitioned overwrite, row caps and catalog tables.

Every write replaces earlier contents. A write into a folder that the job
itself reads is refused: Spark would delete the input files before reading
them.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from strata.sources.readers import CSV_TIME, qualified

log = logging.getLogger(__name__)

# Rows per file the stored layers allow, as the pipeline fixes them.
BRONZE_ROWS_PER_FILE = 1_000_000
SILVER_ROWS_PER_FILE = 1_000_000
GOLD_ROWS_PER_FILE = 50_000


def _qualified_path(spark: SparkSession, path: str) -> str:
    """The full form of a path, whether given relative, as a URI or with spaces."""
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    full = hadoop.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).makeQualified(hadoop)
    return full.toString().rstrip("/")


def _read_roots(df: DataFrame) -> list[str]:
    """The folders and files named in the scans of a plan (not every file below them)."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    roots = []
    for leaf in (leaves.apply(i) for i in range(leaves.size())):
        relation = leaf.relation() if leaf.getClass().getSimpleName() == "LogicalRelation" else None
        if relation is not None and relation.getClass().getSimpleName() == "HadoopFsRelation":
            paths = relation.location().rootPaths()
            roots += [paths.apply(i).toString() for i in range(paths.size())]
    return roots


def refuse_overlap(df: DataFrame, path: str) -> None:
    """Raise ValueError if ``df`` reads ``path``, or anything above or below it."""
    target = _qualified_path(df.sparkSession, path)
    for root in _read_roots(df):
        source = _qualified_path(df.sparkSession, root)
        if f"{source}/".startswith(f"{target}/") or f"{target}/".startswith(f"{source}/"):
            raise ValueError(f"refusing to overwrite {path}: the job reads {root}")


def write_path(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    max_rows_per_file: int | None = None,
    dynamic: bool = False,
    layout: str = "rebalance",
) -> None:
    """Overwrite the Parquet table at ``path``.

    ``partition_by`` writes one folder per value (NULL gets its own folder).
    ``layout`` decides how rows reach the writer tasks: ``"rebalance"`` lets
    adaptive execution split hot partition values and merge small ones,
    ``"cluster"`` sends all rows of a partition value to one task (one file
    per value, for small per-value sizes), and ``"keep"`` leaves the rows where
    they are. ``dynamic`` replaces only the partitions present in ``df``.

    ``"cluster"`` asks for the session's shuffle width explicitly, so adaptive
    execution does not merge many small partition values into one writer task.
    """
    if not dynamic:
        refuse_overlap(df, path)
    cols = list(partition_by)
    if cols and layout == "cluster":
        width = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        df = df.repartition(width, *cols)
    elif cols and layout == "rebalance":
        df = df.hint("rebalance", *cols)
    writer = df.write.mode("overwrite").format("parquet")
    if max_rows_per_file:
        writer = writer.option("maxRecordsPerFile", max_rows_per_file)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.option("partitionOverwriteMode", "static")
    if cols:
        writer = writer.partitionBy(*cols)
    writer.save(path)


def write_table(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    path: str,
    max_rows_per_file: int | None = None,
    partition_by: Sequence[str] = (),
) -> None:
    """Store ``df`` as the catalog table ``name`` whose files live at ``path``.

    The name and the path point to the same files, so readers may use either.
    ``partition_by`` stores one folder per value; adaptive execution then
    splits a hot value over several writer tasks and merges small ones.
    """
    refuse_overlap(df, path)
    name = qualified(spark, name)
    if spark.catalog.tableExists(name):
        log.info("replacing catalog table %s", name)
    cols = list(partition_by)
    if cols:
        df = df.hint("rebalance", *cols)
    writer = df.write.mode("overwrite").format("parquet").option("path", path)
    if max_rows_per_file:
        writer = writer.option("maxRecordsPerFile", max_rows_per_file)
    if cols:
        writer = writer.partitionBy(*cols)
    writer.saveAsTable(name)


def write_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """Overwrite ``path`` with headed CSV text that ``read_csv`` reads back exactly.

    Values keep outer spaces and tabs, quotes inside values are doubled, NULL
    is written as an unquoted empty field and an empty string as ``""``.
    """
    refuse_overlap(df, path)
    (
        df.write.mode("overwrite")
        .option("header", header)
        .option("quote", '"')
        .option("escape", '"')
        .option("timestampNTZFormat", CSV_TIME)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
