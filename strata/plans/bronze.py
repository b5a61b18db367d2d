"""Bronze: land raw tables unchanged as typed Parquet tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from strata.operators.columns import MONTH_KEY, add_month_key
from strata.plans.specs import MARKETPLACE, TableSpec
from strata.sources.readers import read_path
from strata.sources.schemas import SOURCES
from strata.sources.writers import BRONZE_ROWS_PER_FILE, write_path

MONTH_COLUMN = MONTH_KEY


def bronze_schema(spec: TableSpec) -> StructType:
    """Declared schema of a bronze table: the source's, plus the month if any."""
    schema = SOURCES[spec.name]
    if spec.month_of:
        schema = StructType([*schema.fields, StructField(MONTH_COLUMN, StringType())])
    return schema


def land(df: DataFrame, spec: TableSpec, path: str) -> None:
    """Store one raw table at ``path``, replacing earlier contents.

    A table with a month column is stored one folder per month (NULL months
    in their own folder); adaptive execution splits a hot month over several
    writer tasks and merges small ones. Files hold at most 1,000,000 rows.
    """
    if spec.month_of:
        df = add_month_key(df, spec.month_of, MONTH_COLUMN)
        write_path(df, path, [MONTH_COLUMN], BRONZE_ROWS_PER_FILE, layout="rebalance")
    else:
        write_path(df, path, (), BRONZE_ROWS_PER_FILE)


def read_bronze(spark: SparkSession, spec: TableSpec, path: str) -> DataFrame:
    """A bronze table read back with its declared schema and column order."""
    return read_path(spark, path, bronze_schema(spec))


def ingest(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    bronze_root: str,
    specs: Sequence[TableSpec] = MARKETPLACE,
    concurrent_writes: int = 4,
) -> DataFrame:
    """Land every table of ``specs`` under ``bronze_root/<name>``.

    Up to ``concurrent_writes`` tables are written at once (Spark runs jobs
    submitted from several threads side by side), so small tables do not
    leave the cluster idle. Returns (table_name, row_count) with the row
    count of each stored table read back.
    """
    with ThreadPoolExecutor(max_workers=max(1, concurrent_writes)) as pool:
        done = [
            pool.submit(land, sources[spec.name], spec, f"{bronze_root}/{spec.name}") for spec in specs
        ]
        for d in done:
            d.result()
    counts = []
    for spec in specs:
        path = f"{bronze_root}/{spec.name}"
        counts.append(
            read_bronze(spark, spec, path).agg(
                F.lit(spec.name).alias("table_name"), F.count(F.lit(1)).alias("row_count")
            )
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
