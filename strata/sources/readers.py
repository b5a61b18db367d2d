"""Scans: CSV text, stored tables by path or catalog name, and raw sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from strata.sources.schemas import SOURCES

# Spark reads this text as NULL besides an unquoted empty field. Unicode bars the
# character from texts, so no value is lost.
CSV_NULL = "\ufdd0"

# Keeps the microseconds of landing times in CSV text.
CSV_TIME = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    header: bool = True,
    multiline: bool = False,
) -> DataFrame:
    """Read headed CSV text, as ``write_csv`` writes it.

    With a schema nothing is inferred, so values such as ``01001`` keep their
    leading zeros and no extra pass over the file is needed; without one the
    types are inferred. Outer spaces and tabs are kept; quotes inside values
    are doubled. An unquoted empty field reads as NULL, while a quoted
    empty string stays empty. ``multiline`` allows line breaks inside values;
    each file is then read by one task, while others are split.
    """
    reader = (
        spark.read.option("header", header)
        .option("multiLine", multiline)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", CSV_NULL)
        .option("timestampNTZFormat", CSV_TIME)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
    )
    if multiline:
        reader = reader.option("lineSep", "\n")  # a line break of another kind belongs to its value
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema).option("enforceSchema", False)
    return reader.csv(path)


def read_path(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a stored Parquet table by its path.

    A schema fixes column types and order, including partition columns that
    the folder names carry, and lets an empty table be read.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    df = reader.parquet(path)
    if schema is not None:
        df = df.select(*schema.fieldNames())
    return df


def qualified(spark: SparkSession, name: str) -> str:
    """``name`` qualified with the current database unless it already names one,
    so that a temporary view of the same name never shadows the table."""
    return name if "." in name else f"{spark.catalog.currentDatabase()}.{name}"


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a stored table by its catalog name."""
    return spark.table(qualified(spark, name))


def source_path(source_dir: str, name: str) -> str:
    """Location of one raw source table inside a landing folder."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str, enforce: bool = True) -> DataFrame:
    """Read one raw source table from a landing folder, with its declared schema."""
    schema = SOURCES.get(name) if enforce else None
    return read_path(spark, source_path(source_dir, name), schema)


def read_extract(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table from headed CSV files below ``<source_dir>/<name>.csv``, with its declared schema."""
    return read_csv(spark, f"{source_dir.rstrip('/')}/{name}.csv", SOURCES[name], multiline=True)
