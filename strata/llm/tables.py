"""Storing intermediate tables where every executor can read them."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from strata.sources.workspace import fresh_folder

#: The folders that this process has made, by the table read from each.
_made: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet below the shared folder and read back.

    This cuts the lineage: a lost executor repeats tasks that read the files,
    not the work that made them.
    """
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _made[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Removes what ``stored`` wrote for a table that no later step reads."""
    spark, path = table.sparkSession, _made.pop(table)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
