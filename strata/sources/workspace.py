"""Where jobs keep the tables they store.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir`` (the same place ``DataFrame.checkpoint`` uses), so
stored tables and staged rows survive the loss of any executor. Each run
takes a fresh sub-folder, so runs never overwrite each other's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def storage_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; error if unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder every executor can reach"
        )
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the storage root for one run of a job."""
    return f"{storage_root(spark)}/strata/{name}-{uuid.uuid4().hex[:12]}"
