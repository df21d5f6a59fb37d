"""Intermediate tables in the cluster's shared checkpoint folder.

A written table cuts the lineage: later steps read it again instead of
repeating the work, and it outlives the executors that wrote it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.session import scratch_path

#: Has Spark remove a query's shuffle files as soon as it ends.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def with_own_columns(rows: DataFrame, **keys: Column) -> DataFrame:
    """The rows in one column, ``own``, beside the given keys, so that none of their names can clash with a key's.

    ``select("own.*")`` brings them back as they were.
    """
    return rows.select(F.struct("*").alias("own"), *(key.alias(name) for name, key in keys.items()))


def staged(frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` below the shared checkpoint folder and read it back.

    The written table replaces the shuffles that led to it, so their files go at
    once instead of filling the executors' disks until the session ends.
    """
    spark = frame.sparkSession
    path = scratch_path(spark, purpose)
    before = spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, "true")
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(frame.schema).parquet(path)
