"""Session settings and shared scratch locations.

Jobs cut lineage and stage intermediate tables under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``).  A machine-local folder would be
lost with its executor, so the folder is always read from the session.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Settings the jobs are planned for: adaptive execution re-plans joins from
# runtime sizes (broadcast below the threshold, sort-merge above it) and splits
# skewed sort-merge partitions; Arrow carries the Pandas-backed steps.  The web
# UI is off: batch runs need no listening port.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "cardwatch", **conf: str) -> SparkSession:
    """Create (or get) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    It is taken from ``SparkContext.getCheckpointDir()`` or the
    ``spark.checkpoint.dir`` setting.  When neither is set, a local session
    names and registers a folder below its warehouse directory, used for the
    rest of the session; a session on a cluster must name a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        configured = f"{warehouse}/_cardwatch_checkpoints"
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder name below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def sieved_joins(spark: SparkSession, keys: int) -> Iterator[None]:
    """Let Spark drop rows without a partner before it shuffles them for a join with about ``keys`` keys.

    Spark builds a Bloom filter over the side that a filter has made small.  It
    takes a byte a key, 32 MB at most; with more keys it only lets more rows pass.
    """
    bits = min(max(8 * keys, 1 << 16), 1 << 28)
    wanted = {"enabled": "true", "applicationSideScanSizeThreshold": "0", "creationSideThreshold": "1t",
              "expectedNumItems": str(max(keys, 1)), "maxNumItems": str(max(keys, 1)), "numBits": str(bits), "maxNumBits": str(bits)}
    wanted = {f"spark.sql.optimizer.runtime.bloomFilter.{name}": value for name, value in wanted.items()}
    before = {name: spark.conf.get(name) for name in wanted}
    try:
        for name, value in wanted.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def small_table(spark: SparkSession, rows: list[tuple], schema: str | T.StructType) -> DataFrame:
    """A few rows held by the driver, such as a file list, as a DataFrame whose size Spark knows.

    Python rows passed to ``createDataFrame`` directly have no known size, so a
    join with them shuffles and sorts the other side, however large.  Arrow data
    becomes part of the plan and is broadcast.
    """
    import pyarrow as pa
    from pyspark.sql.pandas.types import to_arrow_schema

    fields = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = to_arrow_schema(fields)
    data = [pa.array([row[i] for row in rows], type=column.type) for i, column in enumerate(columns)]
    return spark.createDataFrame(pa.table(data, schema=columns), fields)
