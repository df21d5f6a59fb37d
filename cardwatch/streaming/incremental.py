"""Incremental ingest as Structured Streaming: load whatever deliveries have arrived, then stop.

Each feed is a file stream over a folder of staged deliveries (one Parquet
file per delivery, the text columns plus ``file_name``).  Every micro-batch
goes through ``foreachBatch`` into the warehouse with the same semantics as
the batch ingest, whatever order the deliveries arrive in:

* transactions: rows of an id from the delivery that sorts first (file date,
  then name) win.  New rows are added to their days; only days whose stored rows
  lose against an earlier delivery are rewritten.
* blacklist: the same per passport; the table is small and is republished.
* terminals: snapshot rows are retained; a snapshot newer than every applied
  one is folded onto the current history, an older one triggers a refold of
  the base history with all retained snapshots.  (A delivery without rows
  gives the stream nothing to see; the batch ingest handles such a snapshot.)

Progress is checkpointed per stream.  A batch stages all that it changes under
its own id before it touches a table; a replay applies the same results again.
A delivery may arrive in several parts.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cardwatch import schemas
from cardwatch.operators import loads, scd2
from cardwatch.plans.warehouse import Warehouse
from cardwatch.session import scratch_path, small_table

QUARANTINE_TABLE = "stg_quarantine"
SNAPSHOT_TABLE = "stg_terminal_snapshots"
BASE_HISTORY = "_stream_base_history"


def feed_schema(feed: str) -> T.StructType:
    """Schema of a staged delivery of ``feed``: its columns as text plus ``file_name``."""
    return T.StructType([T.StructField(c, T.StringType()) for c in [*schemas.FEED_COLUMNS[feed], "file_name"]])


def _exists(wh: Warehouse, path: str) -> bool:
    fs, p = wh._fs(f"{path}/_SUCCESS")
    return fs.exists(p)


def _staged_once(wh: Warehouse, feed: str, batch_id: str, compute: Callable[[], dict[str, DataFrame]]) -> dict[str, DataFrame]:
    """What a micro-batch changes, computed before any table is touched and kept under its id.

    A replayed batch finds its own results and applies them again.  Applying is
    always an overwrite, so it may happen any number of times.
    """
    root = f"{wh.root}/_stream_batches/{feed}/{batch_id}"
    fs, ready = wh._fs(f"{root}/ready")
    if not fs.exists(ready):
        for name, frame in compute().items():
            frame.write.mode("overwrite").parquet(f"{root}/{name}")
        fs.create(ready, True).close()
    parts = [st.getPath().getName() for st in fs.listStatus(wh._Path(root)) if st.isDirectory()]
    return {name: wh.spark.read.parquet(f"{root}/{name}") for name in parts}


def load_transactions_batch(wh: Warehouse, batch: DataFrame, files: DataFrame, batch_id: str) -> list[dt.date]:
    """Load one micro-batch of staged transaction rows; returns the days whose facts changed.

    New rows are written once, below the batch's own folder, and their data files
    then moved into the table, so stored days are not written again.  Only a day
    that loses rows to an earlier delivery is rewritten as a whole.
    """
    table = "dwh_fact_transactions"
    arrived = f"{wh.root}/_stream_batches/new-facts/{batch_id}"

    def changes() -> dict[str, DataFrame]:
        typed = loads.typed_transactions(batch, files)
        ranks = loads.delivery_ranks(files)
        arriving = typed.join(ranks, "file_name")
        # Facts of deliveries that are not listed give way to listed ones.
        stored = (wh.read(table, lineage=True).join(ranks, "file_name", "left")
                  .select("trans_id", "file_name", F.to_date("trans_date").alias("day"), F.coalesce("_rank", F.lit(2**31 - 1)).alias("_rank")))
        contested = loads.contested_ids(arriving.select("trans_id", "_rank").union(stored.select("trans_id", "_rank")))
        added = arriving.join(contested, "trans_id", "left").filter(F.col("_first").isNull() | (F.col("_first") == F.col("_rank")))
        wh.write_by_day(table, added, arrived)
        added = wh.spark.read.schema(wh.schema(table)).parquet(arrived)

        lost_path = scratch_path(wh.spark, "fact-lost")
        (stored.join(contested, "trans_id").filter(F.col("_first") < F.col("_rank"))
         .select("trans_id", "file_name", "day").distinct().write.parquet(lost_path))
        lost = wh.spark.read.schema("trans_id string, file_name string, day date").parquet(lost_path)
        rewritten = [r[0] for r in lost.select("day").distinct().collect()]
        filled = {r[0] for r in added.select("trans_day").distinct().collect()}
        left = wh.rows_of_days(table, rewritten, lineage=True).join(lost, ["trans_id", "file_name"], "left_anti")
        again = added.filter(F.coalesce(F.col("trans_day").isin([d for d in rewritten if d is not None]), F.lit(None in rewritten)))
        return {
            "facts": left.unionByName(again.select(*left.columns)),
            "days": small_table(wh.spark, [(d, d in rewritten) for d in filled.union(rewritten)], "day date, rewritten boolean"),
            "quarantine": loads.quarantined_transactions(batch, files),
        }

    staged = _staged_once(wh, "transactions", batch_id, changes)
    days = {r["day"]: r["rewritten"] for r in staged["days"].collect()}
    if any(days.values()):
        wh.replace_days(table, staged["facts"], [d for d, rewritten in days.items() if rewritten])
    for day in (d for d, rewritten in days.items() if not rewritten):
        wh.move_data_files(wh.day_path(table, arrived, day), wh.day_path(table, wh.current_path(table), day), batch_id)
    staged["quarantine"].write.mode("overwrite").parquet(f"{wh.root}/{QUARANTINE_TABLE}/load={batch_id}")
    return sorted(d for d in days if d is not None)


def load_blacklist_batch(wh: Warehouse, batch: DataFrame, files: DataFrame, batch_id: str) -> None:
    """Load one micro-batch of blacklist rows, republishing the (small) blacklist."""

    def changes() -> dict[str, DataFrame]:
        stored = wh.read("dwh_fact_passport_blacklist", lineage=True)
        rows = stored.unionByName(loads.typed_blacklist(batch, files))
        return {"blacklist": loads.first_delivery_wins(rows, "passport_num", files)}

    wh.publish("dwh_fact_passport_blacklist", _staged_once(wh, "passport_blacklist", batch_id, changes)["blacklist"])


def load_terminals_batch(wh: Warehouse, batch: DataFrame, files: DataFrame, batch_id: str) -> None:
    """Retain one micro-batch of snapshots and bring the terminal history up to date.

    Snapshots newer than every one applied before are folded onto the current
    history; an older one, or a further part of the newest, refolds the base
    history with every retained snapshot, so the result never depends on the
    arrival order.
    """
    snap_path = f"{wh.root}/{SNAPSHOT_TABLE}"

    def changes() -> dict[str, DataFrame]:
        spark = wh.spark
        dated = files.select("file_name", F.col("file_date_computed").alias("snapshot_date"))
        path = scratch_path(spark, "snapshots")
        batch.join(dated, "file_name").select(*scd2.KEY_AND_ATTRS, "snapshot_date", "file_name").distinct().write.parquet(path)
        rows = spark.read.parquet(path)
        fs, p = wh._fs(snap_path)
        before = spark.read.parquet(snap_path).select(*rows.columns) if fs.exists(p) else rows.limit(0)
        applied = {r[0] for r in before.select("snapshot_date").distinct().collect()}
        arriving = {r[0] for r in rows.select("snapshot_date").distinct().collect()}
        if applied and arriving and min(arriving) <= max(applied):
            base, snapshots, days = spark.read.parquet(f"{wh.root}/{BASE_HISTORY}"), before.union(rows), applied | arriving
        else:
            base, snapshots, days = wh.read("dwh_dim_terminals_hist"), rows, arriving
        snapshots = snapshots.select(*scd2.KEY_AND_ATTRS, "snapshot_date").distinct()
        return {"snapshots": rows, "history": scd2.fold_snapshots(base, snapshots, sorted(days)) if days else base}

    staged = _staged_once(wh, "terminals", batch_id, changes)
    staged["snapshots"].write.mode("overwrite").parquet(f"{snap_path}/load={batch_id}")
    wh.publish("dwh_dim_terminals_hist", staged["history"])


def batch_name(checkpoint: str, epoch: int) -> str:
    """Names a micro-batch for good: streams with other checkpoints count their batches from 0 too."""
    return f"{hashlib.sha256(checkpoint.rstrip('/').encode()).hexdigest()[:16]}-{epoch}"


def start_feed_stream(spark: SparkSession, feed: str, source: str, checkpoint: str, handler,
                      files_per_batch: int = 1) -> StreamingQuery:
    """Start a stream of ``feed`` deliveries from ``source`` that processes what is there, then stops."""
    stream = (
        spark.readStream.schema(feed_schema(feed))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
    )
    return (
        stream.writeStream.foreachBatch(lambda df, epoch: handler(df, batch_name(checkpoint, epoch)))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def run_incremental_ingest(wh: Warehouse, sources: dict[str, str], checkpoint_root: str, files: DataFrame,
                           history: DataFrame, files_per_batch: int = 1) -> dict[str, list[dt.date]]:
    """Run the three feed streams to completion; returns the changed fact days per batch order.

    ``files`` lists the accepted deliveries (``file_name``, ``file_date_computed``)
    of the run; ``history`` is the stored terminal history the snapshots fold into.
    """
    spark = wh.spark
    wh.create_tables()
    if not _exists(wh, f"{wh.root}/{BASE_HISTORY}"):
        history.write.parquet(f"{wh.root}/{BASE_HISTORY}")
        wh.publish("dwh_dim_terminals_hist", spark.read.parquet(f"{wh.root}/{BASE_HISTORY}"))
    accepted = small_table(spark, files.select("file_name", "file_date_computed").collect(),
                           "file_name string, file_date_computed date")
    changed: list[dt.date] = []

    def on_transactions(df: DataFrame, batch_id: str) -> None:
        changed.extend(load_transactions_batch(wh, df, accepted, batch_id))

    handlers = {
        "passport_blacklist": lambda df, batch_id: load_blacklist_batch(wh, df, accepted, batch_id),
        "terminals": lambda df, batch_id: load_terminals_batch(wh, df, accepted, batch_id),
        "transactions": on_transactions,
    }
    for feed, handler in handlers.items():
        if feed in sources:
            q = start_feed_stream(spark, feed, sources[feed], f"{checkpoint_root}/{feed}", handler, files_per_batch)
            q.awaitTermination()
    return {"transactions": sorted(set(changed))}
