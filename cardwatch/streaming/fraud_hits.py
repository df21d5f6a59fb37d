"""The five fraud rules kept current while transaction deliveries stream in.

Each micro-batch is loaded into the facts (see
:func:`cardwatch.streaming.incremental.load_transactions_batch`), which
reports the days whose facts changed.  A row can change its own hits and,
through the sequence rules, those of later rows of its account up to one
look-back later, so the hits of each changed day and of the day after it are
recomputed over the current facts and replace those day partitions of the
hit table.  Late rows are therefore judged with their true neighbours, a hit
is never stored twice, and the table always equals the rules over the facts
stored so far.  The work per batch is bounded by the days it touches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.parsing import ntz
from cardwatch.operators import ledger
from cardwatch.plans.warehouse import Warehouse
from cardwatch.session import scratch_path, small_table
from cardwatch.streaming.incremental import batch_name, feed_schema, load_transactions_batch

HITS_TABLE = "dwh_stream_fraud_hits"


def _runs(days: list[dt.date]) -> list[tuple[dt.date, dt.date]]:
    """Maximal runs of consecutive days."""
    out: list[tuple[dt.date, dt.date]] = []
    for d in sorted(set(days)):
        if out and d == out[-1][1] + dt.timedelta(days=1):
            out[-1] = (out[-1][0], d)
        else:
            out.append((d, d))
    return out


def refresh_hits(wh: Warehouse, days: list[dt.date], options: ledger.RuleOptions | None = None) -> None:
    """Recompute the hits of the given days over the current facts and replace those partitions."""
    o = options or ledger.RuleOptions()
    margin = max(o.city_gap, o.chain_within)
    spark = wh.spark
    for first, last in _runs(days):
        start = dt.datetime.combine(first, dt.time())
        end = dt.datetime.combine(last + dt.timedelta(days=1), dt.time())
        facts = wh.read_days("dwh_fact_transactions", (start - margin).date(), last)
        hits = ledger.all_hits(facts, wh.read("stg_cards"), wh.read("stg_accounts"), wh.read("stg_clients"),
                               wh.read("dwh_fact_passport_blacklist"), wh.read("dwh_dim_terminals_hist"),
                               start, end, o)
        inside = hits.filter((F.col("trans_date") >= ntz(start))
                             & (F.col("trans_date") < ntz(end)))
        rows = inside.groupBy("trans_id", "fraud_type_id").agg(F.min("trans_date").alias("trans_date"))
        path = scratch_path(spark, "hits")
        rows.write.parquet(path)
        span = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
        wh.replace_days(HITS_TABLE, spark.read.parquet(path), span)


def run_fraud_hit_stream(wh: Warehouse, source: str, checkpoint: str, files: DataFrame,
                         options: ledger.RuleOptions | None = None, files_per_batch: int = 1) -> None:
    """Stream transaction deliveries from ``source`` into the facts, keeping the hit table current.

    The warehouse must already hold the master data, blacklist and terminal
    history the rules read.  The stream processes what has arrived and stops;
    a restart with the same ``checkpoint`` resumes after the last batch.
    """
    spark = wh.spark
    accepted = small_table(spark, files.select("file_name", "file_date_computed").collect(),
                           "file_name string, file_date_computed date")

    def on_batch(df: DataFrame, epoch: int) -> None:
        changed = load_transactions_batch(wh, df, accepted, batch_name(checkpoint, epoch))
        touched = set(changed) | {d + dt.timedelta(days=1) for d in changed}
        if touched:
            refresh_hits(wh, sorted(touched), options)

    stream = spark.readStream.schema(feed_schema("transactions")).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    query = (stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def stream_hits(wh: Warehouse) -> DataFrame:
    """The hit table kept by the stream."""
    return wh.read(HITS_TABLE)
