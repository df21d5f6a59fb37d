"""From a landing folder of delivery files to the warehouse tables."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from cardwatch import schemas
from cardwatch.operators import file_log
from cardwatch.plans import reporting
from cardwatch.plans.warehouse import Warehouse
from cardwatch.session import small_table
from cardwatch.sources.landing import list_folder
from cardwatch.sources.staging import stage_feed


@dataclass
class FolderInputs:
    """What an ingest run reads, staged from a landing folder."""

    landing_files: DataFrame
    feed_transactions: DataFrame
    feed_blacklist: DataFrame
    feed_terminals: DataFrame
    terminal_history: DataFrame
    file_log: DataFrame


def ingest_folder(wh: Warehouse, folder: str, run_ts: dt.datetime, **options) -> DataFrame:
    """Ingest every delivery file of ``folder`` into the warehouse at the clock ``run_ts``.

    Files are read once, by feed, into staged tables below the checkpoint
    folder.  One that cannot be read is logged as unreadable and changes no
    table, whatever its size.  ``options`` go to
    :func:`cardwatch.plans.reporting.run_ingest`, whose result is returned: the
    failed files of this run.
    """
    spark = wh.spark
    listing = list_folder(spark, folder)
    found = file_log.discover_files(listing).select("file_name", "info_type").collect()
    feeds, failures = {}, []
    for info_type, columns in schemas.FEED_COLUMNS.items():
        paths = [f"{folder.rstrip('/')}/{r.file_name}" for r in found if r.info_type == info_type]
        feeds[info_type], failed = stage_feed(spark, paths, columns)
        failures.append(failed)
    inputs = FolderInputs(
        listing, feeds["transactions"], feeds["passport_blacklist"], feeds["terminals"],
        small_table(spark, [], schemas.TERMINAL_HISTORY), small_table(spark, [], schemas.FILE_LOG),
    )
    return reporting.run_ingest(wh, inputs, run_ts, unreadable=reduce(DataFrame.unionByName, failures), **options)
