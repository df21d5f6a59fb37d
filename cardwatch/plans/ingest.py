"""The ingest job: control log, validation and loads of every accepted delivery.

Deliveries must behave as if loaded one file at a time in (file date, name)
order.  Here all accepted deliveries of a feed are loaded in one set-based
pass whose result is the same as that ordered file-by-file load:

* transactions and the blacklist keep, per key, the rows of the earliest
  delivery (:func:`cardwatch.operators.loads.append_transactions`,
  :func:`cardwatch.operators.loads.append_blacklist`);
* terminal snapshots are folded into the history in date order
  (:func:`cardwatch.operators.scd2.fold_snapshots`).

Only file names and dates reach the driver; the rows themselves move only in
the shuffles of those two steps.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch import schemas
from cardwatch.operators import file_log, loads, scd2
from cardwatch.session import small_table


@dataclass
class IngestPlan:
    """Lazily computed results of one ingest run."""

    log: DataFrame                 # the whole control log after the run
    validated: DataFrame           # discovered files with their date and validation error
    loadable: DataFrame            # accepted and readable files
    typed: DataFrame               # typed transaction rows of loadable deliveries, with file_name
    quarantine: DataFrame          # transaction rows whose date or amount does not read
    load_facts: Callable[[], DataFrame]  # gives new_facts
    new_blacklist: DataFrame       # blacklist rows to append
    history_tagged: DataFrame      # folded terminal history with how each new version was opened
    snapshots: DataFrame           # distinct rows of each applied terminal snapshot
    snapshot_days: list[dt.date]   # dates of the applied terminal snapshots

    @cached_property
    def new_facts(self) -> DataFrame:
        """Fact rows to append, with the ``file_name`` they came from; ids are compared on first use."""
        return self.load_facts()

    @property
    def history(self) -> DataFrame:
        return self.history_tagged.drop("opened_as")

    @property
    def new_facts_only(self) -> DataFrame:
        return self.new_facts.select(*schemas.FACT_COLUMNS)

    def loadable_of(self, info_type: str) -> DataFrame:
        return self.loadable.filter(F.col("info_type") == info_type)


_DISCOVERED = "file_name string, info_type string, file_date string, data_format string, " \
              "size_bytes bigint, modified_at timestamp_ntz"
_VALIDATED = "file_name string, info_type string, file_date string, data_format string, " \
             "file_date_computed date, error string"
_LOADABLE = "file_name string, info_type string, file_date_computed date, data_format string"


def plan_ingest(listing: DataFrame, log: DataFrame, feed_transactions: DataFrame, feed_blacklist: DataFrame,
                feed_terminals: DataFrame, history: DataFrame, unreadable: DataFrame | None, run_ts: dt.datetime,
                stored_facts: DataFrame | None = None, stored_blacklist: DataFrame | None = None,
                dedupe_batch: bool = False, null_safe: bool = False,
                stored_files: set[str] = frozenset()) -> IngestPlan:
    """Plan a whole ingest run at the clock ``run_ts``.

    Steps: mark interrupted log rows; discover and register the landing files;
    validate their dates; load every accepted, readable delivery; and log each
    file's outcome (``unreadable`` for files in ``unreadable`` and for the empty
    files of the listing).  ``history`` is the stored terminal history
    before the run.  ``stored_files`` names deliveries whose rows a stopped run
    has stored already: they are logged as loaded, and no row goes in again.
    """
    spark = listing.sparkSession
    recovered = file_log.mark_interrupted(log, run_ts)
    # File names, sizes and dates are the only data that reach the driver: one
    # small job reads and validates the listing, and the file-level tables the
    # loads join with are held as local relations, so no later plan recomputes them.
    found = file_log.validate_file_dates(file_log.discover_files(listing), history, run_ts,
                                         keep=("size_bytes", "modified_at")).collect()
    files = small_table(
        spark, [(r.file_name, r.info_type, r.file_date, r.data_format, r.size_bytes, r.modified_at) for r in found], _DISCOVERED)
    validated = small_table(
        spark, [(r.file_name, r.info_type, r.file_date, r.data_format, r.file_date_computed, r.error) for r in found], _VALIDATED)
    registered = file_log.record_validation(file_log.register_files(log, files, run_ts), validated, run_ts)

    bad_names = {r.file_name for r in found if r.size_bytes == 0}
    if unreadable is not None:
        bad_names |= {r[0] for r in unreadable.select("file_name").distinct().collect()}
    bad = small_table(spark, [(n,) for n in sorted(bad_names)], "file_name string")
    accepted = [r for r in found if r.error is None and r.file_name not in bad_names]
    loadable = small_table(
        spark, [(r.file_name, r.info_type, r.file_date_computed, r.data_format) for r in accepted], _LOADABLE)

    to_store = loadable.filter(~F.col("file_name").isin(list(stored_files)))
    tx_files = to_store.filter(F.col("info_type") == "transactions")
    # Named in a filter, the deliveries let Parquet skip the parts of the feed that hold none of them.
    feed_transactions = feed_transactions.filter(F.col("file_name").isin(
        [r.file_name for r in accepted if r.info_type == "transactions" and r.file_name not in stored_files]))
    typed = loads.typed_transactions(feed_transactions, tx_files)
    quarantine = loads.quarantined_transactions(feed_transactions, tx_files)

    bl_files = to_store.filter(F.col("info_type") == "passport_blacklist")
    new_blacklist = loads.append_blacklist(feed_blacklist, bl_files, stored_blacklist)

    term_files = loadable.filter(F.col("info_type") == "terminals")
    days = sorted({r.file_date_computed for r in accepted if r.info_type == "terminals"})
    snapshots = scd2.snapshots_from_feed(feed_terminals, term_files)
    tagged = scd2.fold_snapshots_tagged(history, snapshots, days, null_safe)

    outcomes = (
        registered.filter(F.col("error").isNull())
        .join(bad.withColumn("_bad", F.lit(True)), "file_name", "left")
        .select("id", F.when(F.col("_bad"), F.lit(schemas.ERR_UNREADABLE)).alias("error"))
    )
    new_log = file_log.apply_outcomes(registered, outcomes, run_ts)
    return IngestPlan(
        log=recovered.unionByName(new_log),
        validated=validated,
        loadable=loadable,
        typed=typed,
        quarantine=quarantine,
        load_facts=lambda: loads.append_transactions(typed, tx_files, stored_facts, dedupe_batch),
        new_blacklist=new_blacklist,
        history_tagged=tagged,
        snapshots=snapshots,
        snapshot_days=days,
    )
