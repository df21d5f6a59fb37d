"""Runs against a warehouse: ingest, fraud refresh and the daily batch.

Every step that stores something is restartable:

* the ingest stages all of its results before touching a table, then stores
  them delivery by delivery; the next run makes good what a stopped one left,
  so nothing is lost or stored twice (:mod:`cardwatch.plans.progress`).
* the fraud refresh appends only hits not yet in the ledger, and rebuilds
  the report's touched days from a staged copy, so a rerun repairs a failed one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch import schemas
from cardwatch.operators import file_log, ledger, report
from cardwatch.plans.ingest import plan_ingest
from cardwatch.plans.progress import RunProgress
from cardwatch.plans.warehouse import Warehouse
from cardwatch.session import scratch_path, small_table
from cardwatch.sources.tables import RunInputs


def master_sources(inputs: RunInputs) -> dict[str, DataFrame]:
    """Seed sources of the master tables, by warehouse table."""
    return {
        "stg_cards": inputs.bank_cards,
        "stg_accounts": inputs.bank_accounts,
        "stg_clients": inputs.bank_clients,
        "meta_fraud_types": inputs.fraud_types,
    }


def adopt_stored_state(wh: Warehouse, inputs: RunInputs) -> None:
    """Take over the stored terminal history and control log of earlier runs into empty tables."""
    wh.create_tables()
    if wh.is_empty("dwh_dim_terminals_hist"):
        wh.publish("dwh_dim_terminals_hist", inputs.terminal_history)
    if wh.is_empty("meta_file_processing_log"):
        wh.publish("meta_file_processing_log", inputs.file_log)


def run_ingest(wh: Warehouse, inputs: RunInputs, run_ts: dt.datetime, seed: bool = False,
               stop_after: str | None = None, dedupe_batch: bool = False,
               unreadable: DataFrame | None = None) -> DataFrame:
    """Ingest every landing delivery into the warehouse at the clock ``run_ts``.

    Marks interrupted log rows, registers and validates the landing files,
    appends facts (bad rows to the quarantine table) and blacklist rows,
    publishes the folded terminal history and the control log, and records
    the archive target of every file the run finished.
    ``unreadable`` lists deliveries (``file_name``) that could not be read when
    they were staged; empty files of the listing count as unreadable anyway.
    If an earlier run stopped, it is made good first, delivery by delivery (see
    :mod:`cardwatch.plans.progress`); deliveries that were finished must have
    left the landing folder by then.  ``stop_after`` names a delivery, or
    ``history``, after which to stop, as a crash would.
    Returns the failed files of this run (the latest file errors).
    """
    adopt_stored_state(wh, inputs)
    if seed:
        wh.seed_if_empty(master_sources(inputs))
    stopped = RunProgress.stopped(wh)
    stored_files = stopped.close() if stopped and stopped.run_ts != run_ts else set()
    run = RunProgress(wh, run_ts)
    if not run.is_staged:
        run.stage(plan_ingest(
            inputs.landing_files, wh.read("meta_file_processing_log"), inputs.feed_transactions,
            inputs.feed_blacklist, inputs.feed_terminals, wh.read("dwh_dim_terminals_hist"),
            unreadable, run_ts,
            stored_facts=wh.read("dwh_fact_transactions"), stored_blacklist=wh.read("dwh_fact_passport_blacklist"),
            dedupe_batch=dedupe_batch, stored_files=stored_files,
        ))
    if not run.finish(stop_after):
        return small_table(wh.spark, [], "file_name string, error string")
    return file_log.latest_file_errors(wh.read("meta_file_processing_log"), run_ts)


def choose_window(wh: Warehouse, request: DataFrame | None) -> tuple[dt.datetime, dt.datetime] | None:
    """The report window: the request's if it is used, else the last transaction day; None without facts."""
    last = report.last_transaction_day(wh.read("dwh_fact_transactions"))
    if request is None:
        request = small_table(wh.spark, [(0, None, None, None)], "request_id int, is_active string, start_dt string, end_dt string")
    row = report.report_period(request, last).orderBy("request_id").first()
    if row is None or row["window_start"] is None:
        return None
    return row["window_start"], row["window_end"]


def refresh_report(wh: Warehouse, run_ts: dt.datetime, request: DataFrame | None = None,
                   window: tuple[dt.datetime, dt.datetime] | None = None,
                   options: ledger.RuleOptions | None = None) -> tuple[dt.datetime, dt.datetime] | None:
    """Choose the window, append new hits to the ledger and replace that window of the report.

    Returns the window, or None when there are no facts (nothing is written).
    """
    if window is None:
        window = choose_window(wh, request)
    if window is None:
        return None
    start, end = window
    o = options or ledger.RuleOptions()
    margin = max(o.city_gap, o.chain_within)
    facts = wh.read_days("dwh_fact_transactions", (start - margin).date(), end.date())
    cards, accounts, clients = wh.read("stg_cards"), wh.read("stg_accounts"), wh.read("stg_clients")
    hits = ledger.all_hits(facts, cards, accounts, clients, wh.read("dwh_fact_passport_blacklist"),
                           wh.read("dwh_dim_terminals_hist"), start, end, o)
    wh.append("dwh_dim_fraud", ledger.new_ledger_rows(hits, wh.read("dwh_dim_fraud"), run_ts.date()))

    stored = wh.read_days("dwh_dim_fraud", start.date(), end.date())
    # An id may have facts on other days too, and each gives a report row.
    flagged = report.flagged_facts(stored, wh.read("dwh_fact_transactions"), start, end)
    fresh = report.build_report(stored, flagged, cards, accounts, clients, wh.read("meta_fraud_types"), start, end, run_ts)
    replace_report_window(wh, fresh, start, end)
    return window


def replace_report_window(wh: Warehouse, fresh: DataFrame, start: dt.datetime, end: dt.datetime) -> None:
    """Replace the report rows of ``[start, end)`` by ``fresh``, rewriting only the touched days.

    An id with facts on several days can give fresh rows outside the window, so
    the touched days are those of the window and of every fresh row.  Their
    surviving rows and the fresh rows are staged in the checkpoint folder first,
    then written over those day partitions; a day left without rows is emptied.
    Rows of other days are not touched.
    """
    fresh_path, staged_path = scratch_path(wh.spark, "fresh-report"), scratch_path(wh.spark, "report-window")
    fresh.write.parquet(fresh_path)
    fresh = wh.spark.read.schema(fresh.schema).parquet(fresh_path)
    days = set(_days_touched(start, end)) | {r[0] for r in fresh.select(F.to_date("event_dt")).distinct().collect()}
    current = wh.rows_of_days("rep_fraud", list(days))
    report.replace_window(current, fresh, start, end).write.parquet(staged_path)
    wh.replace_days("rep_fraud", wh.spark.read.schema(schemas.FRAUD_REPORT).parquet(staged_path), list(days))


def _days_touched(start: dt.datetime, end: dt.datetime) -> list[dt.date]:
    """Calendar days that hold some instant of ``[start, end)``."""
    last = (end - dt.timedelta(microseconds=1)).date()
    out, d = [], start.date()
    while d <= last:
        out.append(d)
        d += dt.timedelta(days=1)
    return out


def daily_run(wh: Warehouse, inputs: RunInputs, run_ts: dt.datetime) -> DataFrame:
    """The daily batch: tables, master data, ingest, latest file errors, then the fraud refresh.

    The refresh runs without a request, so it covers the last transaction day.
    Returns the latest file errors.
    """
    wh.create_tables()
    wh.seed_if_empty(master_sources(inputs))
    errors = run_ingest(wh, inputs, run_ts)
    errors_path = scratch_path(wh.spark, "file-errors")
    errors.write.parquet(errors_path)
    refresh_report(wh, run_ts)
    return wh.spark.read.parquet(errors_path)

