"""Jobs over a folder of input tables, each a function of ``(spark, folder)``.

The folder holds one run's inputs (see :mod:`cardwatch.sources.tables`): the
staged deliveries, master data, stored terminal history, control log, landing
listing and report requests.  Every job plans the same ingest over those
tables (:func:`cardwatch.plans.ingest.plan_ingest`) and builds its result from
it, so the result grows with the deliveries.  Jobs that must store something
write into a fresh warehouse below the session's checkpoint folder and return
what they stored.

``RUN_CLOCK`` is the moment the run is made; ``REVIEW_WINDOW`` is the span the
rule, ledger and monitoring jobs judge: the fortnight of deliveries up to the
run's day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch import schemas
from cardwatch.functions.parsing import ntz
from cardwatch.operators import asof, file_log, ledger, loads, monitoring, report, rules, scd2
from cardwatch.plans import ingest, reporting
from cardwatch.plans.warehouse import Warehouse
from cardwatch.session import scratch_path, small_table
from cardwatch.sources.landing import arrived
from cardwatch.sources.tables import RunInputs

RUN_CLOCK = dt.datetime(2024, 5, 15, 6, 0, 0)
MORNINGS = [dt.datetime(2024, 5, day, 6, 30) for day in range(2, 16)]
REVIEW_WINDOW = (dt.datetime(2024, 5, 1), dt.datetime(2024, 5, 15))


def _plan(spark: SparkSession, folder: str, **options) -> tuple[RunInputs, ingest.IngestPlan]:
    inputs = RunInputs(spark, folder)
    plan = ingest.plan_ingest(
        inputs.landing_files, inputs.file_log, inputs.feed_transactions, inputs.feed_blacklist,
        inputs.feed_terminals, inputs.terminal_history, None,
        RUN_CLOCK, **options,
    )
    return inputs, plan


def _first_snapshot(inputs: RunInputs, plan: ingest.IngestPlan) -> tuple[DataFrame, dt.date]:
    """The distinct rows and date of the run's first accepted terminal snapshot."""
    first = (plan.loadable.filter(F.col("info_type") == "terminals")
             .orderBy("file_date_computed", "file_name").select("file_name", "file_date_computed").first())
    return scd2.snapshot_rows(inputs.feed_terminals, first["file_name"]), first["file_date_computed"]


# -- files and control log ----------------------------------------------


def discovered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landing files whose names are delivery names, split into feed, date text and format."""
    return file_log.discover_files(RunInputs(spark, folder).landing_files)


def validated_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each delivery's date and its validation error (NULL when accepted)."""
    inputs = RunInputs(spark, folder)
    v = file_log.validate_file_dates(file_log.discover_files(inputs.landing_files), inputs.terminal_history, RUN_CLOCK)
    return v.select("file_name", "info_type", "file_date_computed", "error")


def history_high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    """The latest ``effective_from`` of the stored terminal history."""
    return file_log.terminal_high_water_mark(RunInputs(spark, folder).terminal_history)


def recovered_log(spark: SparkSession, folder: str) -> DataFrame:
    """The control log with rows of an unfinished earlier run marked interrupted."""
    return file_log.mark_interrupted(RunInputs(spark, folder).file_log, RUN_CLOCK)


def registered_log_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The log rows this run adds, one per discovered delivery."""
    inputs = RunInputs(spark, folder)
    return file_log.register_files(inputs.file_log, file_log.discover_files(inputs.landing_files), RUN_CLOCK)


def load_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Files still to load after recovery, registration and validation, in load order."""
    inputs = RunInputs(spark, folder)
    files = file_log.discover_files(inputs.landing_files)
    validated = file_log.validate_file_dates(files, inputs.terminal_history, RUN_CLOCK)
    registered = file_log.record_validation(file_log.register_files(inputs.file_log, files, RUN_CLOCK), validated, RUN_CLOCK)
    log = file_log.mark_interrupted(inputs.file_log, RUN_CLOCK).unionByName(registered)
    return file_log.pending_files(log)


def ingest_log(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole ingest into a fresh warehouse and return the control log it stored."""
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    reporting.run_ingest(wh, RunInputs(spark, folder), RUN_CLOCK)
    return wh.read("meta_file_processing_log")


def file_errors_after_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Failed files of the newest registration batch after the ingest run."""
    _, plan = _plan(spark, folder)
    return file_log.latest_file_errors(plan.log, RUN_CLOCK)


def archive_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each file finished by the ingest run is archived."""
    _, plan = _plan(spark, folder)
    return file_log.file_disposition(plan.log, RUN_CLOCK)


def resumed_first_day_files(spark: SparkSession, folder: str) -> DataFrame:
    """Log rows of the first May deliveries after a run resumes one that stopped midway."""
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    reporting.run_ingest(wh, RunInputs(spark, folder), RUN_CLOCK)
    return (wh.read("meta_file_processing_log").filter(F.col("file_name").contains("01052024"))
            .select("file_name", "create_dt", "file_date_computed", "processing_dt", "error"))


# -- loads -----------------------------------------------------------------


def typed_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouse-typed rows of accepted transaction deliveries."""
    return _plan(spark, folder)[1].typed


def quarantined_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction rows of accepted deliveries set aside because their date or amount does not read."""
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    _, plan = _plan(spark, folder)
    path = f"{wh.root}/stg_quarantine"
    plan.quarantine.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def stored_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table after loading every accepted delivery, first delivery of an id winning."""
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    _, plan = _plan(spark, folder)
    wh.append("dwh_fact_transactions", plan.new_facts)
    return wh.read("dwh_fact_transactions")


def stored_transactions_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table loaded with exact repeats within a delivery stored once."""
    return _plan(spark, folder, dedupe_batch=True)[1].new_facts_only


def stored_blacklist(spark: SparkSession, folder: str) -> DataFrame:
    """The passport blacklist after loading every accepted blacklist delivery."""
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    _, plan = _plan(spark, folder)
    wh.append("dwh_fact_passport_blacklist", plan.new_blacklist)
    return wh.read("dwh_fact_passport_blacklist")


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Stored transactions that came in a delivery dated after their own day."""
    _, plan = _plan(spark, folder)
    return loads.late_transactions(plan.new_facts, plan.loadable_of("transactions"))


def redelivered_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction ids delivered in more than one accepted file."""
    _, plan = _plan(spark, folder)
    return loads.redelivered_transactions(plan.typed, plan.loadable_of("transactions"))


def unknown_card_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Stored transactions whose card is not in the card table."""
    inputs, plan = _plan(spark, folder)
    return loads.unmatched_card_transactions(plan.new_facts_only, inputs.bank_cards)


def unlocated_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Stored transactions that match no terminal version at their time."""
    _, plan = _plan(spark, folder)
    return asof.unmatched_terminal_transactions(plan.new_facts_only, plan.history)


def transactions_with_terminal(spark: SparkSession, folder: str) -> DataFrame:
    """Stored transactions with the terminal version in force at their time."""
    _, plan = _plan(spark, folder)
    joined = asof.terminal_at_time(plan.new_facts_only, plan.history)
    return joined.select("trans_id", "trans_date", "terminal", "terminal_type", "terminal_city", "deleted_flg")


def daily_active_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct cards per day over the whole fact history."""
    _, plan = _plan(spark, folder)
    return monitoring.approx_daily_active_cards(plan.new_facts_only)


def resolved_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Every card resolved to its account and client."""
    inputs = RunInputs(spark, folder)
    return monitoring.card_owners(inputs.bank_cards, inputs.bank_accounts, inputs.bank_clients)


# -- warehouse tables --------------------------------------------------------


def seeded_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Seed the master tables of an empty warehouse twice; row counts afterwards."""
    inputs = RunInputs(spark, folder)
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    wh.create_tables()
    sources = reporting.master_sources(inputs)
    for _ in range(2):
        wh.seed_if_empty(sources)
    counts = [(t, wh.read(t).count()) for t in sources]
    return small_table(spark, counts, "table_name string, row_count bigint")


def history_appended_with_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """The first snapshot appended to an empty history, omitted columns taking their defaults."""
    inputs, plan = _plan(spark, folder)
    first = (plan.loadable.filter(F.col("info_type") == "terminals")
             .orderBy("file_date_computed", "file_name").first())
    rows = inputs.feed_terminals.filter(F.col("file_name") == first["file_name"]).select(
        *scd2.KEY_AND_ATTRS,
        ntz(dt.datetime.combine(first["file_date_computed"], dt.time())).alias("effective_from"),
    )
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    wh.create_empty("dwh_dim_terminals_hist")
    wh.append_with_defaults("dwh_dim_terminals_hist", rows)
    return wh.read("dwh_dim_terminals_hist")


# -- terminal history -------------------------------------------------------


def first_snapshot_new(spark: SparkSession, folder: str) -> DataFrame:
    """Terminals of the first snapshot unknown to the stored history."""
    inputs, plan = _plan(spark, folder)
    snap, _ = _first_snapshot(inputs, plan)
    return scd2.new_terminals(snap, inputs.terminal_history)


def first_snapshot_changed(spark: SparkSession, folder: str) -> DataFrame:
    """Terminals of the first snapshot whose open version changed or is revived."""
    inputs, plan = _plan(spark, folder)
    snap, _ = _first_snapshot(inputs, plan)
    return scd2.changed_terminals(snap, inputs.terminal_history)


def first_snapshot_deleted(spark: SparkSession, folder: str) -> DataFrame:
    """Live terminals missing from the first snapshot."""
    inputs, plan = _plan(spark, folder)
    snap, _ = _first_snapshot(inputs, plan)
    return scd2.deleted_terminals(snap, inputs.terminal_history)


def first_snapshot_closed(spark: SparkSession, folder: str) -> DataFrame:
    """The stored history with the open versions of changed and deleted terminals ended."""
    inputs, plan = _plan(spark, folder)
    snap, day = _first_snapshot(inputs, plan)
    h = inputs.terminal_history
    ids = scd2.changed_terminals(snap, h).select("terminal_id").unionByName(scd2.deleted_terminals(snap, h).select("terminal_id"))
    return scd2.close_versions(h, ids, day)


def first_snapshot_opened(spark: SparkSession, folder: str) -> DataFrame:
    """The versions the first snapshot opens."""
    inputs, plan = _plan(spark, folder)
    snap, day = _first_snapshot(inputs, plan)
    h = inputs.terminal_history
    return scd2.open_versions(scd2.new_terminals(snap, h), scd2.changed_terminals(snap, h),
                              scd2.deleted_terminals(snap, h), day)


def _merged_first_snapshot(spark: SparkSession, folder: str, null_safe: bool) -> DataFrame:
    inputs, plan = _plan(spark, folder)
    snap, day = _first_snapshot(inputs, plan)
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    wh.publish("dwh_dim_terminals_hist", inputs.terminal_history)
    merged = scd2.merge_snapshot(wh.read("dwh_dim_terminals_hist"), snap, day, null_safe)
    wh.publish("dwh_dim_terminals_hist", merged)
    return wh.read("dwh_dim_terminals_hist")


def first_snapshot_merged(spark: SparkSession, folder: str) -> DataFrame:
    """The stored history after applying the first snapshot, published as a new version."""
    return _merged_first_snapshot(spark, folder, null_safe=False)


def first_snapshot_merged_null_safe(spark: SparkSession, folder: str) -> DataFrame:
    """As :func:`first_snapshot_merged`, a change to or from NULL opening a version."""
    return _merged_first_snapshot(spark, folder, null_safe=True)


def rebuilt_history(spark: SparkSession, folder: str) -> DataFrame:
    """The stored history with every accepted snapshot folded in, published."""
    _, plan = _plan(spark, folder)
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    wh.publish("dwh_dim_terminals_hist", plan.history)
    return wh.read("dwh_dim_terminals_hist")


def backfilled_history(spark: SparkSession, folder: str) -> DataFrame:
    """The history rebuilt from every retained snapshot, older ones included, from empty."""
    inputs = RunInputs(spark, folder)
    files = scd2.snapshot_files_from_feed(inputs.feed_terminals)
    days = sorted({r[0] for r in files.select("file_date_computed").collect()})
    empty = small_table(spark, [], schemas.TERMINAL_HISTORY)
    return scd2.fold_snapshots(empty, scd2.snapshots_from_feed(inputs.feed_terminals, files), days)


def snapshot_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and status of each terminal delivery."""
    return scd2.snapshot_quality(RunInputs(spark, folder).feed_terminals)


def history_rule_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Terminals whose stored history breaks the versioning rules."""
    return scd2.history_violations(RunInputs(spark, folder).terminal_history)


def snapshot_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """New, changed, removed and listed terminals per applied snapshot."""
    _, plan = _plan(spark, folder)
    return scd2.change_summary(plan.history_tagged, plan.snapshots, plan.snapshot_days)


# -- rules, ledger and report ----------------------------------------------


def _rule_inputs(spark: SparkSession, folder: str):
    inputs, plan = _plan(spark, folder)
    return inputs, plan, plan.new_facts_only


def expired_passport_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Type 1 hits: transactions after the client's passport expired."""
    i, _, facts = _rule_inputs(spark, folder)
    return rules.passport_expired(facts, i.bank_cards, i.bank_accounts, i.bank_clients, *REVIEW_WINDOW)


def blocked_passport_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Type 1 hits: transactions of clients whose passport is blacklisted."""
    i, plan, facts = _rule_inputs(spark, folder)
    return rules.passport_blocked(facts, i.bank_cards, i.bank_accounts, i.bank_clients, plan.new_blacklist,
                                  *REVIEW_WINDOW)


def blocked_since_listing_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Type 1 hits counted only from the day the passport was listed."""
    i, plan, facts = _rule_inputs(spark, folder)
    return rules.passport_blocked(facts, i.bank_cards, i.bank_accounts, i.bank_clients, plan.new_blacklist,
                                  *REVIEW_WINDOW, respect_entry_dt=True)


def expired_contract_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Type 2 hits: transactions after the account contract ended."""
    i, _, facts = _rule_inputs(spark, folder)
    return rules.contract_expired(facts, i.bank_cards, i.bank_accounts, *REVIEW_WINDOW)


def city_change_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Type 3 hits: another city within an hour of the account's previous transaction."""
    i, plan, facts = _rule_inputs(spark, folder)
    return rules.different_cities(facts, i.bank_cards, plan.history, *REVIEW_WINDOW)


def amount_guessing_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Type 4 hits: falling amounts rejected, rejected, then accepted within 20 minutes."""
    i, _, facts = _rule_inputs(spark, folder)
    return rules.amount_guessing(facts, i.bank_cards, *REVIEW_WINDOW)


def amount_guessing_chain4_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Type 4 hits for chains of four attempts."""
    i, _, facts = _rule_inputs(spark, folder)
    return rules.amount_guessing(facts, i.bank_cards, *REVIEW_WINDOW, chain_length=4)


def _window_ledger(spark: SparkSession, folder: str) -> tuple[RunInputs, DataFrame, DataFrame]:
    """Inputs, and the facts and the review window's ledger rows, each stored once for all that read them."""
    i, plan, new = _rule_inputs(spark, folder)
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    wh.append("dwh_fact_transactions", new)
    wh.publish("dwh_dim_terminals_hist", plan.history)
    facts = wh.read("dwh_fact_transactions")
    hits = ledger.all_hits(facts, i.bank_cards, i.bank_accounts, i.bank_clients, plan.new_blacklist,
                           wh.read("dwh_dim_terminals_hist"), *REVIEW_WINDOW)
    wh.append("dwh_dim_fraud", ledger.new_ledger_rows(hits, None, RUN_CLOCK.date()))
    return i, facts, wh.read("dwh_dim_fraud")


def ledger_after_append(spark: SparkSession, folder: str) -> DataFrame:
    """The fraud ledger after storing the review window's hits in an empty ledger."""
    return _window_ledger(spark, folder)[2]


def window_report(spark: SparkSession, folder: str) -> DataFrame:
    """The fraud report for the review window over that window's ledger."""
    i, facts, rows = _window_ledger(spark, folder)
    return report.build_report(rows, report.flagged_facts(rows, facts, *REVIEW_WINDOW), i.bank_cards, i.bank_accounts, i.bank_clients,
                               i.fraud_types, *REVIEW_WINDOW, RUN_CLOCK)


def hits_per_day_and_type(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger hits per calendar day and fraud type."""
    i, _, rows = _window_ledger(spark, folder)
    return monitoring.fraud_counts_by_day_type(rows, i.fraud_types)


def most_flagged_clients(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty clients with the most flagged transactions."""
    i, facts, rows = _window_ledger(spark, folder)
    # Hits of the look-back before the window count too.
    flagged = report.flagged_facts(rows, facts, REVIEW_WINDOW[0] - dt.timedelta(days=1), REVIEW_WINDOW[1])
    return monitoring.top_flagged_clients(rows, flagged, i.bank_cards, i.bank_accounts, i.bank_clients)


def last_day(spark: SparkSession, folder: str) -> DataFrame:
    """Midnight of the latest stored transaction's day."""
    return report.last_transaction_day(_plan(spark, folder)[1].new_facts_only)


def requested_windows(spark: SparkSession, folder: str) -> DataFrame:
    """The report window chosen for each request."""
    inputs, plan = _plan(spark, folder)
    return report.report_period(inputs.report_windows, report.last_transaction_day(plan.new_facts_only))


def refreshed_report(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest, then the whole reporting job for the first request; the stored report afterwards."""
    inputs = RunInputs(spark, folder)
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    reporting.run_ingest(wh, inputs, RUN_CLOCK, seed=True)
    request = inputs.report_windows.filter(F.col("request_id") == 1)
    reporting.refresh_report(wh, RUN_CLOCK, request)
    return wh.read("rep_fraud")


def replayed_daily_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger after running the reporting job once per day of the review window."""
    inputs = RunInputs(spark, folder)
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    reporting.run_ingest(wh, inputs, RUN_CLOCK, seed=True)
    day, last = REVIEW_WINDOW
    while day < last:
        nxt = day + dt.timedelta(days=1)
        reporting.refresh_report(wh, nxt + dt.timedelta(hours=6), window=(day, nxt))
        day = nxt
    return wh.read("dwh_dim_fraud").select("trans_id", "trans_date", "fraud_type_id", "create_dt")


def daily_batch_report(spark: SparkSession, folder: str) -> DataFrame:
    """The daily batch from an empty warehouse; the report it leaves."""
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    reporting.daily_run(wh, RunInputs(spark, folder), RUN_CLOCK)
    return wh.read("rep_fraud")


def quarantine_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per accepted transaction delivery, the rows set aside for a bad date or a bad amount."""
    _, plan = _plan(spark, folder)
    return monitoring.quarantine_summary(plan.quarantine)


def missing_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Days for which a feed's file was never loaded, for operations to ask the sender."""
    return file_log.delivery_gaps(_plan(spark, folder)[1].log, RUN_CLOCK)


def master_data_check(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated keys and broken links in the card, account and client tables."""
    i = RunInputs(spark, folder)
    return monitoring.master_data_problems(i.bank_cards, i.bank_accounts, i.bank_clients)


def warehouse_after_mornings(spark: SparkSession, folder: str) -> Warehouse:
    """The warehouse after the daily batch has run every morning, each time over what had arrived by then."""
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    before = None
    for clock in MORNINGS:
        inputs = RunInputs(spark, folder)
        inputs.landing_files = arrived(inputs.landing_files, clock, before)
        reporting.daily_run(wh, inputs, clock)
        before = clock
    return wh


def accumulated_report(spark: SparkSession, folder: str) -> DataFrame:
    """The fraud report that two weeks of morning runs leave."""
    return warehouse_after_mornings(spark, folder).read("rep_fraud")


def hits_missed_by_mornings(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows that one refresh of the whole span adds to two weeks of morning runs."""
    wh = warehouse_after_mornings(spark, folder)
    clock = MORNINGS[-1] + dt.timedelta(days=1)
    reporting.refresh_report(wh, clock, RunInputs(spark, folder).report_windows.filter(F.col("request_id") == 1))
    return wh.read("dwh_dim_fraud").filter(F.col("create_dt") == F.lit(clock.date()))


def ledger_after_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger after the reporting job has run twice for one window: the second run adds nothing."""
    inputs = RunInputs(spark, folder)
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    reporting.run_ingest(wh, inputs, RUN_CLOCK, seed=True)
    for clock in (RUN_CLOCK, RUN_CLOCK + dt.timedelta(days=1)):
        reporting.refresh_report(wh, clock, inputs.report_windows.filter(F.col("request_id") == 1))
    return wh.read("dwh_dim_fraud")
