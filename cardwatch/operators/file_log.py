"""The file control log as DataFrame operations.

The log holds one row per sighting of a delivery file: registered at the start
of a run with the run clock as ``create_dt``, then closed with a
``processing_dt`` and, on failure, an ``error``.  The log and the file listing
are small (a few rows per day), so their windows need no partitioning; the
files' contents never pass through here.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch import schemas
from cardwatch.functions.parsing import file_date, midnight, ntz

# A delivery name: feed word, underscore, eight digits, a dot and a format, and
# nothing else (case counts).
DELIVERY_NAME_PATTERN = r"^(transactions|passport_blacklist|terminals)_([0-9]{8})\.(txt|csv|xlsx)\z"


def discover_files(listing: DataFrame) -> DataFrame:
    """Listed files whose whole name is a delivery name, split into its parts.

    ``listing`` has ``file_name``, ``size_bytes`` and ``modified_at`` of one
    folder, not recursive.  Other names (``.backup`` copies, lock files, dashed
    dates, other extensions) are ignored.
    """
    name = F.col("file_name")
    return (
        listing.filter(name.rlike(DELIVERY_NAME_PATTERN))
        .select(
            "file_name",
            F.regexp_extract(name, DELIVERY_NAME_PATTERN, 1).alias("info_type"),
            F.regexp_extract(name, DELIVERY_NAME_PATTERN, 2).alias("file_date"),
            F.regexp_extract(name, DELIVERY_NAME_PATTERN, 3).alias("data_format"),
            F.col("size_bytes").cast("bigint").alias("size_bytes"),
            F.col("modified_at").cast("timestamp_ntz").alias("modified_at"),
        )
    )


def terminal_high_water_mark(history: DataFrame) -> DataFrame:
    """One row, ``hwm``: the latest ``effective_from`` of the stored history.

    Removal records count; an empty history (or one without any
    ``effective_from``) gives 1900-01-01 00:00:00.
    """
    return history.agg(
        F.coalesce(F.max("effective_from"), ntz(schemas.EMPTY_HISTORY_MARK)).alias("hwm")
    )


def validate_file_dates(files: DataFrame, history: DataFrame, run_ts: dt.datetime,
                        keep: tuple[str, ...] = ()) -> DataFrame:
    """Read each discovered file's date and decide whether it may be loaded.

    Errors, first that applies: ``invalid_date`` (no real DDMMYYYY date),
    ``future_date`` (its midnight is after the run clock), and for terminal
    snapshots ``stale_terminals`` (not newer than the stored history, or a
    second snapshot of the same day that sorts after another by name).
    Files with a NULL error are the accepted files.  Columns named in
    ``keep`` are passed through.
    """
    hwm = terminal_high_water_mark(history).scalar()
    day = file_date(F.col("file_date"))
    same_day_terminals = Window.partitionBy("info_type", "file_date_computed").orderBy("file_name")
    checked = files.withColumn("file_date_computed", day).withColumn(
        "rank_in_day",
        F.when(F.col("info_type") == "terminals", F.row_number().over(same_day_terminals)),
    )
    start = midnight(F.col("file_date_computed"))
    error = (
        F.when(F.col("file_date_computed").isNull(), F.lit(schemas.ERR_INVALID_DATE))
        .when(start > ntz(run_ts), F.lit(schemas.ERR_FUTURE_DATE))
        .when(
            (F.col("info_type") == "terminals") & ((start <= hwm) | (F.col("rank_in_day") > 1)),
            F.lit(schemas.ERR_STALE_TERMINALS),
        )
    )
    return checked.select(
        "file_name", "info_type", "file_date", "data_format", "file_date_computed", error.alias("error"), *keep
    )


def accepted_files(validated: DataFrame, info_type: str | None = None) -> DataFrame:
    """Accepted files (no validation error), optionally of one feed, with their load order key."""
    out = validated.filter(F.col("error").isNull())
    if info_type is not None:
        out = out.filter(F.col("info_type") == info_type)
    return out.select("file_name", "info_type", "file_date_computed", "data_format")


def mark_interrupted(log: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Close rows left with neither ``processing_dt`` nor ``error`` as interrupted.

    Applying it twice changes nothing: the second time no row is left open.
    """
    is_open = F.col("processing_dt").isNull() & F.col("error").isNull()
    run = ntz(run_ts)
    return log.withColumns({
        "error": F.when(is_open, F.lit(schemas.ERR_INTERRUPTED)).otherwise(F.col("error")),
        "processing_dt": F.when(is_open, run).otherwise(F.col("processing_dt")),
    }).select(*schemas.LOG_COLUMNS)


def register_files(log: DataFrame, files: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """New log rows, one per discovered file, ids continuing after the log's maximum.

    A file seen by an earlier run is registered again.  Only the new rows are
    returned; the stored ones are unchanged.
    """
    base = log.agg(F.coalesce(F.max("id"), F.lit(0)).cast("bigint").alias("m")).scalar()
    order = Window.orderBy("file_name", "file_date", "data_format")
    return files.select(
        (base + F.row_number().over(order)).cast("bigint").alias("id"),
        "file_name",
        "info_type",
        "data_format",
        "file_date",
        F.lit(None).cast("date").alias("file_date_computed"),
        ntz(run_ts).alias("create_dt"),
        F.lit(None).cast("timestamp_ntz").alias("processing_dt"),
        F.lit(None).cast("string").alias("error"),
    )


def record_validation(new_rows: DataFrame, validated: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Fill the validation result into freshly registered rows.

    ``file_date_computed`` is set for every row; a rejected file is closed at
    once with the run clock and its error.
    """
    v = validated.select(
        "file_name", F.col("file_date_computed").alias("_day"), F.col("error").alias("_error")
    )
    run = ntz(run_ts)
    return (
        new_rows.join(v, "file_name", "left")
        .withColumns({
            "file_date_computed": F.col("_day"),
            "error": F.coalesce(F.col("error"), F.col("_error")),
            "processing_dt": F.when(F.col("_error").isNotNull(), run).otherwise(F.col("processing_dt")),
        })
        .select(*schemas.LOG_COLUMNS)
    )


def apply_outcomes(log: DataFrame, outcomes: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Record load outcomes: ``outcomes`` holds ``id`` and ``error`` (NULL when loaded).

    A row with an outcome gets ``processing_dt`` = the run clock and that error;
    rows without one are unchanged in every column.
    """
    o = outcomes.select(F.col("id").alias("_id"), F.col("error").alias("_error"), F.lit(True).alias("_hit"))
    run = ntz(run_ts)
    return (
        log.join(o, F.col("id") == F.col("_id"), "left")
        .withColumns({
            "processing_dt": F.when(F.col("_hit"), run).otherwise(F.col("processing_dt")),
            "error": F.when(F.col("_hit"), F.col("_error")).otherwise(F.col("error")),
        })
        .select(*schemas.LOG_COLUMNS)
    )


def pending_files(log: DataFrame) -> DataFrame:
    """Rows still to load, numbered in load order: file date (NULLs last), then name.

    Within one day that puts the blacklist before the terminals and the
    terminals before the transactions.
    """
    order = Window.orderBy(F.col("file_date_computed").asc_nulls_last(), F.col("file_name").asc())
    return (
        log.filter(F.col("processing_dt").isNull() & F.col("error").isNull())
        .select("file_name", "info_type", "file_date_computed", F.row_number().over(order).alias("load_order"))
    )


def latest_file_errors(log: DataFrame, start_dt: dt.datetime) -> DataFrame:
    """``file_name`` and ``error`` of failed files of the newest registration batch.

    Empty when the newest batch began before ``start_dt`` or the log is empty.
    """
    newest = log.agg(F.max("create_dt").alias("newest")).scalar()
    return (
        log.filter(
            (F.col("create_dt") == newest)
            & (newest >= ntz(start_dt))
            & F.col("error").isNotNull()
        )
        .select("file_name", "error")
        .orderBy("file_name")
    )


def file_disposition(log: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Where each file finished by this run goes: archive if loaded, error archive if rejected.

    Only rows registered by this run (``create_dt`` = run clock) with a
    ``processing_dt`` get a target, named ``<file>.backup``.
    """
    target = F.when(
        F.col("error").isNull(), F.concat(F.lit("archive/"), F.col("file_name"), F.lit(".backup"))
    ).otherwise(F.concat(F.lit("archive/error/"), F.col("file_name"), F.lit(".backup")))
    return (
        log.filter((F.col("create_dt") == ntz(run_ts)) & F.col("processing_dt").isNotNull())
        .select("file_name", target.alias("target"))
        .dropDuplicates(["file_name"])
    )


def unreadable_by_size(files: DataFrame) -> DataFrame:
    """Files that cannot be read because they are empty (no header line).

    Used when the deliveries arrive already staged; a staging pass over the
    files themselves reports its read failures directly.
    """
    return files.filter(F.col("size_bytes") == 0).select("file_name", F.lit(schemas.ERR_UNREADABLE).alias("error"))


def outcomes_since(log: DataFrame, since: dt.datetime) -> DataFrame:
    """Each file registered at or after ``since``: whether a run was interrupted over it, and how its last row ended."""
    rows = log.filter(F.col("create_dt") >= ntz(since))
    last = F.max_by(F.struct("info_type", "file_date_computed", "processing_dt", "error"), "id").alias("last")
    interrupted = F.bool_or(F.coalesce(F.col("error") == schemas.ERR_INTERRUPTED, F.lit(False))).alias("interrupted")
    return rows.groupBy("file_name").agg(interrupted, last).select("file_name", "interrupted", "last.*")


def with_stored_rows(files: DataFrame, facts: DataFrame, blacklist: DataFrame, history: DataFrame) -> DataFrame:
    """``files`` with ``stored_rows``: what the tables hold from each, 0 for a file with an error.

    Facts and blacklist rows name their delivery; a terminal snapshot counts the
    versions that begin on its day, removal records included.
    """
    named = facts.select("file_name").unionByName(blacklist.select("file_name")).groupBy("file_name").agg(F.count("*").alias("_rows"))
    versions = history.groupBy(F.to_date("effective_from").alias("file_date_computed")).agg(F.count("*").alias("_versions"))
    stored = F.when(F.col("info_type") == "terminals", F.col("_versions")).otherwise(F.col("_rows"))
    return files.join(named, "file_name", "left").join(versions, "file_date_computed", "left").withColumn(
        "stored_rows", F.when(F.col("error").isNotNull(), 0).otherwise(F.coalesce(stored, F.lit(0))).cast("bigint")
    ).drop("_rows", "_versions")


def delivery_gaps(log: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Days without a loaded file, per feed, from its first loaded day to the day before ``run_ts``.

    ``attempts`` counts the log rows for that feed and day: 0 when nothing came.
    The calendar is generated per feed, so it grows with days, not with files.
    """
    loaded = F.col("processing_dt").isNotNull() & F.col("error").isNull()
    days = log.filter(F.col("file_date_computed").isNotNull()).groupBy("info_type", F.col("file_date_computed").alias("missing_date")).agg(
        F.count("*").alias("attempts"), F.bool_or(loaded).alias("loaded"))
    last = F.lit((run_ts - dt.timedelta(days=1)).date())
    first = days.filter("loaded").groupBy("info_type").agg(F.min("missing_date").alias("first")).filter(F.col("first") <= last)
    calendar = first.select("info_type", F.explode(F.sequence("first", last)).alias("missing_date"))
    return calendar.join(days, ["info_type", "missing_date"], "left").filter(~F.coalesce("loaded", F.lit(False))).select(
        "info_type", "missing_date", F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"))
