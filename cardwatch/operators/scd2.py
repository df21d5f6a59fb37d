"""Type-2 history of payment terminals.

Versions are closed intervals ``[effective_from, effective_to]`` a second
apart; the open version ends at 2999-12-31 23:59:59.  A daily snapshot lists
every live terminal: an id missing from it is recorded as removed by an open
version with ``deleted_flg`` 1 carrying its last attributes.

Two ways of applying snapshots give the same history:

* :func:`merge_snapshot` applies one snapshot with joins against the open
  versions (new, changed and deleted terminals are all judged against the
  history before the change) and returns the whole new history, which the
  caller publishes in one write.
* :func:`fold_snapshots` applies any number of snapshots in date order in one
  pass: rows are shuffled and sorted by ``terminal_id`` and each terminal's
  versions are advanced through the snapshot dates by a small Pandas step
  streaming over the sorted partition.  A terminal's
  evolution depends only on its own rows, so the groups are independent and
  bounded by the number of snapshot dates.  Rows with a NULL id never join
  anything; they are handled with column expressions instead of one group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch import schemas
from cardwatch.functions.parsing import file_date, midnight, ntz
from cardwatch.session import small_table

ATTRS = schemas.TERMINAL_ATTRIBUTES
KEY_AND_ATTRS = ["terminal_id", *ATTRS]
_EPOCH = dt.datetime(1970, 1, 1)
_SECOND_US = 1_000_000


def _open_end() -> F.Column:
    return ntz(schemas.OPEN_END)


def _is_open(prefix: str = "") -> F.Column:
    return F.col(f"{prefix}effective_to") == _open_end()


def snapshot_rows(feed_terminals: DataFrame, file_name: str) -> DataFrame:
    """The distinct rows of one terminal snapshot delivery (exact repeats count once)."""
    return feed_terminals.filter(F.col("file_name") == file_name).select(*KEY_AND_ATTRS).distinct()


def _differs(left: str, right: str, null_safe: bool) -> F.Column:
    """Whether the attributes of ``left`` and ``right`` differ.

    Three-valued by default: a value differs only when both are non-NULL and
    unequal, so a change to or from NULL alone is not a change.  ``null_safe``
    also treats exactly one NULL as a difference.
    """
    tests = []
    for a in ATTRS:
        lc, rc = F.col(f"{left}.{a}"), F.col(f"{right}.{a}")
        tests.append(~lc.eqNullSafe(rc) if null_safe else F.coalesce(lc != rc, F.lit(False)))
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out


def new_terminals(snapshot: DataFrame, history: DataFrame) -> DataFrame:
    """Snapshot rows whose id has no history row of any kind (a NULL id never has one)."""
    known = history.select("terminal_id").filter(F.col("terminal_id").isNotNull())
    return snapshot.join(known, "terminal_id", "left_anti").select(*KEY_AND_ATTRS)


def changed_terminals(snapshot: DataFrame, history: DataFrame, null_safe: bool = False) -> DataFrame:
    """Snapshot rows whose open version differs, or is a removal record being revived."""
    open_versions = history.filter(_is_open()).select(*KEY_AND_ATTRS, "deleted_flg")
    cond = (F.col("s.terminal_id") == F.col("h.terminal_id")) & (
        (F.col("h.deleted_flg") == 1) | _differs("s", "h", null_safe)
    )
    return snapshot.alias("s").join(open_versions.alias("h"), cond, "left_semi").select(
        *[F.col(f"s.{c}").alias(c) for c in KEY_AND_ATTRS]
    )


def deleted_terminals(snapshot: DataFrame, history: DataFrame) -> DataFrame:
    """Live open versions whose id is missing from the snapshot, with their last attributes."""
    live = history.filter(_is_open() & (F.col("deleted_flg") == 0)).select(*KEY_AND_ATTRS)
    present = snapshot.select("terminal_id").filter(F.col("terminal_id").isNotNull())
    return live.join(present, "terminal_id", "left_anti").select(*KEY_AND_ATTRS)


def close_versions(history: DataFrame, ids: DataFrame, day: dt.date) -> DataFrame:
    """End the open version of each id in ``ids`` one second before ``day``'s midnight."""
    marks = ids.select("terminal_id").filter(F.col("terminal_id").isNotNull()).distinct().withColumn("_hit", F.lit(True))
    end = ntz(dt.datetime.combine(day, dt.time()) - dt.timedelta(seconds=1))
    return (
        history.join(marks, "terminal_id", "left")
        .withColumn("effective_to", F.when(F.col("_hit") & _is_open(), end).otherwise(F.col("effective_to")))
        .select(*schemas.HISTORY_COLUMNS)
    )


def open_versions(new: DataFrame, changed: DataFrame, deleted: DataFrame, day: dt.date) -> DataFrame:
    """Versions opened at ``day``: new and changed terminals live, deleted ones as removal records."""
    start = ntz(dt.datetime.combine(day, dt.time()))

    def versions(rows: DataFrame, flag: int) -> DataFrame:
        return rows.select(*KEY_AND_ATTRS, start.alias("effective_from"), _open_end().alias("effective_to"),
                           F.lit(flag).cast("int").alias("deleted_flg"))

    return versions(new, 0).unionByName(versions(changed, 0)).unionByName(versions(deleted, 1))


def merge_snapshot(history: DataFrame, snapshot: DataFrame, day: dt.date, null_safe: bool = False) -> DataFrame:
    """The whole history after applying one snapshot dated ``day``.

    New terminals are opened, changed ones closed and re-opened, missing ones
    closed and re-opened as removal records.  All three sets are judged against
    ``history`` before any change; the result is meant to be published in one
    write, so a failure leaves the stored history intact.
    """
    snap = snapshot.select(*KEY_AND_ATTRS).distinct()
    new = new_terminals(snap, history)
    changed = changed_terminals(snap, history, null_safe)
    deleted = deleted_terminals(snap, history)
    closed = close_versions(history, changed.select("terminal_id").unionByName(deleted.select("terminal_id")), day)
    return closed.unionByName(open_versions(new, changed, deleted, day))


# ---------------------------------------------------------------------------
# One-pass fold over many snapshots.


def _micros(c: F.Column) -> F.Column:
    return F.timestamp_diff("MICROSECOND", ntz(_EPOCH), c)


def _from_micros(c: F.Column) -> F.Column:
    return F.timestamp_add("MICROSECOND", c, ntz(_EPOCH))


def _day_micros(day: dt.date) -> int:
    return (dt.datetime.combine(day, dt.time()) - _EPOCH) // dt.timedelta(microseconds=1)


_OPEN_US = (schemas.OPEN_END - _EPOCH) // dt.timedelta(microseconds=1)

_FOLD_SCHEMA = T.StructType([
    T.StructField("terminal_id", T.StringType()),
    T.StructField("terminal_type", T.StringType()),
    T.StructField("terminal_city", T.StringType()),
    T.StructField("terminal_address", T.StringType()),
    T.StructField("from_us", T.LongType()),
    T.StructField("to_us", T.LongType()),
    T.StructField("deleted_flg", T.IntegerType()),
    T.StructField("opened_as", T.StringType()),
])


def _advance_terminals(day_list: list[int], null_safe: bool):
    """A Pandas step that advances terminals' versions through all snapshot dates.

    Its input is a partition sorted by terminal id, in Arrow batches; each
    terminal's rows are collected (they may span batches), advanced, and the
    versions of all terminals finished in a batch go out as one batch.  The
    step refers to nothing outside itself, so executors receive it whole and
    need no copy of this package.
    """
    open_us, second_us = _OPEN_US, _SECOND_US
    out_cols = ["terminal_id", "terminal_type", "terminal_city", "terminal_address",
                "from_us", "to_us", "deleted_flg", "opened_as"]

    def value(v):
        return None if v is None or (isinstance(v, float) and v != v) else v

    def differs(snap, version):
        for a, b in zip(snap, version[:3]):
            if null_safe:
                if (a is None) != (b is None) or (a is not None and a != b):
                    return True
            elif a is not None and b is not None and a != b:
                return True
        return False

    def advance(tid, rows, out):
        versions = []  # [type, city, address, from_us, to_us, flag, opened_as]
        listed = {}
        for kind, ty, ci, ad, f_us, t_us, flg, day_us in rows:
            attrs = (value(ty), value(ci), value(ad))
            if kind == "h":
                versions.append([*attrs, int(f_us), int(t_us), int(flg), None])
            else:
                listed.setdefault(int(day_us), []).append(attrs)
        for day in day_list:
            snap = listed.get(day, [])
            live = [v for v in versions if v[4] == open_us]
            new = snap if not versions else []
            changed = [x for x in snap if any(v[5] == 1 or differs(x, v) for v in live)]
            deleted = [v for v in live if v[5] == 0] if not snap else []
            if changed or deleted:
                for v in live:
                    v[4] = day - second_us
            versions.extend([*x, day, open_us, 0, "new"] for x in new)
            versions.extend([*x, day, open_us, 0, "changed"] for x in changed)
            versions.extend([*v[:3], day, open_us, 1, "deleted"] for v in deleted)
        out.extend([tid, *v] for v in versions)

    def run(batches):
        import pandas

        current, rows = None, []
        for pdf in batches:
            out = []
            cols = [pdf[c].tolist() for c in ["terminal_id", "kind", "terminal_type", "terminal_city",
                                              "terminal_address", "from_us", "to_us", "deleted_flg", "day_us"]]
            for tid, *rest in zip(*cols):
                if tid != current:
                    if rows:
                        advance(current, rows, out)
                    current, rows = tid, []
                rows.append(rest)
            if out:
                yield pandas.DataFrame(out, columns=out_cols)
        if rows:
            out = []
            advance(current, rows, out)
            yield pandas.DataFrame(out, columns=out_cols)

    return run


def snapshots_from_feed(feed_terminals: DataFrame, files: DataFrame) -> DataFrame:
    """Distinct snapshot rows of the given terminal deliveries, each with its ``snapshot_date``."""
    day = files.select("file_name", F.col("file_date_computed").alias("snapshot_date"))
    return feed_terminals.join(day, "file_name", "inner").select(*KEY_AND_ATTRS, "snapshot_date").distinct()


def fold_snapshots_tagged(history: DataFrame, snapshots: DataFrame, days: list[dt.date],
                          null_safe: bool = False) -> DataFrame:
    """:func:`fold_snapshots` with an ``opened_as`` column: new, changed, deleted, or NULL for stored rows."""
    day_list = sorted({_day_micros(d) for d in days})
    hist = history.select(
        *KEY_AND_ATTRS, _micros(F.col("effective_from")).alias("from_us"), _micros(F.col("effective_to")).alias("to_us"),
        F.col("deleted_flg").cast("int").alias("deleted_flg"), F.lit(None).cast("long").alias("day_us"),
        F.lit("h").alias("kind"),
    )
    snap = snapshots.select(
        *KEY_AND_ATTRS, F.lit(None).cast("long").alias("from_us"), F.lit(None).cast("long").alias("to_us"),
        F.lit(None).cast("int").alias("deleted_flg"), _micros(midnight(F.col("snapshot_date"))).alias("day_us"),
        F.lit("s").alias("kind"),
    )
    rows = hist.unionByName(snap)
    keyed = (
        rows.filter(F.col("terminal_id").isNotNull())
        .repartition("terminal_id")
        .sortWithinPartitions("terminal_id")
        .mapInPandas(_advance_terminals(day_list, null_safe), _FOLD_SCHEMA)
    )
    folded = keyed.unionByName(_fold_null_ids(rows.filter(F.col("terminal_id").isNull()), day_list))
    return folded.select(
        *KEY_AND_ATTRS,
        _from_micros(F.col("from_us")).alias("effective_from"),
        _from_micros(F.col("to_us")).alias("effective_to"),
        "deleted_flg",
        "opened_as",
    )


def _fold_null_ids(rows: DataFrame, day_list: list[int]) -> DataFrame:
    """The fold for rows whose ``terminal_id`` is NULL.

    Such a row joins nothing: a snapshot row is new at its date, a live open
    version is never closed and is recorded as removed again at every later
    snapshot date.  Each row evolves alone, so no grouping is needed; the
    snapshot dates are a short list.
    """
    days = F.array(*[F.lit(d).cast("long") for d in day_list]) if day_list else F.array().cast("array<long>")
    stored = rows.filter(F.col("kind") == "h").select(
        *KEY_AND_ATTRS, "from_us", "to_us", "deleted_flg", F.lit(None).cast("string").alias("opened_as"),
        F.lit(None).cast("long").alias("since_us"),
    )
    opened = rows.filter(F.col("kind") == "s").select(
        *KEY_AND_ATTRS, F.col("day_us").alias("from_us"), F.lit(_OPEN_US).cast("long").alias("to_us"),
        F.lit(0).alias("deleted_flg"), F.lit("new").alias("opened_as"), F.col("day_us").alias("since_us"),
    )
    versions = stored.unionByName(opened)
    live = versions.filter((F.col("to_us") == _OPEN_US) & (F.col("deleted_flg") == 0))
    removals = live.select(
        *KEY_AND_ATTRS,
        F.explode(F.filter(days, lambda d: F.col("since_us").isNull() | (d > F.col("since_us")))).alias("from_us"),
    ).select(*KEY_AND_ATTRS, "from_us", F.lit(_OPEN_US).cast("long").alias("to_us"),
             F.lit(1).alias("deleted_flg"), F.lit("deleted").alias("opened_as"))
    return versions.drop("since_us").unionByName(removals)


def fold_snapshots(history: DataFrame, snapshots: DataFrame, days: list[dt.date], null_safe: bool = False) -> DataFrame:
    """The history after applying, in date order, every snapshot dated in ``days``.

    ``snapshots`` holds the distinct rows of each snapshot with its
    ``snapshot_date``; ``days`` lists every snapshot date, including those of
    snapshots without rows (which remove every live terminal).  Equal to
    calling :func:`merge_snapshot` once per date, in order.
    """
    return fold_snapshots_tagged(history, snapshots, days, null_safe).drop("opened_as")


def history_as_of(history: DataFrame, day: dt.date) -> DataFrame:
    """The history as it stood after the snapshot of ``day``: later versions gone, those they ended open again."""
    start = ntz(dt.datetime.combine(day, dt.time()))
    return history.filter(F.col("effective_from") <= start).withColumn(
        "effective_to", F.when(F.col("effective_to") >= start, _open_end()).otherwise(F.col("effective_to"))
    )


def change_summary(tagged: DataFrame, snapshots: DataFrame, days: list[dt.date]) -> DataFrame:
    """Per applied snapshot date: new, changed and removed terminals, and distinct ids listed."""
    spark = tagged.sparkSession
    dates = small_table(spark, [(d,) for d in sorted(set(days))], "snapshot_date date")
    counts = (
        tagged.filter(F.col("opened_as").isNotNull())
        .groupBy(F.to_date("effective_from").alias("snapshot_date"))
        .agg(*[F.count(F.when(F.col("opened_as") == k, 1)).alias(f"{k}_count") for k in ("new", "changed", "deleted")])
    )
    listed = snapshots.groupBy("snapshot_date").agg(F.countDistinct("terminal_id").alias("listed"))
    return (
        dates.join(counts, "snapshot_date", "left")
        .join(listed, "snapshot_date", "left")
        .select(
            "snapshot_date",
            *[F.coalesce(F.col(f"{k}_count"), F.lit(0)).cast("bigint").alias(f"{k}_count")
              for k in ("new", "changed", "deleted")],
            F.coalesce(F.col("listed"), F.lit(0)).cast("bigint").alias("listed"),
        )
    )


def snapshot_files_from_feed(feed_terminals: DataFrame) -> DataFrame:
    """Terminal deliveries named in the feed with a real date; one per date, the first by name."""
    pattern = r"^terminals_([0-9]{8})\.(txt|csv|xlsx)\z"
    named = (
        feed_terminals.select("file_name").distinct()
        .filter(F.col("file_name").rlike(pattern))
        .withColumn("file_date_computed", file_date(F.regexp_extract("file_name", pattern, 1)))
        .filter(F.col("file_date_computed").isNotNull())
    )
    first = Window.partitionBy("file_date_computed").orderBy("file_name")
    return named.withColumn("_n", F.row_number().over(first)).filter(F.col("_n") == 1).drop("_n")


def history_violations(history: DataFrame) -> DataFrame:
    """Terminals whose history breaks the versioning rules, one row per failed check.

    ``open_count``: not exactly one open version (offenders = open versions);
    ``reversed``: versions ending before they start; ``overlap``: versions
    sharing an instant with an earlier-starting one; ``gap``: a version whose
    end plus one second is not the next version's start.  Overlaps are found
    with a running maximum of end times per terminal, never by pairing versions.
    """
    h = history.filter(F.col("terminal_id").isNotNull())
    by_id = Window.partitionBy("terminal_id").orderBy("effective_from", "effective_to")
    earlier = by_id.rowsBetween(Window.unboundedPreceding, -1)
    marked = h.select(
        "terminal_id",
        _is_open().alias("is_open"),
        (F.col("effective_to") < F.col("effective_from")).alias("is_reversed"),
        (F.col("effective_from") <= F.max("effective_to").over(earlier)).alias("is_overlap"),
        (
            F.lead("effective_from").over(by_id).isNotNull()
            & (F.col("effective_to") + F.expr("INTERVAL 1 SECOND") != F.lead("effective_from").over(by_id))
        ).alias("is_gap"),
    )
    per_id = marked.groupBy("terminal_id").agg(
        F.count(F.when(F.col("is_open"), 1)).alias("open_count"),
        F.count(F.when(F.col("is_reversed"), 1)).alias("reversed"),
        F.count(F.when(F.col("is_overlap"), 1)).alias("overlap"),
        F.count(F.when(F.col("is_gap"), 1)).alias("gap"),
    )
    checks = F.stack(
        F.lit(4),
        F.lit("open_count"), F.col("open_count"), F.col("open_count") != 1,
        F.lit("reversed"), F.col("reversed"), F.col("reversed") > 0,
        F.lit("overlap"), F.col("overlap"), F.col("overlap") > 0,
        F.lit("gap"), F.col("gap"), F.col("gap") > 0,
    ).alias("check_name", "offenders", "failed")
    return (
        per_id.select("terminal_id", checks)
        .filter("failed")
        .select("terminal_id", "check_name", F.col("offenders").cast("bigint").alias("offenders"))
    )


def snapshot_quality(feed_terminals: DataFrame) -> DataFrame:
    """Per terminal delivery: rows, distinct ids, exact repeats, NULL ids and conflicting ids.

    A delivery with a NULL id or an id listed with two different attribute rows
    (NULL-safe, case and spaces count) is ``rejected``; exact repeats alone are
    fine, since a snapshot is applied as its distinct rows.
    """
    per_row = feed_terminals.groupBy("file_name", *KEY_AND_ATTRS).agg(F.count(F.lit(1)).alias("n"))
    per_id = per_row.groupBy("file_name", "terminal_id").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("variants")
    )
    out = per_id.groupBy("file_name").agg(
        F.sum("rows").cast("bigint").alias("row_count"),
        F.count(F.when(F.col("terminal_id").isNotNull(), 1)).cast("bigint").alias("distinct_ids"),
        (F.sum("rows") - F.sum("variants")).cast("bigint").alias("repeated_rows"),
        F.coalesce(F.sum(F.when(F.col("terminal_id").isNull(), F.col("rows"))), F.lit(0)).cast("bigint").alias("null_ids"),
        F.count(F.when(F.col("terminal_id").isNotNull() & (F.col("variants") > 1), 1)).cast("bigint")
        .alias("conflicting_ids"),
    )
    return out.withColumn(
        "status",
        F.when((F.col("conflicting_ids") > 0) | (F.col("null_ids") > 0), F.lit("rejected")).otherwise(F.lit("ok")),
    )
