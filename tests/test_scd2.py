"""Terminal history: single-snapshot merge cases, the one-pass fold against the
iterated merge, and the versioning laws."""

import datetime as dt

from pyspark.sql import functions as F

from cardwatch import schemas
from cardwatch.operators import scd2
from cardwatch.operators.file_log import discover_files, validate_file_dates
from tests.conftest import rows, ts

OPEN = schemas.OPEN_END


def snap(spark, data):
    return spark.createDataFrame(data, "terminal_id string, terminal_type string, terminal_city string, terminal_address string")


def empty_history(spark):
    return spark.createDataFrame([], schemas.TERMINAL_HISTORY)


def dated(spark, entries):
    """Snapshot rows with dates: [(day, [(id, type, city, address), ...]), ...]."""
    data = [(*r, d) for d, rs in entries for r in rs]
    schema = "terminal_id string, terminal_type string, terminal_city string, terminal_address string, snapshot_date date"
    return spark.createDataFrame(data, schema), [d for d, _ in entries]


def iterate(history, snapshots, days, null_safe=False):
    h = history
    for d in days:
        s = snapshots.filter(F.col("snapshot_date") == F.lit(d)).drop("snapshot_date")
        h = scd2.merge_snapshot(h, s, d, null_safe).checkpoint()
    return h


D = [dt.date(2021, 3, d) for d in range(1, 6)]


def test_city_change_opens_a_version(spark):
    s, days = dated(spark, [(D[0], [("T1", "POS", "A", "x")]), (D[1], [("T1", "POS", "B", "x")])])
    got = rows(scd2.fold_snapshots(empty_history(spark), s, days), "terminal_city", "effective_from", "effective_to", "deleted_flg")
    assert got == [("A", ts("2021-03-01 00:00:00"), ts("2021-03-01 23:59:59"), 0), ("B", ts("2021-03-02 00:00:00"), OPEN, 0)]


def test_removal_and_revival(spark):
    s, days = dated(spark, [(D[0], [("T1", "POS", "A", "x"), ("T2", "ATM", "B", "y")]),
                            (D[1], [("T2", "ATM", "B", "y")]), (D[2], [("T2", "ATM", "B", "y")]),
                            (D[3], [("T1", "POS", "A", "x"), ("T2", "ATM", "B", "y")])])
    h = scd2.fold_snapshots(empty_history(spark), s, days).filter("terminal_id = 'T1'")
    assert rows(h, "deleted_flg", "effective_from", "effective_to") == [
        (0, ts("2021-03-01 00:00:00"), ts("2021-03-01 23:59:59")),
        (0, ts("2021-03-04 00:00:00"), OPEN),
        (1, ts("2021-03-02 00:00:00"), ts("2021-03-03 23:59:59")),
    ]


def test_null_change_needs_null_safe(spark):
    s, days = dated(spark, [(D[0], [("T1", "POS", "A", None)]), (D[1], [("T1", "POS", "A", "street")])])
    assert scd2.fold_snapshots(empty_history(spark), s, days).count() == 1
    assert scd2.fold_snapshots(empty_history(spark), s, days, null_safe=True).count() == 2


def test_empty_snapshot_removes_every_live_terminal(spark):
    h0 = spark.createDataFrame([("T1", "POS", "A", "x", ts("2021-02-01 00:00:00"), OPEN, 0),
                                ("T2", "POS", "B", "y", ts("2021-02-01 00:00:00"), OPEN, 1)], schemas.TERMINAL_HISTORY)
    merged = scd2.merge_snapshot(h0, snap(spark, []), D[0])
    assert rows(merged, "terminal_id", "deleted_flg", "effective_to") == [
        ("T1", 0, ts("2021-02-28 23:59:59")), ("T1", 1, OPEN), ("T2", 1, OPEN)]
    folded = scd2.fold_snapshots(h0, dated(spark, [])[0].limit(0), [D[0]])
    assert rows(folded) == rows(merged)


def test_change_sets_against_stored_history(spark):
    h0 = spark.createDataFrame([
        ("T1", "POS", "A", "x", ts("2021-02-01 00:00:00"), OPEN, 0),
        ("T2", "POS", "B", "y", ts("2021-02-01 00:00:00"), OPEN, 1),
        ("T3", "POS", "C", "z", ts("2021-02-01 00:00:00"), OPEN, 0),
        ("T4", "POS", "D", None, ts("2021-02-01 00:00:00"), OPEN, 0),
    ], schemas.TERMINAL_HISTORY)
    s = snap(spark, [("T1", "POS", "a", "x"), ("T2", "POS", "B", "y"), ("T4", "POS", "D", "w"), ("T9", "ATM", "Z", "q")])
    assert rows(scd2.new_terminals(s, h0), "terminal_id") == [("T9",)]
    assert rows(scd2.changed_terminals(s, h0), "terminal_id") == [("T1",), ("T2",)]
    assert rows(scd2.changed_terminals(s, h0, null_safe=True), "terminal_id") == [("T1",), ("T2",), ("T4",)]
    assert rows(scd2.deleted_terminals(s, h0), "terminal_id") == [("T3",)]


def _accepted_snapshots(spark, folder):
    listing = spark.read.parquet(f"{folder}/landing_files.parquet")
    history = spark.read.parquet(f"{folder}/terminal_history.parquet")
    v = validate_file_dates(discover_files(listing), history, dt.datetime(2024, 5, 15, 6))
    files = v.filter(F.col("error").isNull() & (F.col("info_type") == "terminals"))
    days = sorted(r[0] for r in files.select("file_date_computed").collect())
    feed = spark.read.parquet(f"{folder}/feed_terminals.parquet")
    return history, scd2.snapshots_from_feed(feed, files), days


def test_fold_equals_iterated_merge_on_delivered_snapshots(spark, small):
    history, snaps, days = _accepted_snapshots(spark, small)
    folded = scd2.fold_snapshots(history, snaps, days)
    assert rows(folded) == rows(iterate(history, snaps, days))
    assert scd2.history_violations(folded).count() == 0
    last = snaps.filter(F.col("snapshot_date") == F.lit(days[-1])).drop("snapshot_date")
    live = folded.filter((F.col("effective_to") == F.lit(OPEN)) & (F.col("deleted_flg") == 0)).select(*scd2.KEY_AND_ATTRS)
    assert rows(live, "terminal_id") == rows(last.select("terminal_id").distinct())


def test_fold_equals_iterated_merge_on_odd_rows(spark, data_root):
    history, snaps, days = _accepted_snapshots(spark, f"{data_root}/odd")
    for null_safe in (False, True):
        assert rows(scd2.fold_snapshots(history, snaps, days, null_safe)) == rows(iterate(history, snaps, days, null_safe))


def test_violations_are_found(spark):
    h = spark.createDataFrame([
        ("T1", "POS", "A", "x", ts("2021-01-01 00:00:00"), ts("2021-01-31 23:59:59"), 0),
        ("T1", "POS", "B", "x", ts("2021-01-20 00:00:00"), OPEN, 0),
        ("T2", "POS", "A", "x", ts("2021-01-01 00:00:00"), ts("2021-01-10 23:59:59"), 0),
        ("T2", "POS", "A", "x", ts("2021-01-12 00:00:00"), ts("2021-01-11 00:00:00"), 0),
    ], schemas.TERMINAL_HISTORY)
    got = rows(scd2.history_violations(h))
    assert ("T1", "overlap", 1) in got and ("T2", "open_count", 0) in got and ("T2", "reversed", 1) in got
    assert ("T2", "gap", 1) in got


def test_snapshot_quality(spark):
    feed = spark.createDataFrame([
        ("T1", "POS", "A", "x", "f1"), ("T1", "POS", "A", "x", "f1"), ("T2", "POS", "B", "y", "f1"),
        ("T1", "POS", "A", "x", "f2"), ("T1", "POS", "a", "x", "f2"), (None, "POS", "A", "x", "f2"),
    ], "terminal_id string, terminal_type string, terminal_city string, terminal_address string, file_name string")
    got = {r["file_name"]: tuple(r)[1:] for r in scd2.snapshot_quality(feed).collect()}
    assert got == {"f1": (3, 2, 1, 0, 0, "ok"), "f2": (3, 1, 0, 1, 1, "rejected")}
