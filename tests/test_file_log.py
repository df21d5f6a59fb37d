"""Discovery, validation and the control log."""

import datetime as dt

from cardwatch import schemas
from cardwatch.operators import file_log
from tests.conftest import rows

RUN = dt.datetime(2024, 5, 15, 6, 0, 0)
T0 = dt.datetime(2024, 5, 1)


def listing(spark, names, size=10):
    return spark.createDataFrame([(n, size, T0) for n in names], schemas.LANDING_LISTING)


def history(spark, last_from=dt.datetime(2024, 4, 30)):
    return spark.createDataFrame(
        [("T1", "POS", "A", "x", last_from, schemas.OPEN_END, 0)], schemas.TERMINAL_HISTORY)


def test_only_whole_delivery_names_match(spark):
    names = ["transactions_01052024.txt", "transactions_01052024.txt.backup", "notes.txt",
             "Transactions_02052024.txt", "terminals_2024-05-03.xlsx", "passport_blacklist_05052024.xls",
             "transactions_0105202.txt", "transactions_01052024.txt\n", "~$terminals_06052024.xlsx", "terminals_01052024.xlsx",
             "passport_blacklist_01052024.csv"]
    got = rows(file_log.discover_files(listing(spark, names)), "file_name", "info_type", "file_date", "data_format")
    assert got == [
        ("passport_blacklist_01052024.csv", "passport_blacklist", "01052024", "csv"),
        ("terminals_01052024.xlsx", "terminals", "01052024", "xlsx"),
        ("transactions_01052024.txt", "transactions", "01052024", "txt"),
    ]


def test_validation_errors(spark):
    names = ["transactions_30022021.txt", "transactions_01010000.txt", "transactions_16052024.txt",
             "terminals_30042024.xlsx", "terminals_07052024.csv", "terminals_07052024.xlsx",
             "terminals_08052024.xlsx", "transactions_15052024.txt"]
    files = file_log.discover_files(listing(spark, names))
    got = dict(rows(file_log.validate_file_dates(files, history(spark), RUN), "file_name", "error"))
    assert got == {
        "transactions_30022021.txt": "invalid_date",
        "transactions_01010000.txt": "invalid_date",
        "transactions_16052024.txt": "future_date",
        "terminals_30042024.xlsx": "stale_terminals",
        "terminals_07052024.csv": None,
        "terminals_07052024.xlsx": "stale_terminals",
        "terminals_08052024.xlsx": None,
        "transactions_15052024.txt": None,
    }


def test_empty_history_mark(spark):
    empty = spark.createDataFrame([], schemas.TERMINAL_HISTORY)
    assert file_log.terminal_high_water_mark(empty).first()["hwm"] == schemas.EMPTY_HISTORY_MARK


def _log(spark, entries):
    return spark.createDataFrame(entries, schemas.FILE_LOG)


def test_interrupted_marking_is_idempotent(spark):
    log = _log(spark, [
        (1, "a", "transactions", "txt", "01052024", None, T0, None, None),
        (2, "b", "transactions", "txt", "02052024", None, T0, T0, None),
        (3, "c", "transactions", "txt", "03052024", None, T0, T0, "unreadable"),
    ])
    once = file_log.mark_interrupted(log, RUN)
    twice = file_log.mark_interrupted(once, RUN)
    assert rows(once) == rows(twice)
    assert rows(once, "id", "processing_dt", "error") == [(1, RUN, "interrupted"), (2, T0, None), (3, T0, "unreadable")]


def test_registration_continues_ids(spark):
    log = _log(spark, [(7, "a", "transactions", "txt", "01052024", None, T0, T0, None)])
    files = file_log.discover_files(listing(spark, ["transactions_01052024.txt", "terminals_01052024.xlsx"]))
    new = file_log.register_files(log, files, RUN)
    assert sorted(r["id"] for r in new.collect()) == [8, 9]
    assert {r["create_dt"] for r in new.collect()} == {RUN}


def test_pending_order_and_latest_errors(spark):
    day = dt.date(2024, 5, 1)
    log = _log(spark, [
        (1, "transactions_01052024.txt", "transactions", "txt", "01052024", day, RUN, None, None),
        (2, "terminals_01052024.xlsx", "terminals", "xlsx", "01052024", day, RUN, None, None),
        (3, "passport_blacklist_01052024.xlsx", "passport_blacklist", "xlsx", "01052024", day, RUN, None, None),
        (4, "transactions_31042024.txt", "transactions", "txt", "31042024", None, RUN, RUN, "invalid_date"),
        (5, "x_old.txt", "transactions", "txt", "01042024", None, T0, RUN, "interrupted"),
    ])
    order = [r["file_name"] for r in file_log.pending_files(log).orderBy("load_order").collect()]
    assert order == ["passport_blacklist_01052024.xlsx", "terminals_01052024.xlsx", "transactions_01052024.txt"]
    assert rows(file_log.latest_file_errors(log, RUN)) == [("transactions_31042024.txt", "invalid_date")]
    assert file_log.latest_file_errors(log, RUN + dt.timedelta(seconds=1)).count() == 0


def test_outcomes_and_disposition(spark):
    log = _log(spark, [
        (1, "transactions_01052024.txt", "transactions", "txt", "01052024", None, RUN, None, None),
        (2, "transactions_02052024.txt", "transactions", "txt", "02052024", None, RUN, None, None),
        (3, "transactions_03052024.txt", "transactions", "txt", "03052024", None, T0, T0, "interrupted"),
    ])
    outcomes = spark.createDataFrame([(1, None), (2, "unreadable")], "id bigint, error string")
    after = file_log.apply_outcomes(log, outcomes, RUN)
    assert rows(after, "id", "processing_dt", "error") == [(1, RUN, None), (2, RUN, "unreadable"), (3, T0, "interrupted")]
    assert rows(file_log.file_disposition(after, RUN)) == [
        ("transactions_01052024.txt", "archive/transactions_01052024.txt.backup"),
        ("transactions_02052024.txt", "archive/error/transactions_02052024.txt.backup"),
    ]


def test_gaps_are_days_without_a_loaded_file(spark):
    def row(i, feed, day, error=None, done=RUN):
        return (i, "f", feed, "txt", "", day and dt.date(2024, 5, day), RUN, done, error)

    log = spark.createDataFrame([
        row(1, "transactions", 9), row(2, "transactions", 11, "unreadable"), row(3, "transactions", 12, "unreadable"),
        row(4, "transactions", 12), row(5, "transactions", None, "invalid_date"), row(6, "transactions", 13, None, None),
        row(7, "terminals", 10, "stale_terminals"), row(8, "passport_blacklist", 14),
    ], schemas.FILE_LOG)
    assert rows(file_log.delivery_gaps(log, RUN)) == [
        ("transactions", dt.date(2024, 5, 10), 0), ("transactions", dt.date(2024, 5, 11), 1),
        ("transactions", dt.date(2024, 5, 13), 1), ("transactions", dt.date(2024, 5, 14), 0)]
