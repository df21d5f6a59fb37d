"""Reading delivery files: semicolon text bound by header name, workbooks, staging."""

import io
import os
import tracemalloc
import zipfile

from cardwatch import schemas
from cardwatch.sources.staging import stage_feed
from cardwatch.sources.workbook import read_workbooks, workbook_rows
from tests.conftest import rows
from tests.xlsx_writer import workbook

COLS = schemas.TRANSACTION_FEED_COLUMNS


def write(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_workbooks_first_sheet_by_header(spark, scratch):
    with open(f"{scratch}/terminals_01052024.xlsx", "wb") as fh:
        fh.write(workbook([[["terminal_id", "terminal_city", "terminal_type"], ["T1", " Alpha ", "POS"], ["T2", None, "ATM"]],
                           [["junk"], ["1"]]]))
    with open(f"{scratch}/passport_blacklist_01052024.xlsx", "wb") as fh:
        fh.write(workbook([[["date", "passport"], ["2024-05-01", "1234 567890"]]]))
    # A deliberately corrupt workbook, made up for the test.
    with open(f"{scratch}/terminals_31052024.xlsx", "wb") as fh:
        fh.write(b"not a workbook: bytes made up for the test")
    cols = [*schemas.TERMINAL_FEED_COLUMNS, *schemas.BLACKLIST_FEED_COLUMNS]
    df = read_workbooks(spark, [f"file://{scratch}/{n}" for n in sorted(os.listdir(scratch))], cols)
    assert rows(df, "terminal_id", "terminal_type", "terminal_city", "terminal_address", "passport", "error") == sorted([
        ("T1", "POS", " Alpha ", None, None, None), ("T2", "ATM", None, None, None, None),
        (None, None, None, None, "1234 567890", None), (None, None, None, None, None, "unreadable"),
    ], key=repr)


def test_stage_feed_mixes_formats_and_reports_failures(spark, scratch):
    header = ";".join(COLS)
    write(f"{scratch}/transactions_01052024.txt", header + "\n1;2024-05-01 10:00:00;1;C;PAYMENT;SUCCESS;T\n")
    with open(f"{scratch}/transactions_02052024.xlsx", "wb") as fh:
        fh.write(workbook([[list(reversed(COLS)), ["T", "SUCCESS", "PAYMENT", "C", "2", "2024-05-02 10:00:00", "2"]]]))
    open(f"{scratch}/transactions_03052024.csv", "w").close()
    open(f"{scratch}/transactions_04052024.xlsx", "w").close()
    staged, failed = stage_feed(spark, [f"file://{scratch}/{n}" for n in sorted(os.listdir(scratch))], COLS)
    assert rows(staged, "transaction_id", "amount", "file_name") == [
        ("1", "1", "transactions_01052024.txt"), ("2", "2", "transactions_02052024.xlsx")]
    assert rows(failed) == [("transactions_03052024.csv", "unreadable"), ("transactions_04052024.xlsx", "unreadable")]


def test_a_workbook_is_read_row_by_row():
    content = workbook([[COLS, *[[f"{i}-{c}" for c in COLS] for i in range(10_000)]]])
    tracemalloc.start()
    try:
        assert sum(1 for _ in workbook_rows(content)) == 10_001
        assert tracemalloc.get_traced_memory()[1] < 3_000_000
    finally:
        tracemalloc.stop()


def test_a_workbook_that_breaks_off_gives_no_rows(spark, scratch):
    # Deliberately broken, made up for the test: the last rows' shared strings do not exist.
    sound = workbook([[["terminal_id"], *[[f"T{i}"] for i in range(20_000)]]])
    broken = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(sound)) as old, zipfile.ZipFile(broken, "w") as new:
        for name in old.namelist():
            new.writestr(name, old.read(name).replace(b"</sheetData>", b'<row><c t="s"><v>7</v></c></row></sheetData>'))
    with open(f"{scratch}/terminals_01052024.xlsx", "wb") as fh:
        fh.write(broken.getvalue())
    read = read_workbooks(spark, [f"file://{scratch}/terminals_01052024.xlsx"], ["terminal_id"])
    assert rows(read) == [(None, "terminals_01052024.xlsx", "unreadable")]
