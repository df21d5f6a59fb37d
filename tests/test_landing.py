"""A landing folder ingested from its files."""

import datetime as dt
from pathlib import Path

from cardwatch import jobs, schemas
from cardwatch.operators import file_log
from cardwatch.plans.landing import ingest_folder
from cardwatch.plans.warehouse import Warehouse
from cardwatch.sources.tables import RunInputs
from tests.conftest import rows
from tests.xlsx_writer import workbook


def test_corrupt_snapshot_is_logged_and_removes_no_terminal(spark, scratch):
    landing = Path(scratch, "landing")
    wh = Warehouse(spark, f"{scratch}/warehouse")
    files = {
        "terminals_01052024.xlsx": workbook([[schemas.TERMINAL_FEED_COLUMNS, ["T1", "POS", "Alpha", "a"], ["T2", "ATM", "Beta", "b"]]]),
        # Deliberately corrupt bytes, made up for the test.
        "terminals_02052024.xlsx": b"not a workbook",
        "passport_blacklist_01052024.xlsx": workbook([[["date", "passport"], ["2024-05-01", "1234 567890"]]]),
        "transactions_01052024.txt": (";".join(schemas.TRANSACTION_FEED_COLUMNS) + "\n1;2024-05-01 10:00:00;1,5;C;PAYMENT;SUCCESS;T1\n").encode(),
        "notes.txt": b"not a delivery",
    }
    landing.mkdir()
    for name, content in files.items():
        (landing / name).write_bytes(content)
    errors = ingest_folder(wh, f"file://{landing}", dt.datetime(2024, 5, 15, 6))
    assert [r["file_name"] for r in errors.collect()] == ["terminals_02052024.xlsx"]
    log = {r["file_name"]: r["error"] for r in wh.read("meta_file_processing_log").collect()}
    assert log == {n: "unreadable" if n == "terminals_02052024.xlsx" else None for n in files if n != "notes.txt"}
    assert rows(wh.read("dwh_dim_terminals_hist"), "terminal_id", "deleted_flg") == [("T1", 0), ("T2", 0)]
    assert rows(wh.read("dwh_fact_transactions"), "trans_id") == [("1",)]
    assert rows(wh.read("dwh_fact_passport_blacklist"), "passport_num") == [("1234 567890",)]

    # The next snapshot is sound but lists no terminal, so all of them are gone.
    later = Path(scratch, "later")
    later.mkdir()
    (later / "terminals_03052024.xlsx").write_bytes(workbook([[schemas.TERMINAL_FEED_COLUMNS]]))
    assert ingest_folder(wh, f"file://{later}", dt.datetime(2024, 5, 16, 6)).collect() == []
    assert rows(wh.read("dwh_dim_terminals_hist").filter("effective_to > '2999-01-01'"), "terminal_id", "deleted_flg") == [("T1", 1), ("T2", 1)]
    files = file_log.outcomes_since(wh.read("meta_file_processing_log"), dt.datetime(2024, 5, 15))
    counted = file_log.with_stored_rows(files, wh.read("dwh_fact_transactions", lineage=True),
                                        wh.read("dwh_fact_passport_blacklist", lineage=True), wh.read("dwh_dim_terminals_hist"))
    assert rows(counted, "file_name", "stored_rows") == [
        ("passport_blacklist_01052024.xlsx", 1), ("terminals_01052024.xlsx", 2), ("terminals_02052024.xlsx", 0),
        ("terminals_03052024.xlsx", 2), ("transactions_01052024.txt", 1)]


def test_a_morning_run_knows_only_what_has_arrived(spark, small, monkeypatch):
    clocks = jobs.MORNINGS[:2]
    monkeypatch.setattr(jobs, "MORNINGS", clocks)
    wh = jobs.warehouse_after_mornings(spark, small)
    log = [r for r in wh.read("meta_file_processing_log").collect() if r["create_dt"] in clocks]
    came = {r["file_name"]: r["modified_at"] for r in file_log.discover_files(RunInputs(spark, small).landing_files).collect()}
    assert {(r["file_name"], r["create_dt"]) for r in log} == {(n, min(c for c in clocks if at <= c)) for n, at in came.items() if at <= clocks[-1]}
    stored = {r[0] for r in wh.read("dwh_fact_transactions", lineage=True).select("file_name").distinct().collect()}
    assert stored == {r["file_name"] for r in log if r["info_type"] == "transactions" and r["error"] is None}
    # Each run reports the last day it has, and leaves the earlier report alone.
    reported = {(r["event_dt"].date(), r["report_dt"]) for r in wh.read("rep_fraud").collect()}
    assert reported == {(c.date() - dt.timedelta(days=1), c) for c in clocks}
