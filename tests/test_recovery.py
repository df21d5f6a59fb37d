"""Stops, restarts and replays: stored tables end as after one uninterrupted run."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cardwatch import schemas
from cardwatch.operators import scd1
from cardwatch.plans import reporting
from cardwatch.plans.warehouse import Warehouse
from cardwatch.sources.tables import RunInputs
from cardwatch.streaming import incremental
from tests.conftest import rows, ts

CLOCK = dt.datetime(2024, 5, 15, 6)
COLS = [*schemas.TRANSACTION_FEED_COLUMNS, "file_name"]
FILES = [("transactions_03052024.txt", dt.date(2024, 5, 3)), ("transactions_04052024.txt", dt.date(2024, 5, 4))]


def test_report_has_all_facts_of_a_hit(spark, scratch):
    """An id that hits inside the window also reports its facts on other days."""
    wh = Warehouse(spark, scratch)
    wh.create_tables()
    day = dt.date(2024, 5, 1)
    wh.append("stg_cards", spark.createDataFrame([("C", "A", day, None)], schemas.CARDS))
    wh.append("stg_accounts", spark.createDataFrame([("A", day, "K", day, None)], schemas.ACCOUNTS))
    wh.append("stg_clients", spark.createDataFrame([("K", "L", "F", None, day, "P", None, "1", day, None)], schemas.CLIENTS))
    wh.append("meta_fraud_types", spark.createDataFrame(schemas.FRAUD_TYPES, schemas.FRAUD_TYPE_TABLE))
    times = [ts("2024-05-06 10:00:00"), ts("2024-05-03 10:00:00")]
    wh.append("dwh_fact_transactions", spark.createDataFrame(
        [("1", t, "C", "PAYMENT", Decimal(1), "SUCCESS", "T") for t in times], schemas.FACT_TRANSACTIONS))
    reporting.refresh_report(wh, CLOCK, window=(ts("2024-05-06 00:00:00"), ts("2024-05-07 00:00:00")))
    assert rows(wh.read("rep_fraud"), "event_dt") == sorted([(t,) for t in times], key=repr)


def test_fresh_report_rows_of_other_days_leave_those_days_alone(spark, scratch):
    wh = Warehouse(spark, scratch)
    old, new = dt.datetime(2024, 5, 14, 6), dt.datetime(2024, 5, 15, 6)
    row = lambda day, at: (ts(f"2024-05-{day} 10:00:00"), "P", "X", "1", "t", at)
    wh.append("rep_fraud", spark.createDataFrame([row(10, old), row(13, old)], schemas.FRAUD_REPORT))
    fresh = spark.createDataFrame([row(10, new), row(13, new)], schemas.FRAUD_REPORT)
    reporting.replace_report_window(wh, fresh, ts("2024-05-10 00:00:00"), ts("2024-05-12 00:00:00"))
    assert rows(wh.read("rep_fraud"), "event_dt", "report_dt") == sorted([(row(10, new)[0], new), (row(13, old)[0], old), (row(13, new)[0], new)], key=repr)
    with pytest.raises(ValueError):
        wh.replace_days("rep_fraud", fresh, [dt.date(2024, 5, 10)])


def test_refreshing_a_window_twice_changes_nothing(spark, small, scratch):
    wh = Warehouse(spark, scratch)
    reporting.run_ingest(wh, RunInputs(spark, small), CLOCK, seed=True)
    seen = []
    for _ in range(2):
        reporting.refresh_report(wh, CLOCK, window=(dt.datetime(2024, 5, 3), dt.datetime(2024, 5, 6)))
        seen.append((rows(wh.read("dwh_dim_fraud")), rows(wh.read("rep_fraud"))))
    assert seen[0] == seen[1] and all(seen[0])


def test_refresh_without_facts_leaves_the_report_alone(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.create_tables()
    wh.append("rep_fraud", spark.createDataFrame([(ts("2024-05-10 10:00:00"), "P", "X", "1", "t", CLOCK)], schemas.FRAUD_REPORT))
    before = rows(wh.read("rep_fraud"))
    assert reporting.refresh_report(wh, CLOCK) is None
    assert rows(wh.read("rep_fraud")) == before and wh.is_empty("dwh_dim_fraud")


def transactions(spark, *records):
    return spark.createDataFrame([(i, d, "1", "C", "PAYMENT", "SUCCESS", "T", f) for i, d, f in records], ", ".join(f"{c} string" for c in COLS))


def test_batches_in_parts_replayed_and_without_dates(spark, scratch):
    early, late = (name for name, _ in FILES)
    files = spark.createDataFrame(FILES, "file_name string, file_date_computed date")
    wh = Warehouse(spark, scratch)
    wh.create_tables()
    batches = [
        transactions(spark, ("1", None, late), (None, "2024-05-04 01:00:00", late), ("3", "bad", late)),
        transactions(spark, (None, "2024-05-04 02:00:00", late), ("4", "bad", late)),
        transactions(spark, ("1", "2024-05-03 10:00:00", early)),
    ]
    for n, batch in enumerate(batches):
        for _ in range(2):
            changed = incremental.load_transactions_batch(wh, batch, files, f"run-{n}")
            assert changed  # a replay reports its days again
    assert rows(wh.read("dwh_fact_transactions"), "trans_id", "trans_date") == sorted(
        [("1", ts("2024-05-03 10:00:00")), (None, ts("2024-05-04 01:00:00")), (None, ts("2024-05-04 02:00:00"))], key=repr)
    assert spark.read.parquet(f"{scratch}/{incremental.QUARANTINE_TABLE}").count() == 2


def test_upsert_keeps_one_row_per_target_row(spark):
    day = dt.date(2024, 1, 1)
    target = spark.createDataFrame([("a", "1", day, None), ("a", "1", day, None), (None, "9", day, None)], "id string, phone string, create_dt date, update_dt date")
    extract = spark.createDataFrame([("a", "2"), ("a", "2"), ("b", "3")], "id string, phone string")
    now = dt.date(2024, 5, 15)
    got = rows(scd1.upsert(target, extract, "id", ["phone"], now))
    assert got == sorted([("a", "2", day, now), ("a", "2", day, now), (None, "9", day, None), ("b", "3", now, None)], key=repr)
