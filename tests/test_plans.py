"""Physical plans of the reporting path: pruned fact scans, partitioned windows, no pair joins."""

import datetime as dt
import re
from decimal import Decimal

from cardwatch import jobs, schemas
from cardwatch.plans.ingest import plan_ingest


def test_typing_a_feed_does_not_shuffle_its_rows(spark):
    name = "transactions_01052024.txt"
    empty = {c: spark.createDataFrame([], f"{', '.join(f'{x} string' for x in columns)}, file_name string")
             for c, columns in schemas.FEED_COLUMNS.items()}
    feed = empty["transactions"].union(spark.createDataFrame(
        [("1", "2024-05-01 10:00:00", "1,50", "C", "PAYMENT", "SUCCESS", "T", name)], empty["transactions"].schema))
    listing = spark.createDataFrame([(name, 10, dt.datetime(2024, 5, 2))], schemas.LANDING_LISTING)
    plan = plan_ingest(listing, spark.createDataFrame([], schemas.FILE_LOG), feed, empty["passport_blacklist"], empty["terminals"],
                       spark.createDataFrame([], schemas.TERMINAL_HISTORY), None, dt.datetime(2024, 5, 15))
    assert [r["trans_id"] for r in plan.typed.collect()] == ["1"]
    assert "hashpartitioning" not in plan.typed._jdf.queryExecution().executedPlan().toString()


def test_the_window_ledger_is_worked_out_once(spark, small):
    _, facts, rows = jobs._window_ledger(spark, small)
    assert rows.count() > 0 and all("/dwh_dim_fraud/" in f for f in rows.inputFiles())
    assert all("/dwh_fact_transactions/" in f for f in facts.inputFiles())


def test_an_ingest_names_its_deliveries_to_parquet(spark, small):
    plan = jobs._plan(spark, small)[1].typed._jdf.queryExecution().executedPlan().toString()
    assert "In(file_name" in plan
