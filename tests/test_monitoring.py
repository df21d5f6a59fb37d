"""Monitoring views: the daily active-card estimate and the backfilled history."""

import datetime as dt

from pyspark.sql import functions as F

from cardwatch import jobs, schemas
from cardwatch.operators import scd2
from cardwatch.operators.monitoring import approx_daily_active_cards, master_data_problems
from tests.conftest import rows


def test_active_card_estimate_is_within_five_percent(spark, data_root):
    folder = f"{data_root}/sf0.01"
    facts = jobs._plan(spark, folder)[1].new_facts_only
    exact = {r[0]: r[1] for r in facts.filter(F.col("trans_date").isNotNull() & F.col("card_num").isNotNull())
             .groupBy(F.to_date("trans_date")).agg(F.countDistinct("card_num")).collect()}
    est = {r["trans_day"]: r["active_cards"] for r in jobs.daily_active_cards(spark, folder).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
    doubled = facts.unionByName(facts)
    again = {r["trans_day"]: r["active_cards"] for r in approx_daily_active_cards(doubled).collect()}
    assert again == est


def test_backfill_equals_merges_in_date_order(spark, small):
    got = jobs.backfilled_history(spark, small)
    feed = spark.read.parquet(f"{small}/feed_terminals.parquet")
    files = scd2.snapshot_files_from_feed(feed)
    days = sorted(r[0] for r in files.select("file_date_computed").collect())
    snaps = scd2.snapshots_from_feed(feed, files)
    h = spark.createDataFrame([], schemas.TERMINAL_HISTORY)
    for d in days:
        h = scd2.merge_snapshot(h, snaps.filter(F.col("snapshot_date") == F.lit(d)).drop("snapshot_date"), d).checkpoint()
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, h.collect()), key=repr)
    assert days[0] < dt.date(2024, 5, 1)
    assert scd2.history_violations(got).count() == 0


def test_master_data_problems(spark):
    cards = spark.createDataFrame([("1", "A"), ("1", "A"), ("2", None), ("3", "Z"), (None, "Z"), (None, "Z"), (None, "A")], "card_num string, account string")
    accounts = spark.createDataFrame([("A", "K"), ("B", None), ("B", "K"), (None, "?")], "account string, client string")
    clients = spark.createDataFrame([("K",), ("K",), ("K",), (None,), (None,)], "client_id string")
    assert rows(master_data_problems(cards, accounts, clients)) == sorted([
        ("repeated_card", "1", 2), ("repeated_account", "B", 2), ("repeated_client", "K", 3),
        ("card_without_account", "2", 1), ("card_without_account", "3", 1), ("card_without_account", None, 2),
        ("account_without_client", "B", 1), ("account_without_client", None, 1)], key=repr)
