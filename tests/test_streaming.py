"""The streaming ingest on hand-built deliveries: arrival order and replays do not change the facts."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from cardwatch import schemas
from cardwatch.plans.warehouse import Warehouse
from cardwatch.streaming import incremental
from tests.conftest import rows

COLS = [*schemas.TRANSACTION_FEED_COLUMNS, "file_name"]


def delivery(folder, name, records, arrived):
    table = pa.table({c: [r[i] for r in records] for i, c in enumerate(COLS)},
                     schema=pa.schema([(c, pa.string()) for c in COLS]))
    path = os.path.join(folder, f"{name}.parquet")
    pq.write_table(table, path)
    t = arrived.replace(tzinfo=dt.timezone.utc).timestamp()
    os.utime(path, (t, t))


def test_later_arrival_of_an_earlier_delivery_wins(spark, scratch):
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    txt, csv = "transactions_03052024.txt", "transactions_03052024.csv"
    delivery(src, txt, [("1", "2024-05-03 10:00:00", "5,00", "C", "PAYMENT", "SUCCESS", "T", txt),
                        ("2", "2024-05-02 09:00:00", "7", "C", "PAYMENT", "SUCCESS", "T", txt),
                        (None, "2024-05-03 11:00:00", "1", "C", "PAYMENT", "SUCCESS", "T", txt)],
             dt.datetime(2024, 5, 4, 2, 0))
    delivery(src, csv, [("1", "2024-05-03 10:00:00", "9.00", "C", "PAYMENT", "SUCCESS", "T", csv),
                        ("3", "2024-05-03 12:00:00", "n/a", "C", "PAYMENT", "SUCCESS", "T", csv)],
             dt.datetime(2024, 5, 4, 3, 0))
    files = spark.createDataFrame([(txt, dt.date(2024, 5, 3)), (csv, dt.date(2024, 5, 3))],
                                  "file_name string, file_date_computed date")
    history = spark.createDataFrame([], schemas.TERMINAL_HISTORY)
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    checkpoint = os.path.join(scratch, "cp")
    for _ in range(2):
        incremental.run_incremental_ingest(wh, {"transactions": src}, checkpoint, files, history)
    got = rows(wh.read("dwh_fact_transactions"), "trans_id", "amt")
    assert [(i, str(a)) for i, a in got] == [("1", "9.00"), ("2", "7.00"), (None, "1.00")]
    quarantined = spark.read.parquet(os.path.join(scratch, "wh", incremental.QUARANTINE_TABLE))
    assert rows(quarantined, "transaction_id", "reason") == [("3", "bad_amount")]


def test_stored_days_that_only_gain_rows_are_not_written_again(spark, scratch):
    first, second = "transactions_03052024.txt", "transactions_04052024.txt"
    files = spark.createDataFrame([(first, dt.date(2024, 5, 3)), (second, dt.date(2024, 5, 4))],
                                  "file_name string, file_date_computed date")
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    wh.create_tables()

    def load(name, records, batch_id):
        batch = spark.createDataFrame([(i, at, "5,00", "C", "PAYMENT", "SUCCESS", "T", name) for i, at in records],
                                      incremental.feed_schema("transactions"))
        return incremental.load_transactions_batch(wh, batch, files, batch_id)

    def data_files():
        return {f for _, _, found in os.walk(wh.current_path("dwh_fact_transactions")) for f in found if f.endswith(".parquet")}

    load(first, [("1", "2024-05-03 10:00:00"), (None, None)], "a-0")
    before = data_files()
    late = [("1", "2024-05-03 10:00:00"), ("2", "2024-05-03 11:00:00"), ("3", "2024-05-04 11:00:00")]
    for _ in range(2):
        # The second time is a replay, as after a stop.
        assert load(second, late, "a-1") == [dt.date(2024, 5, 3), dt.date(2024, 5, 4)]
        assert before < data_files()
        got = rows(wh.read("dwh_fact_transactions", lineage=True), "trans_id", "file_name")
        assert got == [("1", first), ("2", second), ("3", second), (None, first)]
