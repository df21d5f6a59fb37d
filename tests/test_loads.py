"""Typing, quarantine and first-delivery-wins loads."""

import datetime as dt
from decimal import Decimal

from cardwatch import schemas
from cardwatch.operators import loads
from tests.conftest import rows

D1, D3 = dt.date(2024, 5, 1), dt.date(2024, 5, 3)


def feed(spark, data):
    return spark.createDataFrame(data, ", ".join(f"{c} string" for c in [*schemas.TRANSACTION_FEED_COLUMNS, "file_name"]))


def files(spark, entries):
    return spark.createDataFrame(entries, "file_name string, file_date_computed date")


def test_typing_keeps_text_and_reads_both_separators(spark):
    f = feed(spark, [
        ("007", "2024-05-01 10:00:00", "10,50", "C1", "PAYMENT", "SUCCESS", "T1", "a.txt"),
        ("008", "2024-05-01 10:00:01", "10.50", "C1 ", "payment", "REJECT", None, "a.txt"),
        ("009", "01.05.2024 10:00:00", "1", "C1", "PAYMENT", "SUCCESS", "T1", "a.txt"),
        ("010", "2024-05-01 10:00:00", "n/a", "C1", "PAYMENT", "SUCCESS", "T1", "a.txt"),
        ("011", "bad", "n/a", "C1", "PAYMENT", "SUCCESS", "T1", "a.txt"),
        (None, None, None, None, None, None, None, "a.txt"),
        ("012", "2024-05-01 10:00:00", "1", "C1", "PAYMENT", "SUCCESS", "T1", "rejected.txt"),
    ])
    fl = files(spark, [("a.txt", D1)])
    typed = loads.typed_transactions(f, fl)
    assert rows(typed, "trans_id", "amt", "card_num", "oper_type") == [
        ("007", Decimal("10.50"), "C1", "PAYMENT"), ("008", Decimal("10.50"), "C1 ", "payment"),
        (None, None, None, None),
    ]
    q = loads.quarantined_transactions(f, fl)
    assert rows(q, "transaction_id", "reason") == [("009", "bad_date"), ("010", "bad_amount"), ("011", "bad_date")]


def _typed_rows(spark, data):
    schema = "trans_id string, trans_date timestamp_ntz, card_num string, oper_type string, amt decimal(14,2), " \
             "oper_result string, terminal string, file_name string"
    return spark.createDataFrame(data, schema)


def test_first_delivery_wins_by_date_then_name(spark):
    t = dt.datetime(2024, 5, 3, 10)
    typed = _typed_rows(spark, [
        ("1", t, "C", "PAYMENT", Decimal("5"), "SUCCESS", "T", "transactions_03052024.txt"),
        ("1", t, "C", "PAYMENT", Decimal("9"), "SUCCESS", "T", "transactions_03052024.csv"),
        ("2", t, "C", "PAYMENT", Decimal("1"), "SUCCESS", "T", "transactions_03052024.txt"),
        ("2", t, "C", "PAYMENT", Decimal("1"), "SUCCESS", "T", "transactions_03052024.txt"),
        ("3", t, "C", "PAYMENT", Decimal("1"), "SUCCESS", "T", "transactions_01052024.txt"),
        ("3", t, "C", "PAYMENT", Decimal("2"), "SUCCESS", "T", "transactions_03052024.csv"),
        (None, t, "C", "PAYMENT", Decimal("1"), "SUCCESS", "T", "transactions_01052024.txt"),
        (None, t, "C", "PAYMENT", Decimal("1"), "SUCCESS", "T", "transactions_03052024.txt"),
    ])
    fl = files(spark, [("transactions_01052024.txt", D1), ("transactions_03052024.csv", D3),
                       ("transactions_03052024.txt", D3)])
    got = rows(loads.append_transactions(typed, fl), "trans_id", "amt", "file_name")
    assert got == sorted([
        ("1", Decimal("9.00"), "transactions_03052024.csv"),
        ("2", Decimal("1.00"), "transactions_03052024.txt"),
        ("2", Decimal("1.00"), "transactions_03052024.txt"),
        ("3", Decimal("1.00"), "transactions_01052024.txt"),
        (None, Decimal("1.00"), "transactions_01052024.txt"),
        (None, Decimal("1.00"), "transactions_03052024.txt"),
    ], key=repr)
    deduped = loads.append_transactions(typed, fl, dedupe_batch=True)
    assert deduped.filter("trans_id = '2'").count() == 1
    # Hashing whole rows would hold a task's input in memory.
    assert "Aggregate" not in deduped._jdf.queryExecution().optimizedPlan().toString()
    stored = spark.createDataFrame([("1",), ("2",)], "trans_id string")
    again = rows(loads.append_transactions(typed, fl, stored=stored), "trans_id")
    assert again == [("3",), (None,), (None,)]


def test_blacklist_keeps_first_listing(spark):
    # Passport numbers below are made up for the test.
    bl = spark.createDataFrame([
        ("2024-05-01", "1111 222222", "passport_blacklist_01052024.xlsx"),
        ("2024-05-01 00:00:00", "1111 222222", "passport_blacklist_02052024.xlsx"),
        ("2024-05-02", "3333 444444", "passport_blacklist_02052024.xlsx"),
        ("2024-05-03", "3333 444444", "passport_blacklist_02052024.xlsx"),
        ("garbage", "5555 666666", "passport_blacklist_02052024.xlsx"),
        ("2024-05-02", None, "passport_blacklist_02052024.xlsx"),
    ], "date string, passport string, file_name string")
    fl = files(spark, [("passport_blacklist_01052024.xlsx", D1), ("passport_blacklist_02052024.xlsx", dt.date(2024, 5, 2))])
    got = rows(loads.append_blacklist(bl, fl), "passport_num", "entry_dt")
    assert got == sorted([
        ("1111 222222", dt.date(2024, 5, 1)), ("3333 444444", dt.date(2024, 5, 2)),
        ("3333 444444", dt.date(2024, 5, 3)), (None, dt.date(2024, 5, 2)),
    ], key=repr)


def test_new_facts_are_not_shuffled_to_find_repeated_deliveries(spark):
    t = dt.datetime(2024, 5, 3, 10)
    typed = _typed_rows(spark, [("1", t, "C", "PAYMENT", Decimal("5"), "SUCCESS", "T", name) for name in ("b.txt", "a.txt")])
    new = loads.append_transactions(typed, files(spark, [("a.txt", D3), ("b.txt", D1)]), stored=typed.select("trans_id").limit(0))
    assert rows(new, "trans_id", "file_name") == [("1", "b.txt")]
    assert "hashpartitioning" not in new._jdf.queryExecution().executedPlan().toString()


def test_stored_ids_are_found_among_arriving_ones(spark, scratch):
    spark.createDataFrame([(str(i),) for i in range(0, 100, 2)] + [(None,)], "trans_id string").write.parquet(f"{scratch}/facts")
    arriving = spark.createDataFrame([("2", 0), ("2", 1), ("3", 0), (None, 0), ("98", 1)], "trans_id string, _rank int")
    known = loads.stored_before(arriving, spark.read.parquet(f"{scratch}/facts"))
    assert {r[0] for r in known.collect()} == {"2", "98"}
