"""Warehouse tables: versions, appends, defaults and seeding."""

import datetime as dt

from cardwatch import schemas
from cardwatch.plans.warehouse import Warehouse
from tests.conftest import rows


def test_publish_switches_only_after_a_complete_write(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.create_tables()
    assert wh.is_empty("dwh_dim_terminals_hist")
    h = spark.createDataFrame([("T1", "POS", "A", "x", dt.datetime(2021, 3, 1), schemas.OPEN_END, 0)], schemas.TERMINAL_HISTORY)
    wh.publish("dwh_dim_terminals_hist", h)
    fs, p = wh._fs(f"{scratch}/dwh_dim_terminals_hist/v=9")
    fs.mkdirs(p)
    assert rows(wh.read("dwh_dim_terminals_hist")) == rows(h)


def test_append_with_defaults(spark, scratch):
    wh = Warehouse(spark, scratch)
    rows_in = spark.createDataFrame([("T1", "POS", None, "x", dt.datetime(2024, 5, 1))],
                                    "terminal_id string, terminal_type string, terminal_city string, "
                                    "terminal_address string, effective_from timestamp_ntz")
    wh.append_with_defaults("dwh_dim_terminals_hist", rows_in)
    wh.append_with_defaults("dwh_dim_terminals_hist", rows_in)
    assert rows(wh.read("dwh_dim_terminals_hist"), "effective_to", "deleted_flg") == [(schemas.OPEN_END, 0)] * 2


def test_seed_only_empty_tables(spark, scratch):
    wh = Warehouse(spark, scratch)
    types = spark.createDataFrame(schemas.FRAUD_TYPES, schemas.FRAUD_TYPE_TABLE)
    assert wh.seed_if_empty({"meta_fraud_types": types}) == {"meta_fraud_types": True}
    assert wh.seed_if_empty({"meta_fraud_types": types}) == {"meta_fraud_types": False}
    assert wh.read("meta_fraud_types").count() == 4
