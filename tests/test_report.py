"""Report window choice, report rows and the replacement of one window."""

import datetime as dt

from pyspark.sql import functions as F

from cardwatch import schemas
from cardwatch.plans.reporting import replace_report_window
from cardwatch.plans.warehouse import Warehouse
from tests.conftest import rows, ts

REQ = "request_id int, is_active string, start_dt string, end_dt string"


def test_replace_window_keeps_other_days_and_empties_the_window(spark, scratch):
    wh = Warehouse(spark, scratch)
    old = dt.datetime(2021, 3, 1, 6)
    wh.append("rep_fraud", spark.createDataFrame([
        (ts("2021-03-01 10:00:00"), "P", "X", "1", "t", old), (ts("2021-03-02 10:00:00"), "P", "X", "1", "t", old),
        (ts("2021-03-02 23:00:00"), "P", "X", "1", "t", old), (ts("2021-03-03 10:00:00"), "P", "X", "1", "t", old),
        (None, "P", "X", "1", "t", old),
    ], schemas.FRAUD_REPORT))
    nothing = spark.createDataFrame([], schemas.FRAUD_REPORT)
    replace_report_window(wh, nothing, ts("2021-03-02 00:00:00"), ts("2021-03-02 12:00:00"))
    got = rows(wh.read("rep_fraud"), "event_dt")
    assert got == sorted([(ts("2021-03-01 10:00:00"),), (ts("2021-03-02 23:00:00"),), (ts("2021-03-03 10:00:00"),),
                          (None,)], key=repr)
    fresh = spark.createDataFrame([(ts("2021-03-03 11:00:00"), "P", "X", "1", "t", old + dt.timedelta(days=1))],
                                  schemas.FRAUD_REPORT)
    replace_report_window(wh, fresh, ts("2021-03-03 00:00:00"), ts("2021-03-04 00:00:00"))
    assert rows(wh.read("rep_fraud").filter(F.to_date("event_dt") == F.lit(dt.date(2021, 3, 3))), "event_dt") == \
        [(ts("2021-03-03 11:00:00"),)]
    assert wh.read("rep_fraud").count() == 4
