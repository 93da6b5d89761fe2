"""Views and SQL functions registered for SQL users."""

from __future__ import annotations

import datetime as dt

from starhouse.plans import shop, sql_surface
from starhouse.session import Tables


def test_views_answer_like_the_jobs(spark, sf001):
    names = sql_surface.register_views(spark, sf001)
    assert "sales_by_store" in names
    via_sql = spark.sql("SELECT * FROM sales_by_store")
    direct = shop.sales_by_store(Tables(spark, sf001))
    assert via_sql.exceptAll(direct).count() == 0 and direct.exceptAll(via_sql).count() == 0


def test_sql_functions(spark):
    sql_surface.register_functions(spark)
    row = spark.sql("SELECT date_key(TIMESTAMP_NTZ'2017-02-14 10:00:00') AS k, "
                    "month_last_day(TIMESTAMP_NTZ'2017-02-14 10:00:00') AS d, capitalize_word('aNNA') AS c, "
                    "epoch_ms_to_second(1542462343796) AS t").collect()[0]
    assert (row.k, row.d, row.c, row.t) == (20170214, dt.date(2017, 2, 28), "Anna", dt.datetime(2018, 11, 17, 13, 45, 43))
