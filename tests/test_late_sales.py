"""Sales whose order and line arrive far apart reach the sale table; all records are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from compare import rows_of_spark
from storepulse import schemas
from storepulse.operators import sales
from storepulse.plans import late_sales
from storepulse.sources import sinks

START = dt.datetime(2024, 5, 1, 12)
AS_OF = "2024-05-15"
DAYS = [dt.date(2024, 5, d) for d in range(1, 5)]


def after(hours):
    return START + dt.timedelta(hours=hours)


ORDERS = [("in time", 0), ("line late", 0), ("order late", 25), ("same day", 0), ("two lines", 0), ("much later", 80), ("no line", 1)]
LINES = [
    ("a", "in time", 0.01), ("b", "line late", 25), ("c", "order late", 0), ("d", "same day", 2), ("e", "two lines", 0.01), ("f", "two lines", 50),
    ("g", "two lines", 51), ("h", "much later", 0), ("i", "never comes", 0),
]


def inputs(spark):
    orders = [(i, "1001", "2024-05-01 11:00:00", "u", dt.date(2024, 5, 1), after(h)) for i, h in ORDERS]
    lines = [(i, order, "s", "Red phone", 2.0, after(h)) for i, order, h in LINES]
    users = spark.createDataFrame([("u", "x", "1", "2000-01-01", "F", "changes")], ", ".join(f"{c} string" for c in sales.RESOLVED_COLUMNS))
    return spark.createDataFrame(orders, late_sales.ORDERS), spark.createDataFrame(lines, late_sales.LINES), users


def test_pairs_any_time_apart_are_recovered_once(spark, tmp_path):
    store, (orders, lines, users) = str(tmp_path), inputs(spark)
    table = f"{store}/sale_detail"
    sinks.overwrite_table(spark, sales.sale_detail(orders, lines, users, AS_OF).select(*schemas.SALE_DETAIL_COLUMNS), table, "dt")
    live = {r[0] for r in spark.read.parquet(table).select("order_detail_id").collect()}
    assert live == {"a", "e"}

    found = {r["batch_date"]: (r["lines"], r["orders"], r["order_last"]) for r in late_sales.recover(spark, store, orders, lines, users, AS_OF).collect()}
    assert found == {DAYS[0]: (1, 1, 0), DAYS[1]: (2, 2, 1), DAYS[2]: (2, 1, 0), DAYS[3]: (1, 1, 1)}
    full = rows_of_spark(sales.sale_detail(orders, lines, users, AS_OF, None).select(*schemas.SALE_DETAIL_COLUMNS))
    stored = lambda: rows_of_spark(spark.read.parquet(table).select(*schemas.SALE_DETAIL_COLUMNS))
    assert stored() == full

    reports = rows_of_spark(late_sales.recover(spark, store, orders, lines, users, AS_OF))
    for day in (DAYS[1], DAYS[0]):  # once more, and out of order
        on_day = F.to_date("arrival_ts") == F.lit(day)
        late_sales.apply_day(spark, store, day, orders.where(on_day), lines.where(on_day), users, AS_OF)
    assert stored() == full
    assert rows_of_spark(late_sales.recover(spark, store, orders, lines, users, AS_OF)) == reports
