"""Recovery of the sales that the live join lost because order and line arrived too far apart.

A batch is what arrived on one UTC day. Its orders are kept for lines that come
later, and its lines without an order wait for theirs, however long that takes.
Both are stored by day and by a bucket of the order id, so a batch reads its own
input and those buckets that may hold partners. What a batch stores follows from
its input and from earlier batches alone: applying one again changes nothing.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storepulse import schemas
from storepulse.functions import columns as C
from storepulse.operators import sales
from storepulse.plans.refresh import on_day
from storepulse.sources import sinks

REPORT = "batch_date date, dt date, lines long, orders long, order_last long"
ORDERS = "id string, order_status string, create_time string, user_id string, create_date date, arrival_ts timestamp"
LINES = "id string, order_id string, sku_id string, sku_name string, order_price double, arrival_ts timestamp"
BUCKETS = 16


def _bucket(order_id: str):
    return F.pmod(F.xxhash64(order_id), F.lit(BUCKETS)).cast("int")


def _keep(rows: DataFrame, store: str, name: str, day: dt.date, order_id: str) -> None:
    """Store a batch's rows for later partners, replacing what an earlier attempt at the batch has stored."""
    placed = rows.withColumn("key_bucket", _bucket(order_id)).repartition("key_bucket")
    placed.write.mode("overwrite").partitionBy("key_bucket").parquet(os.path.join(store, name, f"batch_date={day}"))


def _kept(spark: SparkSession, store: str, name: str, schema: str, before: dt.date, partners: DataFrame, order_id: str) -> DataFrame:
    """Rows of earlier batches in the buckets where ``partners`` may find theirs."""
    buckets = [r[0] for r in partners.select(_bucket(order_id)).distinct().collect()]
    table = sinks.read_table(spark, os.path.join(store, name), StructType.fromDDL(f"{schema}, batch_date date, key_bucket int"))
    return table.where((F.col("batch_date") < F.lit(before)) & F.col("key_bucket").isin(buckets)).drop("batch_date", "key_bucket")


def apply_day(spark: SparkSession, store: str, day: dt.date, orders: DataFrame, lines: DataFrame, users: DataFrame, as_of: str) -> None:
    """Add the late sales completed on ``day`` to the sale table in ``store``.

    ``orders`` and ``lines`` are the records that arrived on that day. A sale
    belongs to the day on which the later of its two records arrived.
    """
    orders = orders.select(*StructType.fromDDL(ORDERS).names)
    lines = lines.select(*StructType.fromDDL(LINES).names)
    alone = lines.join(orders.select(F.col("id").alias("order_id")), "order_id", "left_anti").select(*lines.columns).persist()
    try:
        earlier = _kept(spark, store, "orders", ORDERS, day, alone, "order_id")
        waiting = _kept(spark, store, "waiting_lines", LINES, day, orders, "id")
        found = sales.late_pairs(orders, lines).union(sales.late_pairs(earlier, alone)).union(sales.late_pairs(orders, waiting)).persist()
        try:
            rows = sales.enrich_sales(found, users, as_of).select(*schemas.SALE_DETAIL_COLUMNS)
            sinks.upsert_partitions(spark, rows, os.path.join(store, "sale_detail"), ["order_detail_id"], "dt", [])
            _keep(orders, store, "orders", day, "id")
            _keep(alone.join(earlier.select(F.col("id").alias("order_id")), "order_id", "left_anti"), store, "waiting_lines", day, "order_id")
            report = found.groupBy(F.col("create_date").alias("dt")).agg(
                F.count("*").alias("lines"),
                F.count_distinct("order_id").alias("orders"),
                F.count_if(F.col("order_arrival_ts") > F.col("line_arrival_ts")).alias("order_last"),
            )
            report.coalesce(1).write.mode("overwrite").parquet(os.path.join(store, "reports", f"batch_date={day}"))
        finally:
            found.unpersist()
    finally:
        alone.unpersist()


def recover(spark: SparkSession, store: str, orders: DataFrame, lines: DataFrame, users: DataFrame, as_of: str) -> DataFrame:
    """Apply all days that ``store`` doesn't hold yet, in order; return what each day recovered.

    ``store`` holds the sale table of the live join. Columns: ``batch_date``,
    the sales' day ``dt``, ``lines``, their ``orders``, and ``order_last``, the
    sales whose order came after the line.
    """
    arrived = C.utc_date(C.epoch_ms("arrival_ts")).alias("day")
    for day in sorted(r["day"] for r in orders.select(arrived).union(lines.select(arrived)).distinct().collect()):
        if not sinks.is_present(spark, os.path.join(store, "reports", f"batch_date={day}", "_SUCCESS")):
            of_day = on_day("arrival_ts", day)
            apply_day(spark, store, day, orders.where(of_day), lines.where(of_day), users, as_of)
    return sinks.read_table(spark, os.path.join(store, "reports"), StructType.fromDDL(REPORT))
