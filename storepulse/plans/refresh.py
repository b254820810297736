"""Daily upkeep of the stored tables from each day's new input alone.

A batch is the input received on one UTC day. Its records are published to
their topics, and the daily-active, order and user tables take them from there
by upserts that touch only the partitions concerned. Every stored row carries
the batch that added its key and the batch that wrote it, so the report of a
batch can be worked out again after a failure. A report is kept when all three
tables are up to date; a batch that has one is not applied again.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storepulse.functions import columns as C
from storepulse.operators import activity, changes, logs, sales
from storepulse.sources import sinks

REPORT = "table_name string, batch_date date, inserted long, replaced long"
USER_BUCKETS = 16


def _quarantine(store: str, day: dt.date, name: str, rows: DataFrame) -> None:
    sinks.write_partitions(rows.withColumn("batch_date", F.lit(day)), os.path.join(store, "rejects", name), ["batch_date"])


def _published(spark: SparkSession, store: str, kind: str, day: dt.date, topic: str, schema: str) -> DataFrame:
    """One topic of one day. Only its folder is read."""
    folder = os.path.join(store, kind, f"batch_date={day}", f"topic={topic}")
    return sinks.read_table(spark, folder, StructType.fromDDL(schema)).withColumn("topic", F.lit(topic))


def _apply(
    spark: SparkSession, store: str, name: str, day: dt.date, rows: DataFrame, keys: Sequence[str], home: str, order: Sequence[Column], **kw
) -> tuple[int, int]:
    """Upsert a batch into a table; the keys it added and those whose rows it replaced."""
    path = os.path.join(store, name)
    marked = rows.withColumns({"added": F.lit(day), "changed": F.lit(day)}).persist()
    try:
        homes = [r[0] for r in marked.select(home).distinct().collect()]
        table = sinks.upsert_partitions(spark, marked, path, keys, home, order, least=["added"], newer_wins=False, **kw)
        now = table.where(F.col(home).isin(homes) & (F.col("changed") == F.lit(day)))
        added = F.count_if(F.col("added") == F.lit(day))
        return tuple(now.agg(added, F.count("*") - added).first()) if homes else (0, 0)
    finally:
        marked.unpersist()


LOG_MESSAGE = "seq long, value string, received_at timestamp"
CHANGE_MESSAGE = "seq long, row_pos int, value string, arrival_ts timestamp"


def apply_logs(spark: SparkSession, store: str, day: dt.date, app_logs: DataFrame) -> tuple[int, int]:
    """Publish a day's app logs and bring the daily-active table up to date from the startup topic."""
    messages = logs.stamped_messages(app_logs).drop("log_date").withColumn("batch_date", F.lit(day))
    sinks.write_partitions(messages, os.path.join(store, "log_topics"), ["batch_date", "topic"])
    startups, _, no_device = logs.split_records(logs.read_messages(_published(spark, store, "log_topics", day, logs.STARTUP, LOG_MESSAGE)))
    _quarantine(store, day, "startups", no_device)
    first = activity.first_startups(startups).select(*activity.DAU_COLUMNS)
    return _apply(spark, store, "daily_active_devices", day, first, ["log_date", "mid"], "log_date", [F.col("ts"), F.col("seq")], latest=False)


def publish_changes(store: str, day: dt.date, db_changes: DataFrame) -> None:
    """Publish a day's database changes; after-images that can't be read are set aside."""
    records, rejects = changes.change_ingest(db_changes)
    sinks.write_partitions(records.withColumn("batch_date", F.lit(day)), os.path.join(store, "change_topics"), ["batch_date", "topic"])
    _quarantine(store, day, "after_images", rejects)


def apply_orders(spark: SparkSession, store: str, day: dt.date) -> tuple[int, int]:
    """Bring the order table up to date from a day's order topic."""
    images = changes.published_images(_published(spark, store, "change_topics", day, changes.ORDER_INFO, CHANGE_MESSAGE), changes.ORDER_INFO)
    _quarantine(store, day, "orders", changes.order_rejects(images))
    return _apply(spark, store, "order_table", day, changes.order_records_from_images(images), ["id"], "create_date", [F.col("seq")], moving=True)


def apply_users(spark: SparkSession, store: str, day: dt.date) -> tuple[int, int]:
    """Bring the user dimension up to date from a day's user topic."""
    images = changes.published_images(_published(spark, store, "change_topics", day, changes.USER_INFO, CHANGE_MESSAGE), changes.USER_INFO)
    _quarantine(store, day, "users", changes.user_rejects(images))
    latest = sales.user_dimension(changes.user_records_from_images(images)).withColumn("bucket", F.pmod(F.xxhash64("id"), F.lit(USER_BUCKETS)))
    return _apply(spark, store, "user_dimension", day, latest, ["id"], "bucket", [F.col("seq"), F.col("row_pos")])


def apply_day(spark: SparkSession, store: str, day: dt.date, app_logs: DataFrame, db_changes: DataFrame) -> None:
    """Bring the tables in ``store`` up to date with the input received on ``day``.

    ``app_logs`` and ``db_changes`` hold the new input of that day only. A row
    that its table ranks behind the stored one changes nothing. The tables
    don't depend on each other, so their Spark jobs run side by side.
    """
    with ThreadPoolExecutor(3) as pool:
        devices = pool.submit(apply_logs, spark, store, day, app_logs)
        publish_changes(store, day, db_changes)
        orders = pool.submit(apply_orders, spark, store, day)
        users = pool.submit(apply_users, spark, store, day)
        done = {"daily_active_devices": devices.result(), "order_table": orders.result(), "user_dimension": users.result()}
    report = spark.createDataFrame([(name, day, *counts) for name, counts in done.items() if any(counts)], REPORT)
    report.coalesce(1).write.mode("overwrite").parquet(os.path.join(store, "reports", f"batch_date={day}"))


def is_applied(spark: SparkSession, store: str, day: dt.date) -> bool:
    """Whether all tables hold the batch of ``day``."""
    return sinks.is_present(spark, os.path.join(store, "reports", f"batch_date={day}", "_SUCCESS"))


def refresh(spark: SparkSession, store: str, app_logs: DataFrame, db_changes: DataFrame) -> DataFrame:
    """Apply all days of input that the tables in ``store`` don't hold yet, in order; return the reports of all batches.

    Columns: ``table_name``, ``batch_date``, ``inserted``, ``replaced`` and
    ``stored``, the table's rows after the batch.
    """
    received, arrived = C.utc_date(C.epoch_ms("received_at")), C.utc_date(C.epoch_ms("arrival_ts"))
    days = app_logs.select(received.alias("day")).union(db_changes.select(arrived.alias("day"))).distinct()
    for day in sorted(r["day"] for r in days.collect()):
        if not is_applied(spark, store, day):
            apply_day(spark, store, day, app_logs.where(on_day("received_at", day)), db_changes.where(on_day("arrival_ts", day)))
    return reports(spark, store)


def on_day(column: str, day: dt.date) -> Column:
    """A range of instants, which reaches the Parquet scan, where a computed date would not."""
    start = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
    return (F.col(column) >= F.lit(start)) & (F.col(column) < F.lit(start + dt.timedelta(days=1)))


def reports(spark: SparkSession, store: str) -> DataFrame:
    """What each applied batch added and replaced in each table."""
    found = sinks.read_table(spark, os.path.join(store, "reports"), StructType.fromDDL(REPORT))
    return found.withColumn("stored", F.sum("inserted").over(Window.partitionBy("table_name").orderBy("batch_date")))
