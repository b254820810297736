"""Batch jobs: each reads the raw tables under ``base`` and returns a DataFrame.

Every job takes ``(spark, base, ...)`` where ``base`` is the folder holding
the raw Parquet tables; day, keyword and paging parameters have defaults so
a job can be run as is. Jobs that maintain a stored table write it under the
session's checkpoint folder (see ``sources.sinks.table_location``), upserting
by key, and return the table as read back.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storepulse import schemas
from storepulse.functions import columns as C
from storepulse.operators import activity, alerts, approx, buyers, changes, graph, logs, models, orders, postings, predictions, revenue, sales, search
from storepulse.plans import late_sales as recovery
from storepulse.plans import refresh, reports
from storepulse.sources import database, sinks, tables

DAY = "2024-05-07"
AS_OF = "2024-05-15"
KEYWORD = "old"

# Raw inputs each maintained table is built from, and its stored schema.
_STORED = {
    "daily_active_devices": (
        ["app_logs"],
        "log_date date, mid string, uid string, appid string, area string, os string, ch string, type string, "
        "vs string, ts bigint, log_hour string, seq bigint",
    ),
    "order_table": (
        ["db_changes"],
        ", ".join(f"{c} string" if c != "total_amount" else "total_amount double" for c in schemas.ORDER_TEXT_COLUMNS)
        + ", create_date date, create_hour string, seq bigint, arrival_ts timestamp",
    ),
    "log_topics": (["app_logs"], "seq bigint, value string, received_at timestamp, log_date date, topic string"),
    "change_topics": (["db_changes"], "seq bigint, row_pos int, value string, arrival_ts timestamp, topic string"),
    "startup_records": (
        ["app_logs"],
        "seq bigint, mid string, uid string, appid string, area string, os string, ch string, type string, vs string, "
        "ts bigint, log_date date, log_hour string, is_object boolean, usable boolean",
    ),
    "event_records": (
        ["app_logs"],
        "seq bigint, mid string, uid string, appid string, area string, os string, type string, evid string, "
        "pgid string, npgid string, itemid string, ts bigint, log_date date, log_hour string, is_object boolean, usable boolean",
    ),
    "coupon_alerts": (
        ["app_logs"],
        "alert_id string, mid string, uids array<string>, item_ids array<string>, events array<string>, ts bigint, dt date",
    ),
}


def _stored_path(spark: SparkSession, base: str, name: str) -> str:
    sources, _ = _STORED[name]
    return sinks.table_location(spark, base, name, [tables.input_path(base, s) for s in sources])


def _stored(spark: SparkSession, base: str, name: str, build) -> DataFrame:
    """A maintained table as stored for the current inputs; built first when missing.

    Reports read the maintained tables the way the dashboard does, so a
    dated question prunes to one partition instead of re-parsing raw input.
    """
    path = _stored_path(spark, base, name)
    if not sinks.is_complete(spark, path):
        build(spark, base)
    return sinks.read_table(spark, path, T.StructType.fromDDL(_STORED[name][1]))


def dau_table(spark: SparkSession, base: str) -> DataFrame:
    """The daily-active table (first startup per device and day)."""
    return _stored(spark, base, "daily_active_devices", daily_active_devices)


def order_table_df(spark: SparkSession, base: str) -> DataFrame:
    """The order table (one typed order per id)."""
    return _stored(spark, base, "order_table", order_table)


def alert_table(spark: SparkSession, base: str) -> DataFrame:
    """The stored coupon alerts (one per device and minute)."""
    return _stored(spark, base, "coupon_alerts", coupon_alerts)


# ---------------------------------------------------------------- log ingest


def _publish_logs(spark: SparkSession, base: str) -> None:
    messages = logs.stamped_messages(tables.app_logs(spark, base))
    sinks.overwrite_table(spark, messages, _stored_path(spark, base, "log_topics"), "topic")


def log_topics(spark: SparkSession, base: str) -> DataFrame:
    """The published app logs with their topic (published first when missing).

    Topics belong to one state of the input: a replaced input gets new ones.
    """
    return _stored(spark, base, "log_topics", _publish_logs)


def log_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Stamp and route every app log; archive it by day and publish it to its topic."""
    routed = log_topics(spark, base).where(F.col("topic") != logs.QUARANTINE)
    archive = sinks.table_location(spark, base, "log_archive", [tables.input_path(base, "app_logs")])
    sinks.archive_text(routed, archive, "value", "log_date")
    return routed.select("seq", "topic", "value", "received_at", "log_date")


def _store_messages(spark: SparkSession, base: str, published: DataFrame, kind: str) -> None:
    """Read published messages once; store their records by day, and apart from them those without a device or an object."""
    marked = logs.marked_messages(logs.read_messages(published), kind)
    sinks.write_partitions(marked, path := _stored_path(spark, base, f"{kind}_records"), ["usable", "log_date"])
    sinks.mark_committed(spark, path)


def _build_startups(spark: SparkSession, base: str) -> None:
    _store_messages(spark, base, log_topics(spark, base).where(F.col("topic") == logs.STARTUP), logs.STARTUP)


def _build_events(spark: SparkSession, base: str) -> None:
    """Messages that no topic took stand with the unusable events."""
    _store_messages(spark, base, log_topics(spark, base).where(F.col("topic") != logs.STARTUP), logs.EVENT)


def startup_records(spark: SparkSession, base: str) -> DataFrame:
    """Typed startup records, one per message with a device, stored by log_date.

    The startup topic is read apart from the event topic, and every log-based
    job reads the stored columns it needs. The tables live under a
    fingerprint of the input, so tables already built for the same input are
    current and are read as they are.
    """
    return startup_table(spark, base)


def event_records(spark: SparkSession, base: str) -> DataFrame:
    """Typed event records, one per message with a device, stored by log_date."""
    return event_table(spark, base)


def startup_table(spark: SparkSession, base: str) -> DataFrame:
    """The stored startup records (built first when missing)."""
    return logs.marked_records(_stored(spark, base, "startup_records", _build_startups))


def event_table(spark: SparkSession, base: str) -> DataFrame:
    """The stored event records (built first when missing)."""
    return logs.marked_records(_stored(spark, base, "event_records", _build_events))


def log_reject_table(spark: SparkSession, base: str) -> DataFrame:
    """The stored quarantined app logs (built first when missing)."""
    startups, events = _stored(spark, base, "startup_records", _build_startups), _stored(spark, base, "event_records", _build_events)
    return logs.marked_rejects(startups, logs.STARTUP).unionByName(logs.marked_rejects(events, logs.EVENT))


# ------------------------------------------------------------- change ingest


def _publish_changes(spark: SparkSession, base: str) -> None:
    records, rejects = changes.change_ingest(tables.db_changes(spark, base))
    sinks.write_partitions(rejects, _reject_path(spark, base, "change"), ["topic"])
    sinks.overwrite_table(spark, records.select("seq", "row_pos", "value", "arrival_ts", "topic"), _stored_path(spark, base, "change_topics"), "topic")


def change_topics(spark: SparkSession, base: str) -> DataFrame:
    """The published changes with their topic (published first when missing)."""
    return _stored(spark, base, "change_topics", _publish_changes)


def _images(spark: SparkSession, base: str, topic: str) -> DataFrame:
    return changes.published_images(change_topics(spark, base), topic)


def _reject_path(spark: SparkSession, base: str, name: str) -> str:
    return sinks.table_location(spark, base, f"{name}_rejects", [tables.input_path(base, "db_changes")])


def _orders(spark: SparkSession, base: str) -> DataFrame:
    return changes.order_records_from_images(_images(spark, base, changes.ORDER_INFO))


def _order_lines(spark: SparkSession, base: str) -> DataFrame:
    return changes.order_line_records_from_images(_images(spark, base, changes.ORDER_DETAIL))


def _user_changes(spark: SparkSession, base: str) -> DataFrame:
    return changes.user_records_from_images(_images(spark, base, changes.USER_INFO))


def change_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Split the change feed into order, order-line and user topics."""
    return change_topics(spark, base).select("seq", "row_pos", "topic", "value", "arrival_ts")


def order_records(spark: SparkSession, base: str) -> DataFrame:
    """Typed orders, one per id; rows without id or valid creation time are stored as rejects."""
    sinks.overwrite_table(spark, changes.order_rejects(_images(spark, base, changes.ORDER_INFO)), _reject_path(spark, base, "order"), "dt")
    return _orders(spark, base)


def order_line_records(spark: SparkSession, base: str) -> DataFrame:
    """Typed order lines, one per id; rows without id or order id are stored as rejects."""
    sinks.overwrite_table(spark, changes.order_line_rejects(_images(spark, base, changes.ORDER_DETAIL)), _reject_path(spark, base, "order_line"), "dt")
    return _order_lines(spark, base)


def user_change_records(spark: SparkSession, base: str) -> DataFrame:
    """Five-field user records, one per change; rows without id are stored as rejects."""
    sinks.overwrite_table(spark, changes.user_rejects(_images(spark, base, changes.USER_INFO)), _reject_path(spark, base, "user"), "dt")
    return _user_changes(spark, base)


def daily_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Bring the daily-active, order and user tables up to date day by day; what each day added and replaced."""
    store = sinks.table_location(spark, base, "refreshed", [tables.input_path(base, name) for name in ("app_logs", "db_changes")])
    return refresh.refresh(spark, store, tables.app_logs(spark, base), tables.db_changes(spark, base))


def reject_summary(spark: SparkSession, base: str) -> DataFrame:
    """Quarantined rows per source, reason and day."""
    lg = log_reject_table(spark, base).select(F.lit("app_logs").alias("source"), "reason", "dt")
    parts = [
        lg,
        changes.order_rejects(_images(spark, base, changes.ORDER_INFO)).select(F.lit("order_info").alias("source"), "reason", "dt"),
        changes.order_line_rejects(_images(spark, base, changes.ORDER_DETAIL)).select(F.lit("order_detail").alias("source"), "reason", "dt"),
        changes.user_rejects(_images(spark, base, changes.USER_INFO)).select(F.lit("user_info").alias("source"), "reason", "dt"),
    ]
    allr = parts[0]
    for p in parts[1:]:
        allr = allr.unionByName(p)
    return allr.groupBy("source", "reason", "dt").agg(F.count(F.lit(1)).alias("rejects"))


def change_feed_lag(spark: SparkSession, base: str) -> DataFrame:
    """Commit-to-arrival delay per arrival day, database and table."""
    ch = tables.db_changes(spark, base).where(F.col("entry_type") == "ROWDATA")
    lag = (F.unix_micros("arrival_ts") - F.unix_micros("execute_ts")) / F.lit(1_000_000.0)
    entries = ch.select(
        "seq", C.utc_date(C.epoch_ms("arrival_ts")).alias("arrival_date"), "database", "table_name", F.size("rows").alias("n"), lag.alias("lag")
    ).distinct()
    return (
        entries.groupBy("arrival_date", "database", "table_name")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.sum("n").cast("long").alias("changed_rows"),
            F.avg("lag").alias("avg_lag_s"),
            F.max("lag").alias("max_lag_s"),
        )
    )


# ------------------------------------------------------------------ activity


def daily_active_devices(spark: SparkSession, base: str) -> DataFrame:
    """Maintain the daily-active table: first startup per device and day, upserted."""
    first = activity.first_startups(startup_table(spark, base)).select(*activity.DAU_COLUMNS)
    path = _stored_path(spark, base, "daily_active_devices")
    return sinks.upsert_partitions(spark, first, path, ["log_date", "mid"], "log_date", [F.col("ts"), F.col("seq")], latest=False)


def seen_devices(spark: SparkSession, base: str) -> DataFrame:
    return activity.seen_devices(dau_table(spark, base))


def dau_total(spark: SparkSession, base: str, day: str = DAY) -> DataFrame:
    return activity.dau_total(dau_table(spark, base), day)


def dau_hourly(spark: SparkSession, base: str, day: str = DAY) -> DataFrame:
    return activity.dau_hourly(dau_table(spark, base), day)


def new_devices(spark: SparkSession, base: str) -> DataFrame:
    return activity.new_devices(dau_table(spark, base))


def dedup_stage_counts(spark: SparkSession, base: str) -> DataFrame:
    return activity.dedup_stage_counts(logs.read_messages(log_topics(spark, base)))


def dau_by_segment(spark: SparkSession, base: str) -> DataFrame:
    return activity.dau_by_segment(activity.first_startups(dau_table(spark, base)))


def device_retention(spark: SparkSession, base: str) -> DataFrame:
    return activity.device_retention(dau_table(spark, base))


def device_sessions(spark: SparkSession, base: str) -> DataFrame:
    return activity.device_sessions(startup_table(spark, base), event_table(spark, base))


def late_log_report(spark: SparkSession, base: str) -> DataFrame:
    msgs = tables.app_logs(spark, base).select("seq", "received_at").distinct()
    return activity.late_log_report(msgs)


def event_action_mix(spark: SparkSession, base: str) -> DataFrame:
    return activity.event_action_mix(event_table(spark, base))


def page_transitions(spark: SparkSession, base: str) -> DataFrame:
    return activity.page_transitions(event_table(spark, base))


def accounts_per_device_daily(spark: SparkSession, base: str) -> DataFrame:
    return activity.accounts_per_device_daily(startup_table(spark, base), event_table(spark, base))


def approx_daily_devices(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_daily_devices(dau_table(spark, base))


def approx_hourly_accounts_by_area(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_hourly_accounts_by_area(startup_table(spark, base), event_table(spark, base))


# -------------------------------------------------------------------- alerts


def device_window_profiles(spark: SparkSession, base: str) -> DataFrame:
    return alerts.device_window_profiles(event_table(spark, base))


def qualifying_windows(spark: SparkSession, base: str) -> DataFrame:
    return alerts.qualifying_windows(event_table(spark, base))


def coupon_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Detect coupon abuse and upsert alerts by id into the alert table."""
    found = alerts.alerts_of_panes(alerts.pane_summaries(event_table(spark, base))).select(*schemas.ALERT_COLUMNS)
    path = _stored_path(spark, base, "coupon_alerts")
    return sinks.upsert_partitions(spark, found, path, ["alert_id"], "dt", [F.col("ts")])


def alert_summary_daily(spark: SparkSession, base: str) -> DataFrame:
    return alerts.alert_summary_daily(alert_table(spark, base))


def top_alert_devices(spark: SparkSession, base: str) -> DataFrame:
    return alerts.top_alert_devices(alert_table(spark, base))


def coupon_item_counts(spark: SparkSession, base: str) -> DataFrame:
    return alerts.coupon_item_counts(event_table(spark, base))


def approx_top_coupon_items(spark: SparkSession, base: str) -> DataFrame:
    return approx.heavy_coupon_items(event_table(spark, base))


def account_device_rings(spark: SparkSession, base: str) -> DataFrame:
    return graph.account_device_rings(event_table(spark, base))


def suspicion_scores(spark: SparkSession, base: str) -> DataFrame:
    """Devices and accounts scored by how closely they are linked to alerted devices, to choose whom to review next."""
    return graph.suspicion_scores(startup_table(spark, base), event_table(spark, base), alert_table(spark, base))


# ------------------------------------------------------------------- revenue


def order_table(spark: SparkSession, base: str) -> DataFrame:
    """Maintain the order table: upsert orders by id into creation-day partitions."""
    path = _stored_path(spark, base, "order_table")
    return sinks.upsert_partitions(spark, order_records(spark, base), path, ["id"], "create_date", [F.col("seq")])


def gmv_total(spark: SparkSession, base: str, day: str = DAY) -> DataFrame:
    return revenue.gmv_total(order_table_df(spark, base), day)


def gmv_hourly(spark: SparkSession, base: str, day: str = DAY) -> DataFrame:
    return revenue.gmv_hourly(order_table_df(spark, base), day)


def sales_by_province(spark: SparkSession, base: str) -> DataFrame:
    return revenue.sales_by_province(order_table_df(spark, base), tables.provinces(spark, base))


def approx_order_amount_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return revenue.order_amount_quantiles(order_table_df(spark, base))


def daily_kpis(spark: SparkSession, base: str) -> DataFrame:
    return reports.daily_kpis(dau_table(spark, base), order_table_df(spark, base))


def hourly_kpis(spark: SparkSession, base: str) -> DataFrame:
    return reports.hourly_kpis(dau_table(spark, base), order_table_df(spark, base))


def realtime_total(spark: SparkSession, base: str, day: str = DAY) -> DataFrame:
    return reports.realtime_total(dau_table(spark, base), order_table_df(spark, base), day)


def realtime_hours(spark: SparkSession, base: str, metric: str = "dau", day: str = DAY) -> DataFrame:
    return reports.realtime_hours(dau_table(spark, base), order_table_df(spark, base), metric, day)


def dashboard_request_answers(spark: SparkSession, base: str) -> DataFrame:
    return reports.dashboard_request_answers(dau_table(spark, base), order_table_df(spark, base), tables.api_requests(spark, base))


# --------------------------------------------------------------------- sales


def user_dimension(spark: SparkSession, base: str, buckets: int = 16) -> DataFrame:
    """Maintain the user dimension: latest row per user, upserted by id."""
    dim = sales.user_dimension(user_change_records(spark, base))
    keyed = dim.withColumn("bucket", F.pmod(F.xxhash64("id"), F.lit(buckets)))
    path = sinks.table_location(spark, base, "user_dimension")
    out = sinks.upsert_partitions(spark, keyed, path, ["id"], "bucket", [F.col("seq"), F.col("row_pos")])
    return out.select(*sales.USER_DIM_COLUMNS)


def _resolved(spark, base):
    dim = sales.user_dimension(_user_changes(spark, base))
    return sales.resolved_users(dim, tables.user_snapshot(spark, base))


def resolved_users(spark: SparkSession, base: str) -> DataFrame:
    return _resolved(spark, base)


def order_line_pairs(spark: SparkSession, base: str) -> DataFrame:
    return sales.order_line_pairs(_orders(spark, base), _order_lines(spark, base))


def order_line_join(spark: SparkSession, base: str) -> DataFrame:
    return sales.order_line_join(_orders(spark, base), _order_lines(spark, base))


def _sales(spark, base, as_of=AS_OF, bound_s=sales.JOIN_BOUND_S):
    return sales.sale_detail(_orders(spark, base), _order_lines(spark, base), _resolved(spark, base), as_of, bound_s)


def _sale_store(spark, base, name, as_of=AS_OF):
    sources = [tables.input_path(base, "db_changes"), tables.input_path(base, "user_snapshot")]
    return sinks.table_location(spark, base, f"{name}-{as_of}", sources)


def _sale_table_path(spark, base, as_of=AS_OF):
    return _sale_store(spark, base, "sale_detail", as_of)


def sale_detail(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Maintain the sale table: joined, enriched lines upserted by line id into day partitions.

    Ages are as of the day ``as_of``; each such day has a table of its own.
    """
    rows = _sales(spark, base, as_of).select(*schemas.SALE_DETAIL_COLUMNS)
    return sinks.upsert_partitions(spark, rows, _sale_table_path(spark, base, as_of), ["order_detail_id"], "dt", [])


def sale_table(spark: SparkSession, base: str) -> DataFrame:
    """The stored sale table for the inputs under ``base``, built first if it is missing.

    Searches read it the way a search service reads its index: a day filter
    prunes the scan to that day's partition instead of re-running the joins.
    """
    path = _sale_table_path(spark, base)
    if not sinks.is_complete(spark, path):
        return sale_detail(spark, base)
    return sinks.read_table(spark, path, T.StructType.fromDDL(_SALE_DDL))


_SALE_DDL = (
    "order_detail_id string, order_id string, order_status string, create_time timestamp, user_id string, "
    "sku_id string, user_gender string, user_age int, user_level string, sku_price double, sku_name string, "
    "dt date, tokens array<string>"
)


def sale_detail_backfill(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Rebuild the sale table in batch with no arrival bound; overwrite the filled days."""
    rows = _sales(spark, base, as_of, None).select(*schemas.SALE_DETAIL_COLUMNS)
    path = sinks.table_location(spark, base, f"sale_detail_backfill-{as_of}")
    return sinks.overwrite_table(spark, rows, path, "dt")


def late_sales(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Add the sales that the live join lost to a copy of its sale table, day by day; what each day recovered."""
    store = _sale_store(spark, base, "late_sales", as_of)
    table = f"{store}/sale_detail"
    if not sinks.is_complete(spark, table):
        sinks.overwrite_table(spark, sale_detail(spark, base, as_of), table, "dt")
    arrived, lines, users = (df.persist(StorageLevel.MEMORY_AND_DISK) for df in (_orders(spark, base), _order_lines(spark, base), _resolved(spark, base)))
    try:
        return recovery.recover(spark, store, arrived, lines, users, as_of)
    finally:
        for df in (arrived, lines, users):
            df.unpersist()


def orders_with_known_user(spark: SparkSession, base: str) -> DataFrame:
    return sales.orders_with_known_user(order_table_df(spark, base), _resolved(spark, base))


def sku_sales_daily(spark: SparkSession, base: str) -> DataFrame:
    return sales.sku_sales_daily(sale_table(spark, base))


def sales_by_demographic(spark: SparkSession, base: str) -> DataFrame:
    return sales.sales_by_demographic(sale_table(spark, base))


def user_export_jdbc(spark: SparkSession, base: str, url: str | None = None, table: str = "RESOLVED_USERS") -> DataFrame:
    """Export resolved users to a relational table, all or none; return it read back.

    Without a ``url`` the export goes to an in-memory Derby database inside
    the Spark JVM (no server or port), created for this run.
    """
    if url is None:
        url = f"jdbc:derby:memory:storepulse_{uuid.uuid4().hex};create=true"
    database.export_whole(_resolved(spark, base), url, table, ["id"])
    return database.read_by_text_key(spark, url, table, "id").select(*sales.RESOLVED_COLUMNS)


# -------------------------------------------------------------------- search


def sku_tokens(spark: SparkSession, base: str) -> DataFrame:
    return search.sku_tokens(_order_lines(spark, base))


def keyword_match_all(spark: SparkSession, base: str, day: str = DAY, keyword: str = KEYWORD) -> DataFrame:
    return search.match_all(sale_table(spark, base), day, keyword).select("order_detail_id", "sku_name")


def keyword_match_any(spark: SparkSession, base: str, day: str = DAY, keyword: str = KEYWORD) -> DataFrame:
    return search.match_any(sale_table(spark, base), day, keyword).select("order_detail_id", "sku_name", "matched")


def sale_hit_count(spark: SparkSession, base: str, day: str = DAY, keyword: str = KEYWORD) -> DataFrame:
    return search.hit_count(search.match_all(sale_table(spark, base), day, keyword))


def gender_share(spark: SparkSession, base: str, day: str = DAY, keyword: str = KEYWORD) -> DataFrame:
    return search.gender_share(search.match_all(sale_table(spark, base), day, keyword))


def age_share(spark: SparkSession, base: str, day: str = DAY, keyword: str = KEYWORD) -> DataFrame:
    return search.age_share(search.match_all(sale_table(spark, base), day, keyword))


def min_sku_price(spark: SparkSession, base: str, day: str = DAY, keyword: str = KEYWORD) -> DataFrame:
    return search.min_price(search.match_all(sale_table(spark, base), day, keyword))


def sale_term_counts(spark: SparkSession, base: str, day: str = DAY, keyword: str = KEYWORD) -> DataFrame:
    return search.term_counts(search.match_all(sale_table(spark, base), day, keyword))


def top_term_buckets(spark: SparkSession, base: str, day: str = DAY, keyword: str = KEYWORD) -> DataFrame:
    return search.top_terms(search.term_counts(search.match_all(sale_table(spark, base), day, keyword)))


def relevance_ranking(spark: SparkSession, base: str, day: str = DAY, keyword: str = KEYWORD) -> DataFrame:
    return search.relevance_ranking(sale_table(spark, base), day, keyword)


def sale_page(spark: SparkSession, base: str, day: str = DAY, keyword: str = KEYWORD, page: int = 1, size: int = 5) -> DataFrame:
    return search.sale_page(sale_table(spark, base), day, keyword, page, size)


def _index_path(spark, base):
    return _sale_store(spark, base, "search_index")


def search_index(spark: SparkSession, base: str) -> DataFrame:
    """Maintain the word index of the sale table: days with new or changed sales get new entries."""
    postings.update(spark, _index_path(spark, base), sale_table(spark, base))
    return index_table(spark, base).select(*postings.ENTRY_COLUMNS)


def index_table(spark: SparkSession, base: str) -> DataFrame:
    """The stored word index (built first when missing)."""
    path = _index_path(spark, base)
    if not sinks.is_complete(spark, path):
        postings.update(spark, path, sale_table(spark, base))
    return sinks.read_table(spark, path, T.StructType.fromDDL(_INDEX_DDL))


_INDEX_DDL = (
    "dt date, token string, order_detail_id string, tf int, doc_len int, doc_count bigint, weight double, order_id string, "
    "sku_name string, sku_price double, user_id string, user_gender string, user_age int, create_time timestamp"
)


def sale_search(spark: SparkSession, base: str, day: str = DAY, keyword: str = KEYWORD, page: int = 1, size: int = 5) -> DataFrame:
    """Answer one sale search from the word index."""
    return postings.sale_search(index_table(spark, base), day, keyword, page, size)


def faceted_search(spark: SparkSession, base: str, day: str = DAY, keyword: str = "RED gold", page: int = 1, size: int = 10) -> DataFrame:
    return search.faceted_search(sale_table(spark, base), day, keyword, page, size)


def search_request_answers(spark: SparkSession, base: str) -> DataFrame:
    return reports.search_request_answers(sale_table(spark, base), tables.api_requests(spark, base))


def keyword_hit_rates(spark: SparkSession, base: str) -> DataFrame:
    req = tables.api_requests(spark, base)
    answers = reports.search_request_answers(sale_table(spark, base), req)
    return reports.keyword_hit_rates(req, answers)


# -------------------------------------------------------------------- models


def device_behavior_clusters(spark: SparkSession, base: str, k: int = 4) -> DataFrame:
    """K-means clusters of device activity profiles; farms and bots gather in the top farm_score cluster."""
    return models.device_behavior_clusters(startup_table(spark, base), event_table(spark, base), k=k)


def coupon_abuse_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Abuse score of device windows, trained on later alerts, with held-out AUC."""
    ev = event_table(spark, base)
    found = alert_table(spark, base)
    return models.coupon_abuse_classifier(ev, found)


def gmv_hourly_forecast(spark: SparkSession, base: str, days: int = 7) -> DataFrame:
    """Next-day hourly order value from the mean of the same hour over the last days."""
    hourly = reports.hourly_kpis(dau_table(spark, base), order_table_df(spark, base))
    return models.gmv_hourly_forecast(hourly, days)


FORECAST_FROM = dt.datetime(2024, 5, 12, tzinfo=dt.timezone.utc)


def purchase_prediction(spark: SparkSession, base: str, at: dt.datetime = FORECAST_FROM, days: int = 3) -> DataFrame:
    """How likely each account orders within ``days`` from ``at``, judged by what was known before, and whether it did.

    The model is stored and scores from there. A rerun on the same input uses it again.
    """
    starts, used = startup_table(spark, base), event_table(spark, base)
    known_orders = changes.order_records_from_images(_images(spark, base, changes.ORDER_INFO).where(F.col("arrival_ts") < F.lit(at)))
    done = predictions.actions(starts, used, known_orders).persist(StorageLevel.MEMORY_AND_DISK)
    path = sinks.table_location(spark, base, f"purchase_model-{at:%Y%m%dT%H%M}-{days}", [tables.input_path(base, s) for s in ("app_logs", "db_changes")])
    try:
        if not sinks.is_complete(spark, path):
            model = predictions.learn(done, at, days)
            if model:
                model.write().overwrite().save(f"{path}/model")
            sinks.mark_committed(spark, path)
        model = PipelineModel.load(f"{path}/model") if sinks.is_present(spark, f"{path}/model") else None
        scored = predictions.score(model, predictions.features(done, at, days)).select("user_id", "score")
        later = predictions.actions(starts.limit(0), used.limit(0), order_table_df(spark, base))
        return predictions.with_outcome(scored, later, at, days)
    finally:
        done.unpersist()


def order_status_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Orders created, paid and shipped per creation day, with median hours to pay and ship."""
    updates = changes.order_status_updates(tables.db_changes(spark, base))
    return revenue.order_status_funnel(order_table_df(spark, base), updates)


def order_current(spark: SparkSession, base: str) -> DataFrame:
    """The order table with later payments, shipments and edits, stored by creation day; unusable versions are set aside.

    The table is built from all changes at once, so an order whose creation
    day changed has one row, under its last day.
    """
    versions = orders.order_versions(tables.db_changes(spark, base)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rejects = versions.where(F.col("reason").isNotNull()).select("seq", "row_pos", "id", "reason")
        sinks.overwrite_table(spark, rejects, _reject_path(spark, base, "order_version"), "reason")
        path = sinks.table_location(spark, base, "order_current", [tables.input_path(base, "db_changes")])
        current = orders.order_current(versions)
        return sinks.overwrite_table(spark, current, path, "create_date").select(*current.columns)
    finally:
        versions.unpersist()


def order_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Orders whose own amount, lines and payments don't agree, to find lost records and wrong amounts."""
    return orders.order_reconciliation(_orders(spark, base), _order_lines(spark, base), orders.payments(tables.db_changes(spark, base)))


def repeat_buyers(spark: SparkSession, base: str) -> DataFrame:
    """Orders and buyers per creation day, with those that are not the buyer's first order."""
    return revenue.repeat_buyers(order_table_df(spark, base))


# -------------------------------------------------------------------- buyers


def payment_lag(spark: SparkSession, base: str) -> DataFrame:
    """Seconds from creation to payment of each day's orders."""
    return buyers.payment_lag(order_table_df(spark, base), tables.db_changes(spark, base))


def customer_scores(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Scores of every buyer for how recently, how often and for how much they bought."""
    return buyers.customer_scores(order_table_df(spark, base), as_of)


def orders_by_channel(spark: SparkSession, base: str) -> DataFrame:
    """Orders credited to the channel of the buyer's latest app start before them."""
    return buyers.orders_by_channel(order_table_df(spark, base), startup_table(spark, base))


def bought_together(spark: SparkSession, base: str) -> DataFrame:
    """Products bought together in one order, and how much more often than by chance."""
    return buyers.bought_together(_order_lines(spark, base))


def product_recommendations(spark: SparkSession, base: str, top: int = 5) -> DataFrame:
    """Products that buyers have not bought yet but that go with what they bought."""
    return buyers.product_recommendations(order_table_df(spark, base), _order_lines(spark, base), top)


def user_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of each user with its period, so that old sales can be seen with the buyer's data of that time."""
    return buyers.user_history(tables.db_changes(spark, base), tables.user_snapshot(spark, base))


def buyer_database_lookup(spark: SparkSession, base: str, url: str, table: str) -> DataFrame:
    """Buyers that the change feed has not shown, looked up in the relational user table ``table`` for all orders at once."""
    unseen = buyers.unseen_buyers(order_table_df(spark, base), sales.user_dimension(_user_changes(spark, base))).persist()
    try:
        users = database.lookup(spark, url, table, "id", unseen.select(buyers.numeric_id("user_id")))
        return buyers.with_database_rows(unseen, users)
    finally:
        unseen.unpersist()


def purchase_funnel(spark: SparkSession, base: str) -> DataFrame:
    """How many accounts get from their first app start to an order, and where they stop."""
    return buyers.purchase_funnel(startup_table(spark, base), event_table(spark, base), order_table_df(spark, base))


def dashboard_hour_maps(spark: SparkSession, base: str) -> DataFrame:
    """The hour-to-value maps that the dashboard receives for every day and metric."""
    return reports.dashboard_hour_maps(dau_table(spark, base), order_table_df(spark, base))


def alert_precision(spark: SparkSession, base: str, thresholds: Sequence[int] = (2, 3, 4, 5, 6)) -> DataFrame:
    """How many alerted devices later behave normally, for several account thresholds."""
    return alerts.alert_precision(event_table(spark, base), accounts_per_device_daily(spark, base), thresholds)
