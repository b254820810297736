"""Change-feed ingest: routing, flattening and parsing of shop table changes.

The feed carries decoded change entries of the shop database. Only row data
of three kinds is kept: order inserts, order-line inserts and user inserts
or updates. Each after-image becomes one record; records are identified by
``(seq, row_pos)``, the entry's source position and the row's position in
it, which together give the database's commit order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse import schemas
from storepulse.functions import columns as C

SHOP = "shop"
ORDER_INFO = "order_info"
ORDER_DETAIL = "order_detail"
USER_INFO = "user_info"
TOPICS = [ORDER_INFO, ORDER_DETAIL, USER_INFO]


def route_topic():
    """Topic of a kept change entry, null for entries that are dropped."""
    t, e = F.col("table_name"), F.col("event_type")
    return (
        F.when((t == ORDER_INFO) & (e == "INSERT"), F.lit(ORDER_INFO))
        .when((t == ORDER_DETAIL) & (e == "INSERT"), F.lit(ORDER_DETAIL))
        .when((t == USER_INFO) & e.isin("INSERT", "UPDATE"), F.lit(USER_INFO))
    )


def kept_entries(changes: DataFrame) -> DataFrame:
    """Row-data entries of the shop database with their topic; others dropped.

    The filters are plain column predicates, so they reach the Parquet scan.
    """
    df = changes.where((F.col("database") == SHOP) & (F.col("entry_type") == "ROWDATA"))
    return df.withColumn("topic", route_topic()).where(F.col("topic").isNotNull())


def after_images(entries: DataFrame) -> DataFrame:
    """One row per after-image: ``seq, row_pos, topic, arrival_ts, after``.

    ``duplicate_name`` flags after-images that name a column twice; ``image``
    maps column names to values for the others.
    """
    exploded = entries.select(
        "seq", "topic", "table_name", "event_type", "arrival_ts", "execute_ts", F.posexplode("rows").alias("row_pos", "r")
    )
    names = F.transform(F.col("r.after"), lambda x: x["name"])
    dup = F.size(F.array_distinct(names)) < F.size(names)
    image = F.when(~dup, F.map_from_entries(F.col("r.after")))
    return exploded.select(
        "seq",
        F.col("row_pos").cast("int").alias("row_pos"),
        "topic",
        "table_name",
        "event_type",
        "arrival_ts",
        "execute_ts",
        F.col("r.after").alias("after"),
        dup.alias("duplicate_name"),
        image.alias("image"),
    )


def value_of(name: str):
    """Text value of one after-image column; null when absent."""
    return F.col("image").getItem(name)


def change_ingest(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the feed into topic records and rejects.

    Returns ``(records, rejects)``. ``records``: one row per kept
    ``(seq, row_pos)`` with ``topic``, the after-image as a JSON object
    ``value`` and ``arrival_ts``. ``rejects``: after-images naming a column
    twice, with reason ``duplicate_column``.
    """
    imgs = after_images(kept_entries(changes))
    records = imgs.where(~F.col("duplicate_name")).select(
        "seq", "row_pos", "topic", F.to_json("image").alias("value"), "arrival_ts"
    )
    rejects = imgs.where(F.col("duplicate_name")).select(
        "seq", "row_pos", "topic", F.lit("duplicate_column").alias("reason"), F.to_date(F.lit(None)).alias("dt"), "arrival_ts"
    )
    # Replayed entries give rows equal in every column: a whole-row distinct removes them.
    return records.distinct(), rejects.distinct()


def topic_images(changes: DataFrame, topic: str) -> DataFrame:
    """After-images of one topic (not yet de-duplicated)."""
    return after_images(kept_entries(changes).where(F.col("topic") == topic))


def _latest_by_id(df: DataFrame) -> DataFrame:
    """One row per id: the greatest (seq, row_pos) wins.

    Also collapses redelivered copies of an entry, so no separate
    de-duplication shuffle is needed.
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    order = F.struct("seq", "row_pos")
    return df.groupBy("id").agg(F.max_by(row, order).alias("_r")).select("_r.*")


ORDER_RECORD_COLUMNS = schemas.ORDER_TEXT_COLUMNS + ["create_date", "create_hour", "seq", "arrival_ts"]


def _order_fields(imgs: DataFrame) -> DataFrame:
    cols = [value_of(c).alias(c) for c in schemas.ORDER_TEXT_COLUMNS]
    return imgs.select("seq", "row_pos", "arrival_ts", *cols)


def _order_reason():
    return F.when(F.col("id").isNull(), F.lit("no_id")).when(
        C.parse_datetime_text("create_time").isNull(), F.lit("bad_create_time")
    )


def typed_orders(imgs: DataFrame) -> DataFrame:
    """Valid order after-images with typed amount, masked phone, creation date and hour."""
    raw = _order_fields(imgs).where(_order_reason().isNull())
    return (
        raw.withColumn("total_amount", C.to_amount("total_amount"))
        .withColumn("consignee_tel", C.mask_phone("consignee_tel"))
        .withColumn("create_date", C.text_date("create_time"))
        .withColumn("create_hour", C.text_hour("create_time"))
    )


def order_records_from_images(imgs: DataFrame) -> DataFrame:
    """One typed order per id from order after-images (greatest (seq, row_pos) wins)."""
    return _latest_by_id(typed_orders(imgs)).select(*ORDER_RECORD_COLUMNS)


def order_records(changes: DataFrame) -> DataFrame:
    """Typed, phone-masked orders, one per id (greatest (seq, row_pos) wins)."""
    return order_records_from_images(topic_images(changes, ORDER_INFO))


def order_rejects(imgs: DataFrame) -> DataFrame:
    """Order after-images without id or with an invalid creation time."""
    raw = _order_fields(imgs)
    out = raw.select("seq", "row_pos", _order_reason().alias("reason"), C.utc_date(C.epoch_ms("arrival_ts")).alias("dt"))
    return out.where(F.col("reason").isNotNull()).distinct()


ORDER_LINE_COLUMNS = ["id", "order_id", "sku_id", "sku_name", "img_url", "order_price", "sku_num", "seq", "arrival_ts"]


def _line_fields(imgs: DataFrame) -> DataFrame:
    cols = [value_of(c).alias(c) for c in schemas.ORDER_LINE_TEXT_COLUMNS]
    return imgs.select("seq", "row_pos", "arrival_ts", *cols)


def typed_lines(imgs: DataFrame) -> DataFrame:
    """Order-line after-images with id and order id, price and quantity typed."""
    raw = _line_fields(imgs).where(F.col("id").isNotNull() & F.col("order_id").isNotNull())
    return raw.withColumn("order_price", C.to_amount("order_price")).withColumn("sku_num", C.to_int("sku_num"))


def order_line_records_from_images(imgs: DataFrame) -> DataFrame:
    """Typed order lines, one per line id (greatest (seq, row_pos) wins)."""
    return _latest_by_id(typed_lines(imgs)).select(*ORDER_LINE_COLUMNS)


def order_line_records(changes: DataFrame) -> DataFrame:
    """Typed order lines of the change feed, one per line id."""
    return order_line_records_from_images(topic_images(changes, ORDER_DETAIL))


def order_line_rejects(imgs: DataFrame) -> DataFrame:
    """Order-line after-images without id or order id."""
    raw = _line_fields(imgs)
    bad = F.col("id").isNull() | F.col("order_id").isNull()
    out = raw.where(bad).select("seq", "row_pos", F.lit("no_id").alias("reason"), C.utc_date(C.epoch_ms("arrival_ts")).alias("dt"))
    return out.distinct()


USER_RECORD_COLUMNS = ["seq", "row_pos", "id", "login_name", "user_level", "birthday", "gender", "arrival_ts"]


def _user_fields(imgs: DataFrame) -> DataFrame:
    cols = [value_of(c).alias(c) for c in schemas.USER_TEXT_COLUMNS]
    return imgs.select("seq", "row_pos", "arrival_ts", *cols)


def user_records_from_images(imgs: DataFrame) -> DataFrame:
    """Five-field user records of after-images with an id."""
    return _user_fields(imgs).where(F.col("id").isNotNull()).select(*USER_RECORD_COLUMNS)


def user_change_records(changes: DataFrame) -> DataFrame:
    """Five-field user records of every insert and update, one per (seq, row_pos)."""
    return user_records_from_images(topic_images(changes, USER_INFO)).distinct()


def user_rejects(imgs: DataFrame) -> DataFrame:
    """User after-images without id."""
    raw = _user_fields(imgs)
    out = raw.where(F.col("id").isNull()).select(
        "seq", "row_pos", F.lit("no_id").alias("reason"), C.utc_date(C.epoch_ms("arrival_ts")).alias("dt")
    )
    return out.distinct()


def published_images(published: DataFrame, topic: str) -> DataFrame:
    """After-images of one topic, from published messages read with the topic's schema."""
    rows = published.where(F.col("topic") == topic)
    return rows.select("seq", "row_pos", "topic", "arrival_ts", F.from_json("value", schemas.CHANGE_TOPICS[topic]).alias("image"))


def order_status_updates(changes: DataFrame) -> DataFrame:
    """Order after-images of UPDATE entries: ``id``, ``order_status`` and the commit time."""
    df = changes.where(
        (F.col("database") == SHOP)
        & (F.col("entry_type") == "ROWDATA")
        & (F.col("table_name") == ORDER_INFO)
        & (F.col("event_type") == "UPDATE")
    ).withColumn("topic", F.lit(ORDER_INFO))
    imgs = after_images(df)
    return imgs.select("seq", "row_pos", value_of("id").alias("id"), value_of("order_status").alias("order_status"), "execute_ts").distinct()
