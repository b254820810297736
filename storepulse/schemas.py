"""Declared schemas of the raw inputs, the parsed records and the stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

AFTER_IMAGE = T.ArrayType(
    T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.StringType())])
)
CHANGE_ROWS = T.ArrayType(T.StructType([T.StructField("after", AFTER_IMAGE)]))

INPUT_SCHEMAS = {
    "app_logs": T.StructType(
        [
            T.StructField("seq", T.LongType()),
            T.StructField("received_at", T.TimestampType()),
            T.StructField("body", T.StringType()),
        ]
    ),
    "db_changes": T.StructType(
        [
            T.StructField("seq", T.LongType()),
            T.StructField("arrival_ts", T.TimestampType()),
            T.StructField("execute_ts", T.TimestampType()),
            T.StructField("database", T.StringType()),
            T.StructField("table_name", T.StringType()),
            T.StructField("entry_type", T.StringType()),
            T.StructField("event_type", T.StringType()),
            T.StructField("rows", CHANGE_ROWS),
        ]
    ),
}

# Keys read from app log bodies; every value is read as text.
STARTUP_KEYS = ["mid", "uid", "appid", "area", "os", "ch", "type", "vs"]
EVENT_KEYS = ["mid", "uid", "appid", "area", "os", "type", "evid", "pgid", "npgid", "itemid"]
LOG_BODY_KEYS = ["type", "mid", "uid", "appid", "area", "os", "ch", "vs", "evid", "pgid", "npgid", "itemid"]

# After-image columns of the shop tables, as the jobs read them.
ORDER_TEXT_COLUMNS = [
    "id",
    "province_id",
    "consignee",
    "order_comment",
    "consignee_tel",
    "order_status",
    "payment_way",
    "user_id",
    "img_url",
    "total_amount",
    "expire_time",
    "delivery_address",
    "create_time",
    "operate_time",
    "tracking_no",
    "parent_order_id",
    "out_trade_no",
    "trade_body",
]
ORDER_LINE_TEXT_COLUMNS = ["id", "order_id", "sku_id", "sku_name", "img_url", "order_price", "sku_num"]
USER_TEXT_COLUMNS = ["id", "login_name", "user_level", "birthday", "gender"]

# Topic records: the JSON value of one published message.
ORDER_TOPIC = T.StructType([T.StructField(c, T.StringType()) for c in ORDER_TEXT_COLUMNS])
ORDER_LINE_TOPIC = T.StructType([T.StructField(c, T.StringType()) for c in ORDER_LINE_TEXT_COLUMNS])
USER_TOPIC = T.StructType([T.StructField(c, T.StringType()) for c in USER_TEXT_COLUMNS])
CHANGE_TOPICS = {"order_info": ORDER_TOPIC, "order_detail": ORDER_LINE_TOPIC, "user_info": USER_TOPIC}
LOG_TOPIC = T.StructType([T.StructField(c, T.StringType()) for c in LOG_BODY_KEYS])

SALE_DETAIL_COLUMNS = [
    "order_detail_id",
    "order_id",
    "order_status",
    "create_time",
    "user_id",
    "sku_id",
    "user_gender",
    "user_age",
    "user_level",
    "sku_price",
    "sku_name",
    "dt",
    "tokens",
]

ALERT_COLUMNS = ["alert_id", "mid", "uids", "item_ids", "events", "ts", "dt"]
