"""Order value (GMV): daily and hourly totals, provinces and value quantiles.

Amounts are rounded to cents and summed as exact decimals, then given as
doubles, so totals do not depend on row order or partitioning. A day or hour
without any amount stays null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions import columns as C


def gmv_total(orders: DataFrame, day: str) -> DataFrame:
    """Value of the orders created on ``day`` (every status); one row."""
    d = F.to_date(F.lit(day))
    s = orders.where(F.col("create_date") == d).agg(C.exact_money_sum("total_amount").alias("gmv"))
    return s.select(d.alias("create_date"), "gmv")


def gmv_hourly(orders: DataFrame, day: str) -> DataFrame:
    """Order value created on ``day`` by creation hour; hours without orders have no row."""
    d = F.to_date(F.lit(day))
    return orders.where(F.col("create_date") == d).groupBy("create_hour").agg(C.exact_money_sum("total_amount").alias("amount"))


def daily_order_totals(orders: DataFrame) -> DataFrame:
    """Per creation day: order count and exact value."""
    return orders.groupBy("create_date").agg(
        F.count(F.lit(1)).alias("orders"), C.exact_money_sum("total_amount").alias("gmv")
    )


def sales_by_province(orders: DataFrame, provinces: DataFrame) -> DataFrame:
    """Orders and value per creation day and province, with the province name.

    The province list is a fixed reference table (one row per province), so
    it is broadcast to the aggregated orders.
    """
    agg = orders.groupBy("create_date", "province_id").agg(
        F.count(F.lit(1)).alias("orders"), C.exact_money_sum("total_amount").alias("amount")
    )
    names = provinces.select(F.col("id").cast("string").alias("province_id"), F.col("name").alias("province_name"))
    out = agg.join(F.broadcast(names), "province_id", "left")
    return out.select("create_date", "province_id", "province_name", "orders", "amount")


def order_amount_quantiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of order value per creation day.

    ``percentile_approx`` keeps a bounded quantile summary per group and
    returns amounts that occur in the data; with ``accuracy`` 10,000 the rank
    error is at most n / 10,000.
    """
    valued = orders.where(F.col("total_amount").isNotNull())
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    agg = valued.groupBy("create_date").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select(
        "create_date",
        "n",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


PAID = "1002"
SHIPPED = "1003"


def order_status_funnel(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Per creation day: orders created, paid and shipped, and median hours to each step.

    ``orders`` is the order table; ``updates`` holds order after-images of
    UPDATE entries with ``id``, ``order_status`` and the commit time
    ``execute_ts``. A step's time is the first commit that sets its status;
    the hours are measured from the order's creation time.
    """
    steps = updates.where(F.col("order_status").isin(PAID, SHIPPED)).groupBy("id").agg(
        F.min(F.when(F.col("order_status") == PAID, F.col("execute_ts"))).alias("paid_at"),
        F.min(F.when(F.col("order_status") == SHIPPED, F.col("execute_ts"))).alias("shipped_at"),
    )
    created = orders.select("id", "create_date", C.parse_datetime_text("create_time").alias("created_at"))
    j = created.join(steps, "id", "left")

    def hours(col: str):
        return (F.unix_micros(col) - F.unix_micros("created_at")) / F.lit(3_600_000_000.0)

    return j.groupBy("create_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("paid_at").alias("paid"),
        F.count("shipped_at").alias("shipped"),
        F.percentile_approx(hours("paid_at"), 0.5, 10_000).alias("median_hours_to_pay"),
        F.percentile_approx(hours("shipped_at"), 0.5, 10_000).alias("median_hours_to_ship"),
    )


def repeat_buyers(orders: DataFrame) -> DataFrame:
    """Per creation day: orders, buyers, and orders and buyers that are not the buyer's first.

    A buyer's first order is the one with the smallest (create_time, id);
    orders without a buyer count as orders only. The first orders come from
    a per-buyer aggregate joined back on the buyer id.
    """
    with_buyer = orders.where(F.col("user_id").isNotNull())
    firsts = with_buyer.groupBy("user_id").agg(F.min_by("id", F.struct("create_time", "id")).alias("first_id"))
    tagged = orders.join(firsts, "user_id", "left").withColumn(
        "repeat", F.col("first_id").isNotNull() & (F.col("id") != F.col("first_id"))
    )
    return tagged.groupBy("create_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("user_id").alias("buyers"),
        F.count_if("repeat").alias("repeat_orders"),
        F.count_distinct(F.when(F.col("repeat"), F.col("user_id"))).alias("repeat_buyers"),
    )
