"""Sale detail: users, order-line matching and the searchable sale table.

The sale table joins each order line to its order, adds the buyer's gender,
level and age from the user dimension (falling back to the database
snapshot), and tokenises the product name for search. All joins are
equi-joins on ids; Spark's adaptive execution chooses between broadcast and
sort-merge at run time from the actual sizes, and splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions import columns as C

USER_DIM_COLUMNS = ["id", "login_name", "user_level", "birthday", "gender", "seq", "row_pos"]
RESOLVED_COLUMNS = ["id", "login_name", "user_level", "birthday", "gender", "source"]
JOIN_BOUND_S = 100


def user_dimension(user_records: DataFrame) -> DataFrame:
    """Latest record of each user: the greatest (seq, row_pos) wins whole, nulls included."""
    row = F.struct(*[F.col(c) for c in USER_DIM_COLUMNS])
    agg = user_records.groupBy("id").agg(F.max_by(row, F.struct("seq", "row_pos")).alias("_r"))
    return agg.select(*[F.col(f"_r.{c}").alias(c) for c in USER_DIM_COLUMNS])


def resolved_users(dimension: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Each user's change-feed row if any, otherwise the snapshot row; never mixed."""
    changes = dimension.select("id", "login_name", "user_level", "birthday", "gender", F.lit("changes").alias("source"))
    snap = snapshot.select(
        F.col("id").cast("string").alias("id"),
        "login_name",
        "user_level",
        F.date_format("birthday", "yyyy-MM-dd").alias("birthday"),
        "gender",
        F.lit("snapshot").alias("source"),
    )
    only_snap = snap.join(changes.select("id"), "id", "left_anti")
    return changes.unionByName(only_snap)


def _micros(c: str):
    return F.unix_micros(F.col(c))


def order_line_pairs(orders: DataFrame, lines: DataFrame, bound_s: int = JOIN_BOUND_S) -> DataFrame:
    """Full outer match of orders and lines on order id, with the arrival gap."""
    o = orders.select(F.col("id").alias("order_id"), F.col("arrival_ts").alias("order_arrival_ts"), F.lit(True).alias("_o"))
    ln = lines.select(
        F.col("id").alias("order_detail_id"), "order_id", F.col("arrival_ts").alias("line_arrival_ts"), F.lit(True).alias("_l")
    )
    j = o.join(ln, "order_id", "full")
    matched = F.col("_o").isNotNull() & F.col("_l").isNotNull()
    state = F.when(matched, F.lit("matched")).when(F.col("_l").isNull(), F.lit("order_only")).otherwise(F.lit("line_only"))
    gap_us = _micros("line_arrival_ts") - _micros("order_arrival_ts")
    gap = F.when(matched, gap_us / F.lit(1_000_000.0))
    within = F.coalesce(matched & (F.abs(gap_us) <= F.lit(bound_s * 1_000_000)), F.lit(False))
    return j.select(
        "order_id",
        "order_detail_id",
        state.alias("match_state"),
        "order_arrival_ts",
        "line_arrival_ts",
        gap.alias("gap_s"),
        within.alias("within_bound"),
    )


def _joined(orders: DataFrame, lines: DataFrame, bound_s: int | None) -> DataFrame:
    o = orders.select(
        F.col("id").alias("o_id"),
        F.col("arrival_ts").alias("order_arrival_ts"),
        "order_status",
        F.col("create_time").alias("o_create_time"),
        "user_id",
        "create_date",
    )
    ln = lines.select(
        F.col("id").alias("order_detail_id"),
        "order_id",
        "sku_id",
        "sku_name",
        F.col("order_price").alias("sku_price"),
        F.col("arrival_ts").alias("line_arrival_ts"),
    )
    cond = ln["order_id"] == o["o_id"]
    if bound_s is not None:
        lo = F.col("order_arrival_ts") - F.expr(f"INTERVAL {bound_s} SECONDS")
        hi = F.col("order_arrival_ts") + F.expr(f"INTERVAL {bound_s} SECONDS")
        cond = cond & (F.col("line_arrival_ts") >= lo) & (F.col("line_arrival_ts") <= hi)
    return ln.join(o, cond)


def order_line_join(orders: DataFrame, lines: DataFrame, bound_s: int = JOIN_BOUND_S) -> DataFrame:
    """Lines joined to their order when the arrivals are at most ``bound_s`` apart (either way)."""
    j = _joined(orders, lines, bound_s)
    return j.select("order_detail_id", "order_id", "order_arrival_ts", "line_arrival_ts")


def late_pairs(orders: DataFrame, lines: DataFrame, bound_s: int = JOIN_BOUND_S) -> DataFrame:
    """Lines joined to their order when the arrivals are more than ``bound_s`` apart, whichever came first."""
    gap_us = _micros("line_arrival_ts") - _micros("order_arrival_ts")
    return _joined(orders, lines, None).where(F.abs(gap_us) > F.lit(bound_s * 1_000_000))


def enrich_sales(joined: DataFrame, users: DataFrame, as_of: str) -> DataFrame:
    """Project joined lines to sale rows and add the buyer's fields and name tokens.

    Buyers missing from ``users`` keep the sale with null gender and level
    and age 0.
    """
    u = users.select(
        F.col("id").alias("u_id"), F.col("gender").alias("user_gender"), "user_level", F.col("birthday").alias("u_birthday")
    )
    j = joined.join(u, joined["user_id"] == u["u_id"], "left")
    birthday = C.parse_day("u_birthday")
    return j.select(
        "order_detail_id",
        "order_id",
        "order_status",
        C.parse_datetime_text("o_create_time").alias("create_time"),
        "user_id",
        "sku_id",
        "user_gender",
        C.age_years(birthday, F.to_date(F.lit(as_of))).alias("user_age"),
        "user_level",
        "sku_price",
        "sku_name",
        F.col("create_date").alias("dt"),
        C.tokens("sku_name").alias("tokens"),
    )


def sale_detail(orders: DataFrame, lines: DataFrame, users: DataFrame, as_of: str, bound_s: int | None = JOIN_BOUND_S) -> DataFrame:
    """Sale rows: lines within ``bound_s`` of their order (no bound when None), enriched."""
    return enrich_sales(_joined(orders, lines, bound_s), users, as_of)


def orders_with_known_user(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Orders whose buyer id equals a known user id (each order once)."""
    known = orders.join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    return known.select("id", "user_id", "create_date")


def sku_sales_daily(sales: DataFrame) -> DataFrame:
    """Daily lines, orders and price range per product."""
    return sales.groupBy("dt", "sku_id").agg(
        F.min_by("sku_name", "order_detail_id").alias("sku_name"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.min("sku_price").alias("min_price"),
        F.max("sku_price").alias("max_price"),
    ).select("dt", "sku_id", "sku_name", "lines", "orders", "min_price", "max_price")


def age_band(age: str = "user_age"):
    a = F.col(age)
    return F.when(a < 20, F.lit("under 20")).when(a < 30, F.lit("20-29")).otherwise(F.lit("30 and over"))


def sales_by_demographic(sales: DataFrame) -> DataFrame:
    """Daily sale rows, orders and buyers by gender and age band."""
    return sales.groupBy("dt", "user_gender", age_band().alias("age_band")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("user_id").alias("buyers"),
    )
