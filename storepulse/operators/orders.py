"""Orders beyond their insert: the state they are in now, and whether their records agree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions import columns as C
from storepulse.operators import changes
from storepulse.operators.revenue import PAID, SHIPPED

PAYMENT_INFO = "payment_info"
COPIED = ["order_status", "user_id", "payment_way", "tracking_no"]


def _images(db_changes: DataFrame, table: str, *events: str) -> DataFrame:
    """After-images of the shop's ``table`` from entries of the given kinds."""
    shop = (F.col("database") == changes.SHOP) & (F.col("entry_type") == "ROWDATA")
    return changes.after_images(db_changes.where(shop & (F.col("table_name") == table) & F.col("event_type").isin(*events)).withColumn("topic", F.lit(table)))


def order_versions(db_changes: DataFrame) -> DataFrame:
    """Every version of every order, once each, with the ``reason`` why it can't be used, if any."""
    value = changes.value_of
    created = value("create_time")
    reason = (
        F.when(F.col("duplicate_name"), F.lit("duplicate_column"))
        .when(value("id").isNull(), F.lit("no_id"))
        .when(C.parse_datetime_text(created).isNull(), F.lit("bad_create_time"))
    )
    return (
        _images(db_changes, changes.ORDER_INFO, "INSERT", "UPDATE")
        .select(
            "seq", "row_pos", "execute_ts", value("id").alias("id"), *[value(c).alias(c) for c in COPIED],
            C.to_amount(value("total_amount")).alias("total_amount"), C.text_date(created).alias("create_date"), reason.alias("reason"),
        )
        .distinct()
    )


def order_current(versions: DataFrame) -> DataFrame:
    """One row per order as its last version left it, with the times it was first paid and shipped.

    Versions count by their commit, whatever order they arrived in.
    """
    last = F.max_by(F.struct(*COPIED, "total_amount", "create_date", "execute_ts"), F.struct("execute_ts", "seq", "row_pos"))

    def first(status: str) -> Column:
        return F.min(F.when(F.col("order_status") == status, F.col("execute_ts")))

    found = versions.where(F.col("reason").isNull()).groupBy("id").agg(
        last.alias("last"), first(PAID).alias("paid_at"), first(SHIPPED).alias("shipped_at"), F.count("*").alias("versions")
    )
    kept = [F.col(f"last.{c}").alias(c) for c in [*COPIED, "total_amount", "create_date"]]
    return found.select("id", *kept, F.col("last.execute_ts").alias("changed_at"), "paid_at", "shipped_at", "versions")


def payments(db_changes: DataFrame) -> DataFrame:
    """The latest record of each payment that names its order."""
    fields = [changes.value_of(c).alias(c) for c in ("id", "order_id", "total_amount")]
    rows = _images(db_changes, PAYMENT_INFO, "INSERT").select("seq", "row_pos", *fields).where("id IS NOT NULL AND order_id IS NOT NULL")
    latest = rows.groupBy("id").agg(F.max_by(F.struct("order_id", "total_amount"), F.struct("seq", "row_pos")).alias("r"))
    return latest.select("id", "r.order_id", C.to_amount("r.total_amount").alias("total_amount"))


def order_reconciliation(orders: DataFrame, lines: DataFrame, paid: DataFrame) -> DataFrame:
    """Orders whose own amount, lines and payments don't agree, with sorted ``issues``.

    All records are reduced to an order id and an amount and meet in one
    aggregation, which combines them before they are shuffled. Amounts are
    exact cents until they are compared. An amount is unknown if it has no
    record or one of its records has no value.
    """

    def part(df: DataFrame, order_id: str, kind: str, amount: Column) -> DataFrame:
        return df.select(F.col(order_id).alias("order_id"), F.lit(kind).alias("kind"), amount.cast("decimal(38,2)").alias("amount"))

    records = (
        part(orders, "id", "order", C.cents("total_amount"))
        .union(part(lines, "order_id", "line", F.try_multiply(C.cents("order_price"), F.col("sku_num"))))
        .union(part(paid, "order_id", "payment", C.cents("total_amount")))
    )

    def of(kind: str) -> list[Column]:
        mine = F.col("kind") == kind
        known = F.count_if(mine) == F.count_if(mine & F.col("amount").isNotNull())
        return [F.count_if(mine).alias(f"{kind}s"), F.when(known, F.try_sum(F.when(mine, F.col("amount")))).alias(kind)]

    sums = records.groupBy("order_id").agg(*of("order"), *of("line"), *of("payment"))
    issues = {
        "no_order": F.col("orders") == 0,
        "no_amount": (F.col("orders") > 0) & F.col("order").isNull(),
        "no_lines": F.col("lines") == 0,
        "lines_differ": F.col("order") != F.col("line"),
        "payment_differs": F.col("order") != F.col("payment"),
    }
    found = F.array_sort(F.array_compact(F.array(*[F.when(wrong, F.lit(name)) for name, wrong in issues.items()])))
    amounts = [F.col(kind).cast("double").alias(name) for kind, name in (("order", "order_amount"), ("line", "line_amount"), ("payment", "paid_amount"))]
    return sums.select("order_id", *amounts, found.alias("issues")).where(F.size("issues") > 0)
