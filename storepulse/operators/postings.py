"""Word index of the sale table: which product names hold a word, and what it adds to their score.

An index is a Parquet table with a folder per day. A day's entries are sorted
by word over its files, so a search for a day and some words opens that day's
folder and skips all row groups of other words. An entry carries what a search
page shows of its sale, so searches don't read the sale table.

A word's weight depends on all names of its day. New sales therefore renew the
entries of their day, and of no other. A digest of each indexed day's sales
tells which days have changed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storepulse.operators import search
from storepulse.sources import sinks

ENTRY_COLUMNS = ["dt", "token", "order_detail_id", "tf", "doc_len", "doc_count", "weight"]
# What a search needs of a sale beside its id.
SHOWN = [c for c in search.PAGE_COLUMNS if c != "order_detail_id"]
DAY_DIGEST = "dt date, sales long, digest string"


def entries(sales: DataFrame) -> DataFrame:
    """One entry per sale and distinct word of its product name; names without words give none."""
    days = sales.groupBy("dt").agg(F.count("*").cast("double").alias("_sales"), F.avg(F.size("tokens")).alias("_avgdl"))
    found = sales.select("dt", "order_detail_id", *SHOWN, "tokens", F.explode(F.array_distinct("tokens")).alias("token"))
    found = found.withColumns(
        {"tf": F.size(F.filter("tokens", lambda t: t == F.col("token"))).cast("int"), "doc_len": F.size("tokens").cast("int")}
    ).drop("tokens")
    # Counted apart from the entries, so that a very common word is combined before it is shuffled.
    counts = sales.select("dt", F.explode(F.array_distinct("tokens")).alias("token")).groupBy("dt", "token").agg(F.count("*").alias("doc_count"))
    idf = search.inverse_frequency(F.col("_sales"), F.col("doc_count").cast("double"))
    weight = search.term_weight(idf, F.col("tf").cast("double"), F.col("doc_len").cast("double"), F.col("_avgdl"))
    return found.join(counts, ["dt", "token"]).join(days, "dt").withColumn("weight", weight).select(*ENTRY_COLUMNS, *SHOWN)


def day_digests(sales: DataFrame) -> DataFrame:
    """Per day, the number of sales and a digest of them that doesn't depend on their order."""
    row = F.xxhash64("order_detail_id", *SHOWN, "tokens").cast("decimal(20,0)")
    return sales.groupBy("dt").agg(F.count("*").alias("sales"), F.sum(row).cast("string").alias("digest"))


def update(spark: SparkSession, path: str, sales: DataFrame, days: Sequence[dt.date] | None = None) -> list[dt.date]:
    """Bring the index at ``path`` up to date with ``sales``; return the days whose entries were renewed.

    With ``days`` only these days of ``sales`` are read. A day's digest is
    stored after its entries, so a run that failed in between is made up for
    by the next one.
    """
    if days is not None:
        sales = sales.where(F.col("dt").isin(list(days)))
    known = sinks.read_table(spark, f"{path}-days", StructType.fromDDL(DAY_DIGEST))
    changed = day_digests(sales).join(known, ["dt", "sales", "digest"], "left_anti").collect()
    if changed:
        todo = [r["dt"] for r in changed]
        new = entries(sales.where(F.col("dt").isin(todo)))
        # The id splits a very common word over several files.
        placed = new.repartitionByRange("dt", "token", "order_detail_id").sortWithinPartitions("dt", "token", "order_detail_id")
        sinks.write_partitions(placed, path, ["dt"])
        filled = {r["dt"] for r in sales.where(F.col("dt").isin(todo) & (F.size("tokens") > 0)).select("dt").distinct().collect()}
        for day in set(todo) - filled:  # its names hold no word any more
            sinks.empty_partition(new, path, "dt", day)
        sinks.write_partitions(spark.createDataFrame(changed, DAY_DIGEST).coalesce(1), f"{path}-days", ["dt"])
    sinks.mark_committed(spark, path)
    return sorted(r["dt"] for r in changed)


def words_of(spark: SparkSession, keyword: str | None) -> list[str]:
    """Distinct words of a keyword, in order."""
    return spark.sql("SELECT 1").select(search.query_tokens(keyword)).first()[0]


def matches(index: DataFrame, day: str | None, words: Sequence[str]) -> DataFrame:
    """The sales of ``day`` whose names hold all ``words``, with their ``score``; without words there are none.

    Day and words are plain conditions on the index, so they reach its scan.
    """
    asked = search.day_rows(index, day).where(F.col("token").isin(list(words)) if words else F.lit(False))
    # Weights are added in the order of the words: the same sum, to the last digit, as when the names themselves are scored.
    place = F.array_position(F.array(*[F.lit(w) for w in words]).cast("array<string>"), F.col("token"))
    found = asked.groupBy("order_detail_id").agg(
        F.array_sort(F.collect_list(F.struct(place.alias("place"), "weight"))).alias("_parts"), *[F.first(c).alias(c) for c in SHOWN]
    )
    score = F.aggregate("_parts", F.lit(0.0), lambda total, part: total + part["weight"])
    return found.where(F.size("_parts") == len(words)).withColumn("score", F.round(score, 6)).drop("_parts")


def sale_search(index: DataFrame, day: str | None, keyword: str | None, page: int, size: int) -> DataFrame:
    """One search answered from the index alone: total, gender and age shares over all matches, and one page."""
    hits = matches(index, day, words_of(index.sparkSession, keyword))
    return search.search_answer(hits, hits, page, size)
