"""Removing lines that many documents share.

Each line is reduced to a 128-bit hash of its key. Hashes are counted per
block of documents, partitioned by range and sorted by their first document
and position; a running pass over that order yields the total and the first
occurrence of every line. What comes back to the documents is a sparse bitmap
of the lines to drop, not text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.llm.tables import content_key, stored

WHITE_SPACE = " \t\n\r\x0b\x0c"
BLOCKS = 64
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_key(line: Column) -> Column:
    """What two lines must share to count as equal: the line without white space around it, A-Z in lower case."""
    return F.translate(F.trim(line, F.lit(WHITE_SPACE)), CAPITALS, CAPITALS.lower())


def lines(text: Column) -> Column:
    """The lines of a text; one empty line for null and empty texts."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def bit(position: Column) -> Column:
    """The bit of a line in its run of 64 lines."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), (position % 64).cast("int"))


def shared_lines(docs: DataFrame, text: str, key: str, min_documents: int, min_chars: int, keep_first: bool) -> DataFrame:
    """``key_a``, ``key_b`` and ``bitmap`` of each document that loses lines.

    ``bitmap`` maps the number of a run of 64 lines to the bits of those that go.
    """
    keys = F.transform(lines(F.col(text)), line_key)
    hashed = F.transform(
        keys,
        lambda line, i: F.struct(
            F.xxhash64(line).alias("hash_a"),
            F.xxhash64(F.lit("second"), line).alias("hash_b"),
            i.alias("position"),
            (F.length(line) >= min_chars).alias("counts"),
        ),
    )
    line, doc = ["hash_a", "hash_b"], ["key_a", "key_b"]
    found = stored(
        docs.select(F.col(key).alias("id"), *content_key(F.col(key), F.col(text)), F.inline(hashed))
        .where("counts")
        .drop("counts")
    )
    once = found.groupBy(*line, *doc).agg(F.min(F.struct("id", *doc, "position")).alias("first"))
    # However many documents hold a line, at most BLOCKS rows of it go on from here.
    blocks = once.groupBy(*line, F.pmod("key_a", F.lit(BLOCKS)).alias("block")).agg(
        F.count("*").alias("documents"), F.min("first").alias("first")
    )
    ordered = blocks.repartitionByRange(*line).sortWithinPartitions(*line, "first")
    same_line = Window.partitionBy(*line).orderBy("first")
    totals = ordered.withColumn("place", F.row_number().over(same_line)).withColumn(
        "total", F.sum("documents").over(same_line.rowsBetween(0, Window.unboundedFollowing))
    )
    shared = totals.where((F.col("place") == 1) & (F.col("total") >= min_documents)).select(*line, "first")
    going = found.join(shared, line)
    if keep_first:
        going = going.where(~F.struct("id", *doc, "position").eqNullSafe(F.col("first")))
    runs = going.groupBy(*doc, F.floor(F.col("position") / 64).cast("int").alias("run")).agg(F.bit_or(bit(F.col("position"))).alias("bits"))
    return runs.groupBy(*doc).agg(F.map_from_entries(F.collect_list(F.struct("run", "bits"))).alias("bitmap"))


def without_shared_lines(
    docs: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    min_documents: int = 10,
    min_chars: int = 1,
    keep_first: bool = False,
    counts: str = "lines",
) -> DataFrame:
    """``docs`` without the lines that at least ``min_documents`` rows hold.

    The other lines stay in order, joined by newlines. Lines whose key is
    shorter than ``min_chars`` characters always stay. With ``keep_first``, a
    shared line stays where it first occurs, by ``key`` and position. The struct
    column ``counts`` tells the number of lines before (``total``) and the number
    that went (``dropped``); an existing column of that name is replaced.

    Null and empty texts are one empty line. Rows that repeat in ``key`` and
    text count as one document and get the same result; the key may be null.
    """
    kept_columns = [c for c in docs.columns if c not in (text, counts)]
    bitmaps = shared_lines(docs, text, key, min_documents, min_chars, keep_first)
    rows = docs.select(F.struct(*kept_columns).alias("row"), F.col(text).alias("text"), *content_key(F.col(key), F.col(text)))
    joined = rows.join(bitmaps.hint("shuffle_hash"), ["key_a", "key_b"], "left")
    goes = lambda i: F.coalesce(
        F.try_element_at("bitmap", F.floor(i / 64).cast("int")).bitwiseAND(bit(i)) != 0, F.lit(False)
    )
    kept = F.array_join(F.filter(lines(F.col("text")), lambda line, i: ~goes(i)), "\n")
    dropped = F.aggregate(F.map_values("bitmap"), F.lit(0), lambda n, bits: n + F.bit_count(bits))
    return joined.select(
        "row.*",
        F.when(F.col("bitmap").isNull(), F.coalesce("text", F.lit(""))).otherwise(kept).alias(text),
        F.struct(
            F.size(lines(F.col("text"))).cast("long").alias("total"), F.coalesce(dropped, F.lit(0)).cast("long").alias("dropped")
        ).alias(counts),
    )
