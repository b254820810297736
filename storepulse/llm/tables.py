"""Helpers that the corpus operators share."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storepulse.sources.sinks import checkpoint_root


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in the folder ``base``."""
    return spark.read.parquet(f"{base}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet to the session's shared checkpoint folder and read from there.

    Later actions read the files instead of repeating the work, also after an
    executor is lost. Like checkpoints, the files stay until the folder is
    cleaned.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/corpus-steps/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


BROADCAST_FILES = 100_000


def numbered(df: DataFrame, into: str) -> DataFrame:
    """``df`` with the number of each row, from 0, in the column ``into``.

    Rows of Parquet files are numbered in the order in which they were written,
    however the files are read; other rows in the order of partitions.
    """
    files = len(df.inputFiles())
    if files:
        file = df.metadataColumn("_metadata")
        part, place = F.struct(F.length(file["file_name"]), file["file_name"]), file["row_index"]
    else:
        row = F.monotonically_increasing_id()
        part, place = F.shiftright(row, 33), row.bitwiseAND((1 << 33) - 1)
    rows = df.select(F.struct(*df.columns).alias("row"), part.alias("part"), place.alias("place"))
    sizes = rows.groupBy("part").agg(F.count("*").alias("rows"))
    before = sizes.select("part", (F.sum("rows").over(Window.orderBy("part")) - F.col("rows")).alias("before"))  # a row per file
    if 0 < files <= BROADCAST_FILES:  # so that the rows stay where they are
        before = F.broadcast(before)
    return rows.join(before, "part").select("row.*", (F.col("before") + F.col("place")).alias(into))


def content_key(*columns: Column) -> list[Column]:
    """Two independent 64-bit hashes of ``columns``, named ``key_a`` and ``key_b``.

    Together they name a row by its content: rows that repeat share them, and
    they stay the same when a lost partition is computed again.
    """
    marked = [F.coalesce(c.cast("string"), F.lit("\0")) for c in columns]
    return [F.xxhash64(*marked).alias("key_a"), F.xxhash64(F.lit("second"), *marked).alias("key_b")]
