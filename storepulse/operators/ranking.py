"""Distributed ranking helpers.

A rank over a whole DataFrame is usually written as ``row_number()`` over an
un-partitioned window, which moves every row into one task. ``global_rank``
instead range-partitions and sorts the rows in parallel, numbers them inside
each sorted partition, and adds the row counts of all earlier partitions
(a table with one row per partition).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.sources.sinks import checkpoint_root

_LOCAL_BITS = 33


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based position column ``name`` following the total order ``order``.

    ``order`` must be a total order (end it with a unique key) so ranks are
    reproducible. The sorted, numbered rows are checkpointed once so the
    per-partition counts and the final numbering read the same data.
    """
    checkpoint_root(df.sparkSession)
    numbered = df.orderBy(*order).withColumn("_mono", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_mono"), _LOCAL_BITS)
    local = F.col("_mono").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = numbered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    ranked = numbered.join(F.broadcast(offsets), part == F.col("_part"))
    rank = (F.col("_offset") + local + F.lit(1)).cast("long")
    return ranked.withColumn(name, rank).drop("_mono", "_part", "_offset")
