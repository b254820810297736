"""Mixing sources to target weights.

Documents of each source are cut into blocks, and each slot of the mixture
takes one block. A block may not come before its source is due for it at the
target weight, and has to come before the next one is due. Earliest deadline
first meets all these windows, so at any slot each source is less than one
block away from its target.

Weights are whole parts of a cycle of slots, and after each cycle all sources
have had exactly their part of it. So Spark's driver makes the schedule of one
cycle, whatever the size of the corpus, and the mixture repeats it; all
documents are then placed independently.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CYCLE_SLOTS = 500_000
BUCKET_ROWS = 50_000

RELEASED = "cast(cast(block as decimal(20)) * cast(whole as decimal(17)) div part as bigint)"
DEADLINE = "cast((cast(block + 1 as decimal(20)) * cast(whole as decimal(17)) - 1) div part + 1 as bigint)"
SLOT = "(block div part) * whole + get(slots, cast(block % part as int))"


def schedule(blocks: list[int], parts: list[int]) -> list[list[int]]:
    """The slot of each block of each source, for sources with so many ``blocks`` and ``parts`` of the weight.

    Block n of a source may be taken from slot ``n / weight`` on and must be
    taken before ``(n + 1) / weight``. Of the blocks that may be taken, the one
    with the earliest deadline is. Slots in which no block is due stay empty.
    """
    whole = sum(parts)
    slots: list[list[int]] = [[] for _ in blocks]
    later = [(0, i) for i, n in enumerate(blocks) if n]
    due: list[tuple[int, int]] = []
    slot = 0
    while later or due:
        if not due:
            slot = max(slot, later[0][0])
        while later and later[0][0] <= slot:
            i = heapq.heappop(later)[1]
            heapq.heappush(due, (-(-(len(slots[i]) + 1) * whole // parts[i]), i))
        i = heapq.heappop(due)[1]
        slots[i].append(slot)
        slot += 1
        if len(slots[i]) < blocks[i]:
            heapq.heappush(later, (len(slots[i]) * whole // parts[i], i))
    return slots


def scheduled_sources(sizes: dict[str | None, int], weights: dict[str, float] | None, smoothing: float, block_docs: int) -> list[tuple]:
    """A row per source: its name, its ``share`` of the weight, its ``part`` of the ``whole`` cycle, and the slots of its blocks in a cycle.

    Without ``weights``, a source weighs its number of documents to the power
    ``smoothing``. A source that ``weights`` doesn't name weighs as little as the least it names.
    """
    names = sorted(sizes, key=lambda x: (x is not None, x or ""))
    wanted = [weights.get(x or "", min(weights.values())) if weights else sizes[x] ** smoothing for x in names]
    total = sum(wanted)
    shares = [w / total for w in wanted]
    parts = [max(1, round(CYCLE_SLOTS * share)) for share in shares]
    slots = schedule([min(part, -(-sizes[x] // block_docs)) for x, part in zip(names, parts)], parts)
    whole = sum(parts)
    return [(name, share, part, whole, places) for name, share, part, places in zip(names, shares, parts, slots)]


def mixed(
    docs: DataFrame,
    source: str = "source",
    key: str = "doc_id",
    weights: dict[str, float] | None = None,
    smoothing: float = 0.7,
    block_docs: int = 8,
    into: str = "mix",
) -> DataFrame:
    """``docs`` with their place in the mixture, in the struct column ``into``.

    It holds ``slot`` (each slot is one block of documents of one source),
    ``place`` (in the block, from 0), ``block`` (of the source, from 0),
    ``released`` and ``deadline`` (the block's slot is from the first on and
    before the second), and ``share``, the target weight. Sort by slot and
    place to read the mixture. Blocks have ``block_docs`` documents, the last of
    a source maybe fewer. Weights are kept to one slot in ``CYCLE_SLOTS``; each
    source has one at least.

    All rows stay. Once a source has run out, its slots stay empty and the
    others keep their proportions. Within a source, the order is a fixed
    shuffle. A null source is a source of its own; rows with the same key are
    told apart by their other columns. An existing column of that name is replaced.
    """
    kept = docs.drop(into)
    name = F.col(source).cast("string")
    sizes_by_name = {r["name"]: r["docs"] for r in kept.groupBy(name.alias("name")).agg(F.count("*").alias("docs")).collect()}  # a row per source
    targets = kept.sparkSession.createDataFrame(
        scheduled_sources(sizes_by_name, weights, smoothing, block_docs), "name string, share double, part long, whole long, slots array<long>"
    )
    buckets = max(64, -(-sum(sizes_by_name.values()) // BUCKET_ROWS))
    draw = F.xxhash64(F.coalesce(F.col(key).cast("string"), F.lit("\0")), *[F.col(c).cast("string") for c in kept.columns if c != key])
    rows = kept.select(F.struct(*kept.columns).alias("row"), name.alias("source"), F.col(key).alias("key"), draw.alias("draw"))
    rows = rows.withColumn("bucket", F.pmod("draw", F.lit(buckets)))

    # A source of any size is numbered bucket by bucket, each after the sizes of those before it.
    sizes = rows.groupBy("source", "bucket").agg(F.count("*").alias("size"))
    before = F.sum("size").over(Window.partitionBy("source").orderBy("bucket")) - F.col("size")
    offsets = sizes.select(F.col("source").alias("s"), F.col("bucket").alias("b"), before.alias("before"))
    in_bucket = F.row_number().over(Window.partitionBy("source", "bucket").orderBy("draw", "key")) - 1
    numbered = rows.withColumn("n", in_bucket).join(offsets, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b")))
    number = F.col("before") + F.col("n")
    placed = numbered.select("row", "source", F.floor(number / block_docs).alias("block"), (number % block_docs).alias("place"))

    return placed.join(F.broadcast(targets), F.col("source").eqNullSafe(F.col("name"))).select(
        "row.*",
        F.struct(
            F.expr(SLOT).alias("slot"),
            F.col("place").cast("int").alias("place"),
            F.col("block").cast("long").alias("block"),
            F.expr(RELEASED).alias("released"),
            F.expr(DEADLINE).alias("deadline"),
            "share",
        ).alias(into),
    )
