"""Nearest neighbours with a permutation index.

Each vector is described by the order in which it sees a fixed set of pivots.
Vectors that see the pivots in much the same order are near each other. The
index posts every vector in the files of its nearest pivots. A query opens the
files of the pivots nearest to it and ranks what it finds by footrule distance,
the sum of the differences in place over all pivots. Only the best of each file
have their cosine computed. Equal vectors are indexed once.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.llm.tables import stored

PIVOT_FACTOR, MOST_PIVOTS = 16, 4096
CANDIDATES_PER_PIVOT = 4
POSTS = 4
PROBES = 96
RERANKED = 24
CHUNK_ROWS = 10_000


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(column: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Vectors as rows of length one, in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimension)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def pivot_order(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Numbers of the pivots for each row, nearest first."""
    return np.argsort(-(rows @ pivots.T), axis=1, kind="stable")


def pivot_places(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The place of each pivot in the order of each row."""
    order = pivot_order(rows, pivots)
    places = np.empty(order.shape, np.int16)
    np.put_along_axis(places, order, np.arange(len(pivots), dtype=np.int16)[None], axis=1)
    return places


def spread_pivots(candidates: np.ndarray, count: int) -> np.ndarray:
    """The first ``count`` candidates that are not close to one taken before.

    Pivots close to each other open the same files again instead of new ones.
    What counts as close shrinks step by step while pivots are missing, so
    vectors that all lie in a narrow cone get their pivots too. Equal vectors
    never give two.
    """
    taken: list[int] = []
    closeness = np.full(len(candidates), -1.0)  # cosine with the closest pivot
    for gap in 10.0 ** -np.arange(1, 12):
        for i in range(len(candidates)):
            if len(taken) < count and closeness[i] < 1 - gap:
                taken.append(i)
                closeness = np.maximum(closeness, candidates @ candidates[i])
    return candidates[taken]


def nearest_in_file(
    queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, pivots: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query id, row id and cosine of the ``k`` nearest rows of one pivot file for each query.

    Cosines are computed for the ``RERANKED`` rows with the least footrule distance.
    """
    order = np.argsort(row_ids)  # equal distances are taken in the order of ids
    rows, row_ids = rows[order], row_ids[order]
    places, found = pivot_places(rows, pivots), []
    for i, place in enumerate(pivot_places(queries, pivots)):
        footrule = np.abs(places - place).sum(1, dtype=np.int32)
        chosen = np.argsort(footrule, kind="stable")[: max(RERANKED, k)]
        cosine = (rows[chosen] * queries[i]).sum(1)
        best = np.lexsort((row_ids[chosen], -cosine))[:k]
        found.append((np.full(len(best), query_ids[i]), row_ids[chosen[best]], cosine[best]))
    return tuple(np.concatenate(parts) for parts in zip(*found)) if found else (np.zeros(0, np.int64),) * 2 + (np.zeros(0),)


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "embedding", probes: int = PROBES
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` vectors found nearest to each query.

    ``queries`` has the columns of ``vectors``. Nearness is the cosine, ties go
    to the smaller id, and a row never finds its own id. Rows whose id or
    vector is null, whose vector is zero or has null or non-finite components,
    or whose number of dimensions isn't the most common one take no part.
    Rows that repeat an id count once. Other columns are left out.

    The pivots lie apart and come from a sample of different vectors. Their
    number grows with the cube root of the table up to ``MOST_PIVOTS``, so a
    query opens and reranks an ever smaller share of it. A query that finds
    fewer than ``k`` vectors opens all pivot files.
    """
    spark = vectors.sparkSession

    def clean(rows: DataFrame) -> DataFrame:
        return rows.select(F.col(key).alias("id"), F.col(vector).alias("v")).where(F.col("id").isNotNull() & usable(F.col("v")))

    sizes = clean(vectors).groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    if not sizes:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    dimension = sizes[0]["n"]

    def members(rows: DataFrame, most: int | None) -> DataFrame:
        """``content`` (the smallest id with an equal vector), ``id`` and ``v``, for the first ``most`` ids of each vector."""
        single = clean(rows).where(F.size("v") == dimension).groupBy("id").agg(F.min("v").alias("v"))
        same = [F.xxhash64("v").alias("a"), F.xxhash64(F.lit(1), "v").alias("b")]
        if most:
            alike = Window.partitionBy("a", "b").orderBy("id")
            numbered = single.select("id", "v", *same).withColumn("place", F.row_number().over(alike)).where(F.col("place") <= most)
            return numbered.select(F.min("id").over(Window.partitionBy("a", "b")).alias("content"), "id", "v")
        hashed = single.select("id", "v", *same)
        first = hashed.groupBy("a", "b").agg(F.min("id").alias("content"))
        return hashed.join(first, ["a", "b"]).select("content", "id", "v")

    # A query's own vector may take one of the places, so one more is looked for.
    held, asked = stored(members(vectors, k + 1)), stored(members(queries, None))
    indexed, wanted = held.where("id = content").select("id", "v"), asked.where("id = content").select("id", "v")
    size = indexed.count()
    count = min(MOST_PIVOTS, max(k, int(PIVOT_FACTOR * size ** (1 / 3))))
    sample = indexed.orderBy(F.xxhash64("id"), "id").limit(CANDIDATES_PER_PIVOT * count).collect()
    pivots = spread_pivots(unit_rows(pa.array([r["v"] for r in sample]), dimension), count)

    def files(count: int) -> Column:
        @F.arrow_udf("array<int>")
        def named(column: pa.Array) -> pa.Array:
            chosen = pivot_order(unit_rows(column, dimension), pivots)[:, :count].astype(np.int32)
            return pa.ListArray.from_arrays(np.arange(0, chosen.size + 1, chosen.shape[1], dtype=np.int32), chosen.ravel())

        return F.explode(named("v")).alias("file")

    def search(wanted: DataFrame, probes: int) -> DataFrame:
        """``query``, ``content`` and ``score`` of the nearest vectors among those that differ."""
        posted = stored(indexed.select("id", "v", files(POSTS)))
        looked = stored(wanted.select("id", "v", files(probes)))

        def chunks(rows: DataFrame) -> Column:
            """Parts of about ``CHUNK_ROWS`` that each file is cut into, from one count per pivot."""
            counted = rows.groupBy("file").count().where(F.col("count") > CHUNK_ROWS).collect()
            return reduce(lambda c, r: c.when(F.col("file") == r["file"], -(-r["count"] // CHUNK_ROWS)), counted, F.when(F.lit(False), 1)).otherwise(1)

        def dealt(rows: DataFrame, own: str, other: str, own_chunks: Column, other_chunks: Column) -> DataFrame:
            """Each row in its own chunk, once for every chunk of the other side."""
            mine = F.pmod(F.xxhash64("id"), own_chunks).cast("int").alias(own)
            return rows.select("*", mine, F.explode(F.sequence(F.lit(0), (other_chunks - 1).cast("int"))).alias(other))

        row_chunks, query_chunks = chunks(posted), chunks(looked)
        cell = ["file", "row_chunk", "query_chunk"]
        left = dealt(looked, "query_chunk", "row_chunk", query_chunks, row_chunks).select("id", "v", *cell)
        right = dealt(posted, "row_chunk", "query_chunk", row_chunks, query_chunks).select("id", "v", *cell)

        def compare(q: pa.Table, r: pa.Table) -> pa.Table:
            names = ["query", "content", "score"]
            if not q.num_rows or not r.num_rows:
                return pa.table([pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.float64())], names)
            found = nearest_in_file(
                unit_rows(q["v"], dimension), q["id"].to_numpy(), unit_rows(r["v"], dimension), r["id"].to_numpy(), pivots, k + 1
            )
            return pa.table([pa.array(x) for x in found], names)

        found = left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInArrow(compare, "query long, content long, score double")
        once = found.groupBy("query", "content").agg(F.max("score").alias("score"))
        best = Window.partitionBy("query").orderBy(F.desc("score"), "content")
        return once.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k + 1).drop("rank")

    def expanded(found: DataFrame) -> DataFrame:
        """The k nearest rows of each query, from the ids that share the vectors found."""
        pairs = asked.select(F.col("id").alias("query_id"), F.col("content").alias("query")).join(found, "query")
        rows = pairs.join(held.select("content", F.col("id").alias("vec_id")), "content").where("query_id != vec_id")
        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return rows.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query", "query_id", "rank", "vec_id", "score")

    found = stored(expanded(search(wanted, min(probes, len(pivots)))))
    full = found.where(F.col("rank") == k).select(F.col("query").alias("id")).distinct()
    short = wanted.join(full, "id", "left_anti")
    if len(pivots) > probes and not short.isEmpty():
        rest = expanded(search(short, len(pivots)))
        found = found.join(full, F.col("query") == F.col("id"), "left_semi").unionByName(rest)
    return found.drop("query")
