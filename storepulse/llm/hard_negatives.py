"""Hard negatives for contrastive training, by a vertical scan of the vectors.

For an anchor, its nearest rows of the same label are positives. A hard
negative is a row of another label that scores nearly as high as a positive.
Rows are held in blocks, one array per dimension. An anchor reads the
dimensions in which it is largest first. The least and greatest value of each
dimension bound what the rest can still add, so ever fewer rows stay
candidates; only those have their scores completed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.llm.tables import stored

BLOCK_ROWS = 16_384
BLOCK_ANCHORS = 2_048
STEP = 8

FOUND = "anchor_id long, bound long, id long, score long"


def usable(label: Column, vector: Column) -> Column:
    """Whether a row takes part: it has a label and a vector without null or non-finite components."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    return F.coalesce(label.isNotNull() & F.forall(vector, finite), F.lit(False))


def whole_numbers(vector: Column, scale: int) -> Column:
    """Components times ``scale``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


class Block:
    """Vectors by dimension, with the range of each."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.labels, self.columns = ids[order], labels[order], np.ascontiguousarray(vectors[order].T)
        self.low, self.high = self.columns.min(1), self.columns.max(1)

    def scan(self, anchor: np.ndarray, candidates: np.ndarray, windows: list[tuple[int, int]], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of all ``candidates`` that may be among the ``k`` best of a window ``(low, high)`` of scores.

        A row goes as soon as it can't reach any window any more, or k rows
        that are sure to lie in the window are sure to score higher.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort(np.stack([anchor * self.low, anchor * self.high]), axis=0)[:, order]
        least, most = ends[:, ::-1].cumsum(1)[:, ::-1]  # what the dimensions from here on can add
        scores = np.zeros(len(candidates), np.int64)
        for at in range(0, len(order), STEP):
            dims = order[at : at + STEP]
            scores += anchor[dims] @ self.columns[dims[:, None], candidates]
            rest = at + STEP
            low, high = (least[rest], most[rest]) if rest < len(order) else (0, 0)
            stays = np.zeros(len(candidates), bool)
            for floor, ceiling in windows:
                inside = scores[(scores + low >= floor) & (scores + high <= ceiling)]
                bar = max(floor, np.partition(inside, len(inside) - k)[len(inside) - k] + low) if len(inside) >= k else floor
                stays |= (scores + high >= bar) & (scores + low <= ceiling)
            if not stays.all():
                candidates, scores = candidates[stays], scores[stays]
        return candidates, scores


def best(block: Block, rows: np.ndarray, scores: np.ndarray, window: tuple[int, int], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` highest rows within a window; ties go to the smaller id."""
    inside = (scores >= window[0]) & (scores <= window[1])
    rows, scores = rows[inside], scores[inside]
    order = np.lexsort((block.ids[rows], -scores))[:k]
    return block.ids[rows[order]], scores[order]


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as rows of whole numbers."""
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def searched(anchors: DataFrame, rows: DataFrame, same_label: bool, k: int) -> DataFrame:
    """For each anchor and window, the ``k`` best rows of the same label, or of all other labels.

    ``anchors`` has ``windows``, an array of ``bound``, ``low`` and ``high``; ``bound`` names the window in the result.
    Both sides are cut into blocks, and each pair of blocks is a task's work. Every block
    gives its own k best, and the best of these stay.
    """
    # With the same label wanted, only blocks of one label meet.
    group = F.col("label") if same_label else F.lit(0)

    def blocks(side: DataFrame, size: int) -> DataFrame:
        return side.groupBy(group.alias("of")).agg(F.ceil(F.count("*") / size).cast("int").alias("blocks"))

    def dealt(side: DataFrame, own: str, own_size: int, other: str, other_side: DataFrame, other_size: int) -> DataFrame:
        sizes = blocks(side, own_size).join(blocks(other_side, other_size).withColumnRenamed("blocks", "others"), "of")
        placed = side.withColumn("of", group).join(sizes, "of")
        return placed.withColumn(own, F.pmod(F.xxhash64("id"), "blocks").cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.col("others") - 1))
        )

    cell = ["of", "row_block", "anchor_block"]
    left = dealt(anchors, "anchor_block", BLOCK_ANCHORS, "row_block", rows, BLOCK_ROWS).select(*cell, "id", "label", "v", "windows")
    left = left.toDF(*left.columns)  # columns of its own, since both sides may come from one table
    right = dealt(rows, "row_block", BLOCK_ROWS, "anchor_block", anchors, BLOCK_ANCHORS).select(*cell, "id", "label", "v")

    def compare(asked: pa.Table, held: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if asked.num_rows and held.num_rows:
            block = Block(held["id"].to_numpy(), held["label"].to_numpy(), matrix(held["v"]))
            vectors, labels = matrix(asked["v"]), asked["label"].to_numpy()
            for i, (anchor, windows) in enumerate(zip(asked["id"].to_pylist(), asked["windows"].to_pylist())):
                fits = ((block.labels == labels[i]) == same_label) & (block.ids != anchor)
                rows, scores = block.scan(vectors[i], np.flatnonzero(fits), [(w["low"], w["high"]) for w in windows], k)
                for w in windows:
                    ids, reached = best(block, rows, scores, (w["low"], w["high"]), k)
                    found.append((np.full(len(ids), anchor), np.full(len(ids), w["bound"]), ids, reached))
        columns = [np.concatenate(parts).astype(np.int64) for parts in zip(*found)] if found else [np.zeros(0, np.int64)] * 4
        return pa.table(columns, ["anchor_id", "bound", "id", "score"])

    partial = left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInArrow(compare, FOUND)
    order = Window.partitionBy("anchor_id", "bound").orderBy(F.desc("score"), "id")
    return partial.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(
    vectors: DataFrame,
    anchors: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 5,
    margin: int = 80,
    scale: int = 256,
) -> DataFrame:
    """Hard negatives of each anchor and positive: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores.

    ``anchors`` is a condition on ``vectors``. Scores are inner products of the
    components times ``scale``, rounded down. Positives are the highest rows of
    the anchor's label; negatives are the highest rows of other labels with at
    least ``margin`` hundredths of the positive's score and at most all of it.
    Ties go to the smaller id, and an anchor never finds itself.

    Rows whose key, label or vector is null, whose vector has null or
    non-finite components, or whose number of dimensions isn't the most common
    one take no part. Rows that repeat a key count once. Scores must stay below
    2^63. Other columns are left out.
    """
    columns = [F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("v"), anchors.alias("anchor")]
    clean = vectors.select(*columns).where(F.col("id").isNotNull() & usable(F.col("label"), F.col("v")) & (F.size("v") > 0))
    sizes = clean.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    dimension = sizes[0]["n"] if sizes else 0
    numbers = clean.where(F.size("v") == dimension).withColumn("v", whole_numbers(F.col("v"), scale))
    rows = stored(numbers.groupBy("id").agg(F.min(F.struct("label", "v", "anchor")).alias("row")).select("id", "row.*"))

    window = lambda bound, low, high: F.struct(F.lit(bound).cast("long").alias("bound"), F.lit(low).cast("long").alias("low"), F.lit(high).cast("long").alias("high"))
    asked = rows.where("anchor")
    anywhere = asked.withColumn("windows", F.array(window(0, -(1 << 62), 1 << 62)))
    near = stored(searched(anywhere, rows, True, positives).select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")))

    # The least whole score that is enough. Below zero, the margin would lie above the positive itself.
    low = F.expr(f"(positive_score * {margin} + 99) div 100")
    wanted = near.where("positive_score >= 0").select("anchor_id", window(F.col("positive_score"), low, F.col("positive_score")).alias("w")).distinct()
    windows = wanted.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list("w").alias("windows"))
    hard = searched(asked.join(windows, "id"), rows, False, negatives)
    return near.join(hard.withColumnRenamed("bound", "positive_score"), ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
