"""Near-duplicate detection on 64-bit SimHash fingerprints.

Texts with almost the same word shingles have fingerprints that differ in few
bits. All pairs of fingerprints within a bit distance are found by joining a
binary trie with itself: pairs of nodes are followed downwards together, and
a pair is dropped as soon as its prefixes differ in more bits than allowed.

To spread the trie over tasks, the fingerprint is cut into one band more than
the allowed distance. Linked fingerprints agree on at least one band, so each
band in turn is put first, and every task joins the subtree below one value
of the leading band. Tasks report links as stars (each fingerprint with the
smallest one of its group), never as all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.llm.tables import stored

BITS = 64
SEED = 42
CELL_ROWS = 20_000
BATCH_ROWS = 200_000
FRONTIER = 2_000_000


def fingerprint_of(text: bytes | None, shingle_words: int = 4) -> int:
    """SimHash of the shingles of ``text``, unsigned.

    Words are runs of bytes other than ASCII white space, with A-Z in lower
    case. A text with fewer words than a shingle is one shingle; one without
    words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    width = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: len(words) - width + 1].tolist(), (ends[width - 1 :] - 1).tolist())
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], "<u8")
    votes = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 4096):
        votes += np.unpackbits(hashes[i : i + 4096].view(np.uint8), bitorder="little").reshape(-1, BITS).sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """SimHash of each text as a signed 64-bit integer; 0 for null, empty and blank texts."""

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        prints = np.array([fingerprint_of(t.as_py(), shingle_words) for t in texts], np.uint64)
        return pa.array(prints.view(np.int64))

    return hashed(text.cast("binary"))


def bands(distance: int) -> list[tuple[int, int]]:
    """First bit and width of ``distance + 1`` bands that cover the fingerprint."""
    edges = [BITS * i // (distance + 1) for i in range(distance + 2)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def smaller_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of ``a[i]`` and ``b[i]`` for all i; ``root`` keeps the smallest member of each group."""
    while len(a):
        x, y = root[a], root[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (up := root[root]).tobytes() != root.tobytes():
            root[:] = up


def trie_groups(keys: np.ndarray, starts: np.ndarray, shared_bits: int, distance: int) -> np.ndarray:
    """For each key the index of the first key of its group of links.

    ``keys`` (unsigned) are sorted within cells that begin at ``starts``; keys
    of a cell agree in their first ``shared_bits`` bits. Two keys of a cell
    link if they differ in at most ``distance`` bits.
    """
    root = np.arange(len(keys))
    ends = np.append(starts[1:], len(keys))
    wide = ends - starts > 1
    starts, ends = starts[wide], ends[wide]
    # A node pair is (first, end) of one node, (first, end) of the other, and the bits their prefixes differ in.
    pending = [(shared_bits, np.stack([starts, ends, starts, ends, np.zeros_like(starts)]))]
    while pending:
        depth, pairs = pending.pop()
        if pairs.shape[1] > FRONTIER:
            half = pairs.shape[1] // 2
            pending += [(depth, pairs[:, :half]), (depth, pairs[:, half:])]
            continue
        a, a_end, b, b_end, errors = pairs
        leaf = (a_end - a == 1) & (b_end - b == 1)
        if leaf.any():
            x, y = a[leaf], b[leaf]
            close = np.bitwise_count(keys[x] ^ keys[y]) <= distance
            smaller_roots(root, x[close], y[close])
            a, a_end, b, b_end, errors = pairs[:, ~leaf]
        if not len(a):
            continue
        if depth == BITS:  # equal keys in one node
            for first, end in ((a, a_end), (b, b_end)):
                for i, j in zip(first.tolist(), end.tolist()):
                    smaller_roots(root, np.full(j - i, i), np.arange(i, j))
            smaller_roots(root, a, b)
            continue
        ones = np.concatenate(([0], np.cumsum((keys >> np.uint64(BITS - 1 - depth)) & np.uint64(1)).astype(np.int64)))
        a_mid, b_mid = a_end - (ones[a_end] - ones[a]), b_end - (ones[b_end] - ones[b])
        other = a != b
        children = [
            (a, a_mid, b, b_mid, errors, None),
            (a_mid, a_end, b_mid, b_end, errors, None),
            (a, a_mid, b_mid, b_end, errors + 1, None),
            (a_mid, a_end, b, b_mid, errors + 1, other),
        ]
        made = []
        for p, p_end, q, q_end, differ, only in children:
            keep = (p_end > p) & (q_end > q) & (differ <= distance) & ~((p == q) & (p_end - p == 1))
            if only is not None:
                keep &= only
            made.append(np.stack([p[keep], p_end[keep], q[keep], q_end[keep], differ[keep]]))
        pending.append((depth + 1, np.concatenate(made, axis=1)))
    return root


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a > b`` that connect all of the distinct ``print`` values within ``distance`` bits of each other.

    A band value that many fingerprints share is cut into chunks; every two
    chunks meet in a cell of their own, so no task holds the whole subtree.
    """
    cuts = bands(distance)
    mask = (1 << BITS) - 1

    def turned(first: int) -> Column:
        """The fingerprint turned left, so that bit ``first`` leads."""
        value = F.col("print")
        return value if first == 0 else F.shiftleft(value, first).bitwiseOR(F.shiftrightunsigned(value, BITS - first))

    placed = prints.select(
        "print",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("band"),
                        turned(first).alias("turned"),
                        F.shiftrightunsigned(turned(first), BITS - width).alias("value"),
                    )
                    for i, (first, width) in enumerate(cuts)
                ]
            )
        ),
    )
    crowded = (
        placed.groupBy("band", "value").count().where(F.col("count") > CELL_ROWS)
        .select("band", "value", F.ceil(F.col("count") / CELL_ROWS).cast("int").alias("chunks"))
    )
    chunk = F.pmod(F.xxhash64("print"), F.coalesce("chunks", F.lit(1))).cast("int")
    cells = (
        placed.join(crowded, ["band", "value"], "left")
        .withColumn("chunk", chunk)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("chunks", F.lit(1)) - 1)))
        .select("band", "value", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high"), "turned")
    )
    widths = [width for _, width in cuts]
    firsts = [first for first, _ in cuts]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def links(rows: np.ndarray) -> pa.RecordBatch:
            found = []
            for band in np.unique(rows[0]):
                own = rows[:, rows[0] == band]
                keys = own[4].view(np.uint64)
                new = np.concatenate(([True], (own[1:4, 1:] != own[1:4, :-1]).any(0)))
                order = np.lexsort((keys, np.cumsum(new)))
                keys = keys[order]
                root = trie_groups(keys, np.flatnonzero(new), widths[band], distance)
                linked = np.flatnonzero(root != np.arange(len(root)))
                turn = np.uint64(firsts[band])
                back = lambda k: k if turn == 0 else (k >> turn) | (k << np.uint64(BITS - int(turn)))
                found.append(np.stack([back(keys[linked]), back(keys[root[linked]])]).view(np.int64))
            a, b = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
            return pa.RecordBatch.from_arrays([pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b))], ["a", "b"])

        for batch in batches:
            held.append(np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns]))
            if sum(h.shape[1] for h in held) >= BATCH_ROWS:
                rows = np.concatenate(held, axis=1)
                ends = np.flatnonzero((rows[:4, 1:] != rows[:4, :-1]).any(0))
                if len(ends):  # the last cell may go on in the next batch
                    yield links(rows[:, : ends[-1] + 1])
                    rows = rows[:, ends[-1] + 1 :]
                held = [rows]
        if held:
            yield links(np.concatenate(held, axis=1))

    cell = ["band", "value", "low", "high"]
    return cells.repartition(*cell).sortWithinPartitions(*cell).mapInArrow(join, "a long, b long").distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``links`` (``a``, ``b``): the smallest node it is connected to.

    Nodes are hung below their smallest neighbour, first with their larger and
    then with their smaller neighbours, until nothing changes. The number of
    rounds grows with the logarithm of the longest path.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select("a", "b", "least")
        hung = small.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stored(hung.unionByName(small.select("a", F.col("least").alias("b"))).distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state


def near_duplicates(
    docs: DataFrame, text: str = "text", key: str = "doc_id", shingle_words: int = 4, distance: int = 4
) -> DataFrame:
    """``key``, ``fingerprint`` (signed) and ``component_id`` of each row of ``docs``.

    ``component_id`` is the smallest key that a row reaches over links of at
    most ``distance`` bits, its own included. Null, empty and blank texts have
    fingerprint 0 and link like any other. Rows that repeat stay. Rows with a
    null key take part; a group of them alone has a null ``component_id``.
    """
    hashed = stored(docs.select(F.col(key).alias("key"), fingerprint(F.col(text), shingle_words).alias("print")))
    prints = stored(hashed.groupBy("print").agg(F.min("key").alias("least")))
    roots = smallest_reachable(near_links(prints.select("print"), distance)).withColumnRenamed("node", "print")
    grouped = prints.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    least = grouped.groupBy("root").agg(F.min("least").alias("component"))
    components = grouped.select("print", "root").join(least, "root").select("print", "component")
    return hashed.join(components, "print").select(
        F.col("key").alias(key), F.col("print").alias("fingerprint"), F.col("component").alias("component_id")
    )
