"""Packing documents into sequences of fixed length.

Documents are cut into pieces no longer than a sequence. Best-fit decreasing
packs the pieces of each partition, and dual-feasible functions give a lower
bound on the number of sequences any packing needs. A partition that meets its
bound is done. The others exchange pieces, in fewer and larger partitions, and
pack them again.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.llm.tables import stored
from storepulse.llm.token_counts import tokenizer

SEPARATOR = (0).to_bytes(4, "little")
KNOWN_WORDS = 1_000_000
PARTITION_PIECES = 200_000

_known: dict[str, dict[bytes, bytes]] = {}


def token_ids(path: str, texts: Sequence[bytes | None]) -> list[bytes]:
    """Token ids of each UTF-8 text as little-endian 32-bit integers.

    For tokenizers that drop white space and letter case, so that the words of
    a text can be encoded one by one. Ids of words seen before are kept; the
    store starts afresh when it is full. Special strings tell cases apart, so
    texts that may hold one keep their capitals.
    """
    known = _known.setdefault(path, {})
    if len(known) > KNOWN_WORDS:
        known.clear()
    split = [(text if b"<|" in text else text.lower()).split() for text in (text or b"" for text in texts)]
    new = {word for word in set().union(*split) if word not in known}
    # A comma or full stop after a letter or digit is encoded by itself.
    ended = {word for word in new if word[-1:] in (b",", b".") and word[-2:-1].isalnum()}
    plain = [word for word in (new - ended) | {word[:-1] for word in ended} | {b",", b"."} if word not in known]
    encoded = tokenizer(path).encode_batch_fast([w.decode("utf-8", "replace") for w in plain], add_special_tokens=False)
    known.update((word, np.array(e.ids, "<u4").tobytes()) for word, e in zip(plain, encoded))
    known.update((word, known[word[:-1]] + known[word[-1:]]) for word in ended)
    return [b"".join(map(known.__getitem__, words)) for words in split]


def pieces(text: Column, path: str, capacity: int) -> Column:
    """Each document's pieces: ``piece``, ``start``, ``length`` and ``ids_crc32``.

    A document is its token ids followed by id 0. Only a document longer than
    ``capacity`` is cut, and only its last piece may be shorter than that.
    """

    @F.arrow_udf("array<struct<piece: int, start: long, length: long, ids_crc32: long>>")
    def cut(texts: pa.Array) -> pa.Array:
        made = []
        values = texts.to_pylist()
        for i in range(0, len(values), 256):
            for ids in token_ids(path, values[i : i + 256]):
                ids += SEPARATOR
                step = 4 * capacity
                made.append(
                    [
                        {"piece": n, "start": at // 4, "length": len(ids[at : at + step]) // 4, "ids_crc32": zlib.crc32(ids[at : at + step])}
                        for n, at in enumerate(range(0, len(ids), step))
                    ]
                )
        kind = pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])
        return pa.array(made, pa.list_(kind))

    return cut(text.cast("binary"))


def best_fit(lengths: Sequence[int], capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of each length, packed in the given order, and the room left in each bin.

    Each length goes into the fullest bin that has room for it. Bit r of
    ``rooms`` tells whether a bin with room r is open.
    """
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, left, bins, offsets = 0, [], [], []
    for length in lengths:
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, len(left)
            left.append(capacity)
        bins.append(chosen)
        offsets.append(capacity - room)
        left[chosen] = room - length
        if room > length:
            by_room[room - length].append(chosen)
            rooms |= 1 << (room - length)
    return np.array(bins, np.int64), np.array(offsets, np.int64), np.array(left, np.int64)


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Bins that any packing of ``lengths`` needs, by two families of dual-feasible functions.

    A dual-feasible function maps lengths to weights such that what fits into
    one bin weighs one at most. So no packing has fewer bins than the total
    weight.
    """
    counts = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    sizes = np.arange(capacity + 1)
    volume = np.concatenate(([0], np.cumsum(counts * sizes)))
    above = np.concatenate((np.cumsum(counts[::-1])[::-1], [0]))
    # Lengths under e weigh nothing, those over capacity - e a whole bin, others their own length.
    e = np.arange(1, capacity // 2 + 1)
    bound = (above[capacity - e + 1] + -(-(volume[capacity - e + 1] - volume[e]) // capacity)).max(initial=0)
    # Lengths are rounded down to k-ths of a bin.
    for k in range(1, 21):
        parts = (k + 1) * sizes
        exact = parts % capacity == 0
        weight = np.where(exact, k * sizes, parts // capacity * capacity)
        bound = max(bound, -(-int((counts * weight).sum()) // (k * capacity)))
    return int(bound)


def pack(
    items: DataFrame, capacity: int, partition_rows: int = PARTITION_PIECES, max_rounds: int = 8, stretch: str | None = None
) -> DataFrame:
    """``items`` with ``sequence_id`` and ``offset``, in few sequences of at most ``capacity``.

    Every row has a ``length`` from 1 to ``capacity``; other columns are
    carried along. Offsets are gapless from 0 in each sequence. Partitions hold
    about ``partition_rows`` rows at first, and up to eight times as many when
    they exchange rows.

    ``stretch`` names a column that numbers consecutive parts of an order worth
    keeping. Each stretch is then packed by itself and exchanges rows only with
    up to seven others beside it. Sequence ids rise with the stretches; within one they are shuffled.
    """
    plain = [c for c in items.columns if c not in ("sequence_id", "offset")]
    kind = items.select(*plain).schema
    packed_type = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kind) + ", sequence_id long, offset long, open boolean"

    def packed(rows: DataFrame, parts: int, turn: int) -> DataFrame:
        merged = min(turn, 3)  # 2 ** merged stretches or partitions are packed together

        def pack_part(table: pa.Table) -> pa.Table:
            part = table["part"][0].as_py()
            table = table.drop_columns(["part"])
            table = table.sort_by([("length", "descending"), *((c, "ascending") for c in plain if c != "length")])
            lengths = table["length"].to_numpy()
            bins, offsets, room = best_fit(lengths.tolist(), capacity)
            gap = len(room) > lower_bound(lengths, capacity)
            if stretch:
                shuffled = np.random.default_rng(part).permutation(len(room))[bins]
                ids = ((part << merged) + shuffled % (1 << merged) << 32) + (turn << 28) + shuffled
            else:
                ids = (turn << 56) + (part << 32) + bins
            return table.append_column("sequence_id", pa.array(ids)).append_column("offset", pa.array(offsets)).append_column(
                "open", pa.array(np.full(len(bins), gap))
            )

        part = F.shiftright(stretch, merged) if stretch else F.pmod(F.monotonically_increasing_id(), F.lit(parts))
        return stored(rows.select(*plain, part.cast("long").alias("part")).groupBy("part").applyInArrow(pack_part, packed_type))

    rows = stored(items.select(*plain))
    count, sequences = rows.count(), None
    finished: list[DataFrame] = []
    unproven = None
    for turn in range(max_rounds):
        parts = max(1, -(-count // (partition_rows << min(turn, 3))))
        result = packed(rows, parts, turn)
        if unproven is not None and result.agg(F.count_distinct("sequence_id")).first()[0] >= sequences:
            break  # the exchange gained nothing, so these pieces stay where they are
        finished.append(result.where("NOT open"))
        unproven = rows = result.where("open")
        count, sequences = unproven.agg(F.count("*"), F.count_distinct("sequence_id")).first()
        if (parts == 1 and not stretch) or not count:
            break
    return reduce(DataFrame.unionByName, [*finished, unproven]).drop("open")


def pack_documents(
    docs: DataFrame, path: str, text: str = "text", key: str = "doc_id", capacity: int = 2048, stretch: Column | None = None
) -> DataFrame:
    """Every piece of ``docs`` with its place: ``key``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``, ``offset``.

    ``path`` names a tokenizer file that drops white space. Null and empty
    texts are a document of one token, id 0. Rows that repeat are packed each
    by itself, and the key may be null. Other columns are left out. With
    ``stretch``, the documents' order is kept from one stretch to the next, as ``pack`` describes.
    """
    kept = [F.col(key).alias("key")] + ([] if stretch is None else [stretch.cast("long").alias("stretch")])
    cut = docs.select(*kept, F.inline(pieces(F.col(text), path, capacity)))
    packed = pack(cut, capacity) if stretch is None else pack(cut, capacity, stretch="stretch").drop("stretch")
    return packed.withColumnRenamed("key", key)
