"""Byte-level BPE encoding and decoding as relational queries.

Each Python worker holds the vocabulary and its merge table in an embedded
DuckDB database. The different words of a batch become rows of word, position
and token. A recursive query joins neighbouring tokens with the merge table and
contracts the leftmost pair of least rank in each word, until no pair is left.
Decoding joins token rows with the vocabulary and aggregates their bytes in order.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# The split pattern published with the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
QUERY_BYTES = 200_000
QUERY_TOKENS = 200_000
KNOWN_WORDS = 250_000
TEXTS_AT_ONCE = 128

# ``pair`` holds a merged token above the position of its left half, so that its minimum is the
# least rank, and the leftmost one among equals. Rows with the same key replace earlier ones;
# those from ``size`` on are left over from before the word was contracted.
CONTRACT = """
WITH RECURSIVE tokens(word, pos, token, size) USING KEY (word, pos) AS (
  SELECT word, pos, token, size FROM bytes
  UNION ALL
  (WITH best AS (
     SELECT l.word, min(merged::BIGINT << 32 | l.pos) AS pair
     FROM tokens l JOIN tokens r ON r.word = l.word AND r.pos = l.pos + 1
     JOIN merges ON merges.left_token = l.token AND merges.right_token = r.token
     GROUP BY l.word
   ), chosen AS (SELECT word, (pair & 4294967295)::INT AS spot, (pair >> 32)::INT AS merged FROM best)
   SELECT word, pos - (pos > spot)::INT, CASE WHEN pos = spot THEN merged ELSE token END, size - 1
   FROM tokens JOIN chosen USING (word) WHERE pos <> spot + 1)
)
SELECT t.word, t.token FROM tokens t JOIN tokens first ON first.word = t.word AND first.pos = 0
WHERE t.pos < first.size ORDER BY t.word, t.pos
"""

DECODE = """
SELECT string_agg(piece, '' ORDER BY pos) AS text, count(piece) AS known
FROM ids LEFT JOIN vocabulary USING (token) GROUP BY doc ORDER BY doc
"""


def runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of the given lengths, one after another: the group and the place in it of each element."""
    group = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    return group, (np.arange(len(group)) - np.repeat(np.cumsum(lengths) - lengths, lengths)).astype(np.int32)


def portions(sizes: Sequence[int], limit: int) -> Iterator[slice]:
    """Slices of consecutive items with a total size of at most ``limit``, or a single larger item."""
    start, total = 0, 0
    for i, size in enumerate(sizes):
        if i > start and total + size > limit:
            yield slice(start, i)
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield slice(start, len(sizes))


class Coder:
    """Encodes and decodes with the ranks in one file.

    Words encoded once are remembered. When about ``KNOWN_WORDS`` have gathered,
    those not used again until as many new ones have come are forgotten.
    """

    def __init__(self, path: str, split: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.words = regex.compile(split)
        self.vocabulary = {token: np.array([rank], "<u4").tobytes() for token, rank in ranks.items()}
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}
        self.byte_tokens = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        merges = [
            (ranks[token[:i]], ranks[token[i:]], rank) for token, rank in ranks.items() for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks
        ]
        # Text of one character per byte, since bytes have no ordered aggregate.
        pieces = [token.decode("latin-1") for token in ranks]
        self.load("merges", dict(zip(("left_token", "right_token", "merged"), (np.array(c, np.int32) for c in zip(*merges)))))
        self.load("vocabulary", {"token": np.array(list(ranks.values()), np.int32), "piece": pieces})

    def load(self, name: str, columns: dict) -> None:
        self.database.register("loaded", pa.table(columns))
        self.database.sql(f"CREATE TABLE {name} AS FROM loaded")
        self.database.unregister("loaded")

    def query(self, sql: str, name: str, columns: dict) -> pa.Table:
        """The result of ``sql`` over a table ``name`` of the given columns."""
        self.database.register(name, pa.table(columns))
        result = self.database.sql(sql).to_arrow_table()
        self.database.unregister(name)
        return result

    def learn(self, words: list[str]) -> None:
        """Encode words and remember them. A word that is a token as a whole needs no merges."""
        rest = []
        for word in words:
            data = word.encode()
            if data in self.vocabulary:
                self.known[word] = self.vocabulary[data]
            else:
                rest.append((len(data), word, data))
        rest.sort()  # words in one query take about as many steps
        for part in portions([size for size, _, _ in rest], QUERY_BYTES):
            sizes, names, data = zip(*rest[part])
            sizes = np.array(sizes, np.int32)
            group, pos = runs(sizes)
            tokens = self.byte_tokens[np.frombuffer(b"".join(data), np.uint8)]
            found = self.query(CONTRACT, "bytes", {"word": group, "pos": pos, "token": tokens, "size": np.repeat(sizes, sizes)})
            ids = found["token"].to_numpy().astype("<u4").tobytes()
            ends = 4 * np.searchsorted(found["word"].to_numpy(), np.arange(len(names) + 1))
            self.known.update((name, ids[a:b]) for name, a, b in zip(names, ends, ends[1:]))

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """The token ids of each text."""
        split = [self.words.findall(text or "") for text in texts]
        if len(self.known) > KNOWN_WORDS:
            self.earlier, self.known = self.known, {}
        new = set().union(*split).difference(self.known)
        again = new & self.earlier.keys()
        self.known.update((word, self.earlier[word]) for word in again)
        self.learn(list(new - again))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def decode(self, texts: Sequence[bytes | None]) -> list[bytes]:
        """The bytes that each sequence of token ids stands for."""
        ids = [np.frombuffer(text or b"", "<u4") for text in texts]
        # A long text goes through several queries.
        parts = [(i, text[at : at + QUERY_TOKENS]) for i, text in enumerate(ids) for at in range(0, len(text), QUERY_TOKENS)]
        decoded = [b""] * len(ids)
        for part in portions([len(tokens) for _, tokens in parts], QUERY_TOKENS):
            owners, tokens = zip(*parts[part])
            group, pos = runs(np.array([len(t) for t in tokens]))
            found = self.query(DECODE, "ids", {"doc": group, "pos": pos, "token": np.concatenate(tokens).astype(np.int64)})
            if sum(found["known"].to_pylist()) < len(group):
                raise ValueError("a token id is not in the vocabulary")
            for owner, text in zip(owners, found["text"].to_pylist()):
                decoded[owner] += text.encode("latin-1")
        return decoded


@lru_cache(maxsize=2)
def coder(path: str, split: str = SPLIT) -> Coder:
    """The coder for a rank file, made once per Python process."""
    return Coder(path, split)


def in_portions(rows: pa.Array, work: Callable[[list], list[bytes]]) -> pa.Array:
    """``work`` applied to ``TEXTS_AT_ONCE`` rows at a time."""
    return pa.array([done for i in range(0, len(rows), TEXTS_AT_ONCE) for done in work(rows[i : i + TEXTS_AT_ONCE].to_pylist())], pa.binary())


def encode(text: Column, path: str, split: str = SPLIT) -> Column:
    """Token ids of each text, as little-endian unsigned 32-bit integers.

    ``path`` names a rank file that every executor can open; each match of
    ``split`` is encoded by itself. Strings of special tokens are ordinary text.
    A null or empty text has no tokens.
    """

    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        return in_portions(texts, coder(path, split).encode)

    return encoded(text)


def decode(ids: Column, path: str) -> Column:
    """The bytes that token ids from ``encode`` stand for; empty for null. An unknown id is an error."""

    @F.arrow_udf("binary")
    def decoded(tokens: pa.Array) -> pa.Array:
        return in_portions(tokens, coder(path).decode)

    return decoded(ids)


def round_trip(text: Column, path: str, split: str = SPLIT) -> Column:
    """A struct of the ``ids`` of each text and the bytes ``decoded`` from them, to see that nothing is lost.

    One Python worker does both. Two functions, one over the other's result, would take two workers for each task.
    """

    @F.arrow_udf("struct<ids: binary, decoded: binary>")
    def both(texts: pa.Array) -> pa.Array:
        ids = in_portions(texts, coder(path, split).encode)
        return pa.StructArray.from_arrays([ids, in_portions(ids, coder(path, split).decode)], ["ids", "decoded"])

    return both(text)
