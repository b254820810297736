"""Token counts without token ids.

A byte-level BPE tokenizer never merges across pre-tokens, so a text has as
many tokens as its pre-tokens have pieces. Pieces are counted once for each
distinct pre-token of the corpus. Documents keep pre-token frequencies only.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.tables import stored

# White space as Unicode defines it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PRE_TOKEN = re.compile(f"[{SPACE}]?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])")
FLUSH = 500_000


@lru_cache(maxsize=2)
def tokenizer(path: str):
    """The tokenizer stored at ``path``, loaded once per Python process."""
    import os

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    loaded = Tokenizer.from_file(path)
    loaded.no_truncation()
    loaded.no_padding()
    return loaded


@lru_cache(maxsize=2)
def special_strings(path: str) -> re.Pattern[str]:
    """Matches the strings that the tokenizer takes out of a text before anything else."""
    added = tokenizer(path).get_added_tokens_decoder().values()
    return re.compile("(" + ("|".join(re.escape(token.content) for token in added) or "(?!)") + ")")


def pre_tokens(text: str, special: re.Pattern[str]) -> list[str]:
    """Pieces of ``text`` that no token crosses: a run of other characters with the white space before it.

    White space beyond that one character forms a piece of its own, and so does
    each special string. The pieces joined give the text.
    """
    if not special.search(text):
        return PRE_TOKEN.findall(text)
    found = []
    for i, part in enumerate(special.split(text)):
        found += [part] if i % 2 else PRE_TOKEN.findall(part)
    return found


def piece_count(path: str, texts: list[str]) -> list[int]:
    """Tokens of each text, encoded by itself."""
    return [len(e) for e in tokenizer(path).encode_batch_fast(texts, add_special_tokens=False)]


def vocabulary(docs: DataFrame, text: str, path: str) -> DataFrame:
    """``word``, ``uses`` and ``pieces`` of each distinct pre-token in the column ``text``."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        special = special_strings(path)

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "uses"])
            seen.clear()
            return out

        for batch in batches:
            for value in batch.column(0):
                seen.update(pre_tokens(value.as_py(), special))
                if len(seen) >= FLUSH:
                    yield flush()
        yield flush()

    @F.arrow_udf("int")
    def pieces(column: pa.Array) -> pa.Array:
        return pa.array(piece_count(path, column.to_pylist()), pa.int32())

    used = docs.select(F.col(text).alias("text")).where("text IS NOT NULL").mapInArrow(words, "word string, uses long")
    return used.groupBy("word").agg(F.sum("uses").alias("uses")).withColumn("pieces", pieces("word"))


def least_uses(words: DataFrame, limit: int) -> int:
    """A number of uses that at most ``limit`` words reach, from a histogram over eighths of powers of two."""
    step = F.ceil(8 * F.log2("uses"))
    reached, least = 0, None
    for row in words.groupBy(step.alias("step")).agg(F.count("*").alias("n"), F.min("uses").alias("uses")).orderBy(F.desc("step")).collect():
        reached += row["n"]
        if reached > limit:
            break
        least = row["uses"]
    return (1 << 62) if least is None else least


def count_tokens(
    docs: DataFrame, path: str, text: str = "text", key: str = "doc_id", common_words: int = 200_000
) -> DataFrame:
    """``key``, ``n_bytes`` and ``n_tokens`` of each row of ``docs``.

    ``path`` names a tokenizer file that every executor can open. The most used
    pre-tokens, ``common_words`` at most, go to every task with their piece counts; all other pre-tokens of a document join the
    vocabulary. Null and empty texts have no tokens. Rows that repeat count
    each by itself, and the key may be null. Other columns are left out.
    """
    spark = docs.sparkSession
    words = stored(vocabulary(docs, text, path))
    common = words.where(F.col("uses") >= least_uses(words, common_words)).select("word", "pieces").collect()
    shared = spark.sparkContext.broadcast({r["word"]: r["pieces"] for r in common})

    @F.arrow_udf("array<struct<word: string, uses: int>>")
    def frequencies(texts: pa.Array) -> pa.Array:
        """The tokens of all common pre-tokens under a null word, then each other pre-token."""
        pieces, special = shared.value, special_strings(path)
        ends, found, uses = [0], [], []
        for value in texts:
            counted = Counter(pre_tokens(value.as_py() or "", special))
            other = [word for word in counted if word not in pieces]
            uses.append(sum(n * pieces[word] for word, n in counted.items() if word in pieces))
            uses.extend(counted[word] for word in other)
            found.append(None)
            found.extend(other)
            ends.append(len(found))
        rows = pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(uses, pa.int32())], ["word", "uses"])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows)

    per_word = docs.select(
        F.col(key).alias("key"),
        F.monotonically_increasing_id().alias("row"),
        F.coalesce(F.octet_length(text), F.lit(0)).alias("bytes"),
        frequencies(text).alias("found"),
    ).select("key", "row", "bytes", F.inline("found"))
    # Rows without a word match nothing; their own number spreads them over the tasks of the join.
    spread = per_word.withColumn("match", F.coalesce("word", F.col("row").cast("string")))
    pieces = words.select(F.col("word").alias("match"), "pieces")
    tokens = F.when(F.col("word").isNull(), F.col("uses")).otherwise(F.col("uses") * F.col("pieces"))
    return (
        spread.join(pieces, "match", "left")
        .groupBy("row", "key")
        .agg(F.max("bytes").cast("long").alias("n_bytes"), F.sum(tokens).alias("n_tokens"))
        .select(F.col("key").alias(key), "n_bytes", "n_tokens")
    )
