"""Language identification by compression.

A text is shortest when it is compressed with a dictionary of its own
language. Training keeps one zstandard raw-content dictionary per language;
prediction compresses the whole text, block by block, with each dictionary
and takes the language with the smallest total.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Mapping, Sequence
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
LEVEL = 5
BLOCK_BYTES = 2048
SAMPLE_CHARS = 4096
NOT_LETTERS = re.compile(r"[\W\d_]+")


def letters(text: str) -> bytes:
    """Lower-case words of ``text`` with single spaces between them; nothing for a text without a letter."""
    if not any(map(str.isalpha, text)):  # numerals such as a half count as word characters below
        return b""
    return NOT_LETTERS.sub(" ", text.lower()).strip().encode("utf-8", "replace")


def dictionaries(
    samples: Sequence[tuple[str, str]], dictionary_bytes: int = 131_072, excerpt_bytes: int = 512
) -> dict[str, bytes]:
    """Dictionary content per language from ``(language, text)`` samples.

    Labels may be wrong now and then. So the samples are split into halves,
    each half is classified with the dictionaries of the other, and samples
    that another language compresses better are left out (unless a language
    would lose all of its samples).
    """
    excerpts = [(lang, letters(text)[:excerpt_bytes]) for lang, text in samples]
    excerpts = [(lang, e) for lang, e in excerpts if e]

    def build(chosen: Sequence[tuple[str, bytes]]) -> dict[str, bytes]:
        found: dict[str, list[bytes]] = {}
        for lang, excerpt in chosen:
            found.setdefault(lang, []).append(excerpt)
        return {lang: b" ".join(found[lang])[:dictionary_bytes] for lang in sorted(found)}

    halves = [excerpts[0::2], excerpts[1::2]]
    agreed = []
    for half, other in (halves, halves[::-1]):
        model = build(other)
        for lang, excerpt in half:
            sizes = compressed_sizes(excerpt, model)
            if lang not in sizes or sizes[lang] <= min(sizes.values()):
                agreed.append((lang, excerpt))
    return build(excerpts) | build(agreed)


@lru_cache(maxsize=4)
def _compressors(model: tuple[tuple[str, bytes], ...]) -> list[tuple[str, zstandard.ZstdCompressor]]:
    made = []
    for lang, content in model:
        data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        data.precompute_compress(level=LEVEL)
        made.append(
            (lang, zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False, write_dict_id=False))
        )
    return made


def compressed_sizes(words: bytes, model: Mapping[str, bytes]) -> dict[str, int]:
    """Bytes that all blocks of ``words`` take with each language's dictionary."""
    blocks = [words[i : i + BLOCK_BYTES] for i in range(0, len(words), BLOCK_BYTES)]
    return {
        lang: sum(len(compressor.compress(block)) for block in blocks)
        for lang, compressor in _compressors(tuple(sorted(model.items())))
    }


def classify(text: str | None, model: Mapping[str, bytes]) -> tuple[str, float]:
    """The language of ``text`` and the share of belief it gets.

    Each byte that another language needs more, per block, halves the belief
    in that language. Equal sizes go to the first language by name.
    """
    words = letters(text or "")
    if not words or not model:
        return UNDETERMINED, 0.0
    sizes = compressed_sizes(words, model)
    best = min(sizes, key=lambda lang: (sizes[lang], lang))
    blocks = -(-len(words) // BLOCK_BYTES)
    return best, 1 / sum(2 ** (-min(1000.0, (size - sizes[best]) / blocks)) for size in sizes.values())


def sample_texts(
    docs: DataFrame, text: str = "text", lang: str = "lang", per_language: int = 512
) -> list[tuple[str, str]]:
    """At most ``per_language`` different labelled texts of each language, chosen by a hash of the text.

    Rows without text or language are passed over. The different texts of each
    language are estimated first, so that only about four times the wanted
    texts are compared, by their first ``SAMPLE_CHARS`` characters.
    """
    labelled = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.substring(text, 1, SAMPLE_CHARS).alias("text"), F.col(lang).alias("lang")
    )
    counts = labelled.groupBy("lang").agg(F.approx_count_distinct("text").alias("texts"))  # a row per language
    share = F.xxhash64("text").bitwiseAND(F.lit((1 << 30) - 1)) / F.lit(float(1 << 30))
    drawn = labelled.withColumn("share", share).join(F.broadcast(counts), "lang").where(F.col("share") * F.col("texts") <= 4 * per_language)
    different = drawn.select("lang", "share", "text").distinct()
    order = Window.partitionBy("lang").orderBy("share", "text")
    rows = different.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language)
    return sorted(((r["lang"], r["text"]) for r in rows.select("lang", "text").collect()), key=hash_order)


def hash_order(sample: tuple[str, str]) -> tuple[str, int, str]:
    """Orders samples by language, then in a fixed mixed order."""
    return sample[0], zlib.crc32(sample[1].encode("utf-8", "replace")), sample[1]


def language(text: Column, model: Mapping[str, bytes]) -> Column:
    """A struct of ``lang`` and ``score`` for each text.

    ``lang`` is ``und`` with score 0 for a text that is null or has no letter.
    """
    held = dict(model)

    @F.arrow_udf("struct<lang: string, score: double>")
    def predicted(texts: pa.Array) -> pa.Array:
        found = [classify(t.as_py(), held) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["lang", "score"]
        )

    return predicted(text)


def accepted(prediction: Column, min_score: float = 0.55) -> Column:
    """Whether a prediction stands: not ``und``, and ahead of the next language by a clear margin."""
    return (prediction["lang"] != UNDETERMINED) & (prediction["score"] >= min_score)
