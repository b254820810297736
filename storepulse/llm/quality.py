"""Quality filtering by weak supervision.

Each rule looks at one property of a text and votes for it, against it, or
abstains. Expectation-maximisation over the vote patterns of the whole corpus
estimates how reliable each rule is, and with that the probability that a text
is good. The text stays if that probability is high enough, so a single
unreliable rule can't remove it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.llm.tables import stored

SYMBOLS = b"#*$%&|<>"
PUNCTUATION = b"!?.,;:"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WHITE_SPACE = b" \t\n\r\x0b\x0c"
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
WINDOW = 3

# Largest share of good texts that a rule is taken to vote against.
FALSE_ALARMS = 0.01

MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals", "n_punctuation"]

# Rule: (measured share, good up to, bad from). Between the two the rule abstains.
RULES = {
    "symbols": ("n_symbols / n_words", 0.02, 0.10),
    "repeats": ("n_repeat_words / n_words", 0.10, 0.30),
    "duplicate_lines": ("n_dup_lines / n_lines", 0.05, 0.30),
    "capitals": ("n_capitals / word_chars", 0.10, 0.30),
    "punctuation": ("n_punctuation / n_words", 0.50, 1.00),
    "long_words": ("word_chars / n_words", 7.5, 12.0),
}


def measure(text: bytes | None) -> tuple[int, ...]:
    """The values of ``MEASURES`` for a UTF-8 text.

    Words are runs of characters other than ASCII white space. A repeated word
    lies in a window of three words that occurs twice or more. A duplicate
    line has a word and equals an earlier line; lines without words don't count.
    """
    text = text or b""
    words = text.split()
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    repeated = 0
    if len(set(windows)) < len(windows):
        found = Counter(windows)
        covered = 0  # words before this one are counted
        for i, window in enumerate(windows):
            if found[window] > 1:
                repeated += i + WINDOW - max(i, covered)
                covered = i + WINDOW
    lines = [line for line in text.split(b"\n") if line.strip(WHITE_SPACE)]
    without = lambda characters: len(text) - len(text.translate(None, characters))
    chars = len(text) - without(WHITE_SPACE + CONTINUATION_BYTES)
    return (
        len(words), chars, without(SYMBOLS), len(lines), len(lines) - len(set(lines)),
        repeated, without(CAPITALS), without(PUNCTUATION),
    )


def measures(text: Column) -> Column:
    """A struct of ``MEASURES`` for each whole text; all zero for a null text."""

    @F.arrow_udf("struct<" + ", ".join(f"{name}: long" for name in MEASURES) + ">")
    def measured(texts: pa.Array) -> pa.Array:
        rows = np.array([measure(t.as_py()) for t in texts], np.int64).reshape(-1, len(MEASURES))
        return pa.StructArray.from_arrays([pa.array(column) for column in rows.T.copy()], MEASURES)

    return measured(text.cast("binary"))


def votes(rules: Mapping[str, tuple[str, float, float]] = RULES) -> list[Column]:
    """One column per rule: 1 for good, 0 for bad, -1 if the rule abstains."""
    made = []
    for name, (share, good, bad) in rules.items():
        top, bottom = share.split(" / ")
        value = F.try_divide(F.col(top), F.col(bottom))
        made.append(F.when(value <= good, 1).when(value >= bad, 0).otherwise(-1).alias(name))
    return made


def posterior(patterns: Sequence[tuple[int, ...]], texts: Sequence[int], rounds: int = 200) -> np.ndarray:
    """Probability of being good for each vote pattern, seen in so many texts.

    Each rule has its own rates of votes for good and for bad texts. They and
    the share of good texts are fitted by expectation-maximisation, which
    begins with patterns that hold a vote against the text as probably bad.
    Kinds of junk often trip one rule each, so votes alone don't tell a bad kind
    of text from a rule that errs. Two limits do: a rule votes against at most
    the share ``FALSE_ALARMS`` of good texts, and a bad text trips one rule on
    average, or more.
    """
    if not len(patterns):
        return np.zeros(0)
    cast = np.array(patterns, np.int64).reshape(len(patterns), -1)
    weight = np.asarray(texts, np.float64)
    good = np.where((cast == 0).any(1), 0.1, 0.9)
    for _ in range(rounds):
        before = good
        against = np.ones((2, cast.shape[1]))  # votes against bad and good texts; one is assumed, so no rate is zero
        cast_votes = np.full((2, cast.shape[1]), 2.0)
        for kind, member in enumerate((1 - good, good)):
            against[kind] += (weight * member) @ (cast == 0)
            cast_votes[kind] += (weight * member) @ (cast >= 0)
        rate = against / cast_votes
        rate[0] /= min(1.0, rate[0].sum())
        rate[1] = np.minimum(rate[1], FALSE_ALARMS)
        rate = rate.clip(1e-6, 1 - 1e-6)
        log_odds = np.log((weight @ good + 1) / (weight @ (1 - good) + 1))
        log_odds = log_odds + (cast == 0) @ np.log(rate[1] / rate[0]) + (cast == 1) @ np.log((1 - rate[1]) / (1 - rate[0]))
        good = 1 / (1 + np.exp(-log_odds.clip(-500, 500)))
        if np.abs(good - before).max() < 1e-9:
            break
    return good


def judge_quality(
    docs: DataFrame, text: str = "text", key: str = "doc_id", min_words: int = 50, max_repeat_percent: int = 50, min_quality: float = 0.5
) -> DataFrame:
    """``key``, the measures, ``base_failed``, ``quality`` and ``kept`` for each row of ``docs``.

    ``base_failed`` marks texts with fewer than ``min_words`` words or more
    repeated words than allowed; these take no part in the estimate. A text is
    kept if it passes and its ``quality``, the probability of being good, is at
    least ``min_quality``. Null and empty texts fail; rows that repeat are each
    judged, and the key may be null. Other columns are left out.
    """
    measured = stored(docs.select(F.col(key).alias("key"), measures(F.col(text)).alias("m")).select("key", "m.*"))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    voted = measured.withColumn("base_failed", failed).withColumn("votes", F.array(*votes()))
    # At most three to the power of the number of rules patterns, whatever the corpus.
    seen = voted.where(~F.col("base_failed")).groupBy("votes").count().collect()
    good = posterior([tuple(r["votes"]) for r in seen], [r["count"] for r in seen])
    chances = docs.sparkSession.createDataFrame(
        [(list(r["votes"]), float(p)) for r, p in zip(seen, good)], "votes array<int>, quality double"
    )
    return voted.join(F.broadcast(chances), "votes", "left").select(
        F.col("key").alias(key), *MEASURES, "base_failed", "quality",
        (~F.col("base_failed") & (F.coalesce("quality", F.lit(0.0)) >= min_quality)).alias("kept"),
    )
