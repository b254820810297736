"""The pipeline's stages on small made-up documents: what stays, what goes, and odd rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from storepulse.llm.tables import stored

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
CLASHING = ("row", "key", "place", "lines", "mix", "Mix_", "key_a", "count", "doc", "id")
SYLLABLES = {"aa": "ka lo mi tu re", "bb": "sch ung ver hei ter"}


def invented(lang, words, rng):
    """Made-up text of an invented language."""
    return " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def made(spark):
    """Made-up documents: 80 clean ones, a copy, a shared line, repeated rows and ids, nulls, and extra columns."""
    rng = random.Random(3)
    rows = []
    for i in range(80):
        lang = ("aa", "bb")[i % 2]
        text = invented(lang, 150, rng) + ("\nkalo mitu reka" if i < 24 and lang == "aa" else "")
        rows.append((i, text, lang, f"s{i % 5 // 2}", len(text)))
    rows.append((100, rows[50][1], "aa", "s0", 1))  # a copy
    rows += [rows[60]] * 3  # repeated rows
    rows.append((61, rows[3][1] + " ka", "bb", "s1", 1))  # a used id with a near copy of another text
    rows += [(None, invented("aa", 150, rng), None, None, None), (None, None, None, None, None), (200, "", "aa", "s1", 0), (201, "12 !", "bb", "s1", 4)]
    return spark.createDataFrame(rows, DOCUMENTS).withColumns({c: F.lit("x") for c in CLASHING})


def test_each_stage_keeps_columns_and_clean_documents(spark, made):
    docs, kept = made, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stored(stage(spark, docs, ""))
        assert result.columns == docs.columns
        docs = result
        kept[name] = docs.select("doc_id", "text", "n_chars", *CLASHING).collect()
        assert all(r[c] == "x" for r in kept[name] for c in CLASHING)
    clean = set(range(80))
    assert {r["doc_id"] for r in kept["language"]} == clean | {61, 100, None}
    assert sum((r["text"] or "").count("kalo mitu reka") for r in kept["lines"]) == 1
    assert all(r["n_chars"] == len(r["text"]) for r in kept["lines"])
    assert sorted(r["doc_id"] for r in kept["near_duplicates"] if r["doc_id"] is not None) == sorted(clean)
    assert len(kept["near_duplicates"]) == len(clean) + 1
    assert sorted(map(str, kept["mixture"])) == sorted(map(str, kept["near_duplicates"]))
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()
    assert {r["doc_id"] for r in packed} == clean | {None}


def test_near_duplicates_without_ids_keep_one_row(spark):
    rows = [(None, "same words in both of them", "aa", "s", 1), (None, "same words in both of them", "bb", "s", 1), (None, None, None, None, None)] * 2
    kept = corpus_pipeline.distinct_documents(spark, spark.createDataFrame(rows, DOCUMENTS), "").collect()
    assert sorted(str(r["text"]) for r in kept) == ["None", "same words in both of them"]


def test_stages_take_an_empty_table(spark):
    docs = spark.createDataFrame([], DOCUMENTS)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, "").count() == 0


def test_sequences_keep_the_mixture(spark, monkeypatch):
    """Made-up documents of three sources: every stretch of packed sequences holds them in the mixture's proportions."""
    monkeypatch.setattr(corpus_pipeline, "STRETCH_DOCS", 300)
    rng = random.Random(9)
    sources = ["a"] * 1600 + ["b"] * 800 + ["c"] * 400
    docs = stored(spark.createDataFrame([(i, invented("aa", rng.randint(5, 300), rng), "aa", s, 1) for i, s in enumerate(sources)], DOCUMENTS))
    mixed = stored(corpus_pipeline.mixed_sources(spark, docs, ""))
    packed = corpus_pipeline.packed_sequences(spark, mixed, "").select("doc_id", "sequence_id", "length").collect()
    assert {r["doc_id"] for r in packed} == set(range(len(sources)))
    by_sequence = sorted((r["sequence_id"], sources[r["doc_id"]]) for r in packed)
    weight = {s: sources.count(s) ** 0.7 for s in "abc"}
    for start in range(0, 1800, 300):  # before a source runs out
        part = [s for _, s in by_sequence[start : start + 300]]
        for s in "abc":
            assert abs(part.count(s) / 300 - weight[s] / sum(weight.values())) < 0.1
