"""Hard negatives against a search that compares every row; all vectors are made up."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from storepulse.llm import hard_negatives

ROWS = "vec_id long, embedding array<float>, label int, id string, score string"


def plain(rows, positives=5, negatives=5):
    usable = {}
    for key, vector, label, *_ in rows:
        if label is not None and vector and all(x is not None and math.isfinite(x) for x in vector) and len(vector) == 8:
            usable.setdefault(key, (label, np.floor(np.array(vector, np.float32).astype(float) * 256).astype(int)))
    found = set()
    for anchor in (k for k in usable if k % 10 == 0):
        label, vector = usable[anchor]
        scores = sorted((-int(v @ vector), key, other) for key, (other, v) in usable.items() if key != anchor)
        for high, positive, _ in [s for s in scores if s[2] == label][:positives]:
            fits = [(s, k) for s, k, other in scores if other != label and 80 * -high <= 100 * -s <= 100 * -high]
            found |= {(anchor, positive, rank, k, -high, -s) for rank, (s, k) in enumerate(fits[:negatives], 1)}
    return found


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    made = [(i, [float(x) for x in rng.normal(size=8)], int(rng.integers(3)), "x", "y") for i in range(240)]
    crowd = [(i, made[20][1], 1 + i % 2, "x", "y") for i in range(240, 360)]  # a third of all rows are alike
    odd = [(400, None, 1), (401, [None] * 8, 1), (402, [math.nan] * 8, 1), (403, [math.inf] * 8, 1), (404, made[0][1], None), (405, [1.0], 1), (406, [], 1), (410, [0.0] * 8, 0)]
    return made + crowd + made[:5] + [(*r, None, None) for r in odd]


@pytest.mark.parametrize("size", [hard_negatives.BLOCK_ROWS, 50])
def test_equals_a_full_comparison(spark, rows, monkeypatch, size):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", size)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", size // 2)
    found = hard_negatives.mine(spark.createDataFrame(rows, ROWS), F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(set(map(tuple, found)))
    assert set(map(tuple, found)) == plain(rows)


def test_most_rows_drop_out_before_the_last_dimensions():
    rng = np.random.default_rng(1)
    vectors = np.floor(256 * rng.normal(size=(4000, 64)) * np.geomspace(1, 0.01, 64)).astype(np.int64)
    block = hard_negatives.Block(np.arange(4000), np.zeros(4000, np.int64), vectors)
    rows, scores = block.scan(vectors[7], np.arange(4000), [(-(1 << 62), 1 << 62)], 5)
    assert len(rows) < 40 and set(np.argsort(-(vectors @ vectors[7]))[:5]) <= set(rows)
    assert (scores == vectors[rows] @ vectors[7]).all()


def test_empty_table(spark):
    assert hard_negatives.mine(spark.createDataFrame([], ROWS), F.col("vec_id") % 10 == 0).count() == 0
