"""Scores of devices, accounts and likely buyers; all records are made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from compare import rows_of_spark
from storepulse.operators import graph, predictions

PAIRS = [("a", "1"), ("a", "2"), ("b", "2"), ("c", "2"), ("c", "3"), ("d", "3"), ("1", "a"), ("far", "away"), ("a", "1"), ("alone", None), (None, "4")]


def test_suspicion_solves_its_equations(spark):
    seen = spark.createDataFrame(PAIRS, "mid string, uid string")
    alerts = spark.createDataFrame([("a",), ("a",), ("1",), ("alone",)], "mid string")
    rows = graph.suspicion_scores(seen.limit(4), seen, alerts).collect()
    found = {(r["node_type"], r["node_id"]): r for r in rows}
    links = {(m, u) for m, u in PAIRS if m and u}
    nodes = sorted({("device", m) for m, _ in links} | {("account", u) for _, u in links})
    matrix, own = np.eye(len(nodes)), np.zeros(len(nodes))
    for i, (kind, name) in enumerate(nodes):
        others = [("account", u) for m, u in links if kind == "device" and m == name] + [("device", m) for m, u in links if kind == "account" and u == name]
        for other in others:
            matrix[i, nodes.index(other)] -= 0.5 / len(others)
        own[i] = 0.5 * (kind == "device" and name in ("a", "1"))
        assert found[kind, name]["links"] == len(others)
    assert len(rows) == len(nodes)
    for node, expected in zip(nodes, np.linalg.solve(matrix, own)):
        assert found[node]["score"] == pytest.approx(expected, abs=5e-5)
        assert found[node]["alerted"] == (node in {("device", "a"), ("device", "1")})
    assert found["device", "far"]["score"] == found["account", "away"]["score"] == 0


CUT = dt.datetime(2024, 5, 12, tzinfo=dt.timezone.utc)
NOW = int(CUT.timestamp() * 1000)
DAY = 86_400_000


def history(spark, *more):
    """Accounts with an even number order every day, others only start the app."""
    rows = [(f"u{i}", "order" if i % 2 == 0 else "start", NOW - d * DAY, NOW - d * DAY) for i in range(20) for d in range(1, 11)]
    return spark.createDataFrame([*rows, *more], "user_id string, kind string, at long, known long")


def scores(done):
    model = predictions.learn(done, CUT, 3)
    return {r["user_id"]: r["score"] for r in predictions.score(model, predictions.features(done, CUT, 3)).collect()}


def test_buyers_score_higher_and_later_input_changes_nothing(spark):
    before = scores(history(spark))
    assert min(before[f"u{i}"] for i in range(0, 20, 2)) > max(before[f"u{i}"] for i in range(1, 20, 2))
    late = [("u1", "order", NOW - 2 * DAY, NOW), ("u3", "order", NOW + 1, NOW + 1), ("new", "start", NOW, NOW)]
    assert scores(history(spark, *late)) == pytest.approx(before, abs=2e-6)


def test_outcomes_end_after_the_asked_days(spark):
    done = spark.createDataFrame([("first", "order", NOW, 0), ("last", "order", NOW + 3 * DAY - 1, 0), ("after", "order", NOW + 3 * DAY, 0), ("start", "start", NOW, 0)], "user_id string, kind string, at long, known long")
    marked = predictions.with_outcome(done.select("user_id"), done, CUT, 3)
    assert rows_of_spark(marked) == {("first", True): 1, ("last", True): 1, ("after", False): 1, ("start", False): 1}


def test_without_any_order_there_is_no_model(spark):
    done = history(spark).where("kind = 'start'")
    assert predictions.learn(done, CUT, 3) is None
    assert set(scores(done).values()) == {0.0}
