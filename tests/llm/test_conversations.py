"""Conversation repair against a search over all edits; all turns are made up."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from storepulse.llm import conversations as C

TURNS = "conv_id long, turn long, role string, text string, block string, position int"
FOLLOWING = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def cheapest(rows):
    """Faults, cost, edits and repaired turns by a search that knows nothing of stored costs."""
    seen, faults = set(), []
    for _, role, text in rows:
        words = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else "")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, i, state, out = heapq.heappop(heap)
        if i == len(rows) and state in ("", "a"):
            return faults, cost, edits, list(out)
        if (i, state) in done:
            continue
        done.add((i, state))
        turn = FOLLOWING[state]
        heapq.heappush(heap, (cost + 2, edits + "I", i, turn, (*out, (NAMES[turn], ""))))
        if i == len(rows):
            continue
        heapq.heappush(heap, (cost + 3, edits + "D", i + 1, state, out))
        if faults[i] in ("", "truncated"):
            cut, (_, role, text) = int(faults[i] == "truncated"), rows[i]
            heapq.heappush(heap, (cost + cut + 2, edits + "R", i + 1, turn, (*out, (NAMES[turn], text))))
            if role[:1] == turn or (role[:1], state) == ("s", ""):
                heapq.heappush(heap, (cost + cut, edits + "K", i + 1, role[:1], (*out, (role, text))))


def invented(rng, turns):
    """Made-up turns with all kinds of faults."""
    texts = ["Fine.", "Is it?", "cut off", " \n", "", "Yes! ", *(f"Number {i}." for i in range(turns))]
    return [(i, rng.choice(["system", "user", "assistant", "user", "assistant", "tool", " "]), rng.choice(texts)) for i in range(turns)]


@pytest.mark.parametrize("block", [C.BLOCK_TURNS, 3])
def test_equals_a_search_over_all_edits(spark, monkeypatch, block):
    monkeypatch.setattr(C, "BLOCK_TURNS", block)
    rng = random.Random(block)
    made = {c: invented(rng, rng.choice([1, 2, 3, 8, 20])) for c in range(60)} | {100: invented(rng, 300)}
    rows = [(c, *turn, "x", 1) for c, turns in made.items() for turn in turns]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, TURNS)
    plans = C.repair_plans(turns)
    found = {r["conv_id"]: r for r in plans.collect()}
    repaired = C.repaired_turns(turns, plans)
    texts = {}
    for r in sorted(repaired.collect(), key=lambda r: r["position"]):
        texts.setdefault(r["conversation"], []).append((r["role"], r["text"]))
    digests = {r["conversation"]: r["sha256"] for r in C.digests(repaired).collect()}
    for c, turns in made.items():
        faults, cost, edits, out = cheapest(turns)
        row = found[c]
        assert (row["cost"], row["audit"], texts.get(c, [])) == (cost, edits, out)
        assert [row[f] for f in C.FAULTS[1:]] == [faults.count(f) for f in C.FAULTS[1:]]
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in out))
        assert digests.get(c) == (hashlib.sha256("\n".join(map(":".join, out)).encode()).hexdigest() if out else None)


def test_nulls_repeated_turns_and_gaps(spark):
    rows = [(None, None, "user", "Hi."), (None, None, "user", "Hi."), (None, 3, "assistant", "Ho."), (None, 7, None, None), (5, None, None, None)]
    plans = {r["conv_id"]: r for r in C.repair_plans(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert (plans[None]["gaps"], plans[None]["duplicate"], plans[None]["blank"], plans[None]["audit"]) == (3, 1, 1, "KDKD")
    assert (plans[5]["gaps"], plans[5]["blank"], plans[5]["audit"]) == (0, 1, "D")


def test_costs_are_stored_at_checkpoints_only():
    letters = "".join(random.Random(2).choices(C.LETTERS, k=5000))
    edits = "".join(e for _, _, e, _ in C.cheapest_edits(letters))
    assert len(re.findall("[DKR]", edits)) == 5000


def test_empty_table(spark):
    turns = spark.createDataFrame([], TURNS)
    plans = C.repair_plans(turns)
    assert plans.count() == 0 and C.digests(C.repaired_turns(turns, plans)).count() == 0
