"""Repair of conversation structure at least cost.

A sound conversation may open with a system turn and then alternates user and
assistant turns, the last one an assistant's. Turns may be kept, given another
role or deleted, and empty turns may be inserted. A dynamic program finds the
cheapest edits: a backward pass gives the cost of the rest of the conversation
from each state. It stores these costs only at checkpoints, about as many as
the square root of the number of turns. The walk forward computes one stretch
between checkpoints again at a time, and takes the first edit by letter that
stays on a cheapest path.

The program sees one letter per turn. Texts stay out of it: they are dealt in
blocks of turns to which the edits are applied as the rows stream by, so a
conversation of any length is spread over many tasks.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_type

from storepulse.llm.tables import content_key

BLOCK_TURNS = 4096
SPACE = " \t\n\v\f\r"
FAULTS = ["sound", "blank", "duplicate", "truncated"]
ROLES = "sua"  # any other role has the number 3
LETTERS = "ABCDEFGHIJKLMNOP"  # four faults of each role
RENAME, DELETE, INSERT, CUT = 2, 3, 2, 1

# States: 0 at the start, 1 after a system turn, 2 after a user's, 3 after an assistant's.
NEXT = (2, 2, 3, 2)
KEPT = ({0: 1, 1: 2}, {1: 2}, {2: 3}, {1: 2})
END = (0, 2 * INSERT, INSERT, 0)
ROLE_IN = {2: "user", 3: "assistant"}

BLOCK_TYPE = pa.struct([("block", pa.struct([("turns", pa.int64()), ("part", pa.int64())])), ("state", pa.int32()), ("position", pa.int64()), ("edits", pa.string())])
PLAN_TYPE = pa.struct([*((name, pa.int64()) for name in [*FAULTS[1:], "illegal", "cost"]), ("audit", pa.string()), ("blocks", pa.list_(BLOCK_TYPE))])


def choices(letter: str, state: int, after: tuple[int, ...], here: tuple[int, ...] | None) -> Iterator[tuple[int, str, int, int]]:
    """Cost of the rest, edit, next state and turns consumed of each edit of a turn, by the edit's letter.

    ``after`` has the costs behind the turn; ``here`` those before it, which an insertion needs.
    """
    role, fault = divmod(ord(letter) - 65, 4)
    yield DELETE + after[state], "D", state, 1
    if here:
        yield INSERT + here[NEXT[state]], "I", NEXT[state], 0
    if fault in (0, 3):
        cut = CUT if fault else 0
        if role in KEPT[state]:
            yield cut + after[KEPT[state][role]], "K", KEPT[state][role], 1
        yield cut + RENAME + after[NEXT[state]], "R", NEXT[state], 1


def costs_before(letter: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """The least cost from each state before a turn, given the costs behind it."""
    start, system, user, assistant = (min(choice[0] for choice in choices(letter, state, after, None)) for state in range(4))
    user, assistant = min(user, INSERT + assistant), min(assistant, INSERT + user)
    return min(start, INSERT + user), min(system, INSERT + user), user, assistant


def cheapest_edits(letters: str) -> Iterator[tuple[int, int, str, int]]:
    """``(turn, state, edit, cost of all)`` of the cheapest edits in order, the least by letters among equals."""
    size = len(letters)
    step = isqrt(size) + 1
    checkpoints, costs = {size: END}, END
    for i in range(size - 1, -1, -1):
        costs = costs_before(letters[i], costs)
        if i % step == 0:
            checkpoints[i] = costs
    state, total = 0, costs[0]
    for start in range(0, size, step):
        end = min(start + step, size)
        stretch = [checkpoints[end]]
        for letter in reversed(letters[start:end]):
            stretch.append(costs_before(letter, stretch[-1]))
        stretch.reverse()
        i = start
        while i < end:
            here, after = stretch[i - start], stretch[i - start + 1]
            edit, following, used = next(c[1:] for c in choices(letters[i], state, after, here) if c[0] == here[state])
            yield i, state, edit, total
            state, i = following, i + used
    while END[state]:
        yield size, state, "I", total
        state = NEXT[state]


def plan(blocks: list[dict]) -> dict:
    """Fault counts, cost and edits of one conversation from the letters of its blocks."""
    letters = "".join(b["letters"] for b in blocks)
    numbers = letters.encode().translate(bytes(max(0, i - 65) // 4 for i in range(256)))
    faults = [sum(letters.count(LETTERS[4 * role + fault]) for role in range(4)) for fault in range(4)]
    legal = sum(pair in ((0, 1), (1, 2), (2, 1)) for pair in zip(numbers, numbers[1:]))
    starts, at = [], 0
    for b in blocks:
        starts.append(at)
        at += len(b["letters"])
    edits, firsts, cost, turns = [], [], 0, 0
    for i, state, edit, cost in cheapest_edits(letters):
        while len(firsts) < len(blocks) and i >= starts[len(firsts)]:
            firsts.append((state, turns, len(edits)))
        edits.append(edit)
        turns += edit != "D"
    audit = "".join(edits)
    ends = [first[2] for first in firsts[1:]] + [len(audit)]
    return dict(zip(FAULTS[1:], faults[1:])) | {
        "illegal": max(0, len(letters) - 1) - legal,
        "cost": cost,
        "audit": audit,
        "blocks": [
            {"block": b["block"], "state": state, "position": position, "edits": audit[start:end]}
            for b, (state, position, start), end in zip(blocks, firsts, ends)
        ],
    }


@F.arrow_udf(from_arrow_type(PLAN_TYPE))
def planned(conversations: pa.Array) -> pa.Array:
    return pa.array([plan(blocks) for blocks in conversations.to_pylist()], PLAN_TYPE)


def block_of() -> Column:
    """The block of a turn, in order. Turns without a number come first, in the order of a hash that spreads them."""
    part = F.when(F.col("turn").isNull(), F.shiftright("key_a", 54)).otherwise(F.lit(0))
    return F.struct(F.expr(f"turn div {BLOCK_TURNS}").alias("turns"), part.cast("long").alias("part"))


def turn_rows(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    rows = turns.select(
        F.col(conversation).alias("conversation"), F.col(turn).cast("long").alias("turn"),
        F.coalesce(role, F.lit(" ")).alias("role"), F.coalesce(text, F.lit(" ")).alias("text"),
    )
    return rows.select("*", *content_key(F.col("role"), F.col("text"))).withColumn("block", block_of())


def repair_plans(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """What is wrong with each conversation, and its cheapest repair.

    A row per conversation: ``gaps`` (missing turn numbers), ``blank``,
    ``duplicate`` and ``truncated`` turns (each turn counts for its first fault),
    ``illegal`` neighbours, ``cost``, ``audit`` (a letter for each edit: Keep,
    Delete, Insert, Rerole) and ``blocks``, which ``repaired_turns`` applies.

    Turns are in the order of their numbers, null first; those with equal
    numbers are in a fixed order that role and text decide. A null role or text
    counts as one space. A null conversation is one of its own. Other columns are left out.
    """
    same = ["conversation", "turn", "key_a", "key_b"]
    rows = turn_rows(turns, conversation, turn, role, text)
    last = F.substring(F.rtrim("text", F.lit(SPACE)), -1, 1)
    initial = F.substring("role", 1, 1)
    number = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    marks = rows.select(*same, "block", number.alias("number"), last.alias("last")).groupBy(*same, "block", "number", "last").agg(F.count("*").cast("int").alias("copies"))

    # Of equal turns, only the first may stay.
    order = F.struct(F.col("turn").isNotNull(), "turn")
    firsts = marks.groupBy("conversation", "key_a", "key_b").agg(F.min(order).getField("turn").alias("turn"))
    firsts = firsts.select(*[F.struct(*same).alias("first")])
    marked = marks.join(firsts, F.struct(*same) == F.col("first"), "left")
    fault = F.when(F.col("last") == "", 1).when(F.col("first").isNull(), 2).when(~F.col("last").isin(".", "!", "?"), 3).otherwise(0)
    again = F.when(F.col("last") == "", 1).otherwise(2)
    letter = lambda kind: F.substring(F.lit(LETTERS), 4 * F.col("number") + kind + 1, F.lit(1))
    lettered = marked.select(*same, "block", F.concat(letter(fault), F.repeat(letter(again), F.col("copies") - 1)).alias("letters"))

    blocks = lettered.groupBy("conversation", "block").agg(F.array_sort(F.collect_list(F.struct("turn", "key_a", "key_b", "letters"))).alias("rows"))
    numbers = F.array_compact(F.array_distinct("rows.turn"))
    blocks = blocks.select(
        "conversation", F.array_min(numbers).alias("low"), F.array_max(numbers).alias("high"), F.size(numbers).alias("numbers"),
        F.struct("block", F.array_join("rows.letters", "").alias("letters")).alias("block"),
    )
    whole = blocks.groupBy("conversation").agg(
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("numbers"), F.lit(0)).alias("gaps"), F.array_sort(F.collect_list("block")).alias("blocks")
    )
    return whole.select(F.col("conversation").alias(conversation), "gaps", planned("blocks").alias("plan")).select(conversation, "gaps", "plan.*")


def repaired_turns(
    turns: DataFrame, plans: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """The repaired conversations: ``conversation``, ``position`` (from 0), ``turn`` (null for an inserted one), ``role`` and ``text``.

    ``plans`` comes from ``repair_plans`` over the same ``turns``.
    """
    key = F.col(conversation).alias("conversation")
    rows = turn_rows(turns, conversation, turn, role, text)
    steps = plans.select(key, F.inline("blocks"))
    both = rows.withColumn("planned", F.lit(0)).unionByName(steps.withColumn("planned", F.lit(-1)), allowMissingColumns=True)
    dealt = both.repartition("conversation", "block").sortWithinPartitions("conversation", "block", "planned", "turn", "key_a", "key_b")
    key_type = rows.schema["conversation"].dataType
    kinds = [to_arrow_type(key_type), pa.int64(), pa.int64(), pa.string(), pa.string()]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps, state, position = iter(()), 0, 0
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if row["planned"]:
                    # The edits of each turn: insertions before it, its own, and those that end the conversation.
                    steps, state, position = iter(re.findall("I*[DKR](?:I+$)?", row["edits"])), row["state"], row["position"]
                    continue
                for edit in next(steps):
                    if edit == "D":
                        continue
                    kept = edit == "K"
                    state = KEPT[state][ROLES.index(row["role"][0])] if kept else NEXT[state]
                    turn, text = (None, "") if edit == "I" else (row["turn"], row["text"])
                    out.append((row["conversation"], position, turn, row["role"] if kept else ROLE_IN[state], text))
                    position += 1
            columns = zip(*out) if out else [()] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["conversation", "position", "turn", "role", "text"])

    return dealt.mapInArrow(apply, f"conversation {key_type.simpleString()}, position long, turn long, role string, text string")


def digests(repaired: DataFrame) -> DataFrame:
    """``conversation`` and ``sha256`` of its repaired turns, each as ``role:text``, joined by newlines.

    The turns of a conversation stream through one hash, so none is held in memory as a whole.
    """
    key_type = repaired.schema["conversation"].dataType
    ordered = repaired.repartition("conversation").sortWithinPartitions("conversation", "position")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest, owner = None, None
        done: list[tuple] = []
        for batch in batches:
            for row in batch.to_pylist():
                if row["position"] == 0:
                    if digest:
                        done.append((owner, digest.hexdigest()))
                    digest, owner = hashlib.sha256(), row["conversation"]
                else:
                    digest.update(b"\n")
                digest.update(f"{row['role']}:{row['text']}".encode())
            yield flush(done)
        if digest:
            yield flush([(owner, digest.hexdigest())])

    def flush(done: list[tuple]) -> pa.RecordBatch:
        owners, found = zip(*done) if done else ((), ())
        done.clear()
        return pa.RecordBatch.from_arrays([pa.array(owners, to_arrow_type(key_type)), pa.array(found, pa.string())], ["conversation", "sha256"])

    return ordered.mapInArrow(hashed, f"conversation {key_type.simpleString()}, sha256 string")
