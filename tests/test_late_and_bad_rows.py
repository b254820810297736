"""Late rows, moved keys and single bad rows; all input is made up for these tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from storepulse import schemas
from storepulse.functions import columns as C
from storepulse.operators import logs, search
from storepulse.plans import jobs
from storepulse.sources import sinks

NOON = dt.datetime(2024, 5, 3, 12)
LOGS = "seq long, received_at timestamp, body string"


def log(seq, hours_late=0.0, mid="m", **keys):
    return seq, NOON - dt.timedelta(hours=hours_late), json.dumps({"type": "startup", "mid": mid} | keys)


def order(seq, order_id, amount, created, hours_late=0.0):
    after = {"id": order_id, "total_amount": amount, "create_time": created, "user_id": "1", "province_id": "1"}
    image = [{"name": c, "value": after.get(c)} for c in schemas.ORDER_TEXT_COLUMNS if c != "create_time"] + [{"name": "create_time", "value": created}]
    at = NOON - dt.timedelta(hours=hours_late)
    return seq, at, at, "shop", "order_info", "ROWDATA", "INSERT", [{"after": image}]


def test_a_key_that_changes_partition_is_stored_once(spark, tmp_path):
    path = f"{tmp_path}/table"
    for rows in ([("a", "x", 1), ("b", "x", 1)], [("a", "y", 2)], [("b", "y", 3)]):
        table = sinks.upsert_partitions(
            spark, spark.createDataFrame(rows, "id string, part string, seq int"), path, ["id"], "part", [F.col("seq")], moving=True
        )
    assert sorted(map(tuple, table.collect())) == [("a", "y", 2), ("b", "y", 3)]


BODIES = {
    '{"type":"startup","mid":"m","mid":"n"}': True,
    '{"type":"startup","mid":"m"} junk': False,
    '{"type":"startup","mid":"m"}{}': False,
    '{"type":"startup","mid":"m"}]': False,
    ' {"type":"startup","mid":"m","ts":5} ': True,
    '{"type":"startup","mid":"m"}\n': True,
    '\r\n\t{"type":"startup","mid":"m"}\t\r\n': True,
    '{"type":"startup","mid":"m"}] {"b":2}': False,
    '{"type":"startup","mid":"m"},{"b":2}': False,
    "{'type':'startup','mid':'m'}": False,
    "null": False,
    "[1,2]": False,
    "": False,
    None: False,
}


def test_one_json_object_and_nothing_else(spark):
    raw = spark.createDataFrame([(i, NOON, b) for i, b in enumerate(BODIES)], LOGS)
    stamped = {r["seq"]: r for r in logs.stamp_and_route(raw).collect()}
    parsed = {r["seq"]: r for r in logs.parse_bodies(raw).collect()}
    for i, whole in enumerate(BODIES.values()):
        assert bool(stamped[i]["is_object"]) == whole and parsed[i]["is_object"] == whole
    assert json.loads(stamped[0]["value"])["mid"] == "n" and parsed[0]["mid"] == "n"


def test_huge_amounts_leave_sums_whole(spark):
    amounts = spark.createDataFrame([("1.25",), ("99999999999999999999",), ("9" * 60,)], "a string").select(C.to_amount("a").alias("a"))
    assert amounts.agg(C.exact_money_sum("a")).first()[0] == pytest.approx(1e20)


def test_pages_far_past_the_end_are_empty(spark):
    scored = spark.createDataFrame([(str(i), float(i)) for i in range(30)], "order_detail_id string, score double")
    for page in (2**31 - 1, 10**9, 10_001):
        assert search.page_of(scored, page, 20, ["order_detail_id"]).count() == 0
    assert [r["pos"] for r in search.page_of(scored, 2, 20, ["order_detail_id"]).collect()] == list(range(21, 31))


def test_databases_choose_their_driver():
    assert sinks.jdbc_driver("jdbc:postgresql://host/db") == {}
    assert "derby" in sinks.jdbc_driver("jdbc:derby:memory:x")["driver"]


def test_ingest_jobs_take_logs_with_white_space_around(spark, tmp_path):
    around = ["{}", "{}\n", "\t{}\r\n", "\r{}\t"]
    rows = [(i, NOON, space.format(json.dumps({"type": kind, "mid": f"m{i}"}))) for i, (space, kind) in enumerate((a, k) for a in around for k in ("startup", "event"))]
    rows.append((99, NOON, '{"type":"startup","mid":"x"}] {"b":2}'))
    spark.createDataFrame(rows, LOGS).write.parquet(f"{tmp_path}/app_logs.parquet")
    assert sorted(r["seq"] for r in jobs.log_ingest(spark, str(tmp_path)).collect()) == list(range(8))
    assert sorted(r["seq"] for r in jobs.startup_records(spark, str(tmp_path)).collect()) == [0, 2, 4, 6]
    assert sorted(r["seq"] for r in jobs.event_records(spark, str(tmp_path)).collect()) == [1, 3, 5, 7]
