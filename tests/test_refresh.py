"""Daily upkeep of the stored tables; all logs and changes are made up."""

from __future__ import annotations

import datetime as dt
import glob
import json

import pytest
from pyspark.sql import functions as F

from compare import rows_of_spark
from storepulse import schemas
from storepulse.operators import activity, changes, logs, sales
from storepulse.plans import refresh
from storepulse.sources import sinks

DAYS = [dt.date(2024, 5, 1), dt.date(2024, 5, 2), dt.date(2024, 5, 3)]


def at(day, hour):
    return dt.datetime.combine(DAYS[day], dt.time(hour))


def log(seq, day, hour, mid, kind="startup"):
    return seq, at(day, hour), json.dumps({"type": kind, "mid": mid})


def change(seq, day, table, event="INSERT", **after):
    columns = {"order_info": schemas.ORDER_TEXT_COLUMNS, "user_info": schemas.USER_TEXT_COLUMNS}[table]
    image = [{"name": c, "value": after.get(c)} for c in columns]
    return seq, at(day, 9), at(day, 9), "shop", table, "ROWDATA", event, [{"after": image}]


LOGS = [
    log(1, 0, 8, "a"), log(2, 0, 7, "a"), log(3, 0, 9, "b"), log(4, 0, 9, None), log(3, 0, 9, "b"), log(5, 0, 9, "c", "event"), (6, at(0, 9), "ping"),
    log(7, 1, 1, "a"), log(8, 2, 1, "b"), log(9, 2, 2, "d"),
]
CHANGES = [
    change(1, 0, "order_info", id="1", create_time="2024-05-01 08:00:00", total_amount="5"),
    change(9, 0, "order_info", id="2", create_time="2024-04-20 08:00:00", total_amount="7"),
    change(2, 0, "order_info", id="3", create_time="n/a"),
    change(3, 0, "user_info", id="u", gender="M"),
    change(10, 1, "order_info", id="1", create_time="2024-05-02 08:00:00", total_amount="6"),  # moves to another day
    change(8, 1, "order_info", id="2", create_time="2024-05-02 08:00:00", total_amount="1"),  # late, ranks behind the stored row
    change(11, 2, "user_info", "UPDATE", id="u", gender=None),
    change(12, 2, "user_info", id="v", gender="F"),
    change(12, 2, "user_info", id="v", gender="F"),
]


def tables_of(spark, store):
    names = {"daily_active_devices": activity.DAU_COLUMNS, "order_table": changes.ORDER_RECORD_COLUMNS, "user_dimension": sales.USER_DIM_COLUMNS}
    return {n: rows_of_spark(spark.read.parquet(f"{store}/{n}").select(*c)) for n, c in names.items()}


@pytest.fixture(scope="module")
def inputs(spark):
    return spark.createDataFrame(LOGS, schemas.INPUT_SCHEMAS["app_logs"]), spark.createDataFrame(CHANGES, schemas.INPUT_SCHEMAS["db_changes"])


def test_batches_add_up_to_a_full_rebuild(spark, tmp_path, inputs):
    found = {(r["table_name"], r["batch_date"]): (r["inserted"], r["replaced"], r["stored"]) for r in refresh.refresh(spark, str(tmp_path), *inputs).collect()}
    first, second, third = DAYS
    assert found == {
        ("daily_active_devices", first): (2, 0, 2), ("daily_active_devices", second): (1, 0, 3), ("daily_active_devices", third): (2, 0, 5),
        ("order_table", first): (2, 0, 2), ("order_table", second): (0, 1, 2),
        ("user_dimension", first): (1, 0, 1), ("user_dimension", third): (1, 1, 2),
    }
    raw_logs, raw_changes = inputs
    full = {
        "daily_active_devices": activity.first_startups(logs.startups(raw_logs)).select(*activity.DAU_COLUMNS),
        "order_table": changes.order_records(raw_changes),
        "user_dimension": sales.user_dimension(changes.user_change_records(raw_changes)),
    }
    stored = tables_of(spark, tmp_path)
    assert stored == {name: rows_of_spark(df) for name, df in full.items()}

    before = {(r["table_name"], r["batch_date"]): r for r in refresh.reports(spark, str(tmp_path)).collect()}
    for day in (second, first):  # once more, and out of order
        refresh.apply_day(spark, str(tmp_path), day, raw_logs.where(refresh.on_day("received_at", day)), raw_changes.where(refresh.on_day("arrival_ts", day)))
    assert tables_of(spark, tmp_path) == stored
    again = {(r["table_name"], r["batch_date"]): r for r in refresh.reports(spark, str(tmp_path)).collect()}
    assert again["daily_active_devices", first] == before["daily_active_devices", first]
    rejects = spark.read.parquet(f"{tmp_path}/rejects/orders").collect()
    assert [(r["seq"], r["reason"]) for r in rejects] == [(2, "bad_create_time")]


def test_a_batch_reads_neither_earlier_input_nor_untouched_partitions(spark, tmp_path, inputs):
    raw_logs, raw_changes = inputs
    day = lambda i: (raw_logs.where(refresh.on_day("received_at", DAYS[i])), raw_changes.where(refresh.on_day("arrival_ts", DAYS[i])))
    refresh.apply_day(spark, str(tmp_path), DAYS[0], *day(0))
    untouched = ["log_topics/batch_date=2024-05-01/*", "change_topics/batch_date=2024-05-01/*", "daily_active_devices/log_date=2024-05-01"]
    for folder in untouched:
        for path in glob.glob(f"{tmp_path}/{folder}/*.parquet"):
            with open(path, "wb") as broken:  # reading it would fail
                broken.write(b"broken")
    refresh.apply_day(spark, str(tmp_path), DAYS[1], *day(1))
    assert [r["mid"] for r in spark.read.parquet(f"{tmp_path}/daily_active_devices/log_date=2024-05-02").collect()] == ["a"]


def test_moving_keys_are_found_without_reading_the_table(spark, tmp_path):
    path = f"{tmp_path}/table"

    def upsert(*rows):
        new = spark.createDataFrame(list(rows), "id string, part string, seq int")
        return sinks.upsert_partitions(spark, new, path, ["id"], "part", [F.col("seq")], moving=True)

    upsert(("a", "x", 1), ("b", "y", 1), ("c", "z", 1))
    for file in glob.glob(f"{path}/part=y/*.parquet"):
        with open(file, "wb") as broken:
            broken.write(b"broken")
    upsert(("a", "z", 2))
    assert sorted(map(tuple, spark.read.parquet(f"{path}/part=z").select("id", "seq").collect())) == [("a", 2), ("c", 1)]
    assert spark.read.schema("id string, seq int").parquet(f"{path}/part=x").count() == 0
    assert sorted(map(tuple, spark.read.parquet(f"{path}-keys").select("id", "part").collect())) == [("a", "z"), ("b", "y"), ("c", "z")]
