"""Laws of the jobs without a SQL statement: estimates within bounds, round trips, brute force."""

from __future__ import annotations

import json
import math
from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from storepulse.operators import logs, revenue, search
from storepulse.plans import jobs, reports
from storepulse.sources import tables


@pytest.fixture(scope="module")
def events(spark, sf001):
    return jobs.event_table(spark, sf001)


def test_quantiles_pick_amounts_near_the_target_rank(spark, sf001):
    orders = jobs.order_table_df(spark, sf001)
    got = {r.create_date: r for r in revenue.order_amount_quantiles(orders).collect()}
    amounts: dict = {}
    for r in orders.where("total_amount is not null").select("create_date", "total_amount").collect():
        amounts.setdefault(r.create_date, []).append(r.total_amount)
    assert set(got) == set(amounts)
    for d, values in amounts.items():
        values.sort()
        n = len(values)
        assert got[d].n == n
        for q, v in ((0.5, got[d].p50), (0.9, got[d].p90), (0.99, got[d].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9
        assert got[d].p50 <= got[d].p90 <= got[d].p99


def test_log_ingest_round_trip(spark, sf0001):
    out = {r.seq: r for r in jobs.log_ingest(spark, sf0001).collect()}
    raw = pq.read_table(tables.input_path(sf0001, "app_logs")).to_pylist()
    expected = {}
    for row in raw:
        try:
            body = json.loads(row["body"])
        except (ValueError, TypeError):
            continue
        if isinstance(body, dict):
            expected[row["seq"]] = (body, row["received_at"])
    assert set(out) == set(expected)
    for seq, (body, received) in expected.items():
        value = json.loads(out[seq].value)
        stamp = int(received.timestamp() * 1000)
        assert value.pop("ts") == stamp
        body.pop("ts", None)
        assert value == body
        assert out[seq].topic == ("startup" if body.get("type") == "startup" else "event")


def test_change_ingest_round_trip(spark, sf0001):
    out = jobs.change_ingest(spark, sf0001).collect()
    kept = Counter()
    for row in pq.read_table(tables.input_path(sf0001, "db_changes")).to_pylist():
        if row["database"] != "shop" or row["entry_type"] != "ROWDATA":
            continue
        t, e = row["table_name"], row["event_type"]
        if (t, e) in {("order_info", "INSERT"), ("order_detail", "INSERT"), ("user_info", "INSERT"), ("user_info", "UPDATE")}:
            for pos, r in enumerate(row["rows"]):
                kept[(row["seq"], pos)] = {x["name"]: x["value"] for x in r["after"]}
    got = {(r.seq, r.row_pos): json.loads(r.value) for r in out}
    assert set(got) == set(kept)
    for k, image in kept.items():
        assert {n: v for n, v in got[k].items() if v is not None} == {n: v for n, v in image.items() if v is not None}


def test_faceted_search_brute_force(spark):
    rows = [
        ("d1", "red gold ring", 5.0, "F", 30),
        ("d2", "gold chain", 3.0, "M", 20),
        ("d3", "red shoe red", None, "F", 25),
        ("d4", "blue hat", 1.0, "M", 40),
        ("d5", "RED", 2.5, None, 10),
    ]
    sales = spark.createDataFrame(
        [(i, n, p, g, a, date(2024, 5, 7)) for i, n, p, g, a in rows],
        "order_detail_id string, sku_name string, sku_price double, user_gender string, user_age int, dt date",
    ).withColumn("tokens", F.split(F.lower("sku_name"), " "))
    got = search.faceted_search(sales, "2024-05-07", "RED gold", 1, 10).first()
    hits = [r for r in rows if {"red", "gold"} & set(r[1].lower().split())]
    assert got.hits == len(hits) == 4
    assert got.min_price == 2.5
    assert [(g.term, g.n) for g in got.genders] == [("F", 2), ("M", 1)]
    assert sorted(got.page_ids) == sorted(r[0] for r in hits)
    assert got.page_ids[0] == "d1"
    assert search.faceted_search(sales, "2024-05-07", "RED gold", 2, 3).first().page_ids == got.page_ids[3:4]


def test_keyword_hit_rates_group_by_normalised_query(spark):
    from datetime import datetime, timezone

    reqs = spark.createDataFrame(
        [
            (1, datetime(2024, 5, 7, tzinfo=timezone.utc), "sale_detail", "2024-05-07", None, "Red  GOLD", 1, 5),
            (2, datetime(2024, 5, 7, tzinfo=timezone.utc), "sale_detail", "2024-05-07", None, " red gold ", 1, 5),
            (3, datetime(2024, 5, 7, tzinfo=timezone.utc), "sale_detail", "2024-05-07", None, None, 1, 5),
        ],
        "request_id long, requested_at timestamp, endpoint string, date string, metric string, keyword string, startpage int, size int",
    )
    answers = spark.createDataFrame([(1, 3), (2, 0), (3, 0)], "request_id long, total long")
    got = {r.query: (r.requests, r.zero_hit, r.avg_total) for r in reports.keyword_hit_rates(reqs, answers).collect()}
    assert got == {"red gold": (2, 1, 1.5), "": (1, 1, 0.0)}


def test_parsed_records_match_log_rejects(spark, sf0001):
    app = tables.app_logs(spark, sf0001)
    parsed = logs.one_per_seq(logs.parse_bodies(app)).count()
    kept = logs.startup_records(app).count() + logs.event_records(app).count()
    rejected = logs.log_rejects(app).count()
    assert kept + rejected == parsed


def test_jdbc_export_keeps_nulls_and_han_text(spark):
    import uuid

    from storepulse.sources import sinks

    # Names made up for the test.
    rows = [("1", "汐砚岚", "2", None, "M", "changes"), ("2", None, "5", "1990-01-02", None, "snapshot")]
    df = spark.createDataFrame(rows, "id string, login_name string, user_level string, birthday string, gender string, source string")
    url = f"jdbc:derby:memory:t{uuid.uuid4().hex};create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    sinks.write_jdbc(df, url, "USERS_T", properties=props)
    back = sinks.read_jdbc(spark, url, "USERS_T", props)
    got = sorted(tuple(r) for r in back.select(*[c for c in back.columns]).collect())
    assert got == sorted(rows)
