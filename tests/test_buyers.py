"""Buyer jobs and hour maps: made-up rows and laws between jobs."""

from __future__ import annotations

import datetime as dt
from storepulse.plans import jobs
from storepulse.sources import sinks


def test_hour_maps_chain_from_day_to_day(spark, sf0001):
    rows = {(r["dt"], r["metric"]): r for r in jobs.dashboard_hour_maps(spark, sf0001).collect()}
    days = {r["dt"]: r for r in jobs.daily_kpis(spark, sf0001).collect()}
    assert rows.keys() == {(d, m) for d in days for m in ("dau", "order_amount")}
    for (day, metric), row in rows.items():
        before = rows.get((day - dt.timedelta(days=1), metric))
        assert row["yesterday"] == (before["today"] if before else {})
        total = days[day]["dau" if metric == "dau" else "gmv"] or 0
        assert abs(sum(row["today"].values()) - total) < 0.001


def test_database_is_read_in_parts(spark):
    url = "jdbc:derby:memory:parts_test;create=true"
    users = spark.range(-5, 95).selectExpr("id AS ID")
    sinks.write_jdbc(users, url, "MEMBERS", properties=sinks.jdbc_driver(url))
    back = sinks.read_jdbc_parts(spark, url, "MEMBERS", "id", parts=4)
    assert back.rdd.getNumPartitions() == 4
    assert sorted(r[0] for r in back.collect()) == list(range(-5, 95))
