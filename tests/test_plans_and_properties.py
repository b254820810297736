"""Plan properties (pruning, no Python UDFs) and cross-job laws on the sample tables."""

from __future__ import annotations

import contextlib
import io
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from storepulse.plans import jobs, reports


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize(
    "name, column",
    [("dau_total", "log_date"), ("dau_hourly", "log_date"), ("gmv_total", "create_date"), ("keyword_match_all", "dt"), ("sale_search", "dt")],
)
def test_dated_queries_prune_partitions(spark, sf0001, name, column):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    assert "PartitionFilters: [isnotnull(" + column in text


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize(
    "name",
    ["startup_records", "daily_active_devices", "qualifying_windows", "device_sessions", "sale_detail", "search_request_answers", "dashboard_request_answers"],
)
def test_no_python_in_plans(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    assert not any(node in text for node in PYTHON_NODES)


def test_hours_sum_to_the_day(spark, sf001):
    for day in ("2024-05-03", "2024-05-07"):
        total = jobs.dau_total(spark, sf001, day).first().dau
        hours = jobs.dau_hourly(spark, sf001, day).agg(F.sum("n")).first()[0] or 0
        assert hours == total
        gmv = jobs.gmv_total(spark, sf001, day).first().gmv
        parts = [r.amount for r in jobs.gmv_hourly(spark, sf001, day).collect() if r.amount is not None]
        assert sum(Decimal(str(a)) for a in parts) == Decimal(str(gmv))


def test_breakdowns_add_up(spark, sf001):
    dau = {r.dt: r.dau for r in jobs.daily_kpis(spark, sf001).collect()}
    seg = jobs.dau_by_segment(spark, sf001).groupBy("log_date").agg(F.sum("devices").alias("n")).collect()
    assert all(dau[r.log_date] == r.n for r in seg)
    events = jobs.event_records(spark, sf001).count()
    assert jobs.event_action_mix(spark, sf001).agg(F.sum("events")).first()[0] == events
    new = jobs.new_devices(spark, sf001).agg(F.sum("new_devices")).first()[0]
    assert new == jobs.seen_devices(spark, sf001).select("mid").distinct().count()
    ret = jobs.device_retention(spark, sf001).where("day_offset = 0").collect()
    assert all(r.active == r.cohort_size for r in ret)


def test_province_amounts_sum_to_daily_value(spark, sf001):
    daily = {r.dt: r.gmv for r in jobs.daily_kpis(spark, sf001).collect()}
    by_prov: dict = {}
    for r in jobs.sales_by_province(spark, sf001).collect():
        if r.amount is not None:
            by_prov[r.create_date] = by_prov.get(r.create_date, Decimal(0)) + Decimal(str(r.amount))
    assert all(Decimal(str(daily[d])) == v for d, v in by_prov.items())


def test_pair_and_join_agree(spark, sf001):
    pairs = jobs.order_line_pairs(spark, sf001).where("within_bound").select("order_detail_id").collect()
    joined = jobs.order_line_join(spark, sf001).select("order_detail_id").collect()
    assert sorted(r[0] for r in pairs) == sorted(r[0] for r in joined)
    backfill = {r.order_detail_id: tuple(r) for r in jobs.sale_detail_backfill(spark, sf001).collect()}
    for r in jobs.sale_detail(spark, sf001).collect():
        assert backfill[r.order_detail_id] == tuple(r)


def test_hit_rates_match_names_not_sales(spark):
    # Sales and requests made up for the test.
    sold = [("2024-05-07", str(i), ["red", "shoe"] if i % 2 else ["red", "hat"], "M", 25) for i in range(40)]
    sales = spark.createDataFrame(sold, "dt string, order_detail_id string, tokens array<string>, user_gender string, user_age int").withColumn("dt", F.to_date("dt"))
    asked = [("a", "sale_detail", "2024-05-07", "shoe RED", 1, 5), ("b", "sale_detail", "2024-05-07", "red", 1, 5), ("c", "sale_detail", "2024-05-07", "hat shoe", 1, 5)]
    requests = spark.createDataFrame(asked, "request_id string, endpoint string, date string, keyword string, startpage int, size int")
    rates = reports.keyword_hit_rates(requests, reports.search_request_answers(sales, requests))
    assert {(r.query, r.zero_hit, r.avg_total) for r in rates.collect()} == {("shoe red", 0, 20.0), ("red", 0, 40.0), ("hat shoe", 1, 0.0)}
    steps = rates._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert not [x for x in steps if "Window" in x or ("Aggregate" in x and "order_detail_id" in x)]
