"""Order-line joins, buyer enrichment, tokens, matching, shares and pages."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from storepulse.functions import columns as C
from storepulse.operators import sales, search

T0 = datetime(2024, 5, 7, 10, 0, 0, tzinfo=timezone.utc)


def orders(spark, rows):
    data = [(oid, T0, "1001", "2024-05-07 10:00:00", uid, datetime(2024, 5, 7).date()) for oid, uid in rows]
    return spark.createDataFrame(data, "id string, arrival_ts timestamp, order_status string, create_time string, user_id string, create_date date")


def lines(spark, rows):
    data = [(lid, oid, "s1", name, 9.5, T0 + timedelta(seconds=gap)) for lid, oid, name, gap in rows]
    return spark.createDataFrame(data, "id string, order_id string, sku_id string, sku_name string, order_price double, arrival_ts timestamp")


def users(spark, rows):
    return spark.createDataFrame(rows, "id string, login_name string, user_level string, birthday string, gender string, source string")


def test_join_bound_is_inclusive_both_ways(spark):
    o = orders(spark, [("o1", "u1")])
    ln = lines(spark, [("a", "o1", "x", -30), ("b", "o1", "x", 100), ("c", "o1", "x", 100.000001), ("d", "o1", "x", -100), ("e", "o2", "x", 0)])
    got = sorted(r.order_detail_id for r in sales.order_line_join(o, ln).collect())
    assert got == ["a", "b", "d"]
    pairs = {(r.order_id, r.order_detail_id): r.match_state for r in sales.order_line_pairs(o, ln).collect()}
    assert pairs[("o2", "e")] == "line_only" and pairs[("o1", "c")] == "matched"


def test_unknown_user_keeps_sale_with_age_zero(spark):
    o = orders(spark, [("o1", "u1"), ("o2", "ghost")])
    ln = lines(spark, [("a", "o1", "Red Widget", 0), ("b", "o2", "Blue Gear", 0)])
    u = users(spark, [("u1", "n", "3", "2000-11-15", "M", "changes")])
    rows = {r.order_detail_id: r for r in sales.sale_detail(o, ln, u, "2020-11-11").collect()}
    assert rows["b"].user_gender is None and rows["b"].user_level is None and rows["b"].user_age == 0
    assert rows["a"].user_age == 20 and rows["a"].tokens == ["red", "widget"]


def test_age_rises_four_days_early_with_leap_days(spark):
    df = spark.createDataFrame([("2000-11-15",), ("2000-11-17",), (None,), ("bad",)], "b string")
    ages = [r.a for r in df.select(C.age_years(C.parse_day("b"), F.to_date(F.lit("2020-11-11"))).alias("a")).collect()]
    assert ages == [20, 19, 0, 0]


def test_resolved_users_never_mix_sources(spark):
    dim = spark.createDataFrame([("1", "new", "2", None, None)], "id string, login_name string, user_level string, birthday string, gender string")
    snap = spark.createDataFrame(
        [(1, "old", "1", datetime(1990, 1, 2).date(), "F"), (2, "only", "5", None, "M")],
        "id long, login_name string, user_level string, birthday date, gender string",
    )
    got = {r.id: tuple(r) for r in sales.resolved_users(dim, snap).collect()}
    assert got["1"] == ("1", "new", "2", None, None, "changes")
    assert got["2"] == ("2", "only", "5", None, "M", "snapshot")


def test_tokens_split_han_and_runs(spark):
    df = spark.createDataFrame([("小米Play 手机 4GB",), ("Voltra手机 RED-case 4GB",), (None,), ("",)], "n string")
    got = [r.t for r in df.select(C.tokens("n").alias("t")).collect()]
    assert got[0] == ["小", "米", "play", "手", "机", "4gb"]
    assert got[1] == ["voltra", "手", "机", "red", "case", "4gb"]
    assert got[2] == [] and got[3] == []


def sale_rows(spark, names, genders=None, ages=None):
    genders = genders or ["F"] * len(names)
    ages = ages or [25] * len(names)
    data = [
        (f"d{i:03d}", f"o{i}", n, 1.0 + i, "u", g, a, datetime(2024, 5, 7).date())
        for i, (n, g, a) in enumerate(zip(names, genders, ages))
    ]
    df = spark.createDataFrame(
        data, "order_detail_id string, order_id string, sku_name string, sku_price double, user_id string, user_gender string, user_age int, dt date"
    )
    return df.withColumn("tokens", C.tokens("sku_name")).withColumn("create_time", F.lit(None).cast("timestamp"))


def test_all_and_any_word_matching(spark):
    s = sale_rows(spark, ["red widget", "red bolt", "blue gear", "cold rod"])
    assert [r.sku_name for r in search.match_all(s, "2024-05-07", "widget RED").collect()] == ["red widget"]
    assert sorted(r.sku_name for r in search.match_any(s, "2024-05-07", "widget red").collect()) == ["red bolt", "red widget"]
    assert search.match_all(s, "2024-05-07", "old").count() == 0
    assert search.match_all(s, "2024-05-07", "  ").count() == 0
    assert search.match_all(s, "2024-05-07", None).count() == 0
    assert search.match_all(s, "2024/05/07", "red").count() == 0


def shares(df):
    g = {r.name: r.pct for r in search.gender_share(df).collect()}
    a = {r.name: r.pct for r in search.age_share(df).collect()}
    return g, a


def test_share_rounding(spark):
    s = sale_rows(spark, ["x"] * 16, genders=["M"] + [None] * 15)
    g, _ = shares(s)
    assert g == {"male": 6.3, "female": 93.7}
    s = sale_rows(spark, ["x"] * 3, ages=[19, 20, 30])
    _, a = shares(s)
    assert a == {"under 20": 33.3, "20-29": 33.4, "30 and over": 33.3}
    empty = s.where("false")
    g, a = shares(empty)
    assert g == {"male": 0.0, "female": 100.0}
    assert a == {"under 20": 0.0, "20-29": 100.0, "30 and over": 0.0}


@pytest.mark.parametrize("page, rows", [(1, 5), (2, 5), (3, 2), (4, 0), (0, 0)])
def test_pages_are_disjoint_and_complete(spark, page, rows):
    s = sale_rows(spark, [f"red item{i % 3} extra{i % 2}" for i in range(12)] + ["blue"])
    pg = search.sale_page(s, "2024-05-07", "red", page, 5).collect()
    assert len(pg) == rows
    if rows:
        assert [r.pos for r in pg] == list(range((page - 1) * 5 + 1, (page - 1) * 5 + rows + 1))
    ranked = search.relevance_ranking(s, "2024-05-07", "red").orderBy("rank").collect()
    assert [r.rank for r in ranked] == list(range(1, 13))
    assert [r.order_detail_id for r in ranked[(page - 1) * 5 : page * 5]] == [r.order_detail_id for r in pg] or page < 1


def test_sale_search_totals_do_not_depend_on_page(spark):
    s = sale_rows(spark, [f"red item{i}" for i in range(12)], genders=["M", "F", None] * 4, ages=[10, 25, 40] * 4)
    answers = [search.sale_search(s, "2024-05-07", "red", p, 5).first() for p in (1, 2, 3)]
    assert {a.total for a in answers} == {12}
    assert {(a.male_pct, a.female_pct, a.under20_pct, a.age20_29_pct, a.over30_pct) for a in answers} == {(33.3, 66.7, 33.3, 33.4, 33.3)}
    assert [len(a.detail) for a in answers] == [5, 5, 2]


@pytest.mark.parametrize("near_positions", [1000, 4])
def test_batch_answers_equal_single_searches(spark, monkeypatch, near_positions):
    from storepulse.plans import reports

    monkeypatch.setattr(reports, "NEAR_POSITIONS", near_positions)
    names = [f"red item{i % 4} {'gold' if i % 3 == 0 else 'blue'}" for i in range(14)] + ["old lamp", "cold rod", "Gold RED"]
    s = sale_rows(spark, names, genders=(["M", "F", None] * 6)[: len(names)], ages=([12, 25, 44] * 6)[: len(names)])
    reqs = [
        (1, "2024-05-07", "red", 1, 5),
        (2, "2024-05-07", "RED  gold", 2, 3),
        (3, "2024-05-07", "red", 3, 5),
        (4, "2024/05/07", "red", 1, 5),
        (5, "2024-05-07", None, 1, 5),
        (6, "2024-05-07", "red", 0, 5),
        (7, "2024-05-07", "red", None, None),
        (8, "2024-05-08", "red", 1, 5),
        (9, "2024-05-07", "old", 1, 20),
        (10, "2024-05-07", "red", 2_147_483_647, 20),
    ]
    requests = spark.createDataFrame(
        [(rid, datetime(2024, 5, 7, tzinfo=timezone.utc), "sale_detail", d, None, k, p, z) for rid, d, k, p, z in reqs]
        + [(99, datetime(2024, 5, 7, tzinfo=timezone.utc), "realtime-total", "2024-05-07", None, None, None, None)],
        "request_id long, requested_at timestamp, endpoint string, date string, metric string, keyword string, startpage int, size int",
    )
    got = {r.request_id: r for r in reports.search_request_answers(s, requests).collect()}
    assert set(got) == {r[0] for r in reqs}
    for rid, d, k, p, z in reqs:
        one = search.sale_search(s, d if d != "2024/05/07" else None, k, p if p is not None else 0, z if z is not None else 0).first()
        a = got[rid]
        assert (a.total, a.male_pct, a.female_pct, a.under20_pct, a.age20_29_pct, a.over30_pct) == (
            one.total, one.male_pct, one.female_pct, one.under20_pct, one.age20_29_pct, one.over30_pct
        ), rid
        assert a.page_ids == [x.order_detail_id for x in one.detail], rid
