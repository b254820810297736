"""Batch dashboard answers agree with the single-request reports."""

from __future__ import annotations

from datetime import date, datetime, timezone

from storepulse.plans import reports


def startups(spark):
    rows = []
    seq = 0
    for d, mid, h in [(6, "a", 1), (6, "b", 5), (7, "a", 2), (7, "a", 3), (7, "c", 23), (8, "d", 0)]:
        seq += 1
        ts = int(datetime(2024, 5, d, h, tzinfo=timezone.utc).timestamp() * 1000)
        rows.append((date(2024, 5, d), mid, "u", "app", "x", "ios", "ch", "startup", "1", ts, f"{h:02d}", seq))
    schema = "log_date date, mid string, uid string, appid string, area string, os string, ch string, type string, vs string, ts long, log_hour string, seq long"
    return spark.createDataFrame(rows, schema)


def orders(spark):
    rows = [("1", date(2024, 5, 7), "10", 10.005), ("2", date(2024, 5, 7), "10", 0.1), ("3", date(2024, 5, 6), "02", None), ("4", date(2024, 5, 9), "00", 5.0)]
    return spark.createDataFrame(rows, "id string, create_date date, create_hour string, total_amount double")


def test_dashboard_batch_matches_single_reports(spark):
    st, od = startups(spark), orders(spark)
    reqs = [
        (1, "realtime-total", "2024-05-07", None),
        (2, "realtime-total", "2024/05/07", None),
        (3, "realtime-hours", "2024-05-07", "dau"),
        (4, "realtime-hours", "2024-05-07", "order_amount"),
        (5, "realtime-hours", "2024-05-07", "DAU"),
        (6, "realtime-hours", "", "dau"),
        (7, "realtime-total", "2024-05-06", None),
        (8, "sale_detail", "2024-05-07", None),
    ]
    requests = spark.createDataFrame(
        [(rid, datetime(2024, 5, 7, tzinfo=timezone.utc), ep, d, m, None, None, None) for rid, ep, d, m in reqs],
        "request_id long, requested_at timestamp, endpoint string, date string, metric string, keyword string, startpage int, size int",
    )
    got = {r.request_id: r for r in reports.dashboard_request_answers(st, od, requests).collect()}
    assert set(got) == {1, 2, 3, 4, 5, 6, 7}
    for rid in (1, 7):
        day = "2024-05-07" if rid == 1 else "2024-05-06"
        single = {r.id: r.value for r in reports.realtime_total(st, od, day).collect()}
        assert (got[rid].dau, got[rid].new_mid, got[rid].order_amount) == (single["dau"], single["new_mid"], single["order_amount"])
    assert (got[2].dau, got[2].new_mid, got[2].order_amount) == (0.0, 0.0, None)
    for rid, metric in ((3, "dau"), (4, "order_amount")):
        rows = sorted(reports.realtime_hours(st, od, metric, "2024-05-07").collect())
        assert got[rid].today == [r.today for r in rows] and got[rid].yesterday == [r.yesterday for r in rows]
    assert got[5].today is None and got[5].yesterday is None
    assert got[6].today == [0.0] * 24
    assert got[4].today[10] == 10.11
