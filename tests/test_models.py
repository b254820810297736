"""Device clusters, abuse scores and hourly forecasts on hand-made activity."""

from __future__ import annotations

from datetime import date

DAY0 = 1_714_521_600_000  # 2024-05-01 00:00 UTC in ms


def activity(spark):
    starts, evs = [], []
    seq = 0
    for d in range(6):
        day = date(2024, 5, 1 + d)
        for dev in range(12):
            seq += 1
            starts.append((seq, f"n{dev}", f"u{dev}", day, DAY0 + d * 86_400_000 + dev * 60_000))
            for k in range(3):
                seq += 1
                evs.append((seq, f"n{dev}", f"u{dev}", "addCart" if k else "clickItem", str(k), day, DAY0 + d * 86_400_000 + dev * 60_000 + k * 1000))
        for k in range(40):
            seq += 1
            evs.append((seq, "farm", f"a{k % 8}", "coupon", str(k), day, DAY0 + d * 86_400_000 + 3_600_000 + k * 2000))
        seq += 1
        starts.append((seq, "farm", "a0", day, DAY0 + d * 86_400_000 + 3_599_000))
    s = spark.createDataFrame(starts, "seq long, mid string, uid string, log_date date, ts long")
    e = spark.createDataFrame(evs, "seq long, mid string, uid string, evid string, itemid string, log_date date, ts long")
    return s, e


def test_order_status_funnel_counts_first_commit_of_each_step(spark):
    from datetime import datetime, timezone

    from storepulse.operators import revenue

    orders = spark.createDataFrame(
        [("1", date(2024, 5, 1), "2024-05-01 10:00:00"), ("2", date(2024, 5, 1), "2024-05-01 12:00:00"), ("3", date(2024, 5, 2), "2024-05-02 00:00:00")],
        "id string, create_date date, create_time string",
    )

    def at(h):
        return datetime(2024, 5, 1, 0, 0, tzinfo=timezone.utc).replace(hour=h)

    updates = spark.createDataFrame(
        [("1", "1002", at(11)), ("1", "1002", at(13)), ("1", "1003", at(22)), ("2", "1003", at(20)), ("9", "1002", at(1))],
        "id string, order_status string, execute_ts timestamp",
    )
    got = {r.create_date.isoformat(): (r.orders, r.paid, r.shipped, r.median_hours_to_pay) for r in revenue.order_status_funnel(orders, updates).collect()}
    assert got["2024-05-01"] == (2, 1, 2, 1.0)
    assert got["2024-05-02"] == (1, 0, 0, None)
