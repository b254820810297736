"""Device activity: daily active devices, new devices, retention and sessions.

A device (``mid``, compared exactly) is active on each UTC day it starts the
app. Most figures are aggregates with map-side partial aggregation; a hot
device collapses to one partial row per task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions import columns as C

DAU_COLUMNS = ["log_date", "mid", "uid", "appid", "area", "os", "ch", "type", "vs", "ts", "log_hour", "seq"]


def first_startups(startups: DataFrame) -> DataFrame:
    """One row per (log_date, mid): the startup with the smallest (ts, seq).

    Redelivered copies are equal rows, so they never change the pick and
    the input needs no de-duplication.
    """
    rest = [c for c in DAU_COLUMNS if c not in ("log_date", "mid")]
    row = F.struct(*[F.col(c) for c in rest])
    agg = startups.groupBy("log_date", "mid").agg(F.min_by(row, F.struct("ts", "seq")).alias("_r"))
    return agg.select("log_date", "mid", *[F.col(f"_r.{c}").alias(c) for c in rest])


def drop_seen_devices(startups: DataFrame, seen: DataFrame) -> DataFrame:
    """Startups of devices not yet in the day's seen set (an anti join on (log_date, mid)).

    Used by incremental runs that add one batch of startups to an existing
    daily-active table without re-reading the whole day.
    """
    return startups.join(seen.select("log_date", "mid"), ["log_date", "mid"], "left_anti")


def seen_devices(startups: DataFrame) -> DataFrame:
    """Distinct (log_date, mid) pairs with a startup."""
    return startups.select("log_date", "mid").distinct()




def dau_total(startups: DataFrame, day: str) -> DataFrame:
    """Number of distinct devices with a startup on ``day``; 0 when none."""
    d = F.to_date(F.lit(day))
    n = startups.where(F.col("log_date") == d).agg(F.count_distinct("mid").alias("dau"))
    return n.select(d.alias("log_date"), F.col("dau").cast("long"))


def dau_hourly(startups: DataFrame, day: str) -> DataFrame:
    """Devices by the UTC hour of their first startup on ``day``."""
    d = F.to_date(F.lit(day))
    first = first_startups(startups.where(F.col("log_date") == d))
    return first.groupBy("log_hour").agg(F.count(F.lit(1)).alias("n"))


def first_days(startups: DataFrame) -> DataFrame:
    """Each device's earliest log_date (``first_day``)."""
    return startups.groupBy("mid").agg(F.min("log_date").alias("first_day"))


def new_devices(startups: DataFrame) -> DataFrame:
    """Per log_date with startups, the devices first seen that day (possibly 0)."""
    days = startups.select("log_date").distinct()
    counts = first_days(startups).groupBy(F.col("first_day").alias("log_date")).agg(F.count(F.lit(1)).alias("n"))
    out = days.join(counts, "log_date", "left")
    return out.select("log_date", F.coalesce("n", F.lit(0)).cast("long").alias("new_devices"))


def new_devices_on(startups: DataFrame, day: str) -> DataFrame:
    """Devices whose earliest startup day is ``day`` (one row, 0 when none)."""
    d = F.to_date(F.lit(day))
    n = first_days(startups.where(F.col("log_date") <= d)).where(F.col("first_day") == d).agg(F.count(F.lit(1)).alias("n"))
    return n.select(d.alias("log_date"), F.col("n").cast("long").alias("new_devices"))


def dedup_stage_counts(parsed_logs: DataFrame) -> DataFrame:
    """Per day: startup messages parsed, rejected (no device), kept, and first startups.

    ``parsed_logs`` is the output of ``logs.parse_bodies`` with one row per
    ``seq``.
    """
    s = parsed_logs.where(F.col("is_object") & F.coalesce(F.col("type") == "startup", F.lit(False)))
    ok = F.col("mid").isNotNull() & (F.col("mid") != "")
    return s.groupBy("log_date").agg(
        F.count(F.lit(1)).alias("parsed"),
        F.count_if(~ok).alias("rejected"),
        F.count_if(ok).alias("kept"),
        F.count_distinct(F.when(ok, F.col("mid"))).alias("first_startups"),
    )


def dau_by_segment(first: DataFrame) -> DataFrame:
    """Daily active devices by area, os, channel and version of the first startup."""
    return first.groupBy("log_date", "area", "os", "ch", "vs").agg(F.count(F.lit(1)).alias("devices"))


def device_retention(startups: DataFrame) -> DataFrame:
    """Cohort retention: for each first day and each later day, returning devices.

    The day grid is built from the cohort table (cohorts x days), and only
    distinct (device, day) pairs are joined to it, so a busy device adds one
    row per active day.
    """
    seen = seen_devices(startups)
    cohorts = seen.groupBy("mid").agg(F.min("log_date").alias("cohort_date"))
    last_day = seen.agg(F.max("log_date").alias("last_day"))
    sizes = cohorts.groupBy("cohort_date").agg(F.count(F.lit(1)).alias("cohort_size"))
    last = last_day.scalar()
    offsets = sizes.select(
        "cohort_date",
        "cohort_size",
        F.explode(F.sequence(F.lit(0), F.datediff(last, F.col("cohort_date")))).alias("day_offset"),
    )
    activity = (
        seen.join(cohorts, "mid")
        .select("cohort_date", F.datediff("log_date", "cohort_date").alias("day_offset"))
        .groupBy("cohort_date", "day_offset")
        .agg(F.count(F.lit(1)).alias("active"))
    )
    out = offsets.join(activity, ["cohort_date", "day_offset"], "left")
    return out.select(
        "cohort_date",
        F.col("day_offset").cast("int"),
        F.col("cohort_size").cast("long"),
        F.coalesce("active", F.lit(0)).cast("long").alias("active"),
    )


def device_sessions(startups: DataFrame, events: DataFrame, bucket_ms: int = 3_600_000) -> DataFrame:
    """Sessions: each startup with the device's events until its next startup.

    Events are assigned to the latest startup of their device with
    ``(ts, seq)`` not after the event (a tie in ``ts`` goes to the startup).
    To keep a hot device from landing in one task, the running "latest
    startup" is computed per (device, time bucket) and seeded with the last
    startup of earlier buckets, taken from a small per-bucket summary.
    """
    s = startups.select("mid", "seq", "uid", "ts")
    e = events.select("mid", "seq", "ts", "evid")
    bucket = F.floor(F.col("ts") / F.lit(bucket_ms))
    marks = s.select("mid", "ts", F.lit(0).alias("kind"), "seq", F.col("seq").alias("start_seq"), F.lit(None).cast("string").alias("evid"))
    evs = e.select("mid", "ts", F.lit(1).alias("kind"), "seq", F.lit(None).cast("long").alias("start_seq"), "evid")
    stream = marks.unionByName(evs).withColumn("bucket", bucket)

    # Latest startup of each (device, bucket); each bucket is seeded with the
    # latest startup of all earlier buckets of its device.
    per_bucket = s.withColumn("bucket", bucket).groupBy("mid", "bucket").agg(
        F.max_by("seq", F.struct("ts", "seq")).alias("own_seq")
    )
    w_prev = Window.partitionBy("mid").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    timeline = (
        stream.select("mid", "bucket")
        .distinct()
        .join(per_bucket, ["mid", "bucket"], "left")
        .select("mid", "bucket", F.last("own_seq", ignorenulls=True).over(w_prev).alias("seed_seq"))
    )

    w_run = Window.partitionBy("mid", "bucket").orderBy("ts", "kind", "seq").rowsBetween(Window.unboundedPreceding, 0)
    tagged = stream.withColumn("run_seq", F.last("start_seq", ignorenulls=True).over(w_run))
    tagged = tagged.join(timeline, ["mid", "bucket"], "left")
    tagged = tagged.withColumn("session_seq", F.coalesce("run_seq", "seed_seq"))

    ev_stats = (
        tagged.where((F.col("kind") == 1) & F.col("session_seq").isNotNull())
        .groupBy(F.col("session_seq").alias("seq"))
        .agg(
            F.count(F.lit(1)).alias("n_events"),
            F.count_if(F.col("evid") == "coupon").alias("coupons"),
            F.count_if(F.col("evid") == "clickItem").alias("clicks"),
            F.max("ts").alias("last_event_ts"),
        )
    )
    out = s.join(ev_stats, "seq", "left")
    return out.select(
        "seq",
        "mid",
        "uid",
        F.col("ts").alias("start_ts"),
        F.greatest("ts", F.coalesce("last_event_ts", "ts")).alias("end_ts"),
        F.coalesce("n_events", F.lit(0)).cast("long").alias("n_events"),
        F.coalesce("coupons", F.lit(0)).cast("long").alias("coupons"),
        F.coalesce("clicks", F.lit(0)).cast("long").alias("clicks"),
    )


def late_log_report(messages: DataFrame, block: int = 1_000_000) -> DataFrame:
    """Per UTC day: messages, those received before an earlier-sequenced one, and the worst delay.

    Lateness is the greatest ``received_at`` among smaller ``seq`` minus the
    message's own. The running maximum is computed per block of ``block``
    sequence numbers, seeded with the maximum of all earlier blocks from a
    small per-block summary, so no single task sees the whole feed.
    """
    m = messages.select("seq", F.unix_micros("received_at").alias("us"))
    m = m.withColumn("blk", F.floor(F.col("seq") / F.lit(block)))
    per_block = m.groupBy("blk").agg(F.max("us").alias("blk_max"))
    w_prev_blocks = Window.orderBy("blk").rowsBetween(Window.unboundedPreceding, -1)
    seeds = per_block.select("blk", F.max("blk_max").over(w_prev_blocks).alias("seed"))
    w_run = Window.partitionBy("blk").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    run = m.withColumn("prev_max", F.max("us").over(w_run)).join(seeds, "blk", "left")
    prev = F.greatest(F.col("prev_max"), F.col("seed"))
    late_us = F.when(prev > F.col("us"), prev - F.col("us")).otherwise(F.lit(0))
    day = C.utc_date(F.floor(F.col("us") / F.lit(1000)))
    out = run.select(day.alias("log_date"), late_us.alias("late_us"))
    return out.groupBy("log_date").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("late_us") > 0).alias("late"),
        (F.max("late_us") / F.lit(1_000_000.0)).alias("max_late_s"),
    )


def event_action_mix(events: DataFrame) -> DataFrame:
    """Hourly counts of each action, with the devices performing it."""
    return events.groupBy("log_date", "log_hour", "evid").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("mid").alias("devices")
    )


def page_transitions(events: DataFrame) -> DataFrame:
    """Daily moves from page to next page, with the devices making them."""
    return events.groupBy("log_date", "pgid", "npgid").agg(
        F.count(F.lit(1)).alias("moves"), F.count_distinct("mid").alias("devices")
    )


def accounts_per_device_daily(startups: DataFrame, events: DataFrame) -> DataFrame:
    """Per device and day: accounts, coupon accounts, coupons and clicks."""
    s = startups.select("log_date", "mid", "uid", F.lit(None).cast("string").alias("evid"))
    e = events.select("log_date", "mid", "uid", "evid")
    both = s.unionByName(e)
    coupon = F.col("evid") == "coupon"
    return both.groupBy("log_date", "mid").agg(
        F.count_distinct("uid").alias("accounts"),
        F.count_distinct(F.when(coupon, F.col("uid"))).alias("coupon_accounts"),
        F.count_if(coupon).alias("coupons"),
        F.count_if(F.col("evid") == "clickItem").alias("clicks"),
    )
