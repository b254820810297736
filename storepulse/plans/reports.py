"""Dashboard reports: headline figures, hourly series, KPI tables and request batches.

The dashboard asks for a day's active devices, new devices and order value,
hourly series for today and yesterday, and keyword searches over the sale
table. Single answers are small aggregates; logged requests are answered in
one batch by joining them to per-day tables instead of running one query
per request.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions import columns as C
from storepulse.operators import activity, revenue, search

HOURS = [f"{h:02d}" for h in range(24)]


def _hour_col():
    return F.lpad(F.col("h").cast("string"), 2, "0")


def realtime_total(startups: DataFrame, orders: DataFrame, day: str) -> DataFrame:
    """Three rows for ``day``: active devices, new devices and order value."""
    dau = activity.dau_total(startups, day).select(F.col("dau").cast("double").alias("v"))
    new = activity.new_devices_on(startups, day).select(F.col("new_devices").cast("double").alias("v"))
    gmv = revenue.gmv_total(orders, day).select(F.col("gmv").alias("v"))
    parts = [
        dau.select(F.lit(1).alias("pos"), F.lit("dau").alias("id"), F.lit("daily active devices").alias("name"), F.col("v").alias("value")),
        new.select(F.lit(2).alias("pos"), F.lit("new_mid").alias("id"), F.lit("new devices").alias("name"), F.col("v").alias("value")),
        gmv.select(F.lit(3).alias("pos"), F.lit("order_amount").alias("id"), F.lit("order amount").alias("name"), F.col("v").alias("value")),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def hourly_values(startups: DataFrame, orders: DataFrame, metric: str, day: str) -> DataFrame:
    """Sparse (hour, value) series of ``metric`` on ``day``; null for unknown metrics."""
    if metric == "dau":
        return activity.dau_hourly(startups, day).select(F.col("log_hour").alias("hour"), F.col("n").cast("double").alias("value"))
    if metric == "order_amount":
        return revenue.gmv_hourly(orders, day).select(F.col("create_hour").alias("hour"), F.col("amount").alias("value"))
    return None


def realtime_hours(startups: DataFrame, orders: DataFrame, metric: str, day: str) -> DataFrame:
    """24 rows: the metric's hourly values for ``day`` and the day before, gaps as 0."""
    spark = startups.sparkSession
    hours = spark.range(24).select(F.lpad(F.col("id").cast("string"), 2, "0").alias("hour"))
    if metric not in ("dau", "order_amount"):
        return hours.select("hour", F.lit(None).cast("double").alias("today"), F.lit(None).cast("double").alias("yesterday"))
    prev = (date.fromisoformat(day) - timedelta(days=1)).isoformat()
    today = hourly_values(startups, orders, metric, day).withColumnRenamed("value", "today")
    before = hourly_values(startups, orders, metric, prev).withColumnRenamed("value", "yesterday")
    out = hours.join(today, "hour", "left").join(before, "hour", "left")
    return out.select(
        "hour",
        F.coalesce("today", F.lit(0.0)).alias("today"),
        F.coalesce("yesterday", F.lit(0.0)).alias("yesterday"),
    )


def daily_kpis(startups: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per day with startups or orders: dau, new devices, orders and value."""
    dau = startups.groupBy(F.col("log_date").alias("dt")).agg(F.count_distinct("mid").alias("dau"))
    new = activity.first_days(startups).groupBy(F.col("first_day").alias("dt")).agg(F.count(F.lit(1)).alias("new_devices"))
    ords = revenue.daily_order_totals(orders).withColumnRenamed("create_date", "dt")
    out = dau.join(new, "dt", "full").join(ords, "dt", "full")
    return out.select(
        "dt",
        F.coalesce("dau", F.lit(0)).cast("long").alias("dau"),
        F.coalesce("new_devices", F.lit(0)).cast("long").alias("new_devices"),
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        "gmv",
    )


def dashboard_hour_maps(startups: DataFrame, orders: DataFrame) -> DataFrame:
    """Per KPI day and metric, the hour-to-value maps of that day and of the day before; hours without a value are left out."""
    devices = startups.groupBy(F.col("log_date").alias("dt"), F.col("log_hour").alias("hour")).agg(F.count(F.lit(1)).cast("double").alias("value"))
    amounts = orders.groupBy(F.col("create_date").alias("dt"), F.col("create_hour").alias("hour")).agg(
        C.exact_money_sum("total_amount").alias("value")
    )
    hours = devices.withColumn("metric", F.lit("dau")).unionByName(amounts.withColumn("metric", F.lit("order_amount")))
    maps = hours.where(F.col("value").isNotNull()).groupBy("dt", "metric").agg(C.hours_to_map("hour", "value").alias("today"))
    before = maps.select(F.date_add("dt", 1).alias("dt"), "metric", F.col("today").alias("yesterday"))
    days = startups.select(F.col("log_date").alias("dt")).union(orders.select("create_date")).distinct()
    asked = days.select("dt", F.explode(F.array(F.lit("dau"), F.lit("order_amount"))).alias("metric"))
    empty = F.create_map().cast("map<string,double>")
    return asked.join(maps, ["dt", "metric"], "left").join(before, ["dt", "metric"], "left").select(
        "dt", "metric", F.coalesce("today", empty).alias("today"), F.coalesce("yesterday", empty).alias("yesterday")
    )


def hourly_kpis(startups: DataFrame, orders: DataFrame) -> DataFrame:
    """24 rows per KPI day: first-seen devices, orders and order value per hour (gaps 0)."""
    days = daily_kpis(startups, orders).select("dt")
    grid = days.select("dt", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("h")).select("dt", _hour_col().alias("hour"))
    first = activity.first_startups(startups)
    active = first.groupBy(F.col("log_date").alias("dt"), F.col("log_hour").alias("hour")).agg(F.count(F.lit(1)).alias("active"))
    ords = orders.groupBy(F.col("create_date").alias("dt"), F.col("create_hour").alias("hour")).agg(
        F.count(F.lit(1)).alias("orders"), C.exact_money_sum("total_amount").alias("gmv")
    )
    out = grid.join(active, ["dt", "hour"], "left").join(ords, ["dt", "hour"], "left")
    return out.select(
        "dt",
        "hour",
        F.coalesce("active", F.lit(0)).cast("long").alias("active"),
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("gmv", F.lit(0.0)).alias("gmv"),
    )


def _dense_array(series: DataFrame, key: str, value: str) -> DataFrame:
    """Per ``key``: a 24-value array (hours '00'..'23', gaps 0) from (key, hour, value) rows."""
    m = series.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("hour", value))).alias("m"))
    arr = F.transform(
        F.sequence(F.lit(0), F.lit(23)), lambda h: F.coalesce(F.col("m")[F.lpad(h.cast("string"), 2, "0")], F.lit(0.0))
    )
    return m.select(key, arr.alias("arr"))


def dashboard_request_answers(startups: DataFrame, orders: DataFrame, requests: DataFrame) -> DataFrame:
    """Answer every logged headline-figure and hourly-series request in one batch."""
    req = requests.where(F.col("endpoint").isin("realtime-total", "realtime-hours")).select(
        "request_id", "endpoint", "metric", C.parse_day("date").alias("d")
    )
    kpis = daily_kpis(startups, orders).select("dt", "dau", "new_devices", "gmv")
    first = activity.first_startups(startups)
    dau_h = first.groupBy(F.col("log_date").alias("dt"), F.col("log_hour").alias("hour")).agg(
        F.count(F.lit(1)).cast("double").alias("v")
    )
    gmv_h = orders.groupBy(F.col("create_date").alias("dt"), F.col("create_hour").alias("hour")).agg(
        C.exact_money_sum("total_amount").alias("v")
    )
    series = _dense_array(dau_h.where(F.col("v").isNotNull()), "dt", "v").select(
        F.lit("dau").alias("metric"), "dt", "arr"
    ).unionByName(
        _dense_array(gmv_h.where(F.col("v").isNotNull()), "dt", "v").select(F.lit("order_amount").alias("metric"), "dt", "arr")
    )
    zeros = F.array_repeat(F.lit(0.0), 24)
    supported = F.col("metric").isin("dau", "order_amount")
    today = series.select("metric", F.col("dt").alias("d"), F.col("arr").alias("t_arr"))
    before = series.select("metric", F.date_add("dt", 1).alias("d"), F.col("arr").alias("y_arr"))
    hours_req = (
        req.where(F.col("endpoint") == "realtime-hours")
        .join(today, ["metric", "d"], "left")
        .join(before, ["metric", "d"], "left")
        .select(
            "request_id",
            "endpoint",
            F.lit(None).cast("double").alias("dau"),
            F.lit(None).cast("double").alias("new_mid"),
            F.lit(None).cast("double").alias("order_amount"),
            F.when(supported, F.coalesce("t_arr", zeros)).alias("today"),
            F.when(supported, F.coalesce("y_arr", zeros)).alias("yesterday"),
        )
    )
    total_req = (
        req.where(F.col("endpoint") == "realtime-total")
        .join(kpis, F.col("d") == F.col("dt"), "left")
        .select(
            "request_id",
            "endpoint",
            F.coalesce("dau", F.lit(0)).cast("double").alias("dau"),
            F.coalesce("new_devices", F.lit(0)).cast("double").alias("new_mid"),
            F.col("gmv").alias("order_amount"),
            F.lit(None).cast("array<double>").alias("today"),
            F.lit(None).cast("array<double>").alias("yesterday"),
        )
    )
    return total_req.unionByName(hours_req)


# Spark limits each group before the shuffle up to this position.
NEAR_POSITIONS = 1000


def search_request_answers(sales: DataFrame, requests: DataFrame) -> DataFrame:
    """Answer every logged sale search in one batch.

    Distinct (day, query) pairs meet the names that hold their first token,
    and match those that hold all of their tokens. Totals and shares add up
    the counts of each matched name, so a product sold many times a day is
    matched once. Pages come from a
    per-query ranking of the first ``NEAR_POSITIONS`` matches, which Spark plans
    as a group limit before the shuffle. Only queries with a page beyond them
    that holds matches are ranked in full.
    """
    req = requests.where(F.col("endpoint") == "sale_detail").select(
        "request_id",
        C.parse_day("date").alias("dt"),
        F.array_distinct(C.tokens(F.col("keyword"))).alias("q"),
        F.col("startpage").alias("p"),
        F.col("size").alias("s"),
    )
    valid = req.where(F.col("dt").isNotNull() & (F.size("q") > 0))
    queries = valid.select("dt", "q").distinct()
    qtok = queries.select("dt", "q", F.explode("q").alias("t"))

    def matches(named: DataFrame) -> DataFrame:
        """``named`` rows, once for each query whose tokens are all in their ``tokens``."""
        by_token = named.withColumn("t", F.explode(F.array_distinct("tokens")))
        found = by_token.join(queries.withColumn("t", F.get("q", F.lit(0))), ["dt", "t"])
        return found.where(F.size(F.array_except("q", "tokens")) == 0).drop("t")

    names = sales.groupBy("dt", "tokens").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.coalesce(F.col("user_gender") == "M", F.lit(False))).alias("male"),
        F.count_if(F.col("user_age") < 20).alias("young"),
        F.count_if(F.col("user_age") >= 30).alias("old"),
    )
    stats = matches(names).groupBy("dt", "q").agg(*[F.sum(c).alias(c) for c in ("total", "male", "young", "old")])
    hit_rows = matches(sales.select("dt", "order_detail_id", "tokens"))

    day_stats = sales.join(queries.select("dt").distinct(), "dt", "left_semi").groupBy("dt").agg(
        F.count(F.lit(1)).cast("double").alias("n_docs"), F.avg(F.size("tokens")).cast("double").alias("avgdl")
    )
    postings = names.select("dt", "total", F.explode(F.array_distinct("tokens")).alias("t")).join(qtok.select("dt", "t").distinct(), ["dt", "t"], "left_semi")
    n_t = postings.groupBy("dt", "t").agg(F.sum("total").cast("double").alias("n_t"))
    idf = (
        qtok.join(n_t, ["dt", "t"])
        .join(day_stats, "dt")
        .select("dt", "q", "t", F.log(F.lit(1.0) + (F.col("n_docs") - F.col("n_t") + 0.5) / (F.col("n_t") + 0.5)).alias("idf"))
        .groupBy("dt", "q")
        .agg(F.map_from_entries(F.collect_list(F.struct("t", "idf"))).alias("idf_map"))
    )
    scored = hit_rows.join(idf, ["dt", "q"]).join(day_stats, ["dt"])
    dl = F.size("tokens").cast("double")
    norm = F.lit(search.K1) * (F.lit(1.0 - search.B) + F.lit(search.B) * dl / F.col("avgdl"))

    def term(acc, t):
        tf = F.size(F.filter(F.col("tokens"), lambda x: x == t)).cast("double")
        return acc + F.coalesce(F.col("idf_map")[t], F.lit(0.0)) * tf * F.lit(search.K1 + 1.0) / (tf + norm)

    scored = scored.select("dt", "q", "order_detail_id", F.round(F.aggregate("q", F.lit(0.0), term), 6).alias("score"))

    first = (F.col("p").cast("long") - 1) * F.col("s")
    paged = valid.where((F.col("p") >= 1) & (F.col("s") >= 1)).join(stats.select("dt", "q", "total"), ["dt", "q"]).where(first < F.col("total"))
    depths = paged.groupBy("dt", "q").agg(F.max(first + F.col("s")).alias("depth"))
    by_rank = Window.partitionBy("dt", "q").orderBy(F.desc("score"), F.asc("order_detail_id"))
    top = scored.withColumn("pos", F.row_number().over(by_rank)).where(F.col("pos") <= NEAR_POSITIONS)
    deeper = scored.join(depths.where(F.col("depth") > NEAR_POSITIONS), ["dt", "q"], "left_semi")
    rest = deeper.withColumn("pos", F.row_number().over(by_rank)).where(F.col("pos") > NEAR_POSITIONS)
    ranked = top.unionByName(rest)
    pages = (
        paged.join(ranked, ["dt", "q"])
        .where((F.col("pos") > (F.col("p").cast("long") - 1) * F.col("s")) & (F.col("pos") <= F.col("p").cast("long") * F.col("s")))
        .groupBy("request_id")
        .agg(F.transform(F.array_sort(F.collect_list(F.struct("pos", "order_detail_id"))), lambda x: x["order_detail_id"]).alias("page_ids"))
    )

    out = req.join(stats, ["dt", "q"], "left").join(pages, "request_id", "left")
    counts = out.select(
        "request_id",
        F.coalesce("total", F.lit(0)).alias("total"),
        F.coalesce("male", F.lit(0)).alias("male"),
        F.coalesce("young", F.lit(0)).alias("young"),
        F.coalesce("old", F.lit(0)).alias("old"),
        F.coalesce("page_ids", F.array().cast("array<string>")).alias("page_ids"),
    )
    return counts.select("request_id", F.col("total").cast("long"), *search.share_columns(), "page_ids")


def keyword_hit_rates(requests: DataFrame, answers: DataFrame) -> DataFrame:
    """Per normalised search query: requests, zero-hit requests and mean total."""
    req = requests.where(F.col("endpoint") == "sale_detail").select(
        "request_id", F.array_join(C.tokens(F.col("keyword")), " ").alias("query")
    )
    j = req.join(answers.select("request_id", "total"), "request_id")
    return j.groupBy("query").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("total") == 0).alias("zero_hit"),
        F.avg("total").alias("avg_total"),
    )
