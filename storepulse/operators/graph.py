"""Graphs of devices and accounts: rings that collect coupons together, and closeness to alerted devices.

Devices and accounts that collect coupons together form rings, the connected
components of their graph. They are found by min-label propagation over the
bipartite edge list: every node repeatedly takes the smallest device id among
its neighbours' labels until no label changes. Each round is two joins and two
aggregates with partial aggregation; labels are checkpointed every round so
lineage stays short and a lost executor recomputes one round at most.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.sources.sinks import checkpoint_root


def coupon_edges(events: DataFrame) -> DataFrame:
    """Distinct (mid, uid) pairs of coupon events with an account."""
    return events.where((F.col("evid") == "coupon") & F.col("uid").isNotNull()).select("mid", "uid").distinct()


def ring_labels(edges: DataFrame, max_rounds: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Label every device and account with the smallest device id of its component.

    Rounds repeat until no label changes, so the labels are exact whatever
    the component's diameter; ``max_rounds`` only turns a runaway job into an
    error instead of a wrong answer. Returns
    ``(device_labels(mid, label), account_labels(uid, label))``.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    edges = edges.checkpoint(eager=True)
    dev = edges.select("mid").distinct().withColumn("label", F.col("mid")).checkpoint(eager=True)
    rounds = 0
    while True:
        rounds += 1
        if max_rounds is not None and rounds > max_rounds:
            raise RuntimeError(f"ring labels did not settle within {max_rounds} rounds")
        acc = edges.join(dev, "mid").groupBy("uid").agg(F.min("label").alias("label"))
        proposed = edges.join(acc, "uid").groupBy("mid").agg(F.min("label").alias("new_label"))
        nxt = (
            dev.join(proposed, "mid", "left")
            .select("mid", F.least("label", F.coalesce("new_label", "label")).alias("label"), (F.col("new_label") < F.col("label")).alias("moved"))
            .checkpoint(eager=True)
        )
        changed = nxt.where("moved").limit(1).count()
        dev = nxt.select("mid", "label")
        if changed == 0:
            break
    acc = edges.join(dev, "mid").groupBy("uid").agg(F.min("label").alias("label"))
    return dev, acc


def account_device_rings(events: DataFrame) -> DataFrame:
    """One row per node with its ring id and the ring's device and account counts."""
    dev, acc = ring_labels(coupon_edges(events))
    nodes = dev.select(F.lit("device").alias("node_type"), F.col("mid").alias("node_id"), "label").unionByName(
        acc.select(F.lit("account").alias("node_type"), F.col("uid").alias("node_id"), "label")
    )
    sizes = nodes.groupBy("label").agg(
        F.count_if(F.col("node_type") == "device").alias("ring_devices"),
        F.count_if(F.col("node_type") == "account").alias("ring_accounts"),
    )
    out = nodes.join(sizes, "label")
    return out.select("node_type", "node_id", F.col("label").alias("ring_id"), "ring_devices", "ring_accounts")


def suspicion_scores(startups: DataFrame, events: DataFrame, stored_alerts: DataFrame, tolerance: float = 1e-5) -> DataFrame:
    """Score devices and accounts by how closely they are linked to devices with alerts.

    Half of a node's score is the mean score of the nodes it was seen with; an
    alert is the other half. Accounts have no alerts, so a round from devices
    over accounts back to devices passes on a quarter of any error. That fixes
    the number of rounds for a given tolerance, whatever the graph looks like.
    """
    checkpoint_root(startups.sparkSession)
    seen = startups.select("mid", "uid").union(events.select("mid", "uid"))
    links = seen.where(F.col("mid").isNotNull() & F.col("uid").isNotNull()).distinct().checkpoint(eager=True)
    alerted = stored_alerts.select("mid").distinct().withColumn("alerted", F.lit(True))
    devices = links.groupBy("mid").agg(F.count("*").alias("links")).join(alerted, "mid", "left")
    devices = devices.withColumn("alerted", F.coalesce("alerted", F.lit(False))).checkpoint(eager=True)
    own = F.col("alerted").cast("double") / 2

    def accounts(scored: DataFrame) -> DataFrame:
        return links.join(scored.select("mid", "score"), "mid").groupBy("uid").agg((F.avg("score") / 2).alias("score"), F.count("*").alias("links"))

    scored = devices.withColumn("score", own)
    for turn in range(1, math.ceil(math.log(tolerance, 0.25)) + 1):
        passed = links.join(accounts(scored).drop("links"), "uid").groupBy("mid").agg((F.avg("score") / 2).alias("passed"))
        scored = devices.join(passed, "mid").withColumn("score", own + F.col("passed")).drop("passed")
        if turn % 3 == 0:  # keeps the plan short and a lost executor's work bounded
            scored = scored.checkpoint(eager=True)
    columns = ["node_type", "node_id", "alerted", "links", "score"]
    device_rows = scored.withColumns({"node_type": F.lit("device"), "node_id": F.col("mid")}).select(*columns)
    account_rows = accounts(scored).withColumns({"node_type": F.lit("account"), "node_id": F.col("uid"), "alerted": F.lit(False)}).select(*columns)
    return device_rows.union(account_rows)
