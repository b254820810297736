"""Which accounts will order within the next days, learned from their app use and earlier orders."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions import columns as C

MS_PER_DAY = 86_400_000
KINDS = ["order", "start", "clickItem", "addCart", "addFavor", "coupon"]
FEATURES = [*KINDS, *[f"{k}_lately" for k in KINDS], "idle_days"]


def _ms(at: dt.datetime) -> int:
    return int(at.timestamp() * 1000)


def actions(startups: DataFrame, events: DataFrame, orders: DataFrame) -> DataFrame:
    """What accounts did: ``user_id``, the ``kind`` of action, its time ``at`` and when it was ``known`` (epoch ms)."""
    bought = orders.select("user_id", F.lit("order").alias("kind"), C.epoch_ms(C.parse_datetime_text("create_time")).alias("at"), C.epoch_ms("arrival_ts").alias("known"))
    used = [
        df.select(F.col("uid").alias("user_id"), kind.alias("kind"), F.col("ts").alias("at"), F.col("ts").alias("known"))
        for df, kind in ((startups, F.lit("start")), (events, F.col("evid")))
    ]
    return bought.union(used[0]).union(used[1]).where("user_id IS NOT NULL")


def features(done: DataFrame, at: dt.datetime, days: int) -> DataFrame:
    """One row per account that had started the app or ordered, as known just before ``at``."""
    now = _ms(at)
    lately = F.col("at") >= F.lit(now - 2 * days * MS_PER_DAY)
    counts = {k: F.log1p(F.count_if(F.col("kind") == k)) for k in KINDS}
    counts |= {f"{k}_lately": F.log1p(F.count_if((F.col("kind") == k) & lately)) for k in KINDS}
    idle = F.log1p(F.greatest(F.lit(0.0), (F.lit(now) - F.max("at")) / F.lit(float(MS_PER_DAY))))
    found = done.where(F.col("known") < F.lit(now)).groupBy("user_id").agg(*[c.alias(name) for name, c in counts.items()], idle.alias("idle_days"))
    return found.where((F.col("order") > 0) | (F.col("start") > 0))


def with_outcome(accounts: DataFrame, done: DataFrame, at: dt.datetime, days: int) -> DataFrame:
    """Add ``bought``: whether the account has an order created within ``days`` from ``at``."""
    first = _ms(at)
    within = (F.col("kind") == "order") & (F.col("at") >= F.lit(first)) & (F.col("at") < F.lit(first + days * MS_PER_DAY))
    buyers = done.where(within).select("user_id").distinct().withColumn("bought", F.lit(True))
    return accounts.join(buyers, "user_id", "left").withColumn("bought", F.coalesce("bought", F.lit(False)))


def learn(done: DataFrame, at: dt.datetime, days: int, periods: int = 2) -> PipelineModel | None:
    """A model of the last ``periods`` stretches of ``days`` that end by ``at``, from what was known then.

    None if nobody, or everybody, ordered in them.
    """
    known = done.where(F.col("known") < F.lit(_ms(at)))
    training = None
    for i in range(1, periods + 1):
        start = at - dt.timedelta(days=days * i)
        part = with_outcome(features(known, start, days), known, start, days)
        training = part if training is None else training.union(part)
    training = training.withColumn("label", F.col("bought").cast("double")).persist()
    try:
        if training.select("label").distinct().count() < 2:
            return None
        stages = [
            VectorAssembler(inputCols=FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="scaled", withMean=True),
            LogisticRegression(featuresCol="scaled", labelCol="label", regParam=0.05, maxIter=50),
        ]
        return Pipeline(stages=stages).fit(training)
    finally:
        training.unpersist()


def score(model: PipelineModel | None, accounts: DataFrame) -> DataFrame:
    """Add ``score``; without a model, accounts that ordered more score higher."""
    if model is None:
        return accounts.withColumn("score", F.lit(1.0) - F.exp(-F.col("order")))
    return model.transform(accounts).withColumn("score", F.round(vector_to_array("probability")[1], 6))
