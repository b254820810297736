"""Reading the raw inputs and the stored tables.

Inputs are Parquet datasets named after the table (``<base>/<name>.parquet``).
Each reader selects columns by name, so Parquet column pruning and filter
pushdown reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from storepulse import schemas

# Raw input tables and the columns the jobs use.
INPUT_COLUMNS = {
    "app_logs": ["seq", "received_at", "body"],
    "db_changes": ["seq", "arrival_ts", "execute_ts", "database", "table_name", "entry_type", "event_type", "rows"],
    "user_snapshot": ["id", "login_name", "nick_name", "user_level", "birthday", "gender", "email", "create_time", "operate_time"],
    "provinces": ["id", "name", "local_name", "region", "area_code", "iso_code"],
    "api_requests": ["request_id", "requested_at", "endpoint", "date", "metric", "keyword", "startpage", "size"],
}


def input_path(base: str, name: str) -> str:
    """Location of a raw input table under a base folder."""
    return os.path.join(base, f"{name}.parquet")


def read_input(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one raw input table with its declared columns."""
    df = spark.read.parquet(input_path(base, name))
    df = df.select(*INPUT_COLUMNS[name])
    return balanced(df) if name in BALANCED_INPUTS else df


# Inputs whose rows carry text that every job parses; they are spread over
# all cores when the files give fewer splits than that.
BALANCED_INPUTS = {"app_logs", "db_changes"}


def balanced(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan over at least ``min_partitions`` tasks (default: the cluster's cores).

    A large input already yields one split per Parquet row group and is
    returned unchanged; a table stored as a few big row groups would
    otherwise be parsed by a few tasks while the other cores idle.
    """
    try:
        target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) plan the scan as stored.
        return df
    if splits >= target:
        return df
    return df.repartition(target)


def app_logs(spark: SparkSession, base: str) -> DataFrame:
    return read_input(spark, base, "app_logs")


def db_changes(spark: SparkSession, base: str) -> DataFrame:
    return read_input(spark, base, "db_changes")


def user_snapshot(spark: SparkSession, base: str) -> DataFrame:
    return read_input(spark, base, "user_snapshot")


def provinces(spark: SparkSession, base: str) -> DataFrame:
    return read_input(spark, base, "provinces")


def api_requests(spark: SparkSession, base: str) -> DataFrame:
    return read_input(spark, base, "api_requests")


def read_stream_input(spark: SparkSession, path: str, name: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Read a landing folder of Parquet files of one raw table as a stream.

    Files are taken oldest first, ``max_files_per_trigger`` per micro-batch,
    so a folder filled in source order is replayed in that order.
    """
    return (
        spark.readStream.schema(schemas.INPUT_SCHEMAS[name])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(path)
        .select(*INPUT_COLUMNS[name])
    )


def read_kafka_logs(spark: SparkSession, bootstrap_servers: str, topic: str, starting_offsets: str = "earliest") -> DataFrame:
    """Stream a Kafka topic of raw app logs in the ``app_logs`` shape.

    ``seq`` combines the Kafka partition and offset (partition in the high
    bits), ``received_at`` is the broker timestamp and ``body`` the value.
    Needs Spark's Kafka connector on the class path.
    """
    from pyspark.sql import functions as F

    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )
    seq = F.shiftleft(F.col("partition").cast("long"), 40) + F.col("offset")
    return raw.select(seq.alias("seq"), F.col("timestamp").alias("received_at"), F.col("value").cast("string").alias("body"))
