"""Stored tables: keyed upserts on plain Parquet, text archives, topics and JDBC.

Plain Parquet has no MERGE, so an upsert reads only the partitions a batch
touches, keeps the preferred row per key, cuts the lineage with a reliable
checkpoint in the session's checkpoint folder, and replaces exactly those
partitions with dynamic partition overwrite. Running the same batch again
gives the same partitions, so reruns and replays are idempotent.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_LOCAL_FALLBACK: dict[int, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When a local session names none, a private folder is created once per Spark
    context and registered as its checkpoint folder; on a cluster that is an error.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        key = id(sc._jsc)
        if key not in _LOCAL_FALLBACK:
            _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="storepulse-checkpoints-")
        configured = _LOCAL_FALLBACK[key]
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured)
    return configured


# Bumped whenever a stored table's layout or meaning changes, so tables
# written by an older release are never read as current.
TABLE_LAYOUT = "3"


def input_fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """Size, file count and modification time of input paths, hashed."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for p in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(p)
        fs = hpath.getFileSystem(conf)
        if not fs.exists(hpath):
            parts.append(f"{p}:missing")
            continue
        summary = fs.getContentSummary(hpath)
        mtime = fs.getFileStatus(hpath).getModificationTime()
        parts.append(f"{p}:{summary.getLength()}:{summary.getFileCount()}:{mtime}")
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:12]


def table_location(spark: SparkSession, base: str, name: str, sources: Sequence[str] = ()) -> str:
    """Folder of a stored table derived from the input folder ``base``.

    Tables built from different inputs live apart; a rerun over the same
    input finds and upserts its own earlier output. With ``sources`` (input
    paths) the folder also changes when those inputs change.
    """
    key = os.path.abspath(base) + "#" + TABLE_LAYOUT
    if sources:
        key += "#" + input_fingerprint(spark, sources)
    tag = hashlib.sha1(key.encode()).hexdigest()[:12]
    return os.path.join(checkpoint_root(spark), "storepulse-tables", tag, name)


COMMITTED = "_COMMITTED"


def mark_committed(spark: SparkSession, path: str) -> None:
    """Leave a marker in a table folder after a write has committed."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(os.path.join(path, COMMITTED))
    fs = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.create(marker, True).close()


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a table folder holds a committed write (readers skip the ``_`` marker)."""
    return _exists(spark, os.path.join(path, COMMITTED))


def is_present(spark: SparkSession, path: str) -> bool:
    """Whether a folder exists, in whatever store its path names."""
    return _exists(spark, path)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def preferred_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], latest: bool = True, least: Sequence[str] = ()
) -> DataFrame:
    """One row per key: the row with the greatest (or least) ``order`` value.

    Columns named in ``least`` take the smallest value among the key's rows
    instead. A hash aggregate with map-side partial aggregation, so repeated
    keys collapse before the shuffle and a hot key never gathers its rows in
    one task.
    """
    pick = F.max_by if latest else F.min_by
    agg = df.groupBy(*keys).agg(pick(F.struct(*df.columns), F.struct(*order)).alias("_row"), *[F.min(c).alias(f"_{c}") for c in least])
    return agg.select(*[F.col(f"_{c}").alias(c) if c in least else F.col("_row").getField(c).alias(c) for c in df.columns])


def write_partitions(df: DataFrame, path: str, partition_cols: Sequence[str], fmt: str = "parquet") -> None:
    """Replace the partitions present in ``df`` and leave all others alone.

    Parquet is packed with zstd: most stored columns are text, which takes far less room that way.
    """
    packed = {"compression": "zstd"} if fmt == "parquet" else {}
    (
        df.write.mode("overwrite")
        .options(**packed)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .format(fmt)
        .save(path)
    )


def empty_partition(rows: DataFrame, path: str, partition_col: str, value) -> None:
    """Leave one partition of a table without rows; ``rows`` has the table's columns."""
    folder = os.path.join(path, _partition_dir(rows.sparkSession, partition_col, value))
    rows.drop(partition_col).limit(0).write.mode("overwrite").parquet(folder)


KEY_BUCKETS = 32


class KeyIndex:
    """Which partition of a table holds each key, for tables whose keys may change partition.

    A narrow table beside the indexed one, bucketed by key. Looking up or
    moving the keys of a batch reads and writes only their buckets, however
    large the table is. A table without an index gets one at first use.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], partition_col: str, schema):
        self.spark, self.table, self.path = spark, path, path.rstrip("/") + "-keys"
        self.keys, self.home = list(keys), partition_col
        self.fields = ", ".join(f"`{c}` {schema[c].dataType.simpleString()}" for c in [*self.keys, self.home]) + ", key_bucket int"

    def _bucketed(self, rows: DataFrame) -> DataFrame:
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(KEY_BUCKETS)).cast("int")
        return rows.select(*self.keys, self.home).withColumn("key_bucket", bucket)

    def _entries(self, rows: DataFrame) -> DataFrame:
        """The entries in the buckets of the keys in ``rows``."""
        buckets = [r[0] for r in self._bucketed(rows).select("key_bucket").distinct().collect()]
        return self.spark.read.schema(self.fields).parquet(self.path).where(F.col("key_bucket").isin(buckets))

    def homes(self, rows: DataFrame) -> list:
        """The partitions that hold the keys in ``rows`` so far."""
        if not _exists(self.spark, self.table):
            return []
        if not is_complete(self.spark, self.path):
            stored = self.spark.read.schema(self.fields).parquet(self.table)
            write_partitions(self._bucketed(stored), self.path, ["key_bucket"])
            mark_committed(self.spark, self.path)
        found = self._entries(rows).join(rows.select(*self.keys).distinct(), self.keys, "left_semi")
        return [r[0] for r in found.select(self.home).distinct().collect()]

    def remember(self, rows: DataFrame, merged: DataFrame) -> None:
        """Note where the keys in ``rows`` are in ``merged``, the rewritten partitions."""
        keys = rows.select(*self.keys).distinct()
        new = self._bucketed(merged.join(keys, self.keys, "left_semi"))
        if is_complete(self.spark, self.path):
            kept = self._entries(rows).join(keys, self.keys, "left_anti")
            new = kept.unionByName(new).checkpoint(eager=True)
        write_partitions(new, self.path, ["key_bucket"])
        mark_committed(self.spark, self.path)


def upsert_partitions(
    spark: SparkSession,
    updates: DataFrame,
    path: str,
    keys: Sequence[str],
    partition_col: str,
    order: Sequence[Column],
    latest: bool = True,
    moving: bool = False,
    least: Sequence[str] = (),
    newer_wins: bool = True,
) -> DataFrame:
    """Upsert ``updates`` into the Parquet table at ``path``; return the table.

    Rows are matched on ``keys``; among the stored and new rows of a key the
    one preferred by ``order`` (greatest when ``latest``) is kept whole, but
    for the columns in ``least``, which take their smallest value. Where
    ``order`` ties, the new row replaces the stored one if ``newer_wins``. Only
    partitions that receive rows are read and rewritten. With ``moving``, a
    key's newer row may belong to another partition; a ``KeyIndex`` then tells
    which partitions hold the updated keys so far, and these are rewritten too.
    """
    checkpoint_root(spark)
    schema = updates.schema
    upd = updates.persist(StorageLevel.MEMORY_AND_DISK)
    index = KeyIndex(spark, path, keys, partition_col, schema) if moving else None
    try:
        touched = [r[0] for r in upd.select(partition_col).distinct().collect()]
        if not touched:
            return read_table(spark, path, schema)
        if index:
            touched = list({*touched, *index.homes(upd)})
        tie = F.col("_src") if latest == newer_wins else -F.col("_src")
        ranked = list(order) + [tie]
        new_rows = upd.withColumn("_src", F.lit(1))
        stored_parts = _stored_partitions(spark, path, partition_col, touched)
        if stored_parts:
            stored = spark.read.schema(schema).parquet(path).where(F.col(partition_col).isin(stored_parts))
            merged = preferred_per_key(stored.withColumn("_src", F.lit(0)).unionByName(new_rows), keys, ranked, latest, least)
            # The result replaces files it was read from: cut the lineage first.
            merged = merged.select(*schema.names).checkpoint(eager=True)
        else:
            merged = preferred_per_key(new_rows, keys, ranked, latest, least).select(*schema.names)
        write_partitions(merged, path, [partition_col])
        if index:
            filled = {r[0] for r in merged.select(partition_col).distinct().collect()}
            for value in set(touched) - filled:  # its last rows have moved away
                empty_partition(merged, path, partition_col, value)
            index.remember(upd, merged)
        mark_committed(spark, path)
    finally:
        upd.unpersist()
    return read_table(spark, path, schema)


def _partition_dir(spark: SparkSession, col: str, value) -> str:
    if value is None:
        text = "__HIVE_DEFAULT_PARTITION__"
    elif hasattr(value, "isoformat"):
        text = value.isoformat()
    else:
        text = str(value)
    escape = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName
    return f"{col}={escape(text)}"


def _stored_partitions(spark: SparkSession, path: str, col: str, values: list) -> list:
    """The values among ``values`` whose partition folder already exists under ``path``."""
    if not values or not _exists(spark, path):
        return []
    return [v for v in values if _exists(spark, os.path.join(path, _partition_dir(spark, col, v)))]


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a stored table; a table never written reads as empty."""
    if not _exists(spark, path):
        if schema is None:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], schema)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    return df if schema is None or isinstance(schema, str) else df.select(*schema.names)


def overwrite_table(spark: SparkSession, df: DataFrame, path: str, partition_col: str) -> DataFrame:
    """Replace the partitions that ``df`` fills with its rows; return the table."""
    schema = df.schema
    write_partitions(df, path, [partition_col])
    mark_committed(spark, path)
    return read_table(spark, path, schema)


def archive_text(df: DataFrame, path: str, value_col: str, partition_col: str) -> None:
    """Write one text line per row, one folder per partition value.

    The folders a batch fills are replaced whole, so a rerun over the same
    input writes each line once.
    """
    write_partitions(df.select(F.col(value_col).alias("value"), partition_col), path, [partition_col], fmt="text")


def jdbc_driver(url: str) -> dict[str, str]:
    """The driver option for a database URL.

    Spark finds the driver of most databases by the URL. The embedded Derby
    database needs its name.
    """
    return {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"} if url.startswith("jdbc:derby:") else {}


def write_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 1000, properties: dict | None = None) -> None:
    """Append rows to a relational table in transactional batches.

    Spark's JDBC writer commits each partition in one transaction, so a
    failed partition leaves none of its rows behind.
    """
    props = {"batchsize": str(batch_size), "isolationLevel": "READ_COMMITTED"}
    props.update(properties or {})
    df.write.mode("append").options(**props).jdbc(url, table)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """Read a relational table (or a parenthesised query) as a DataFrame."""
    return spark.read.options(**(properties or {})).jdbc(url, table)


def read_jdbc_parts(spark: SparkSession, url: str, table: str, column: str, parts: int = 8) -> DataFrame:
    """Read a relational table in ``parts`` ranges of a numeric column at once; each row is read exactly once."""
    options = jdbc_driver(url)
    ends = read_jdbc(spark, url, f"(SELECT MIN({column}) AS low, MAX({column}) AS high FROM {table}) ends", options).first()
    if ends[0] is None:
        return read_jdbc(spark, url, table, options)
    return spark.read.options(**options).jdbc(url, table, column=column, lowerBound=ends[0], upperBound=ends[1] + 1, numPartitions=parts)


def publish_kafka(df: DataFrame, bootstrap_servers: str, topic_col: str = "topic", value_col: str = "value", key_col: str | None = None) -> None:
    """Send rows to Kafka, each to the topic named in ``topic_col`` (batch write).

    Needs Spark's Kafka connector on the class path; streams use the same
    options with ``writeStream`` and a checkpoint location.
    """
    cols = [F.col(topic_col).alias("topic"), F.col(value_col).cast("string").alias("value")]
    if key_col:
        cols.append(F.col(key_col).cast("string").alias("key"))
    df.select(*cols).write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).save()
