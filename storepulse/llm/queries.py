"""The corpus operators applied to a folder of tables, each a function of ``(spark, base)``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm import bpe, language_id, line_dedup, mixing, neighbours, packing, quality, sharding, simhash, token_counts, warc
from storepulse.llm.tables import read_table
from storepulse.sources.sinks import checkpoint_root

SHARDS = 24
TOKEN_LIMIT = 512


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def web_archive(spark: SparkSession, base: str) -> DataFrame:
    """Writes all pages as WARC records, repeated payloads as revisits, and reads the archives back.

    Sizes and digests of responses are computed from the payloads read; those
    of revisits come from their headers.
    """
    warc.register(spark)
    folder = f"{checkpoint_root(spark)}/archives/{uuid.uuid4().hex}"
    warc.page_records(read_table(spark, base, "pages")).write.format("warc").mode("append").save(folder)
    everything = spark.read.format("warc")
    headers = spark.read.format("warc").schema("record_id string, record_type string, refers_to string, payload_digest string, payload_length long")
    responses = everything.load(folder).where("record_type = 'response'")
    revisits = headers.load(folder).where("record_type = 'revisit'")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    stored = responses.select(
        warc.page_key("record_id").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "record_type",
        F.lit(None).cast("long").alias("refers_to"),
    )
    repeated = revisits.select(
        warc.page_key("record_id").alias("page_id"),
        F.col("payload_length").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        warc.page_key("refers_to").alias("refers_to"),
    )
    return stored.select(columns).unionByName(repeated.select(columns))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicts every document's language with a model that a quarter of the documents took no part in."""
    docs = read_table(spark, base, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language_id.dictionaries(language_id.sample_texts(docs.where(~held_out)))
    predicted = docs.select("doc_id", held_out.alias("held_out"), language_id.language(F.col("text"), model).alias("found"))
    return predicted.select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"),
        language_id.accepted(F.col("found")).alias("accepted"),
    )


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Deals all documents into equally long shards in a reproducible random order."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, base, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    sharded = sharding.shard_rows(docs, SHARDS, ["doc_id", "size", "text_crc32"])
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Packs the tokens of all documents into few training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, base, "documents"), tokenizer_file("word_bpe_49k.json"))


def document_components(spark: SparkSession, base: str) -> DataFrame:
    """Groups documents whose SimHash fingerprints differ in four bits at most."""
    found = simhash.near_duplicates(read_table(spark, base, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def source_mixture(spark: SparkSession, base: str) -> DataFrame:
    """The place of every document in a mixture that gives small sources more room than their size does."""
    docs = read_table(spark, base, "documents").select("doc_id", "source")
    return mixing.mixed(docs).select("doc_id", "source", "mix.*")


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Counts the tokens of every document and marks those over the context limit."""
    counted = token_counts.count_tokens(read_table(spark, base, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Finds the five nearest vectors of every fiftieth embedding among all others."""
    vectors = read_table(spark, base, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Judges every document by rules whose reliability is estimated from the corpus itself."""
    return quality.judge_quality(read_table(spark, base, "documents"))


def document_lines(spark: SparkSession, base: str) -> DataFrame:
    """Drops all lines that ten or more documents share and digests what stays."""
    kept = line_dedup.without_shared_lines(read_table(spark, base, "documents").select("doc_id", "text"))
    return kept.select(
        "doc_id", F.col("lines.total").alias("n_lines"), F.col("lines.dropped").alias("n_dropped"), F.sha2("text", 256).alias("kept_sha256")
    )


def document_token_ids(spark: SparkSession, base: str) -> DataFrame:
    """Encodes every document with a multilingual byte-level vocabulary, decodes the ids again, and digests both."""
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    coded = read_table(spark, base, "documents").select("doc_id", bpe.round_trip(F.col("text"), path).alias("coded"))
    return coded.select(
        "doc_id",
        (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )
