"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, sf_dir)`` and
returns a DataFrame that is stored before the next step reads it. All steps
but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm import language_id, line_dedup, mixing, packing, simhash
from storepulse.llm.queries import tokenizer_file
from storepulse.llm.tables import content_key, numbered, read_table, stored

STRETCH_DOCS = 8192


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is clear; texts without letters and close calls go.

    The dictionaries are learned from a bounded sample of the labelled documents.
    Null texts have no letters; rows that repeat share one verdict.
    """
    model = language_id.dictionaries(language_id.sample_texts(docs))
    return docs.where(language_id.accepted(language_id.language(F.col("text"), model)))


def distinct_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that ten or more share; each such line stays where it first occurs."""
    kept = line_dedup.without_shared_lines(docs, keep_first=True, counts=free_name(docs, "lines"))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id.

    Rows that repeat an id are told apart by their content; of rows alike in
    all columns one stays. A group without any id keeps one row too.
    """
    content = content_key(*[F.col(c) for c in docs.columns])
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), *content)
    groups = simhash.near_duplicates(docs.select(row.alias("row"), "text"), key="row")
    first = stored(groups.where("row = component_id").groupBy("row.key_a", "row.key_b").count())
    kept = docs.select(F.struct(*docs.columns).alias("doc"), *content).join(first, ["key_a", "key_b"], "left_semi")
    if not first.where("count > 1").isEmpty():
        kept = kept.dropDuplicates(["key_a", "key_b"])
    return kept.select("doc.*")


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, stored in the order of a mixture in which small sources get more room than their size gives them.

    Documents without a source are a source of their own; rows that repeat all stay.
    """
    mix = free_name(docs, "mix")
    return mixing.mixed(docs, into=mix).orderBy(f"{mix}.slot", f"{mix}.place").select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 2048 tokens.

    Sequences in the order of their ids hold the mixture: documents are packed
    in stretches of the order in which they were stored. Null texts are a
    document of one token, and each of several equal rows is packed by itself.
    """
    number = free_name(docs, "number")
    ordered = numbered(docs, number)
    return packing.pack_documents(ordered, tokenizer_file("word_bpe_49k.json"), stretch=F.expr(f"`{number}` div {STRETCH_DOCS}"))


STAGES = [
    ("language", known_language),
    ("lines", distinct_lines),
    ("near_duplicates", distinct_documents),
    ("mixture", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; each stage's result is stored and read by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
