"""Keyword search over the sale table: matching, BM25 ranking, shares and pages.

Product names are tokenised when the sale table is written (lower-cased Han
characters singly, runs of other letters or digits). A keyword matches a row
when every one of its distinct tokens is among the row's tokens; an empty
keyword matches nothing. Relevance is BM25 (k1 1.2, b 0.75) over the day's
rows. Corpus statistics are one-row aggregates used as scalar subqueries, so
no row is ever paired with every other row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions import columns as C
from storepulse.operators.ranking import global_rank

K1 = 1.2
B = 0.75
PAGE_COLUMNS = ["order_detail_id", "order_id", "sku_name", "sku_price", "user_id", "user_gender", "user_age", "create_time"]


def query_tokens(keyword: str | None):
    """Distinct tokens of a keyword, as a constant array column."""
    return F.array_distinct(C.tokens(F.lit(keyword).cast("string")))


def day_rows(sales: DataFrame, day: str | None) -> DataFrame:
    """Sale rows of one day; an invalid day selects nothing."""
    return sales.where(F.col("dt") == C.parse_day(F.lit(day).cast("string")))


def match_all(sales: DataFrame, day: str | None, keyword: str | None) -> DataFrame:
    """Rows of ``day`` whose tokens contain every token of ``keyword``."""
    q = query_tokens(keyword)
    cond = (F.size(q) > 0) & F.forall(q, lambda t: F.array_contains(F.col("tokens"), t))
    return day_rows(sales, day).where(cond)


def match_any(sales: DataFrame, day: str | None, keyword: str | None) -> DataFrame:
    """Rows of ``day`` sharing at least one token with ``keyword``; ``matched`` counts them."""
    q = query_tokens(keyword)
    hits = day_rows(sales, day).where(F.arrays_overlap(F.col("tokens"), q))
    return hits.withColumn("matched", F.size(F.array_intersect(q, F.col("tokens"))).cast("int"))


def term_weight(idf, tf, doc_len, avgdl):
    """A word's part of the BM25 score of a name of ``doc_len`` tokens that holds it ``tf`` times."""
    norm = F.lit(K1) * (F.lit(1.0 - B) + F.lit(B) * doc_len / avgdl)
    return idf * tf * F.lit(K1 + 1.0) / (tf + norm)


def inverse_frequency(n_docs, n_with_term):
    """How rare a word is among ``n_docs`` names, of which ``n_with_term`` hold it."""
    return F.log(F.lit(1.0) + (n_docs - n_with_term + F.lit(0.5)) / (n_with_term + F.lit(0.5)))


def bm25_scores(corpus: DataFrame, hits: DataFrame, keyword: str | None) -> DataFrame:
    """Add ``score`` (BM25 over ``corpus``, rounded half up to 6 places) to ``hits``."""
    q = query_tokens(keyword)
    n_docs = corpus.agg(F.count(F.lit(1)).cast("double")).scalar()
    avgdl = corpus.agg(F.avg(F.size("tokens")).cast("double")).scalar()
    df_t = (
        corpus.select(F.explode(F.array_intersect(F.array_distinct("tokens"), q)).alias("t"))
        .groupBy("t")
        .agg(F.count(F.lit(1)).cast("double").alias("n_t"))
    )
    idf = inverse_frequency(n_docs, F.col("n_t"))
    idf_map = df_t.agg(F.map_from_entries(F.collect_list(F.struct("t", idf))).alias("m")).scalar()
    # Corpus statistics become plain columns first: subqueries may not sit
    # inside the per-token lambda.
    with_stats = hits.withColumn("_avgdl", avgdl).withColumn("_idf", idf_map)
    dl = F.size("tokens").cast("double")

    def term(acc, t):
        tf = F.size(F.filter(F.col("tokens"), lambda x: x == t)).cast("double")
        w = F.coalesce(F.col("_idf")[t], F.lit(0.0))
        return acc + term_weight(w, tf, dl, F.col("_avgdl"))

    score = F.aggregate(q, F.lit(0.0), term)
    return with_stats.withColumn("score", F.round(score, 6)).drop("_avgdl", "_idf")


def relevance_order():
    return [F.desc("score"), F.asc("order_detail_id")]


def relevance_ranking(sales: DataFrame, day: str, keyword: str) -> DataFrame:
    """Every all-word match of ``day`` with its BM25 score and 1-based rank."""
    scored = bm25_scores(day_rows(sales, day), match_all(sales, day, keyword), keyword)
    ranked = global_rank(scored.select("order_detail_id", "score"), relevance_order())
    return ranked.select("order_detail_id", "score", "rank")


# The most rows that a sorted limit takes without gathering too many in one task.
LARGEST_LIMIT = 100_000


def page_of(scored: DataFrame, page: int | None, size: int | None, columns=PAGE_COLUMNS) -> DataFrame:
    """Rows at positions (page - 1) * size + 1 .. page * size in relevance order, with ``pos``.

    Planned as a distributed top-(page * size), so only the rows up to the
    page's end leave their partitions. Pages that begin beyond the rows a top-n
    can take are found by a distributed rank.
    """
    if page is None or size is None or page < 1 or size < 1:
        return scored.select(F.lit(1).cast("long").alias("pos"), *columns).where(F.lit(False))
    if page * size > LARGEST_LIMIT:
        ranked = global_rank(scored, relevance_order(), "pos")
        return ranked.where((F.col("pos") > (page - 1) * size) & (F.col("pos") <= page * size)).select("pos", *columns)
    top = scored.orderBy(*relevance_order()).limit(page * size)
    w = Window.orderBy(*relevance_order())
    numbered = top.withColumn("pos", F.row_number().over(w).cast("long"))
    return numbered.where(F.col("pos") > (page - 1) * size).select("pos", *columns)


def sale_page(sales: DataFrame, day: str, keyword: str, page: int, size: int) -> DataFrame:
    """One page of all-word matches in relevance order, pages numbered from 1."""
    scored = bm25_scores(day_rows(sales, day), match_all(sales, day, keyword), keyword)
    return page_of(scored, page, size)


def share_counts(hits: DataFrame) -> DataFrame:
    """One row: total, male, under-20 and 30-and-over counts of ``hits``."""
    return hits.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.coalesce(F.col("user_gender") == "M", F.lit(False))).alias("male"),
        F.count_if(F.col("user_age") < 20).alias("young"),
        F.count_if(F.col("user_age") >= 30).alias("old"),
    )


def share_columns():
    """Percent columns from the counts of ``share_counts``."""
    male = C.percent("male", "total")
    young = C.percent("young", "total")
    old = C.percent("old", "total")
    return [
        male.alias("male_pct"),
        C.round_tenth(F.lit(100.0) - male).alias("female_pct"),
        young.alias("under20_pct"),
        C.round_tenth(F.lit(100.0) - young - old).alias("age20_29_pct"),
        old.alias("over30_pct"),
    ]


def gender_share(hits: DataFrame) -> DataFrame:
    """'male' and 'female' percentages of ``hits``; the remainder includes unknowns."""
    s = share_counts(hits).select(*share_columns())
    return s.select(F.expr("stack(2, 'male', male_pct, 'female', female_pct) as (name, pct)"))


def age_share(hits: DataFrame) -> DataFrame:
    """'under 20', '20-29' and '30 and over' percentages of ``hits``."""
    s = share_counts(hits).select(*share_columns())
    return s.select(
        F.expr("stack(3, 'under 20', under20_pct, '20-29', age20_29_pct, '30 and over', over30_pct) as (name, pct)")
    )


def hit_count(hits: DataFrame) -> DataFrame:
    """Number of matches, regardless of paging."""
    return hits.agg(F.count(F.lit(1)).alias("total"))


def min_price(hits: DataFrame) -> DataFrame:
    """Number of matches and their lowest non-null price."""
    return hits.agg(F.count(F.lit(1)).alias("hits"), F.min("sku_price").alias("min_price"))


def term_counts(hits: DataFrame) -> DataFrame:
    """Matches per non-null gender and per age (as text)."""
    g = hits.where(F.col("user_gender").isNotNull()).groupBy(F.col("user_gender").alias("term")).agg(F.count(F.lit(1)).alias("n"))
    a = hits.groupBy(F.col("user_age").cast("string").alias("term")).agg(F.count(F.lit(1)).alias("n"))
    return g.select(F.lit("user_gender").alias("field"), "term", "n").unionByName(
        a.select(F.lit("user_age").alias("field"), "term", "n")
    )


def top_terms(counts: DataFrame, limits: dict[str, int] | None = None) -> DataFrame:
    """The largest buckets per field (n descending; ties by term, ages numerically)."""
    limits = limits or {"user_gender": 2, "user_age": 100}
    numeric = F.when(F.col("field") == "user_age", F.col("term").cast("long"))
    w = Window.partitionBy("field").orderBy(F.desc("n"), numeric.asc_nulls_last(), F.asc("term"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    keep = F.lit(False)
    for field, n in limits.items():
        keep = keep | ((F.col("field") == field) & (F.col("rank") <= n))
    return ranked.where(keep).select("field", "rank", "term", "n")


def sale_search(sales: DataFrame, day: str, keyword: str, page: int, size: int) -> DataFrame:
    """One-row answer: total, gender and age shares over all matches, and one page."""
    hits = match_all(sales, day, keyword)
    return search_answer(hits, bm25_scores(day_rows(sales, day), hits, keyword), page, size)


def search_answer(hits: DataFrame, scored: DataFrame, page: int, size: int) -> DataFrame:
    """The answer to one search from its matches and their scores."""
    pg = page_of(scored, page, size)
    detail = pg.agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("pos", *PAGE_COLUMNS))),
            lambda x: F.struct(*[x[c].alias(c) for c in PAGE_COLUMNS]),
        )
    ).scalar()
    s = share_counts(hits)
    return s.select(F.col("total"), *share_columns(), F.coalesce(detail, F.array()).alias("detail"))


def faceted_search(sales: DataFrame, day: str, keyword: str, page: int, size: int, facet_limit: int = 10) -> DataFrame:
    """Any-word search with hit count, lowest price, gender buckets and one page of ids."""
    hits = match_any(sales, day, keyword)
    scored = bm25_scores(day_rows(sales, day), hits, keyword)
    ids = page_of(scored, page, size, columns=["order_detail_id"])
    page_ids = ids.agg(F.transform(F.array_sort(F.collect_list(F.struct("pos", "order_detail_id"))), lambda x: x["order_detail_id"])).scalar()
    g = (
        hits.where(F.col("user_gender").isNotNull())
        .groupBy(F.col("user_gender").alias("term"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("term"))
        .limit(facet_limit)
    )
    genders = g.agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("k"), "term", "n"))),
            lambda x: F.struct(x["term"].alias("term"), x["n"].alias("n")),
        )
    ).scalar()
    base = hits.agg(F.count(F.lit(1)).alias("hits"), F.min("sku_price").alias("min_price"))
    empty_g = F.array().cast("array<struct<term:string,n:bigint>>")
    return base.select(
        "hits", "min_price", F.coalesce(genders, empty_g).alias("genders"), F.coalesce(page_ids, F.array().cast("array<string>")).alias("page_ids")
    )


def sku_tokens(lines: DataFrame) -> DataFrame:
    """Every order line with the search tokens of its product name."""
    return lines.select("id", "sku_name", C.tokens("sku_name").alias("tokens"))
