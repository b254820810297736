"""The word index answers searches as the sale table does; the sales are made up for the tests."""

from __future__ import annotations

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from compare import rows_of_spark
from storepulse.functions import columns as C
from storepulse.operators import postings, search
from storepulse.plans import jobs

FIRST, SECOND = dt.date(2024, 5, 1), dt.date(2024, 5, 2)
SALE = "order_detail_id string, order_id string, sku_name string, sku_price double, user_id string, user_gender string, user_age int, create_time timestamp, dt date"


def sales_of(spark, *rows):
    full = [(i, f"o{i}", name, 1.5, "u", gender, 25, dt.datetime(2024, 5, 1), day) for i, name, gender, day in rows]
    return spark.createDataFrame(full, SALE).withColumn("tokens", C.tokens("sku_name"))


ROWS = [
    ("1", "Red phone red", "M", FIRST), ("2", "red 手机 case", None, FIRST), ("3", None, "F", FIRST), ("4", "...", "F", FIRST),
    ("5", "phone " * 400 + "RED", "M", FIRST), ("6", "red phone", "F", SECOND), ("7", "blue phone", "F", SECOND),
]


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("index") / "words")
    table = sales_of(spark, *ROWS)
    assert postings.update(spark, path, table) == [FIRST, SECOND]
    return table, spark.read.parquet(path)


@pytest.mark.parametrize("keyword", ["red", "phone RED", "red red", "手机", "green", "", None, "red green", "..."])
@pytest.mark.parametrize("page", [(1, 2), (2, 1), (0, 5)])
def test_answers_equal_those_of_the_sale_table(index, keyword, page):
    table, words = index
    assert rows_of_spark(postings.sale_search(words, "2024-05-01", keyword, *page)) == rows_of_spark(search.sale_search(table, "2024-05-01", keyword, *page))


def test_an_invalid_day_has_no_matches(index):
    assert postings.sale_search(index[1], "2024/05/01", "red", 1, 5).first()["total"] == 0


def test_real_searches_are_unchanged(spark, sf001):
    for day, keyword, page in [("2024-05-07", "old", 1), ("2024-05-03", "red gold", 1), ("2024-05-07", "old", 3)]:
        assert rows_of_spark(jobs.sale_search(spark, sf001, day, keyword, page, 5)) == rows_of_spark(
            search.sale_search(jobs.sale_table(spark, sf001), day, keyword, page, 5)
        )


def test_new_sales_renew_the_entries_of_their_day_alone(spark, tmp_path):
    path = f"{tmp_path}/words"
    postings.update(spark, path, sales_of(spark, *ROWS))
    before = {f: open(f, "rb").read() for f in glob.glob(f"{path}/dt=2024-05-01/*.parquet")}
    assert postings.update(spark, path, sales_of(spark, *ROWS)) == []
    more = sales_of(spark, *ROWS, ("8", "green phone", "M", SECOND))
    assert postings.update(spark, path, more, [SECOND]) == [SECOND]
    assert {f: open(f, "rb").read() for f in glob.glob(f"{path}/dt=2024-05-01/*.parquet")} == before
    assert rows_of_spark(spark.read.parquet(path).select(*postings.ENTRY_COLUMNS[1:], "dt")) == rows_of_spark(
        postings.entries(more).select(*postings.ENTRY_COLUMNS[1:], "dt")
    )
    wordless = sales_of(spark, *ROWS[:5], ("6", "!", "F", SECOND))
    assert postings.update(spark, path, wordless) == [SECOND]
    assert spark.read.parquet(path).where(F.col("dt") == F.lit(SECOND)).count() == 0


def test_day_and_words_reach_the_scan(index):
    _, words = index
    plan = postings.matches(words, "2024-05-02", ["red", "phone"])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dt" in plan and "In(token, [" in plan
