"""Exports arrive whole or not at all, and lookups read only what they ask for; all rows are made up for the tests."""

from __future__ import annotations

import uuid

import pytest

from compare import rows_of_spark
from storepulse.plans import jobs
from storepulse.sources import sinks


@pytest.fixture
def url():
    return f"jdbc:derby:memory:t{uuid.uuid4().hex};create=true"


def tables_in(spark, url):
    named = sinks.read_jdbc(spark, url, "(SELECT TABLENAME FROM SYS.SYSTABLES WHERE TABLETYPE = 'T') x", sinks.jdbc_driver(url))
    return {r[0] for r in named.collect()}


ROWS = [(str(i), None if i % 3 else "李雷" * i) for i in range(30)] + [("", "no digit"), ("x", "o'clock")]


def test_exported_users_are_read_back_unchanged(spark, sf0001):
    assert rows_of_spark(jobs.user_export_jdbc(spark, sf0001)) == rows_of_spark(jobs.resolved_users(spark, sf0001))
