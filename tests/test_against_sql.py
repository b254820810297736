"""Each job with a DuckDB statement returns the same rows as that statement."""

from __future__ import annotations

import pytest

import compare
from storepulse.plans import jobs, oracle

STATEMENTS = oracle.statements()


@pytest.fixture(scope="module")
def con(sf001):
    return compare.duck(sf001)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_statement(spark, sf001, con, name):
    expected = compare.rows_of_duck(con, STATEMENTS[name])
    got = compare.rows_of_spark(getattr(jobs, name)(spark, sf001))
    assert got == expected, compare.diff(got, expected)
    assert sum(got.values()) > 0
