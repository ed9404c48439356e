"""Every query that has a DuckDB statement returns the same rows as that statement."""

import pytest

from clickscore.plans import sql
from clickscore.plans.catalog import JOBS
from tests.compare import assert_same_rows

NAMES = sql.names()


def test_every_statement_has_a_job():
    assert set(NAMES) <= set(JOBS)


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_at_sf001(spark, sf001, name):
    assert_same_rows(JOBS[name](spark, sf001), sf001, sql.load(name))


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_on_odd_rows(spark, odd, name):
    assert_same_rows(JOBS[name](spark, odd), odd, sql.load(name))
