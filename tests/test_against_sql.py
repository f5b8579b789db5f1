"""Each query with a SQL statement gives the same rows as that statement run in DuckDB."""

import os

import pytest

from railpulse.plans import sql
from railpulse.plans import delays, feed, journeys, routes, sequences, service, stages, stations, weather
from tests.compare import assert_same

QUERIES = {}
for module in (delays, feed, journeys, routes, sequences, service, stages, stations, weather):
    for name in sql.available():
        fn = getattr(module, name, None)
        if fn is not None and fn.__module__ == module.__name__:
            QUERIES[name] = fn


def test_every_statement_has_a_query():
    assert set(sql.available()) == set(QUERIES)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_sql(spark, sf001, name):
    assert_same(QUERIES[name](spark, sf001), sf001, sql.statement(name))


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_sql_on_odd_rows(spark, name):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "..", "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(odd):
        pytest.skip("no table folder with odd rows")
    assert_same(QUERIES[name](spark, odd), odd, sql.statement(name))
