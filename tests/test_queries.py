"""Tests comparing each built-in query with its reference SQL or brute-force implementation."""

import pytest

from tests import brute_force
from tests.duck import assert_matches_sql
from tests.helpers import assert_rows
from tickloom.queries import activity, indicators, markets
from tickloom.queries.catalog import all_queries, get_reference_sql

QUERIES = all_queries()


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if get_reference_sql(query)]
)
def test_query_matches_reference_sql(spark, market, name):
    assert_matches_sql(
        QUERIES[name](spark, market), get_reference_sql(QUERIES[name]), market
    )


@pytest.mark.parametrize(
    "query, expected",
    [
        (activity.range_bars, brute_force.range_bars),
        (activity.thin_ticks, brute_force.thinned),
        (indicators.heikin_ashi_bars, brute_force.heikin_ashi),
        (indicators.smoothed_bar_indicators, brute_force.smoothed_indicators),
    ],
)
def test_sequential_query_matches_brute_force(spark, market, query, expected):
    assert_rows(
        query(spark, market), expected(brute_force.table(market, "ticks")), 1e-11
    )


def test_home_currency_closes_match_brute_force(spark, market):
    tables = brute_force.table(market, "ticks"), brute_force.table(
        market, "instruments"
    )
    expected = brute_force.convert_to_home_currency(*tables, markets.HOME_CURRENCY)
    assert max(hops for *_, hops, _ in expected) > 1
    assert_rows(markets.home_currency_closes(spark, market), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, empty_market, name):
    assert QUERIES[name](spark, empty_market).collect() == []
