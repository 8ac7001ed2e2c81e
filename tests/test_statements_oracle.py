"""Statements against their equivalent SQL, and what must hold for any reader of them."""

from __future__ import annotations

import pytest

from faretrail.plans import statements
from tests.oracle import assert_same_rows

CASES = [
    (statements.weekly_revenue_statement, statements.WEEKLY_REVENUE_STATEMENT_SQL),
    (statements.daily_demand_deviation, statements.DAILY_DEMAND_DEVIATION_SQL),
    (statements.anonymous_trip_release, statements.ANONYMOUS_TRIP_RELEASE_SQL),
    (statements.report_restatement, statements.REPORT_RESTATEMENT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf01, duck01, query, sql):
    assert_same_rows(query(spark, sf01), duck01, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd_rows(spark, odd, duck_odd, query, sql):
    assert_same_rows(query(spark, odd), duck_odd, sql)


def test_subtotals_add_up(spark, sf01):
    rows = statements.weekly_revenue_statement(spark, sf01).collect()
    [total] = [r for r in rows if r.week_start is None]
    for level in (
        [r for r in rows if r.pickup_zone],
        [r for r in rows if r.pickup_borough and not r.pickup_zone],
        [r for r in rows if r.week_start and not r.pickup_borough],
    ):
        assert sum(r.trips for r in level) == total.trips
        assert sum(r.revenue or 0 for r in level) == pytest.approx(total.revenue)
        assert sum(r.taxis for r in level) >= total.taxis


def test_published_counts_hold_both_levels(spark, sf01):
    assert {r.level for r in statements.anonymous_trip_release(spark, sf01).collect()} == {"zone", "borough"}
