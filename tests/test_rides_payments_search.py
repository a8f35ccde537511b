"""Ride, payment and search queries against their reference SQL."""

from __future__ import annotations

import pytest

from quarry.plans import payments as p
from quarry.plans import rides as r
from quarry.plans import search as s
from tests.compare import assert_same_rows

CASES = [
    (r.driver_totals, r.DRIVER_TOTALS_SQL, False),
    (r.driver_revenue, r.DRIVER_REVENUE_SQL, False),
    (r.rider_spend, r.RIDER_SPEND_SQL, False),
    (r.top_drivers_by_distance, r.TOP_DRIVERS_BY_DISTANCE_SQL, True),
    (r.list_riders, r.LIST_RIDERS_SQL, False),
    (r.list_drivers, r.LIST_DRIVERS_SQL, False),
    (r.all_users, r.ALL_USERS_SQL, False),
    (r.ride_fare, r.RIDE_FARE_SQL, False),
    (r.driver_validity, r.DRIVER_VALIDITY_SQL, False),
    (r.ride_integrity_check, r.RIDE_INTEGRITY_CHECK_SQL, False),
    (p.payment_monthly_partitions, p.PAYMENT_MONTHLY_PARTITIONS_SQL, False),
    (p.payments_outside_partitions, p.PAYMENTS_OUTSIDE_PARTITIONS_SQL, False),
    (p.payments_in_range, p.PAYMENTS_IN_RANGE_SQL, False),
    (p.monthly_revenue, p.MONTHLY_REVENUE_SQL, False),
    (p.store_monthly_revenue, p.STORE_MONTHLY_REVENUE_SQL, False),
    (p.renter_spend, p.RENTER_SPEND_SQL, False),
    (p.late_fee_revenue, p.LATE_FEE_REVENUE_SQL, False),
    (s.film_term_search, s.FILM_TERM_SEARCH_SQL, False),
    (s.film_fulltext_index, s.FILM_FULLTEXT_INDEX_SQL, False),
    (s.document_term_search, s.DOCUMENT_TERM_SEARCH_SQL, False),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=IDS)
def test_matches_sql_sf001(spark, sf001, query, sql, ordered):
    assert assert_same_rows(query(spark, sf001), sql, sf001, ordered=ordered) > 0


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=IDS)
def test_matches_sql_odd(spark, odd, query, sql, ordered):
    assert_same_rows(query(spark, odd), sql, odd, ordered=ordered)
