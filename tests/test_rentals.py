"""Rental queries against their reference SQL on sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest

from quarry.plans import rentals as r
from tests.compare import assert_same_rows

CASES = [
    (r.films_per_category, r.FILMS_PER_CATEGORY_SQL, True),
    (r.actor_rental_counts, r.ACTOR_RENTAL_COUNTS_SQL, False),
    (r.top_actors_by_rentals, r.TOP_ACTORS_BY_RENTALS_SQL, True),
    (r.category_revenue_ranking, r.CATEGORY_REVENUE_RANKING_SQL, False),
    (r.top_revenue_category, r.TOP_REVENUE_CATEGORY_SQL, False),
    (r.top_revenue_category_as_written, r.TOP_REVENUE_CATEGORY_AS_WRITTEN_SQL, False),
    (r.films_not_in_inventory, r.FILMS_NOT_IN_INVENTORY_SQL, False),
    (r.film_rental_counts, r.FILM_RENTAL_COUNTS_SQL, False),
    (r.top_actors_in_category, r.TOP_ACTORS_IN_CATEGORY_SQL, True),
    (r.top_actors_per_category, r.TOP_ACTORS_PER_CATEGORY_SQL, False),
    (r.open_rentals, r.OPEN_RENTALS_SQL, False),
    (r.late_rentals, r.LATE_RENTALS_SQL, True),
    (r.rental_integrity_check, r.RENTAL_INTEGRITY_CHECK_SQL, False),
    (r.rental_load_check, r.RENTAL_LOAD_CHECK_SQL, False),
    (r.rental_duration_by_category, r.RENTAL_DURATION_BY_CATEGORY_SQL, False),
    (r.store_inventory_utilisation, r.STORE_INVENTORY_UTILISATION_SQL, False),
]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_sf001(spark, sf001, query, sql, ordered):
    n = assert_same_rows(query(spark, sf001), sql, sf001, ordered=ordered)
    assert n > 0


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd(spark, odd, query, sql, ordered):
    assert_same_rows(query(spark, odd), sql, odd, ordered=ordered)
