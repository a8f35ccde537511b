"""Rental queries on a hand-sized case: ties, namesakes, a null name, an empty category."""

from __future__ import annotations

from decimal import Decimal

import pytest

from quarry.plans import rentals as r
from tests.compare import plan_text


@pytest.fixture(scope="module")
def small(spark):
    t = {
        "category": spark.createDataFrame(
            [(1, "Children"), (2, "Drama"), (3, "Horror"), (4, "Empty"), (5, "children")],
            "category_id bigint, name string"),
        "film": spark.createDataFrame(
            [(1, "A", 1), (2, "B", 1), (3, "C", 2), (4, "D", 3), (5, "E ", None)],
            "film_id bigint, title string, category_id bigint"),
        "actor": spark.createDataFrame(
            [(1, "ANN", "LEE"), (2, "ANN", "LEE"), (3, "BOB", None), (4, "CY", "FOX"), (5, "DEE", "ORR")],
            "actor_id bigint, first_name string, last_name string"),
        "film_actor": spark.createDataFrame([(1, 1), (2, 2), (3, 1), (4, 2), (4, 3), (5, 1)],
                                            "actor_id bigint, film_id bigint"),
        "inventory": spark.createDataFrame([(1, 1, 1), (2, 2, 1), (3, 3, 2)],
                                           "inventory_id bigint, film_id bigint, store_id int"),
        "rental": spark.createDataFrame([(1, 3), (2, 3), (3, 1), (4, 2)], "rental_id bigint, inventory_id bigint"),
        "payment": spark.createDataFrame(
            [(1, Decimal("2.00")), (2, Decimal("3.00")), (3, Decimal("4.00")), (4, Decimal("1.00"))],
            "rental_id bigint, amount decimal(12,2)"),
    }
    return t


def rows(df):
    return [tuple(x) for x in df.collect()]


def test_films_per_category_merges_names_exactly(small):
    got = rows(r.films_per_category_of(small["category"], small["film"]))
    assert got == [("Children", 2), ("Drama", 1), ("Horror", 1)]


def test_top_actors_by_rentals_counts_pairs_and_breaks_ties(small):
    counts = r.actor_rental_counts_of(small["actor"], small["film_actor"], small["inventory"], small["rental"])
    got = sorted(rows(counts), key=lambda x: (-x[1], x[0]))
    assert got == [("CY FOX", 3), ("ANN LEE", 2), ("BOB ", 1), ("DEE ORR", 1)]


def test_top_revenue_category_keeps_ties(small):
    t = small
    revenue = r.category_revenue_of(t["category"], t["film"], t["inventory"], t["rental"], t["payment"])
    from quarry.operators.ranking import keep_top_ties
    assert sorted(rows(keep_top_ties(revenue, "total_sales"))) == [("Children", Decimal("5.00")),
                                                                   ("Drama", Decimal("5.00"))]


def test_top_revenue_category_as_written_joins_on_copy_id(small):
    t = small
    revenue = r.category_revenue_of(t["category"], t["film"], t["inventory"], t["rental"], t["payment"],
                                    as_written=True)
    from quarry.operators.ranking import keep_top_ties
    assert rows(keep_top_ties(revenue, "total_sales")) == [("Drama", Decimal("8.00"))]


def test_films_not_in_inventory_keeps_title_as_is(small):
    got = sorted(rows(r.films_not_in_inventory_of(small["film"], small["inventory"])))
    assert got == [("D",), ("E ",)]


def test_top_actors_in_category_unique_ranks(small):
    t = small
    got = rows(r.top_actors_in_category_of(t["actor"], t["film_actor"], t["film"], t["category"]))
    assert got == [("ANN LEE", 1, 2), ("BOB ", 2, 1), ("CY FOX", 3, 1)]


def test_top_actors_per_category(small):
    t = small
    got = sorted(rows(r.top_actors_per_category_of(t["actor"], t["film_actor"], t["film"], t["category"])))
    assert got == [("Children", 1, "ANN LEE", 2), ("Children", 2, "BOB ", 1), ("Children", 3, "CY FOX", 1),
                   ("Drama", 1, "CY FOX", 1)]


def test_film_rental_counts_zero_when_missing(small):
    got = sorted(rows(r.film_rental_counts_of(small["film"], small["inventory"], small["rental"])))
    assert got == [(1, "A", 1, 1), (2, "B", 1, 1), (3, "C", 1, 2), (4, "D", 0, 0), (5, "E ", 0, 0)]


def test_top_k_plan_is_take_ordered(spark, sf0001):
    assert "TakeOrderedAndProject" in plan_text(r.top_actors_by_rentals(spark, sf0001))
