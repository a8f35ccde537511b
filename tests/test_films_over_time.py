"""Sold-out times and related films. All rentals are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from quarry.plans import occupancy, recommendations
from tests.compare import assert_same_rows

CASES = [(occupancy.film_sold_out_time, occupancy.FILM_SOLD_OUT_TIME_SQL),
         (recommendations.related_films, recommendations.RELATED_FILMS_SQL)]
RENTAL_DDL = "customer_id long, inventory_id long, rental_date timestamp_ntz, return_date timestamp_ntz"


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, odd, query, sql):
    assert assert_same_rows(query(spark, sf001), sql, sf001) > 0
    assert_same_rows(query(spark, odd), sql, odd)


def test_sold_out_time_equals_a_count_minute_by_minute(spark):
    minute = lambda n: None if n is None else dt.datetime(2022, 1, 1) + dt.timedelta(minutes=n)
    rentals = [(1, 0, 50), (1, 20, 60), (2, 10, 30), (2, 30, 40), (2, 55, None), (1, 70, 65), (3, 5, 5), (3, 100, 110)]
    copies = {1: (1, 7), 2: (1, 7), 3: (1, 8), 4: (2, 7)}  # copy: store, film
    frame = spark.createDataFrame([(0, i, minute(a), minute(b)) for i, a, b in rentals], RENTAL_DDL)
    inventory = spark.createDataFrame([(i, *place) for i, place in copies.items()], "inventory_id long, store_id int, film_id long")
    got = occupancy.film_sold_out_time_of(inventory, frame, "2022-01-01 02:00:00").collect()
    for place in set(copies.values()):
        own = [i for i, p in copies.items() if p == place]
        out = [len({i for i, a, b in rentals if i in own and a <= t < (120 if b is None else b)}) for t in range(200)]
        row = next(r for r in got if (r["store_id"], r["film_id"]) == place)
        assert (row["copies"], row["peak_out"]) == (len(own), max(out))
        assert row["sold_out_hours"] == pytest.approx(sum(n == len(own) for n in out) / 60)


def test_a_renter_of_every_film_is_split_over_groups(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "FILMS_PER_GROUP", 8)
    films = range(1, 61)
    rented = [(0, f) for f in films] + [(1, 5), (1, 9), (1, 9), (2, 5), (2, 9), (3, 60)]
    rental = spark.createDataFrame([(c, f, None, None) for c, f in rented], RENTAL_DDL)
    inventory = spark.createDataFrame([(f, f) for f in films], "inventory_id long, film_id long")
    film = spark.createDataFrame([(f, f"FILM {f}") for f in films], "film_id long, title string")
    got = {(r["film_id"], r["position"]): tuple(r)[2:] for r in recommendations.related_films_of(rental, inventory, film).collect()}
    assert len(got) == 5 * 60
    assert got[5, 1] == (9, "FILM 9", 3, 1.0) and got[9, 1] == (5, "FILM 5", 3, 1.0)
    assert [got[1, n][0] for n in range(1, 6)] == [2, 3, 4, 6, 7]


def test_renters_of_few_films_are_split_over_tasks(spark, monkeypatch):
    rented = [(c, f) for c in range(40) for f in range(1, 13) if (c * f) % 5 < 3]
    rental = spark.createDataFrame([(c, f, None, None) for c, f in rented], RENTAL_DDL)
    inventory = spark.createDataFrame([(f, f) for f in range(1, 13)], "inventory_id long, film_id long")
    film = spark.createDataFrame([(f, f"FILM {f}") for f in range(1, 13)], "film_id long, title string")
    whole = sorted(map(tuple, recommendations.related_films_of(rental, inventory, film).collect()))
    monkeypatch.setattr(recommendations, "PAIRS_PER_TASK", 100)
    assert sorted(map(tuple, recommendations.related_films_of(rental, inventory, film).collect())) == whole
    renters = {f: {c for c, g in rented if g == f} for f in range(1, 13)}
    assert len(whole) == 60 and all(row[4] == len(renters[row[0]] & renters[row[2]]) for row in whole)
    # However many pairs there are, a task counts about as many.
    held = spark.createDataFrame([(c, f, 1) for c, f in rented], "customer_id long, film_id long, renters long")
    assert recommendations.shared_renters(held.where("customer_id < 20"), 12).count() == 66
    assert recommendations.dealt(held, 12)[0] > recommendations.dealt(held.where("customer_id < 20"), 12)[0] > 1
