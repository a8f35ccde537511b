"""The incremental fact table against one query over the whole tables, and its behaviour between runs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from quarry.plans import rental_facts
from quarry.sinks import parts
from tests.compare import assert_same_rows
from tests.test_recovery import killed_at_every_step


def test_three_runs_equal_one_query(spark, sf001, odd):
    for folder in (sf001, odd):
        assert assert_same_rows(rental_facts.rental_fact_load(spark, folder), rental_facts.RENTAL_FACT_LOAD_SQL, folder) > 0


def test_waiting_payments_untouched_months_and_killed_runs(spark, tmp_path, monkeypatch):
    # Made-up rentals and payments, by day of 2022.
    day = lambda n: dt.datetime(2022, 1, 1) + dt.timedelta(days=n)
    rental = spark.createDataFrame([(i, day(at), 1, 7, None, 1, day(at)) for i, at in ((1, 3), (2, 40), (3, 45))],
                                   "rental_id long, rental_date timestamp_ntz, inventory_id long, customer_id long, "
                                   "return_date timestamp_ntz, staff_id int, last_update timestamp_ntz")
    payment = spark.createDataFrame([(i, r, Decimal(a), day(at)) for i, r, a, at in ((1, 3, 5, 4), (2, 2, 2, 41), (3, 3, -1, 50), (4, 9, 1, 5))],
                                    "payment_id long, rental_id long, amount decimal(12,2), payment_date timestamp_ntz")
    inventory = spark.createDataFrame([(1, 4, 2)], "inventory_id long, film_id long, store_id int")
    film = spark.createDataFrame([(4, 8)], "film_id long, category_id long")
    category = spark.createDataFrame([], "category_id long, name string")
    table = str(tmp_path / "facts")
    load = lambda before: tuple(rental_facts.load_new_facts(spark, table, rental, payment, inventory, film, category, before).first())
    facts = lambda: sorted((r.rental_id, r.payments, r.revenue, r.loaded_run) for r in rental_facts.read_facts(spark, table).collect())

    assert load("2022-01-31 00:00:00") == (1, 1, 0)
    assert facts() == [(1, 0, 0, 1)]
    january = parts.table_parts(spark, table, rental_facts.MONTH)["2022-01"]

    def unchanged():
        assert facts() == [(1, 0, 0, 1)]

    assert killed_at_every_step(monkeypatch, lambda: load("2022-02-17 00:00:00"), unchanged) == 8
    second = [(1, 0, 0, 1), (2, 1, 2, 2), (3, 1, 5, 2)]
    assert facts() == second
    assert load("2022-02-17 00:00:00") == (3, 0, 0) and facts() == second
    assert load(None) == (3, 0, 1)
    assert facts() == [*second[:2], (3, 2, 4, 3)]
    assert load(None) == (4, 0, 0)
    assert parts.table_parts(spark, table, rental_facts.MONTH)["2022-01"] == january
