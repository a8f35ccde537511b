"""Demand forecasts against what happened, and what they may depend on."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Observation
from pyspark.sql import functions as F

from quarry.plans import demand
from tests.compare import duckdb_over

ACTUAL_SQL = """
WITH d AS (SELECT store_id, category_id, rental_date::date AS day FROM rental JOIN inventory USING (inventory_id) JOIN film USING (film_id)
           WHERE store_id IS NOT NULL AND category_id IS NOT NULL AND rental_date IS NOT NULL),
g AS (SELECT DISTINCT store_id, category_id FROM d WHERE day < DATE '2022-06-27')
SELECT store_id, category_id, DATE '2022-06-27' + i::int AS day,
       (SELECT count(*) FROM d WHERE d.store_id = g.store_id AND d.category_id = g.category_id AND d.day = DATE '2022-06-27' + i::int)
FROM g, range(28) r(i)
"""


def test_beats_last_week_and_counts_what_happened(spark, sf001):
    errors = Observation()
    rows = demand.rental_demand_forecast(spark, sf001, errors=errors).collect()
    assert {(r.store_id, r.category_id, r.day, r.actual) for r in rows} == set(duckdb_over(sf001).execute(ACTUAL_SQL).fetchall())
    assert len({r[:3] for r in rows}) == len(rows) and all(r.forecast >= 0 for r in rows)
    assert errors.get["forecast_error"] <= 0.8 * errors.get["naive_error"]


def test_only_the_past_counts_and_young_groups_have_their_own_average(spark):
    # Made-up numbers: one group rents twice a day for 14 days, one stopped long ago.
    start = dt.date(2024, 3, 4)
    rows = [(1, 5, start - dt.timedelta(days=n), 2) for n in range(1, 15)] + [(1, 6, start - dt.timedelta(days=200), 9)]
    later = [(1, 5, start, 50), (2, 7, start, 1)]
    frame = lambda rows: spark.createDataFrame(rows, "store_id int, category_id long, day date, rentals long")
    forecasts = lambda rows: {r[:3]: r.forecast for r in demand.forecast_rentals(frame(rows), str(start)).collect()}
    got = forecasts(rows + later)
    assert got == forecasts(rows) and len(got) == 2 * demand.DAYS_AHEAD
    assert {round(v, 9) for (_, category, _), v in got.items() if category == 5} == {2.0}
    assert {v for (_, category, _), v in got.items() if category == 6} == {0.0}
    naive = demand.forecast_rentals(frame(rows), str(start)).where(F.col("category_id") == 5).select("naive").distinct().collect()
    assert [r.naive for r in naive] == [2]
    assert forecasts(later) == {}
