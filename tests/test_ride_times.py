"""Reports over timed rides, and the rewards of a month, against plain SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from quarry.plans import payments, ride_times
from quarry.streaming.hourly import DELIVERY_DDL
from tests.compare import assert_same_rows

CASES = [(ride_times.driver_shifts, ride_times.DRIVER_SHIFTS_SQL),
         (ride_times.rides_outside_validity, ride_times.RIDES_OUTSIDE_VALIDITY_SQL),
         (ride_times.ride_integrity_trend, ride_times.RIDE_INTEGRITY_TREND_SQL),
         (payments.rewards_report, payments.REWARDS_REPORT_SQL)]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, odd, query, sql):
    assert assert_same_rows(query(spark, sf001), sql, sf001) > 0
    assert_same_rows(query(spark, odd), sql, odd)


def test_a_shift_crosses_midnight_and_ends_after_more_than_the_break(spark):
    # Made-up rides of one driver, by the hour of their end.
    at = lambda h: dt.datetime(2023, 6, 1) + dt.timedelta(hours=h)
    rows = [(f"r{h}", "u", "d", 1.0, 2.0, at(h), at(h)) for h in (20, 23, 25, 28, 31.5, 31.5)]
    got = ride_times.driver_shifts_of(spark.createDataFrame(rows, DELIVERY_DDL)).orderBy("shift_start").collect()
    assert [(r["shift_start"], r["hours"], r["rides"]) for r in got] == [(at(20), 8.0, 4), (at(31.5), 0.0, 1)]
