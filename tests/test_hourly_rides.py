"""Hourly ride totals, streamed in several splits and in one piece."""

from __future__ import annotations


import pytest
from pyspark.sql import functions as F

from quarry.streaming import hourly
from tests.compare import assert_same_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert assert_same_rows(hourly.stream_hourly_rides(spark, root), hourly.HOURLY_RIDES_SQL, root) > 0


def test_any_split_with_restarts_gives_the_same_totals_and_old_rides_are_forgotten(spark, sf0001, tmp_path):
    deliveries = spark.read.parquet(f"{sf0001}/ride_deliveries.parquet")
    numbered = deliveries.withColumn("second", F.timestamp_diff("SECOND", F.lit("2023-01-01").cast("timestamp_ntz"), "delivered_at").cast("double"))
    bounds = [-1e18, *numbered.approxQuantile("second", [0.3, 0.35, 0.8], 0), 1e18]
    source, warehouse, checkpoint = (str(tmp_path / name) for name in ("in", "warehouse", "checkpoint"))
    for i, (low, high) in enumerate(zip(bounds, bounds[1:])):
        numbered.where((F.col("second") > low) & (F.col("second") <= high)).drop("second").coalesce(1).write.parquet(f"{source}/part{i}")
        totals, late = hourly.start_hourly_rides_stream(spark, f"{source}/*", warehouse, checkpoint, trigger={"availableNow": True})
        totals.awaitTermination(), late.awaitTermination()
    assert assert_same_rows(hourly.read_hourly_rides(spark, warehouse), hourly.HOURLY_RIDES_SQL, sf0001) > 100
    assert spark.read.parquet(f"{warehouse}/late_deliveries").count() == deliveries.where(hourly.is_late()).count() > 0
    state = spark.read.format("statestore").load(f"{checkpoint}/totals")
    assert 0 < state.count() < deliveries.select("ride_uuid").distinct().count() / 2
