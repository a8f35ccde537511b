"""Places of rows in long streams, one stream per key."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_start(frame: DataFrame, key: str, amount: Column, order: list[str]) -> DataFrame:
    """Add ``start``: the sum of ``amount`` over the rows of the same ``key`` that come before.

    Rows are dealt by a hash of ``order`` to about as many lanes as a lane has
    rows, so that one key with most of the rows still spreads over all tasks; only
    the lanes' totals are summed along a whole key. Rows equal in ``order`` follow
    each other in any order.
    """
    lanes = isqrt(frame.count()) + 1
    laned = frame.withColumns({"_lane": F.pmod(F.xxhash64(*order), F.lit(lanes)), "_amount": amount})
    earlier = Window.partitionBy(key).orderBy("_lane").rowsBetween(Window.unboundedPreceding, -1)
    lane_starts = laned.groupBy(key, "_lane").agg(F.sum("_amount").alias("_total")).select(
        key, "_lane", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_lane_start"))
    before = Window.partitionBy(key, "_lane").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (laned.join(lane_starts, [key, "_lane"])
            .withColumn("start", F.col("_lane_start") + F.coalesce(F.sum("_amount").over(before), F.lit(0)))
            .drop("_lane", "_lane_start", "_amount"))
