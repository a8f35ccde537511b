"""Reports over timed rides as they were delivered, each ride counted by its earliest delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.dates import parse_iso_local, plus_days
from quarry.plans.rides import ride_integrity_check_of
from quarry.tables import TableSet

VALID_DAYS = 365
VALUES = ["user_uuid", "driver_uuid", "distance", "price", "ended_at"]


def delivered_rides(deliveries: DataFrame) -> DataFrame:
    """One row per ``ride_uuid`` with the values of its earliest delivery."""
    return deliveries.groupBy("ride_uuid").agg(F.min_by(F.struct(*VALUES), "delivered_at").alias("r")).select("ride_uuid", "r.*")


def driver_shifts_of(deliveries: DataFrame, min_break_hours: float = 3) -> DataFrame:
    """Each driver's rides in shifts: a ride that ends more than the break after the one before opens a new shift.

    Shifts are found within each day first and then joined over midnight, so that a driver
    with very many rides is sorted day by day in different tasks.
    """
    pause = F.make_dt_interval(secs=F.lit(3600.0 * min_break_hours))

    def grouped(rows: DataFrame, keys: list[str]) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy("shift_start", "shift_end")
        opens = F.coalesce(F.col("shift_start") > F.lag("shift_end").over(order) + pause, F.lit(True))
        upto = order.rowsBetween(Window.unboundedPreceding, 0)
        return (rows.withColumn("opens", opens.cast("int")).withColumn("shift", F.sum("opens").over(upto)).groupBy(*keys, "shift")
                .agg(F.min("shift_start").alias("shift_start"), F.max("shift_end").alias("shift_end"),
                     *[F.sum(c).alias(c) for c in ("rides", "total_distance", "total_price")]))

    rides = delivered_rides(deliveries).where(F.col("driver_uuid").isNotNull()).select(
        "driver_uuid", F.to_date("ended_at").alias("day"), F.col("ended_at").alias("shift_start"), F.col("ended_at").alias("shift_end"),
        F.lit(1).alias("rides"), F.col("distance").alias("total_distance"), F.col("price").alias("total_price"))
    hours = F.timestamp_diff("MICROSECOND", F.col("shift_start"), F.col("shift_end")) / F.lit(3.6e9)
    return grouped(grouped(rides, ["driver_uuid", "day"]), ["driver_uuid"]).select(
        "driver_uuid", "shift_start", "shift_end", hours.alias("hours"), "rides", "total_distance", "total_price")


def driver_shifts(spark: SparkSession, tables_dir: str, min_break_hours: float = 3) -> DataFrame:
    return driver_shifts_of(TableSet(spark, tables_dir).ride_deliveries, min_break_hours)


def rides_outside_validity_of(deliveries: DataFrame, drivers: DataFrame) -> DataFrame:
    """Per driver: the rides that ended before the registration began or at or after its expiry, and their price."""
    begins = parse_iso_local("effective_from")
    valid = drivers.select("driver_uuid", begins.alias("begins"), F.coalesce(parse_iso_local("expiry_date"), plus_days(begins, VALID_DAYS)).alias("expires"))
    before, after = F.col("ended_at") < F.col("begins"), F.col("ended_at") >= F.col("expires")
    return (delivered_rides(deliveries).join(valid, "driver_uuid").where(before | after).groupBy("driver_uuid")
            .agg(F.count_if(before).alias("rides_before"), F.count_if(after).alias("rides_after"), F.sum("price").alias("total_price"),
                 F.min("ended_at").alias("first_ride"), F.max("ended_at").alias("last_ride")))


def rides_outside_validity(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = TableSet(spark, tables_dir)
    return rides_outside_validity_of(tables.ride_deliveries, tables.drivers)


def ride_integrity_trend_of(deliveries: DataFrame, drivers: DataFrame, riders: DataFrame) -> DataFrame:
    """Broken rides per day of their end, driver and issue; a ride counts under each of its issues."""
    rides = delivered_rides(deliveries)
    copies = deliveries.groupBy("ride_uuid").agg(F.count("*").alias("n")).where("n > 1").select("ride_uuid", F.lit("repeated").alias("issue"))
    issues = ride_integrity_check_of(rides, drivers, riders).select("ride_uuid", F.explode("issues").alias("issue")).unionByName(copies)
    return (issues.join(rides.select("ride_uuid", F.to_date("ended_at").alias("day"), "driver_uuid"), "ride_uuid")
            .groupBy("day", "driver_uuid", "issue").agg(F.count("*").alias("rides")))


def ride_integrity_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = TableSet(spark, tables_dir)
    return ride_integrity_trend_of(tables.ride_deliveries, tables.drivers, tables.riders)


_RIDES_SQL = """
rides AS (SELECT ride_uuid, count(*) AS copies, unnest(arg_min({'user_uuid': user_uuid, 'driver_uuid': driver_uuid, 'distance': distance,
                 'price': price, 'ended_at': ended_at}, delivered_at)) FROM ride_deliveries GROUP BY ride_uuid)
"""

DRIVER_SHIFTS_SQL = "WITH " + _RIDES_SQL + """,
marked AS (SELECT *, CASE WHEN ended_at <= lag(ended_at) OVER w + INTERVAL 3 HOUR THEN 0 ELSE 1 END AS opens
           FROM rides WHERE driver_uuid IS NOT NULL WINDOW w AS (PARTITION BY driver_uuid ORDER BY ended_at, ride_uuid)),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY driver_uuid ORDER BY ended_at, ride_uuid) AS shift FROM marked)
SELECT driver_uuid, min(ended_at) AS shift_start, max(ended_at) AS shift_end, (epoch_us(max(ended_at)) - epoch_us(min(ended_at))) / 3.6e9 AS hours,
       count(*) AS rides, sum(distance) AS total_distance, sum(price) AS total_price
FROM numbered GROUP BY driver_uuid, shift
"""

RIDES_OUTSIDE_VALIDITY_SQL = "WITH " + _RIDES_SQL + """,
valid AS (SELECT driver_uuid, CAST(effective_from AS TIMESTAMP) AS a,
                 coalesce(CAST(expiry_date AS TIMESTAMP), CAST(effective_from AS TIMESTAMP) + INTERVAL 365 DAY) AS b FROM drivers)
SELECT driver_uuid, count(*) FILTER (ended_at < a) AS rides_before, count(*) FILTER (ended_at >= b) AS rides_after, sum(price) AS total_price,
       min(ended_at) AS first_ride, max(ended_at) AS last_ride
FROM rides JOIN valid USING (driver_uuid) WHERE ended_at < a OR ended_at >= b GROUP BY driver_uuid
"""

RIDE_INTEGRITY_TREND_SQL = "WITH " + _RIDES_SQL + """,
issues AS (
  SELECT *, 'repeated' AS issue FROM rides WHERE copies > 1
  UNION ALL SELECT *, 'null_driver' FROM rides WHERE driver_uuid IS NULL
  UNION ALL SELECT *, 'unknown_driver' FROM rides WHERE driver_uuid NOT IN (SELECT driver_uuid FROM drivers)
  UNION ALL SELECT *, 'unknown_rider' FROM rides WHERE user_uuid NOT IN (SELECT user_uuid FROM riders)
  UNION ALL SELECT *, 'null_distance' FROM rides WHERE distance IS NULL
  UNION ALL SELECT *, 'null_price' FROM rides WHERE price IS NULL
  UNION ALL SELECT *, 'distance_range' FROM rides WHERE distance NOT BETWEEN 1 AND 20
  UNION ALL SELECT *, 'price_range' FROM rides WHERE price NOT BETWEEN distance - 0.01 AND 3 * distance + 0.01)
SELECT CAST(ended_at AS DATE) AS day, driver_uuid, issue, count(*) AS rides FROM issues GROUP BY ALL
"""
