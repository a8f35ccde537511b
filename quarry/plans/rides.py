"""Taxi ride queries: driver and rider totals, users, envelopes, fares and checks.

The ride feed redelivers rides: rows sharing a ``ride_uuid`` are identical
copies, so every total first reduces the feed to distinct rides. That
de-duplication shuffles on ``ride_uuid`` (evenly spread) and the per-driver
sums after it use map-side partial aggregation, so a driver with a large
share of all rides never concentrates raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import format_iso_local, parse_iso_local, plus_days
from quarry.functions.money import fare
from quarry.operators.ranking import top_k
from quarry.tables import TableSet

RIDE_COLUMNS = ["ride_uuid", "user_uuid", "driver_uuid", "distance", "price"]
DRIVER_COLUMNS = ["driver_uuid", "name", "surname", "car_uuid", "effective_from", "expiry_date"]
USER_COLUMNS = ["user_uuid", "name", "surname", "is_driver"]


def distinct_rides(rides: DataFrame) -> DataFrame:
    """One row per ``ride_uuid`` (copies are identical, so any copy will do)."""
    return rides.select(*RIDE_COLUMNS).dropDuplicates(["ride_uuid"])


# ---------------------------------------------------------------------------
# totals


def driver_totals_of(rides: DataFrame) -> DataFrame:
    """All-time distance per driver over distinct rides; a null driver is one group."""
    return (distinct_rides(rides).groupBy(F.col("driver_uuid").alias("driver_id"))
            .agg(F.sum("distance").alias("total_distance")))


def driver_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return driver_totals_of(TableSet(spark, tables_dir).rides)


def driver_statistics_of(rides: DataFrame) -> DataFrame:
    """Rows of ``driver_statistics``: known drivers with a non-null total."""
    totals = driver_totals_of(rides.filter(F.col("driver_uuid").isNotNull()))
    return totals.filter(F.col("total_distance").isNotNull())


def driver_revenue_of(rides: DataFrame) -> DataFrame:
    """Per known driver: distinct rides, total fare, total distance."""
    return (distinct_rides(rides).filter(F.col("driver_uuid").isNotNull())
            .groupBy(F.col("driver_uuid").alias("driver_id"))
            .agg(F.count(F.lit(1)).alias("rides"), F.sum("price").alias("total_price"),
                 F.sum("distance").alias("total_distance")))


def driver_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return driver_revenue_of(TableSet(spark, tables_dir).rides)


def rider_spend_of(rides: DataFrame) -> DataFrame:
    """Per rider id seen in rides: distinct rides and total spent."""
    return (distinct_rides(rides).groupBy("user_uuid")
            .agg(F.count(F.lit(1)).alias("rides"), F.sum("price").alias("total_price")))


def rider_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rider_spend_of(TableSet(spark, tables_dir).rides)


def top_drivers_by_distance_of(rides: DataFrame, drivers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` drivers with the longest total distance, ranked, with their names."""
    totals = driver_statistics_of(rides)
    best = top_k(totals, k, [F.col("total_distance").desc(), F.col("driver_id").asc()], rank_col="rank")
    names = drivers.select(F.col("driver_uuid").alias("driver_id"), "name", "surname")
    return (best.join(names, "driver_id", "left")
            .select("rank", "driver_id", "name", "surname", "total_distance"))


def top_drivers_by_distance(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return top_drivers_by_distance_of(t.rides, t.drivers, k)


# ---------------------------------------------------------------------------
# users and drivers


def list_riders_of(riders: DataFrame) -> DataFrame:
    return riders.filter(~F.col("is_driver")).select(*USER_COLUMNS)


def list_riders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return list_riders_of(TableSet(spark, tables_dir).riders)


def list_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TableSet(spark, tables_dir).drivers.select(*DRIVER_COLUMNS)


def drivers_as_users(drivers: DataFrame) -> DataFrame:
    """Each driver as a user row flagged ``is_driver``."""
    return drivers.select(F.col("driver_uuid").alias("user_uuid"), "name", "surname",
                          F.lit(True).alias("is_driver"))


def all_users_of(riders: DataFrame, drivers: DataFrame) -> DataFrame:
    """Riders plus drivers as users, with no de-duplication."""
    return list_riders_of(riders).unionByName(drivers_as_users(drivers))


def all_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return all_users_of(t.riders, t.drivers)


def ride_envelope_of(rides: DataFrame, drivers: DataFrame, riders: DataFrame) -> DataFrame:
    """Each distinct ride nested with its driver and rider records (null when unknown)."""
    d = drivers.select(F.col("driver_uuid").alias("__d"), F.struct(*DRIVER_COLUMNS).alias("driver"))
    u = riders.select(F.col("user_uuid").alias("__u"), F.struct(*USER_COLUMNS).alias("user"))
    base = distinct_rides(rides)
    return (base.join(d, base.driver_uuid == d.__d, "left")
            .join(u, base.user_uuid == u.__u, "left")
            .select("ride_uuid", F.struct(*RIDE_COLUMNS).alias("ride"), "driver", "user"))


def ride_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return ride_envelope_of(t.rides, t.drivers, t.riders)


def driver_validity_of(drivers: DataFrame, days: int = 365) -> DataFrame:
    """Expected expiry (start + ``days`` × 24 h, ISO text) and whether the stored one agrees."""
    expected = format_iso_local(plus_days(parse_iso_local("effective_from"), days))
    return drivers.select("driver_uuid", expected.alias("expected_expiry"), "expiry_date").select(
        "driver_uuid", "expected_expiry",
        F.when(F.col("expiry_date").isNull(), F.lit(None).cast("boolean"))
        .otherwise(F.col("expected_expiry").eqNullSafe(F.col("expiry_date"))).alias("expiry_ok"))


def driver_validity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return driver_validity_of(TableSet(spark, tables_dir).drivers)


def ride_fare_of(rides: DataFrame, rate: float) -> DataFrame:
    return distinct_rides(rides).select("ride_uuid", fare("distance", rate).alias("fare"))


def ride_fare(spark: SparkSession, tables_dir: str, rate: float = 4 / 3) -> DataFrame:
    return ride_fare_of(TableSet(spark, tables_dir).rides, rate)


# ---------------------------------------------------------------------------
# integrity


def ride_integrity_check_of(rides: DataFrame, drivers: DataFrame, riders: DataFrame) -> DataFrame:
    """Distinct rides that break the ride model, with their sorted issue codes."""
    per_ride = rides.groupBy("ride_uuid").agg(
        F.count(F.lit(1)).alias("copies"),
        *[F.first(c).alias(c) for c in RIDE_COLUMNS[1:]])
    known_drivers = drivers.select(F.col("driver_uuid").alias("__d"), F.lit(True).alias("__known_d")).distinct()
    known_riders = riders.select(F.col("user_uuid").alias("__u"), F.lit(True).alias("__known_u")).distinct()
    j = (per_ride.join(known_drivers, per_ride.driver_uuid == known_drivers.__d, "left")
         .join(known_riders, per_ride.user_uuid == known_riders.__u, "left"))
    d, p = F.col("distance"), F.col("price")
    # Codes listed in code-point order, so the compacted array is already sorted.
    issues = F.array_compact(F.array(
        F.when((d < 1) | (d > 20), F.lit("distance_range")),
        F.when(d.isNull(), F.lit("null_distance")),
        F.when(F.col("driver_uuid").isNull(), F.lit("null_driver")),
        F.when(p.isNull(), F.lit("null_price")),
        F.when((p < d - 0.01) | (p > d * 3 + 0.01), F.lit("price_range")),
        F.when(F.col("copies") > 1, F.lit("repeated")),
        F.when(F.col("driver_uuid").isNotNull() & F.col("__known_d").isNull(), F.lit("unknown_driver")),
        F.when(F.col("__known_u").isNull(), F.lit("unknown_rider")),
    ))
    return j.select("ride_uuid", issues.alias("issues")).filter(F.size("issues") > 0)


def ride_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return ride_integrity_check_of(t.rides, t.drivers, t.riders)


_DISTINCT_RIDES_SQL = "(SELECT DISTINCT ride_uuid, user_uuid, driver_uuid, distance, price FROM rides)"

DRIVER_TOTALS_SQL = f"""
SELECT driver_uuid AS driver_id, sum(distance) AS total_distance FROM {_DISTINCT_RIDES_SQL} r GROUP BY 1
"""

DRIVER_STATISTICS_SQL = f"""
SELECT driver_uuid AS driver_id, sum(distance) AS total_distance FROM {_DISTINCT_RIDES_SQL} r
WHERE driver_uuid IS NOT NULL GROUP BY 1 HAVING sum(distance) IS NOT NULL
"""

DRIVER_REVENUE_SQL = f"""
SELECT driver_uuid AS driver_id, count(*) AS rides, sum(price) AS total_price, sum(distance) AS total_distance
FROM {_DISTINCT_RIDES_SQL} r WHERE driver_uuid IS NOT NULL GROUP BY 1
"""

RIDER_SPEND_SQL = f"""
SELECT user_uuid, count(*) AS rides, sum(price) AS total_price FROM {_DISTINCT_RIDES_SQL} r GROUP BY 1
"""

TOP_DRIVERS_BY_DISTANCE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY t.total_distance DESC, t.driver_id) AS INT) AS rank,
       t.driver_id, d.name, d.surname, t.total_distance
FROM (SELECT * FROM ({DRIVER_STATISTICS_SQL}) s ORDER BY total_distance DESC, driver_id LIMIT 10) t
LEFT JOIN drivers d ON d.driver_uuid = t.driver_id
ORDER BY rank
"""

LIST_RIDERS_SQL = "SELECT user_uuid, name, surname, is_driver FROM riders WHERE NOT is_driver"

LIST_DRIVERS_SQL = "SELECT driver_uuid, name, surname, car_uuid, effective_from, expiry_date FROM drivers"

ALL_USERS_SQL = f"""
{LIST_RIDERS_SQL}
UNION ALL
SELECT driver_uuid, name, surname, true FROM drivers
"""

RIDE_FARE_SQL = f"""
SELECT ride_uuid, round(distance * 4.0 / 3.0, 2) AS fare FROM {_DISTINCT_RIDES_SQL} r
"""

DRIVER_VALIDITY_SQL = """
SELECT driver_uuid,
       CASE WHEN epoch_us(e) % 1000000 = 0 THEN strftime(e, '%Y-%m-%dT%H:%M:%S')
            ELSE strftime(e, '%Y-%m-%dT%H:%M:%S.%f') END AS expected_expiry,
       CASE WHEN expiry_date IS NULL THEN NULL
            ELSE expiry_date = CASE WHEN epoch_us(e) % 1000000 = 0 THEN strftime(e, '%Y-%m-%dT%H:%M:%S')
                                    ELSE strftime(e, '%Y-%m-%dT%H:%M:%S.%f') END END AS expiry_ok
FROM (SELECT driver_uuid, expiry_date,
             CAST(effective_from AS TIMESTAMP) + INTERVAL 365 DAY AS e FROM drivers) d
"""

RIDE_INTEGRITY_CHECK_SQL = """
WITH r AS (SELECT ride_uuid, count(*) AS copies, any_value(user_uuid) AS user_uuid,
                  any_value(driver_uuid) AS driver_uuid, any_value(distance) AS distance, any_value(price) AS price
           FROM rides GROUP BY ride_uuid),
j AS (
  SELECT ride_uuid, list_filter([
      CASE WHEN distance < 1 OR distance > 20 THEN 'distance_range' END,
      CASE WHEN distance IS NULL THEN 'null_distance' END,
      CASE WHEN driver_uuid IS NULL THEN 'null_driver' END,
      CASE WHEN price IS NULL THEN 'null_price' END,
      CASE WHEN price < distance - 0.01 OR price > 3 * distance + 0.01 THEN 'price_range' END,
      CASE WHEN copies > 1 THEN 'repeated' END,
      CASE WHEN driver_uuid IS NOT NULL AND driver_uuid NOT IN (SELECT driver_uuid FROM drivers)
           THEN 'unknown_driver' END,
      CASE WHEN user_uuid NOT IN (SELECT user_uuid FROM riders) THEN 'unknown_rider' END],
      lambda x: x IS NOT NULL) AS issues
  FROM r)
SELECT ride_uuid, issues FROM j WHERE len(issues) > 0
"""
