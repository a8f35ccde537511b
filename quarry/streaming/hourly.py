"""Ride totals per hour, kept current while rides arrive late and repeatedly.

The state store holds one row per ride: its earliest delivery and the batches that first
and last brought one. A ride is counted in the batch that brings it first and adds to its
hour once. Deliveries count for 24 hours after the ride's end; the watermark lags the
latest end by as much, so a ride leaves the state when none of its deliveries can count
any more. Deliveries must arrive in order of ``delivered_at``, in any split into batches.

An hour's row names the last batch that it holds. All rows of a batch come into force at
once, so a batch that is run again after a stop adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.session import apply_runtime_settings, work_dir
from quarry.sinks.tables import ensure_table, read_table, upsert_table
from quarry.tables import TableSet

DELIVERY_DDL = ("ride_uuid string, user_uuid string, driver_uuid string, distance double, price double, "
                "ended_at timestamp_ntz, delivered_at timestamp_ntz")
HOURLY_DDL = "hour timestamp_ntz, rides bigint, total_distance double, total_price double, batch bigint"
ALLOWED_HOURS = 24
PRODUCTION_TRIGGER = "60 seconds"


def is_late() -> F.Column:
    return F.col("delivered_at") > F.col("ended_at") + F.expr(f"INTERVAL {ALLOWED_HOURS} HOURS")


def first_deliveries(deliveries: DataFrame) -> DataFrame:
    """Each ride that a batch touches with its earliest delivery, and whether the batch brought it first."""
    since_epoch = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("ended_at"))
    return (deliveries.where(~is_late())
            .select("ride_uuid", "ended_at", F.timestamp_micros(since_epoch).alias("ended"),
                    F.struct("delivered_at", "distance", "price").alias("delivery"), F.current_timestamp().alias("batch_time"))
            .withWatermark("ended", f"{ALLOWED_HOURS} hours")
            .groupBy("ended", "ride_uuid")
            .agg(F.min("ended_at").alias("ended_at"), F.min("delivery").alias("first"),
                 (F.min("batch_time") == F.max("batch_time")).alias("is_new")))


def add_to_hours(spark: SparkSession, rides: DataFrame, batch: int, table: str) -> None:
    """Add a batch's new rides to their hours; hours that already hold the batch stay as they are."""
    added = (rides.where("is_new").groupBy(F.date_trunc("hour", "ended_at").cast("timestamp_ntz").alias("hour"))
             .agg(F.count("*").alias("rides"), F.sum("first.distance").alias("total_distance"), F.sum("first.price").alias("total_price")))
    held = read_table(spark, table, HOURLY_DDL).select("hour", *[F.col(c).alias(f"old_{c}") for c in ("rides", "total_distance", "total_price", "batch")])
    both = lambda c: F.when(F.col(f"old_{c}").isNull() | F.col(c).isNull(), F.coalesce(c, f"old_{c}")).otherwise(F.col(c) + F.col(f"old_{c}"))
    rows = (added.join(held, "hour", "left").where(F.coalesce("old_batch", F.lit(-1)) < batch)
            .select("hour", *[both(c).alias(c) for c in ("rides", "total_distance", "total_price")], F.lit(batch).cast("bigint").alias("batch")))
    upsert_table(spark, table, HOURLY_DDL, rows, ["hour"])


def start_hourly_rides_stream(spark: SparkSession, source: str, warehouse: str, checkpoint: str, trigger: dict | None = None,
                              source_options: dict | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Keep ``hourly_rides`` and ``late_deliveries`` in ``warehouse`` current from delivery files under ``source``."""
    apply_runtime_settings(spark)
    table = f"{warehouse.rstrip('/')}/hourly_rides"
    ensure_table(spark, table, HOURLY_DDL)
    trigger = trigger or {"processingTime": PRODUCTION_TRIGGER}
    stream = lambda: spark.readStream.schema(DELIVERY_DDL).options(**(source_options or {})).parquet(source)

    def run(rides: DataFrame, batch: int) -> None:
        add_to_hours(rides.sparkSession, rides, batch, table)

    totals = (first_deliveries(stream()).writeStream.outputMode("update").foreachBatch(run)
              .option("checkpointLocation", f"{checkpoint}/totals").trigger(**trigger).start())
    late = (stream().where(is_late()).writeStream.format("parquet").option("path", f"{warehouse.rstrip('/')}/late_deliveries")
            .option("checkpointLocation", f"{checkpoint}/late").trigger(**trigger).start())
    return totals, late


def read_hourly_rides(spark: SparkSession, warehouse: str) -> DataFrame:
    return read_table(spark, f"{warehouse.rstrip('/')}/hourly_rides", HOURLY_DDL).drop("batch")


def stream_hourly_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream all deliveries into fresh tables; returns the hourly totals."""
    base = work_dir(spark, "hourly")
    for query in start_hourly_rides_stream(spark, TableSet(spark, tables_dir).feed("ride_deliveries"), f"{base}/warehouse",
                                           f"{base}/checkpoints", trigger={"availableNow": True}):
        query.awaitTermination()
    return read_hourly_rides(spark, f"{base}/warehouse")


HOURLY_RIDES_SQL = """
WITH rides AS (
  SELECT ended_at, arg_min({'d': distance, 'p': price}, delivered_at) AS first FROM ride_deliveries
  WHERE delivered_at <= ended_at + INTERVAL 24 HOUR GROUP BY ride_uuid, ended_at)
SELECT date_trunc('hour', ended_at) AS hour, count(*) AS rides, sum(first.d) AS total_distance, sum(first.p) AS total_price
FROM rides GROUP BY 1
"""
