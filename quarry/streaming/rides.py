"""The taxi store and its continuously maintained ``driver_statistics`` table.

Tables live as Parquet folders under a warehouse root: ``rides``, ``drivers``,
``users`` and ``driver_statistics`` (one row per driver: all-time distance,
never null).

The streaming job reads rides as they arrive, drops redelivered copies (state
keyed by ``ride_uuid``), keeps a running distance per driver (state keyed by
driver) and, after every micro-batch, upserts the absolute totals of the
drivers that changed. Absolute totals make a replayed batch harmless, and the
checkpoint carries both states across restarts, so no ride is lost or counted
twice. The batch refresh computes the same totals from the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.plans.rides import RIDE_COLUMNS, driver_statistics_of
from quarry.session import apply_runtime_settings, work_dir
from quarry.sinks.tables import ensure_table, read_table, upsert_table
from quarry.tables import TableSet

RIDES_DDL = "ride_uuid string, user_uuid string, driver_uuid string, distance double, price double"
DRIVERS_DDL = ("driver_uuid string, name string, surname string, car_uuid string, effective_from string, "
               "expiry_date string")
USERS_DDL = "user_uuid string, name string, surname string, is_driver boolean"
STATISTICS_DDL = "driver_id string, total_distance double"

TABLES = {"rides": RIDES_DDL, "drivers": DRIVERS_DDL, "users": USERS_DDL, "driver_statistics": STATISTICS_DDL}
PRODUCTION_TRIGGER = "60 seconds"


def table_path(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/{name}"


def ensure_tables(spark: SparkSession, warehouse: str) -> None:
    """Create the four taxi tables where absent; existing tables and rows are left alone."""
    for name, ddl in TABLES.items():
        ensure_table(spark, table_path(warehouse, name), ddl)


def read_statistics(spark: SparkSession, warehouse: str) -> DataFrame:
    return read_table(spark, table_path(warehouse, "driver_statistics"), STATISTICS_DDL)


def upsert_statistics(spark: SparkSession, warehouse: str, totals: DataFrame) -> None:
    """Upsert absolute totals; rows with a null driver or a null total are never written."""
    rows = totals.filter(F.col("driver_id").isNotNull() & F.col("total_distance").isNotNull())
    upsert_table(spark, table_path(warehouse, "driver_statistics"), STATISTICS_DDL, rows, ["driver_id"],
                 not_null=["total_distance"])


def refresh_driver_statistics(spark: SparkSession, rides: DataFrame, warehouse: str) -> DataFrame:
    """Batch: recompute all-time totals from ``rides`` and upsert them; returns the table afterwards."""
    apply_runtime_settings(spark)
    ensure_tables(spark, warehouse)
    upsert_statistics(spark, warehouse, driver_statistics_of(rides))
    return read_statistics(spark, warehouse)


def driver_totals_stream(rides_stream: DataFrame) -> DataFrame:
    """Running all-time distance per driver over the distinct rides of a stream."""
    distinct = rides_stream.select(*RIDE_COLUMNS).dropDuplicates(["ride_uuid"])
    return (distinct.filter(F.col("driver_uuid").isNotNull())
            .groupBy(F.col("driver_uuid").alias("driver_id"))
            .agg(F.sum("distance").alias("total_distance")))


def start_driver_statistics_stream(spark: SparkSession, source: str, warehouse: str, checkpoint: str,
                                   trigger: dict | None = None, source_options: dict | None = None
                                   ) -> StreamingQuery:
    """Keep ``driver_statistics`` current from ride files arriving under ``source``.

    ``trigger`` defaults to every 60 seconds; pass ``{"availableNow": True}``
    to process what is there and stop.
    """
    apply_runtime_settings(spark)
    ensure_tables(spark, warehouse)
    stream = spark.readStream.schema(RIDES_DDL).options(**(source_options or {})).parquet(source)

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        upsert_statistics(batch.sparkSession, warehouse, batch)

    writer = (driver_totals_stream(stream).writeStream
              .outputMode("update")
              .foreachBatch(upsert_batch)
              .option("checkpointLocation", checkpoint)
              .queryName(f"driver_statistics_{abs(hash(checkpoint)) % 10**8}"))
    writer = writer.trigger(**(trigger or {"processingTime": PRODUCTION_TRIGGER}))
    return writer.start()


def start_distinct_rides_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                                trigger: dict | None = None, source_options: dict | None = None
                                ) -> StreamingQuery:
    """Append each ride once to the Parquet table ``output``, also across restarts.

    The checkpoint holds the ride ids seen so far; the file sink commits each
    micro-batch exactly once through its own log.
    """
    apply_runtime_settings(spark)
    stream = spark.readStream.schema(RIDES_DDL).options(**(source_options or {})).parquet(source)
    writer = (stream.select(*RIDE_COLUMNS).dropDuplicates(["ride_uuid"]).writeStream
              .outputMode("append")
              .format("parquet")
              .option("path", output)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(**(trigger or {"processingTime": PRODUCTION_TRIGGER}))
    return writer.start()


# ---------------------------------------------------------------------------
# jobs over a folder of tables, whose ride feed is the ``rides`` table


def stream_driver_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the ride feed into a fresh ``driver_statistics`` table; returns its final content."""
    base = work_dir(spark, "taxi")
    query = start_driver_statistics_stream(spark, TableSet(spark, tables_dir).feed("rides"), f"{base}/warehouse",
                                           f"{base}/checkpoints/driver_statistics", trigger={"availableNow": True})
    query.awaitTermination()
    return read_statistics(spark, f"{base}/warehouse")


def stream_ride_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the ride feed into a fresh table of distinct rides; returns its content."""
    base = work_dir(spark, "taxi")
    output = f"{base}/warehouse/distinct_rides"
    query = start_distinct_rides_stream(spark, TableSet(spark, tables_dir).feed("rides"), output, f"{base}/checkpoints/distinct_rides",
                                        trigger={"availableNow": True})
    query.awaitTermination()
    return spark.read.schema(RIDES_DDL).parquet(output)


def driver_statistics_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch refresh of a fresh ``driver_statistics`` table from the ride table, run twice."""

    warehouse = f"{work_dir(spark, 'taxi')}/warehouse"
    rides = TableSet(spark, tables_dir).rides
    refresh_driver_statistics(spark, rides, warehouse)
    return refresh_driver_statistics(spark, rides, warehouse)
