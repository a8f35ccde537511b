"""Staging sales continuously while service responses arrive.

A day's stop page and validity depend on all of its responses, which may
arrive in any order and split over any number of micro-batches. Each
micro-batch therefore

1. appends its responses to a response table partitioned by day and group of
   stores (a replayed batch only adds identical copies, which the page scan
   counts once);
2. looks for the days it touched whose end is certain: every page up to one that
   ends the paging is there, so no later response can change the day. These days
   are extracted and staged, once; the others wait.

A day whose last page never comes is published by :func:`close_days`, when its
responses are known to be complete. No half-arrived day is ever visible. The
checkpoint records which batches are done; work per batch grows with the days it
touches, not with the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.plans import sales
from quarry.session import apply_runtime_settings
from quarry.sources import sales_service, storage
from quarry.sources.sales_service import DAY, RESPONSE_COLUMNS
from quarry.tables import TableSet

RESPONSE_DDL = "store_id bigint, sale_date string, page int, status int, body string, served_at timestamp_ntz"
STATE_DDL = "store_id bigint, page int, status int, body string, sale_date string, stores int"
STORE_GROUPS = 64
PRODUCTION_TRIGGER = "60 seconds"


def responses_table(root: str) -> str:
    return f"{root.rstrip('/')}/_stream/responses"


def waiting_days(spark: SparkSession, days: DataFrame, root: str) -> DataFrame:
    """Those of ``days`` that haven't been published."""
    done = f"{root.rstrip('/')}/_stream/done"
    if not storage.list_files(done):
        return days
    return days.join(spark.read.schema(sales.LOG_DDL).parquet(done).select(*DAY), DAY, "left_anti")


def publish_days(spark: SparkSession, days: DataFrame, root: str, schema: dict | None, certain: bool) -> None:
    """Extract and stage these days from the responses kept so far; with ``certain``, only those whose end is."""
    places = days.select("sale_date", _store_group()).distinct().collect()
    if not places:
        return
    dates, groups = ({r[i] for r in places} for i in (0, 1))
    # Explicit schema: the day folders must stay text, not be inferred as dates.
    known = spark.read.schema(STATE_DDL).parquet(responses_table(root)).filter(
        F.col("sale_date").isin(*dates) & F.col("stores").isin(*groups)).select(*RESPONSE_COLUMNS)
    saved, stops = sales_service.scan(known, days)
    if certain:
        stops = stops.filter(F.col("stop_reason") != "no_response")
        saved = saved.join(stops.select(*DAY), DAY, "left_semi")
    if stops.limit(1).collect():
        rows = sales.staged_days(spark, sales.save_pages(spark, saved, stops, root), root, schema)
        rows.write.mode("append").parquet(f"{root.rstrip('/')}/_stream/done")


def _store_group() -> F.Column:
    return F.pmod("store_id", F.lit(STORE_GROUPS)).cast("int").alias("stores")


def process_batch(spark: SparkSession, batch: DataFrame, root: str, schema: dict | None) -> None:
    """Keep one micro-batch of responses and publish the days that it completes."""
    batch = batch.select(*RESPONSE_COLUMNS, _store_group()).persist()
    try:
        batch.write.mode("append").partitionBy("sale_date", "stores").parquet(responses_table(root))
        touched = waiting_days(spark, batch.select(*DAY).distinct(), root).checkpoint()
        publish_days(spark, touched, root, schema, certain=True)
    finally:
        batch.unpersist()


def close_days(spark: SparkSession, root: str, schema: dict | None = None, before: str | None = None) -> None:
    """Publish the days still waiting, all or those before a date, as their responses stand.

    Call it when no more responses of these days can come.
    """
    if not storage.exists(responses_table(root)):
        return
    days = spark.read.schema(STATE_DDL).parquet(responses_table(root)).select(*DAY).distinct()
    days = days if before is None else days.filter(F.col("sale_date") < before)
    publish_days(spark, waiting_days(spark, days, root).checkpoint(), root, schema, certain=False)


def start_sales_staging_stream(spark: SparkSession, source: str, root: str, checkpoint: str, token: str,
                               schema: dict | None = None, trigger: dict | None = None,
                               source_options: dict | None = None) -> StreamingQuery:
    """Stage service responses arriving as Parquet files under ``source`` into the zones at ``root``."""
    if not token:
        raise ValueError("missing service token")
    apply_runtime_settings(spark)
    stream = spark.readStream.schema(RESPONSE_DDL).options(**(source_options or {})).parquet(source)

    def run(batch: DataFrame, batch_id: int) -> None:
        process_batch(batch.sparkSession, batch, root, schema)

    writer = (stream.writeStream.foreachBatch(run)
              .option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"processingTime": PRODUCTION_TRIGGER})))
    return writer.start()


def stream_sales_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the recorded responses into fresh zones; returns the staged records."""
    from quarry.plans.sales_jobs import RECORDED_TOKEN
    from quarry.session import work_dir

    root = work_dir(spark, "sales")
    query = start_sales_staging_stream(spark, TableSet(spark, tables_dir).feed("sale_api_pages"), root,
                                       f"{root}/_checkpoints/staging", RECORDED_TOKEN,
                                       trigger={"availableNow": True})
    query.awaitTermination()
    close_days(spark, root)
    return sales.staged_rows(sales.read_staged(spark, root))
