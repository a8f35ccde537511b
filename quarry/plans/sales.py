"""Sales jobs: extract pages to the raw zone, stage them as Avro, and report.

Extraction (per store and day): page through the service, save every page
before the stop as ``sales_<date>_<page>.json``. Staging (per day): read the
day's JSON pages, check every element against the record schema, and only when
the whole day conforms write one Avro file per page (same stem, same record
order). Both jobs write to folders of their own run and then publish all their
days at once, so a failed or killed run leaves the old files in force.

Checked elements are written once to the work folder and read back, so no later
action parses the JSON again.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import json as J
from quarry.session import apply_runtime_settings, work_dir
from quarry.sinks import files as sink
from quarry.sinks import parts
from quarry.sources import raw_zone, sales_service, storage, zones
from quarry.sources.avro import (
    SALE_SCHEMA, avro_format, fields_of, same_record_schema, schema_json, spark_schema_ddl, stored_schema)

DAY = ["store_id", "sale_date"]
LOG_DDL = ("store_id bigint, sale_date string, pages_saved int, stage_success boolean, files_converted int, "
           "staged_records bigint")


def _materialise(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once as Parquet and return a read of it (cuts lineage, no recompute)."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _check_requests(requests: DataFrame) -> None:
    missing = requests.filter(F.col("store_id").isNull() | F.col("sale_date").isNull()
                              | (F.trim(F.col("sale_date")) == "")).limit(1).collect()
    if missing:
        raise ValueError("a request is missing its store or date")


# ---------------------------------------------------------------------------
# extraction


def extract_sales(spark: SparkSession, responses: DataFrame, raw_root: str, token: str | None,
                  requests: DataFrame | None = None, on_error: str = "stop") -> DataFrame:
    """Save every page before each request's stop as a raw JSON file, in place of the day's earlier ones.

    ``responses``: the service's answers ``store_id, sale_date, page, status,
    body``; ``requests``: ``store_id, sale_date`` (default: every store × every
    day in ``responses``). ``token`` is the service credential; it must be
    given even when the responses are a recorded table, and it never enters
    a plan or a log. An error page looks like the end of the data, so with
    ``on_error="fail"`` any request that stopped for another reason than an
    empty page fails the run before anything is written; the default
    ``"stop"`` saves what came before it. Returns one row per request:
    ``store_id, sale_date, success, message, pages_saved, output_path``.
    """
    if not token:
        raise ValueError("missing service token")
    if not raw_root:
        raise ValueError("missing raw zone root")
    if on_error not in ("stop", "fail"):
        raise ValueError("on_error must be 'stop' or 'fail'")
    apply_runtime_settings(spark)
    derived = requests is None
    if derived:
        requests = sales_service.all_requests(responses)
    requests = _materialise(requests.select(*DAY).distinct(), f"{work_dir(spark, 'extract')}/requests")
    _check_requests(requests)
    saved, stops = sales_service.scan(responses, requests, restrict_responses=not derived)
    if on_error == "fail":
        broken = stops.filter(F.col("stop_reason") != "empty").limit(1).collect()
        if broken:
            b = broken[0]
            raise RuntimeError(f"paging of store {b['store_id']} on {b['sale_date']} stopped at page "
                               f"{b['stop_page']}: {b['stop_reason']}")
    return save_pages(spark, saved, stops, raw_root)


def save_pages(spark: SparkSession, saved: DataFrame, stops: DataFrame, raw_root: str) -> DataFrame:
    """Write the saved pages of every request in ``stops`` and publish their days; see :func:`extract_sales`."""
    run = parts.new_run()
    sink.write_page_files(saved, raw_root, run).write.format("noop").mode("overwrite").save()
    parts.publish(spark, zones.listings(raw_root, zones.RAW), raw_zone.DAY_DDL, stops.withColumn("run", F.lit(run)))
    output_path = zones.day_dir_col(raw_root, zones.RAW, F.lit(run))
    return stops.select(
        *DAY, F.lit(True).alias("success"),
        F.when(F.col("pages_saved") == 0, F.lit("No data found"))
        .otherwise(F.concat(F.lit("Data saved to "), output_path)).alias("message"),
        "pages_saved", output_path.alias("output_path"))


def json_page_sink(spark: SparkSession, pages: DataFrame, root: str) -> DataFrame:
    """Write saved pages as ``sales_<date>_<page>.json`` files and publish their days.

    ``pages``: ``store_id, sale_date, page, payload``. Returns one row per
    written file with the number of elements of its top-level array (null
    when the page is not an array).
    """
    apply_runtime_settings(spark)
    run = parts.new_run()
    pages = _materialise(pages.select(*DAY, "page", "payload"), f"{work_dir(spark, 'pages')}/input")
    sink.write_page_files(pages, root, run).write.format("noop").mode("overwrite").save()
    parts.publish(spark, zones.listings(root, zones.RAW), raw_zone.DAY_DDL, pages.select(*DAY).distinct().withColumn("run", F.lit(run)))
    elements = F.array_size(J.array_elements(J.parse(F.col("payload")))).cast("int")
    return pages.select(*DAY, zones.page_file_col("json").alias("file_name"), elements.alias("elements"))


# ---------------------------------------------------------------------------
# staging


def stage_sales(spark: SparkSession, raw_root: str, stg_root: str, days: DataFrame | None = None,
                schema: dict | None = None) -> DataFrame:
    """Convert each day's raw JSON pages into Avro files under ``schema`` (default ``Sale``).

    A day is staged only when every page is a JSON array and every element
    conforms; it is then published whole, one ``<stem>.avro`` per JSON file.
    An invalid day stages nothing and keeps its earlier staged files. A day
    without pages has no staged files and succeeds. ``days`` lists the (store,
    day) pairs to stage; by default every day of the raw zone. Failing elements
    are written to ``<stg_root>/_quarantine/<run>``. Returns one row per day:
    ``store_id, sale_date, success, files_converted, staged_records, output_dir``.
    """
    zones.check_roots(raw_root, stg_root)
    apply_runtime_settings(spark)
    files = raw_zone.read_raw_files(spark, raw_root, days)
    if days is None:
        days = raw_zone.day_folders(spark, raw_root, zones.RAW)
    return stage_files(spark, files, days, stg_root, schema or SALE_SCHEMA, parts.new_run())


def stage_files(spark: SparkSession, files: DataFrame, days: DataFrame, stg_root: str, schema: dict, run: str) -> DataFrame:
    """Stage ``days`` from the texts of their ``files``, as :func:`stage_sales` does; ``run`` names the run."""
    tables = work_dir(spark, "stage")
    elements = _materialise(
        raw_zone.checked_elements(files, schema).withColumn("stem", raw_zone.file_stem(F.col("file_name"))),
        f"{tables}/elements")
    per_day = elements.groupBy(*DAY).agg(
        F.count_distinct("file_name").alias("files"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("failures"),
        F.count(F.when(F.col("position") > 0, 1)).alias("records"))
    status = (days.select(*DAY).distinct().join(per_day, DAY, "left")
              .select(*DAY, *[F.coalesce(c, F.lit(0)).alias(c)
                              for c in ("files", "failures", "records")])
              .withColumn("success", F.col("failures") == 0))
    status = _materialise(status, f"{tables}/status")

    raw_zone.quarantine_of(elements).write.parquet(f"{stg_root.rstrip('/')}/_quarantine/{run}")
    valid = status.filter("success").select(*DAY)
    written = sink.write_avro_pages(elements.join(valid, DAY, "left_semi"), stg_root, run, schema)
    written.write.format("noop").mode("overwrite").save()
    parts.publish(spark, zones.listings(stg_root, zones.STG), raw_zone.DAY_DDL, valid.withColumn("run", F.lit(run)))
    return status.select(
        *DAY, "success",
        F.when(F.col("success"), F.col("files")).otherwise(F.lit(0)).cast("int").alias("files_converted"),
        F.when(F.col("success"), F.col("records")).otherwise(F.lit(0)).cast("bigint").alias("staged_records"),
        zones.day_dir_col(stg_root, zones.STG, F.lit(run)).alias("output_dir"))


def read_staged(spark: SparkSession, stg_root: str, schema: dict | None = None,
                days: DataFrame | None = None) -> DataFrame:
    """Every record of every staged ``.avro`` file with its day, file name and position.

    Each file's writer schema is checked against ``schema`` (default
    ``Sale``) first; any other schema fails the read.
    """
    schema = schema or SALE_SCHEMA
    fields = [f.name for f in fields_of(schema)]

    def checked(batches):
        for pdf in batches:
            held = []
            for folder in pdf["folder"]:
                files = [path for path in storage.list_files(folder) if path.endswith(".avro")]
                bad = [path for path in files if not same_record_schema(stored_schema(path), schema)]
                if bad:
                    raise ValueError(f"staged file with another writer schema: {bad[0]}")
                held += [folder] * bool(files)
            yield pd.DataFrame({"folder": pd.Series(held, dtype=object)})

    # Spark keeps every file of a read on the driver; their folders are fewer.
    folders = sink.spread(raw_zone.day_folders(spark, stg_root, zones.STG, days)).mapInPandas(checked, "folder string").collect()
    if not folders:
        return spark.createDataFrame(
            [], f"store_id bigint, sale_date string, file_name string, position int, {spark_schema_ddl(schema)}")
    data = (spark.read.format(avro_format(spark)).option("avroSchema", schema_json(schema))
            .option("pathGlobFilter", "*.avro").load([r[0] for r in folders]))
    path = zones.path_parts(F.col("_metadata.file_path"), zones.STG)
    rows = data.select(*[column.alias(name) for name, column in path.items()], F.col("_metadata.file_block_start").alias("__block"),
                       F.monotonically_increasing_id().alias("__seq"), *fields)
    # A file may be read in several blocks; within one, rows are numbered in their order.
    in_file = Window.partitionBy(*DAY, "file_name").orderBy("__block", "__seq")
    return rows.select(*DAY, "file_name", F.row_number().over(in_file).alias("position"), *fields)


def staged_rows(staged: DataFrame) -> DataFrame:
    """Staged records keyed as ``store_id, sale_date, page, position, <fields>``."""
    fields = [c for c in staged.columns if c not in ("store_id", "sale_date", "file_name", "position")]
    return staged.select(*DAY, raw_zone.page_number(F.col("file_name")).alias("page"), "position", *fields)


# ---------------------------------------------------------------------------
# daily run and backfill


def daily_run(spark: SparkSession, responses: DataFrame, root: str, token: str | None,
              requests: DataFrame | None = None, schema: dict | None = None) -> DataFrame:
    """Extract every requested day, then stage the days whose extraction succeeded.

    Returns one row per request: ``store_id, sale_date, pages_saved,
    stage_success, files_converted, staged_records``.
    """
    return staged_days(spark, extract_sales(spark, responses, root, token, requests), root, schema)


def staged_days(spark: SparkSession, extracted: DataFrame, root: str, schema: dict | None = None) -> DataFrame:
    """Stage the days that were extracted well; the rows of :func:`daily_run`."""
    staged = stage_sales(spark, root, root, extracted.filter("success").select(*DAY), schema)
    return (extracted.join(staged, DAY, "left")
            .select(*DAY, "pages_saved",
                    F.coalesce(staged["success"], F.lit(False)).alias("stage_success"),
                    F.coalesce("files_converted", F.lit(0)).cast("int").alias("files_converted"),
                    F.coalesce("staged_records", F.lit(0)).cast("bigint").alias("staged_records")))


def backfill(spark: SparkSession, responses: DataFrame, root: str, token: str | None,
             requests: DataFrame | None = None, days_per_chunk: int = 7, job_name: str = "backfill",
             after_chunk: Callable[[int], None] | None = None) -> DataFrame:
    """Extract and stage all requests in chunks of days, resumable after any stop.

    Finished chunks are recorded in ``<root>/_backfill/<job_name>/done``; a
    restart with the same arguments skips the recorded days and continues.
    The responses are judged once for the whole backfill; each chunk then reads
    only those of its own days. A chunk's days are published at once, so a stop
    never leaves a day half written in either zone. ``after_chunk`` is called with the chunk number
    after each chunk is recorded. Returns the rows of all requested days.
    """
    if not token:
        raise ValueError("missing service token")
    if not root:
        raise ValueError("missing zone root")
    apply_runtime_settings(spark)
    if requests is None:
        requests = sales_service.all_requests(responses)
    requests = requests.select(*DAY).distinct()
    _check_requests(requests)
    log = f"{root.rstrip('/')}/_backfill/{job_name}/done"

    def done_days() -> DataFrame | None:
        # Committed files only: a run stopped while it logged leaves some below the folder.
        if not any(path.endswith(".parquet") for path in storage.list_files(log)):
            return None
        return spark.read.parquet(log)

    done = done_days()
    todo = requests if done is None else requests.join(done.select(*DAY), DAY, "left_anti")
    # Chunk boundaries follow the distinct days: a dimension-sized list.
    dates = sorted(r[0] for r in todo.select("sale_date").distinct().collect())
    saved, stops = sales_service.scan(responses, todo) if dates else (None, None)
    for number, start in enumerate(range(0, len(dates), days_per_chunk)):
        own = F.col("sale_date").isin(dates[start:start + days_per_chunk])
        rows = staged_days(spark, save_pages(spark, saved.filter(own), stops.filter(own), root), root)
        rows.write.mode("append").parquet(log)
        if after_chunk is not None:
            after_chunk(number)
    done = done_days()
    if done is None:
        return spark.createDataFrame([], LOG_DDL)
    result = done.join(requests, DAY, "left_semi")
    return result.dropDuplicates(DAY)


# ---------------------------------------------------------------------------
# reports over staged records


def valid_records(responses: DataFrame, schema: dict = SALE_SCHEMA) -> DataFrame:
    """The records that extraction and staging would publish, without writing any zone.

    Same rows and columns as :func:`staged_rows`, for reports that need no files.
    """
    spark = responses.sparkSession
    apply_runtime_settings(spark)
    saved, _ = sales_service.scan(responses)
    pages = saved.select(*DAY, zones.page_file_col("json").alias("file_name"), F.col("payload").alias("text"))
    elements = _materialise(raw_zone.checked_elements(pages, schema), f"{work_dir(spark, 'records')}/elements")
    invalid = elements.filter(F.col("reason").isNotNull()).select(*DAY).distinct()
    return (elements.filter(F.col("position") > 0).join(invalid, DAY, "left_anti")
            .select(*DAY, "page", "position", *[f.name for f in fields_of(schema)]))


def sales_daily_revenue_of(staged: DataFrame) -> DataFrame:
    """Per (store, purchase date as written): records and revenue."""
    return (staged.groupBy("store_id", "purchase_date")
            .agg(F.count(F.lit(1)).alias("records"), F.sum(F.col("price").cast("bigint")).alias("revenue")))


def sales_top_products_of(staged: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue, ranked; ties by product text."""
    from quarry.operators.ranking import top_k

    per_product = (staged.groupBy("product")
                   .agg(F.sum(F.col("price").cast("bigint")).alias("revenue"), F.count(F.lit(1)).alias("records")))
    return top_k(per_product, k, [F.col("revenue").desc(), F.col("product").asc()], rank_col="rank")


def sales_client_spend_of(staged: DataFrame) -> DataFrame:
    """Per client text: purchases, spend and the number of stores."""
    return (staged.groupBy("client")
            .agg(F.count(F.lit(1)).alias("purchases"), F.sum(F.col("price").cast("bigint")).alias("spend"),
                 F.count_distinct("store_id").alias("stores")))


def sales_duplicate_records_of(staged: DataFrame) -> DataFrame:
    """Groups of equal records within one store-day that have two or more members."""
    keys = [*DAY, "client", "purchase_date", "product", "price"]
    return (staged.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") >= 2))


def sales_off_date_records_of(staged: DataFrame) -> DataFrame:
    """Per store-day with records dated otherwise than the day: those records and all records."""
    return (staged.groupBy(*DAY)
            .agg(F.count(F.when(~F.col("purchase_date").eqNullSafe(F.col("sale_date")), 1)).alias("off_date"),
                 F.count(F.lit(1)).alias("records"))
            .filter(F.col("off_date") > 0))
