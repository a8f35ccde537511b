"""How a sales day's records and revenue changed whenever its raw files were written again.

Each file contributes the difference between its version at the end of a date and the one
before. A running sum of these over a day's report dates gives its state on each of them,
so a version is parsed once, however long the history is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import apply_runtime_settings
from quarry.sources import raw_zone
from quarry.sources.avro import SALE_SCHEMA
from quarry.tables import TableSet

DAY = ["store_id", "sale_date"]
FIGURES = ["files", "broken", "records", "revenue"]


def restatements(history: DataFrame, schema: dict = SALE_SCHEMA) -> DataFrame:
    """One row per day and ``report_date`` on which one of its ``.json`` files was written or deleted.

    ``history`` holds ``version_id, store_id, sale_date, file_name, modified_at, content``; a
    deleted file has null ``content``. Revenue is null while a file breaks the staging rules,
    and compared with the latest earlier date on which it isn't.
    """
    known = history.where(F.col("file_name").endswith(".json")).withColumn("report_date", F.to_date("modified_at"))
    last = F.row_number().over(Window.partitionBy(*DAY, "file_name", "report_date").orderBy(F.desc("modified_at"), F.desc("version_id")))
    versions = known.withColumn("_last", last).where("_last = 1")

    # A version takes its file's place in what the elements are grouped by.
    texts = versions.where(F.col("content").isNotNull()).select(*DAY, F.col("version_id").cast("string").alias("file_name"), F.col("content").alias("text"))
    parsed = raw_zone.checked_elements(texts, schema).groupBy(F.col("file_name").cast("bigint").alias("version_id")).agg(
        F.lit(1).alias("files"), F.max(F.col("reason").isNotNull().cast("int")).alias("broken"),
        F.count(F.when(F.col("position") > 0, 1)).alias("records"), F.sum("price").alias("revenue"))
    figures = versions.select("version_id", *DAY, "file_name", "report_date").join(parsed, "version_id", "left").fillna(0, FIGURES)

    in_file = Window.partitionBy(*DAY, "file_name").orderBy("report_date")
    changes = figures.select(*DAY, "report_date", *[(F.col(c) - F.lag(c, 1, 0).over(in_file)).alias(c) for c in FIGURES])
    in_day = Window.partitionBy(*DAY).orderBy("report_date")
    state = changes.groupBy(*DAY, "report_date").agg(*[F.sum(c).alias(c) for c in FIGURES]).select(
        *DAY, "report_date", *[F.sum(c).over(in_day).cast("bigint").alias(c) for c in FIGURES])
    valid = F.col("broken") == 0
    shown = state.select(*DAY, "report_date", "files", valid.alias("valid"), *[F.when(valid, F.col(c)).alias(c) for c in ("records", "revenue")])
    earlier = F.last("revenue", ignorenulls=True).over(in_day.rowsBetween(Window.unboundedPreceding, -1))
    return shown.withColumn("revenue_change", F.col("revenue") - earlier)


def sales_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_runtime_settings(spark)
    return restatements(TableSet(spark, tables_dir).raw_sales_files)
