"""Reading the raw sales zone: one JSON document per ``.json`` file.

Each file is read whole, by the task that lists its folder, so that a page is one row
with its file name and the order of its elements. The JSON is parsed once into a
VARIANT for structure and types; the same text is also read as an array of
element texts, which keeps each number exactly as written.
"""

from __future__ import annotations

import posixpath

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import json as J
from quarry.functions.records import failure_reason, field_value
from quarry.sinks import parts
from quarry.sinks.files import spread
from quarry.sources import storage, zones
from quarry.sources.avro import SALE_SCHEMA, fields_of

DAY_DDL = "store_id bigint, sale_date string"
BATCH_CHARS = 1 << 20
BATCH_FILES = 1000


def day_folders(spark: SparkSession, root: str, zone: str, days: DataFrame | None = None) -> DataFrame:
    """``store_id, sale_date, folder`` of these days: that of the run in force, or the day's own if it isn't listed.

    By default all days, also empty ones: those listed and those that have a folder.
    """
    listed = parts.listed(spark, zones.listings(root, zone), DAY_DDL)
    if days is None:
        stores = [(int(name[len("store_"):]),) for name in storage.list_dirs(root) if name.startswith("store_")]

        def found(batches):
            for pdf in batches:
                for store in pdf["store_id"]:
                    names = storage.list_dirs(posixpath.dirname(zones.day_dir(root, zone, store, "day")))
                    yield pd.DataFrame({"store_id": store, "sale_date": pd.Series(names, dtype=object)})

        days = (spark.createDataFrame(stores, "store_id bigint").mapInPandas(found, DAY_DDL)
                .unionByName(listed.select("store_id", "sale_date")).distinct())
    return (days.select("store_id", "sale_date").join(listed, ["store_id", "sale_date"], "left")
            .select("store_id", "sale_date", zones.day_dir_col(root, zone, F.col("run")).alias("folder")))


def list_day_files(folders: DataFrame, ext: str, read: bool = False) -> DataFrame:
    """``store_id, sale_date, file_name, text`` of every ``*.<ext>`` file (case-sensitive) in ``folders``.

    The tasks list the folders and, with ``read``, the files' text; else it is null.
    """
    names = ["store_id", "sale_date", "file_name", "text"]

    def run(batches):
        # Many small files go on together; a batch ends once it holds enough text.
        rows, size = [], 0
        for pdf in batches:
            for store, day, folder in zip(pdf["store_id"], pdf["sale_date"], pdf["folder"]):
                for path in storage.list_files(folder):
                    if path.endswith(f".{ext}"):
                        text = storage.read_bytes(path).decode("utf-8", errors="replace") if read else None
                        rows.append((store, day, posixpath.basename(path), text))
                        size += len(text or "")
                        if size >= BATCH_CHARS or len(rows) >= BATCH_FILES:
                            yield pd.DataFrame(rows, columns=names)
                            rows, size = [], 0
        if rows:
            yield pd.DataFrame(rows, columns=names)

    return spread(folders).mapInPandas(run, f"{DAY_DDL}, file_name string, text string")


def read_raw_files(spark: SparkSession, root: str, days: DataFrame | None = None) -> DataFrame:
    """``store_id, sale_date, file_name, text`` for every ``*.json`` file of the zone, or of these days."""
    return list_day_files(day_folders(spark, root, zones.RAW, days), "json", read=True)


def page_number(file_name) -> F.Column:
    """The page number in ``sales_<date>_<page>.json``; null for other names."""
    return F.regexp_extract(file_name, r"_(\d+)\.[^.]+$", 1).try_cast("int")


def file_stem(file_name) -> F.Column:
    """The file name without its last extension."""
    return F.regexp_replace(file_name, r"\.[^.]*$", "")


def checked_elements(files: DataFrame, schema: dict = SALE_SCHEMA) -> DataFrame:
    """One row per array element (position from 1), each with its failure reason and field values.

    A file whose document is not an array gives one row with position 0 and
    reason ``not_array``; a file holding ``[]`` gives one row with a null
    position so that it still counts as a file.
    """
    fields = fields_of(schema)
    parsed = files.select(
        "store_id", "sale_date", "file_name", page_number(F.col("file_name")).alias("page"),
        J.array_elements(J.parse(F.col("text"))).alias("elements"),
        F.from_json("text", "array<string>").alias("element_texts"),
    ).withColumn("is_array", F.col("elements").isNotNull())
    # Each element goes with its own text: a row that held the whole page would make memory grow with its square.
    exploded = parsed.select(
        "store_id", "sale_date", "file_name", "page", "is_array",
        F.posexplode_outer(F.when(F.col("is_array"), F.arrays_zip("elements", "element_texts"))).alias("pos", "item"))
    exploded = exploded.select("*", "item.elements", "item.element_texts")
    element, element_text = F.col("elements"), F.col("element_texts")
    position = (F.when(~F.coalesce("is_array", F.lit(False)), F.lit(0))
                .when(F.col("pos").isNotNull(), F.col("pos") + 1))
    reason = (F.when(~F.coalesce("is_array", F.lit(False)), F.lit("not_array"))
              .when(F.col("pos").isNotNull(), failure_reason(element, element_text, fields)))
    values = [F.when(F.col("pos").isNotNull(), field_value(f, element, element_text)).alias(f.name)
              for f in fields]
    return exploded.select("store_id", "sale_date", "file_name", "page", position.cast("int").alias("position"),
                           reason.alias("reason"), *values)


def raw_sales_read_of(files: DataFrame, schema: dict = SALE_SCHEMA) -> DataFrame:
    """Elements of the raw files under ``schema``: declared JSON types kept, anything else null."""
    fields = [f.name for f in fields_of(schema)]
    return (checked_elements(files, schema).filter(F.col("position").isNotNull())
            .select("store_id", "sale_date", "file_name", "position", *fields))


def quarantine_of(elements: DataFrame) -> DataFrame:
    """Every element (or whole page) that breaks the schema, with its first failed rule."""
    return (elements.filter(F.col("reason").isNotNull())
            .select("store_id", "sale_date", "page", "position", "reason"))


def list_zone_files(spark: SparkSession, root: str, zone: str, ext: str) -> DataFrame:
    """``store_id, sale_date, file_name`` of every ``*.<ext>`` file published in ``zone``; none is read."""
    return list_day_files(day_folders(spark, root, zone), ext).drop("text")
