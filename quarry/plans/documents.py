"""Bulk loads of JSON documents into tables with identity ids.

A document table has ``id INT`` (1, 2, 3, ... with no gaps, never reused),
``last_updated TIMESTAMP_NTZ`` (the document's own time, or the load time when
it has none), ``src_id`` (the source's key) and a parsed JSON value column
(VARIANT). The same loader serves every table of that shape; only the value
column's name differs.

Ids follow the order ``(src_id, given time with nulls first, JSON text)``.
They are assigned in parallel (:func:`quarry.operators.identity.assign_dense_ids`)
and an append continues from the table's current maximum.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import json as J
from quarry.operators.identity import assign_dense_ids
from quarry.session import apply_runtime_settings
from quarry.sources import storage

DOCUMENT_COLUMNS = ["src_id", "given_ts", "doc"]


def parse_documents(docs: DataFrame, load_time: str, value_column: str = "data") -> tuple[DataFrame, DataFrame]:
    """Split ``src_id, given_ts, doc`` rows into parsed documents and rejected ``src_id``s.

    Rejected: a null ``doc`` or one that is not valid JSON. A repeated object
    key keeps its last value.
    """
    parsed = docs.select(*DOCUMENT_COLUMNS).withColumn("__value", J.parse(F.col("doc")))
    rejected = parsed.filter(F.col("__value").isNull()).select(
        "src_id", F.when(F.col("doc").isNull(), F.lit("null_document")).otherwise(F.lit("invalid_json"))
        .alias("reason"))
    loaded = parsed.filter(F.col("__value").isNotNull()).select(
        "src_id", "given_ts", "doc",
        F.coalesce(F.col("given_ts"), F.lit(load_time).cast("timestamp_ntz")).alias("last_updated"),
        F.col("__value").alias(value_column))
    return loaded, rejected


def read_documents(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The document table without its batch folders' names; None before the first batch."""
    if not any(name.startswith("batch=") for name in storage.list_dirs(table_path)):
        return None
    return spark.read.parquet(table_path).drop("batch")


def current_max_id(spark: SparkSession, table_path: str) -> int:
    table = read_documents(spark, table_path)
    return 0 if table is None else int(table.agg(F.max("id")).collect()[0][0] or 0)


def load_documents(spark: SparkSession, docs: DataFrame, table_path: str, load_time: str,
                   value_column: str = "data") -> tuple[DataFrame, DataFrame]:
    """Append ``docs`` to the document table at ``table_path`` (created when absent).

    Returns ``(table, rejected)``: the whole table after the load and the
    rejected source rows. Existing rows are never renumbered; new ids start
    after the current maximum. A batch is written to a hidden folder and
    published by one rename, so a killed load leaves all of it or nothing.
    """
    apply_runtime_settings(spark)
    loaded, rejected = parse_documents(docs, load_time, value_column)
    start = current_max_id(spark, table_path) + 1
    order = [F.col("src_id").asc(), F.col("given_ts").asc_nulls_first(), F.col("doc").asc()]
    numbered = assign_dense_ids(loaded, order, id_col="id", start=start, id_type="int")
    rows = numbered.select("id", "src_id", "last_updated", value_column)
    staging = storage.join(table_path, f"_append-{uuid.uuid4().hex[:12]}")
    rows.write.mode("errorifexists").parquet(staging)
    storage.move(staging, storage.join(table_path, f"batch={start}-{uuid.uuid4().hex[:12]}"))
    return read_documents(spark, table_path), rejected
