"""Keyed Parquet tables in buckets, of which an upsert rewrites only those that it touches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.upsert import assert_unique_keys, upsert_by_key
from quarry.session import work_dir
from quarry.sinks import parts

BUCKETS = 16


def ensure_table(spark: SparkSession, path: str, ddl: str) -> None:
    """Create an empty table at ``path`` unless there is one; its rows are kept."""
    if not parts.is_table(path):
        parts.write_parts(spark.createDataFrame([], f"{ddl}, bucket string"), path, "bucket")


def read_table(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    return parts.read_parts(spark, path, ddl, "bucket").drop("bucket")


def upsert_table(spark: SparkSession, path: str, ddl: str, updates: DataFrame, keys: Sequence[str],
                 not_null: Sequence[str] = (), buckets: int = BUCKETS) -> None:
    """Replace rows of the table at ``path`` by key from ``updates``, keep all other rows.

    Rows lie in ``buckets`` by a hash of their key. Only the buckets of the updated keys
    are read and written again, and all of them come into force at once; choose more
    buckets for a larger table and keep to the number, which each bucket's name holds.
    Fails, leaving the table unchanged, when ``updates`` repeats a key or holds a null in
    a ``not_null`` column.
    """
    columns = [c.strip().split(" ")[0].strip("`") for c in ddl.split(",")]
    stored = f"{work_dir(spark, 'updates')}/rows"
    bucket = F.concat(F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("string"), F.lit(f"-of-{buckets}"))
    updates.select(*columns).withColumn("bucket", bucket).write.parquet(stored)
    updates = spark.read.schema(f"{ddl}, bucket string").parquet(stored)
    assert_unique_keys(updates, keys)
    for column in not_null:
        if updates.filter(F.col(column).isNull()).limit(1).collect():
            raise ValueError(f"null {column} in the update set")
    touched = [r[0] for r in updates.select("bucket").distinct().collect()]
    if any(not name.endswith(f"-of-{buckets}") for name in parts.table_parts(spark, path, "bucket")):
        raise ValueError(f"the table at {path} has another number of buckets than {buckets}")
    current = parts.read_parts(spark, path, ddl, "bucket", touched)
    merged = upsert_by_key(current, updates, keys, check_unique=False)
    parts.write_parts(merged.repartition("bucket"), path, "bucket", touched)
