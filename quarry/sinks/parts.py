"""Publishing parts of a zone or table through one listing that readers follow.

New data always goes to folders of its own run, so nothing that a reader may hold is
ever changed. A listing then says which run each part (a day, a month, a bucket of
keys) is to be read from. Spark marks a listing complete by one last file, its
``_SUCCESS``; readers take the newest complete listing. A job that is killed before
leaves the old data in force, one that is killed after the new, for all its parts at
once. Only new files are written and none is renamed by this library, so object
stores will do.

Folders that the newest listing no longer names are left to the owner's retention
policy. One writer per zone or table is assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources import storage


def new_run() -> str:
    return uuid.uuid4().hex[:16]


def newest_listing(listings: str) -> str | None:
    """The newest complete listing in this folder."""
    for name in reversed(storage.list_dirs(listings)):
        if storage.exists(f"{listings}/{name}/_SUCCESS"):
            return name
    return None


def listed(spark: SparkSession, listings: str, keys_ddl: str) -> DataFrame:
    """``(<keys>, run)`` of all published parts."""
    name, ddl = newest_listing(listings), f"{keys_ddl}, run string"
    return spark.read.schema(ddl).parquet(f"{listings}/{name}") if name else spark.createDataFrame([], ddl)


def publish(spark: SparkSession, listings: str, keys_ddl: str, changed: DataFrame) -> None:
    """Put ``changed(<keys>, run)`` in force at once; a null run takes a part away, other parts stay.

    ``changed`` is read twice, so pass stored or small rows.
    """
    name = newest_listing(listings)
    keys = [c.split()[0] for c in keys_ddl.split(",")]
    changed = changed.select(*keys, "run")
    kept = listed(spark, listings, keys_ddl).join(changed, keys, "left_anti") if name else None
    rows = changed.where(F.col("run").isNotNull())
    number = int(name.split("-")[0]) + 1 if name else 0
    (rows.unionByName(kept) if kept else rows).repartition(*keys).write.parquet(f"{listings}/{number:012d}-{new_run()}")


# ---------------------------------------------------------------------------
# tables stored as ``<table>/run=<run>/<column>=<value>/``


def _listings(table: str) -> str:
    return f"{table.rstrip('/')}/_listings"


def is_table(table: str) -> bool:
    return newest_listing(_listings(table)) is not None


def table_parts(spark: SparkSession, table: str, column: str) -> dict[str, str]:
    """The run that holds each part: a few rows, however large the parts."""
    return {part: run for part, run in listed(spark, _listings(table), f"{column} string").collect() if not part.startswith("_")}


def table_note(spark: SparkSession, table: str, column: str, name: str) -> str | None:
    """The text that :func:`write_parts` listed under this name."""
    rows = listed(spark, _listings(table), f"{column} string").where(F.col(column) == name).collect()
    return rows[0]["run"] if rows else None


def read_parts(spark: SparkSession, table: str, ddl: str, column: str, values: Sequence[str] | None = None) -> DataFrame:
    """The rows of these parts (default: all) with the text ``column`` that names their part."""
    root = table.rstrip("/")
    paths = [f"{root}/run={run}/{column}={value}" for value, run in table_parts(spark, table, column).items()
             if values is None or value in values]
    if not paths:
        return spark.createDataFrame([], f"{ddl}, {column} string")
    return spark.read.schema(f"{ddl}, run string, {column} string").option("basePath", root).parquet(*paths).drop("run")


def write_parts(rows: DataFrame, table: str, column: str, values: Sequence[str] | None = None,
                notes: Mapping[str, str] | None = None) -> None:
    """Replace the parts ``values`` (default: all there are) by ``rows``, whose ``column`` names their part.

    ``notes`` are short texts about the table, such as how far its source has been read. Their
    names start with ``_``; they come into force together with the rows.
    """
    spark, root, run = rows.sparkSession, table.rstrip("/"), new_run()
    rows.write.partitionBy(column).parquet(f"{root}/run={run}")
    written = {name.split("=", 1)[1] for name in storage.list_dirs(f"{root}/run={run}") if name.startswith(f"{column}=")}
    replaced = set(table_parts(spark, table, column)) if values is None else set(values)
    changed = [(v, run if v in written else None) for v in sorted(written | replaced)] + list((notes or {}).items())
    publish(spark, _listings(table), f"{column} string", spark.createDataFrame(changed, f"{column} string, run string"))
