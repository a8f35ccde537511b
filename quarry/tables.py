"""Access to a folder of Parquet tables, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class TableSet:
    """Lazily reads ``<root>/<name>.parquet`` tables.

    Reads are plain ``spark.read.parquet`` scans, so filters and column
    selections made later reach the Parquet reader (pushed filters, pruned
    read schema).
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def feed(self, name: str) -> str:
        """The table as the source of a file stream.

        A stream watches a folder or a pattern. The pattern matches this table
        alone, whether it is one file or a folder of part files.
        """
        return f"{self.root}/{{{name}.parquet}}"

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.read(name)
