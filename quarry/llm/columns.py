"""Documents with all columns but the text in one struct, so that none can clash with a computed one."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def set_aside(docs: DataFrame) -> DataFrame:
    """``(rest, text)``: the struct ``rest`` holds every other column of ``docs``."""
    return docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("rest"), F.col("text").cast("string").alias("text"))


def brought_back(columns: Iterable[str]) -> list[Column]:
    """These columns of the documents, taken from a frame with ``rest`` and ``text``."""
    return [F.col("text") if c == "text" else F.col("rest")[c].alias(c) for c in columns]
