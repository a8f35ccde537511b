"""Keyed upsert: replace rows by key, add new keys, keep every other row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    """Raised when the update set repeats a key."""


def assert_unique_keys(df: DataFrame, keys: Sequence[str]) -> None:
    """Fail when two rows of ``df`` share a key.

    A grouped count with a map-side partial aggregate; only the first
    offending key comes back to the driver.
    """
    dup = df.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).collect()
    if dup:
        shown = {k: dup[0][k] for k in keys}
        raise DuplicateKeyError(f"update set repeats key {shown}")


def upsert_by_key(target: DataFrame, updates: DataFrame, keys: Sequence[str],
                  check_unique: bool = True) -> DataFrame:
    """Every row of ``updates`` plus the rows of ``target`` whose key is not in ``updates``.

    Written as ``left_anti`` + ``union``: one shuffle of both sides on the key
    (or none when ``updates`` is small enough for a broadcast), no row of the
    target moves through the driver.
    """
    keys = list(keys)
    if check_unique:
        assert_unique_keys(updates, keys)
    kept = target.join(updates.select(*keys), on=keys, how="left_anti")
    return updates.unionByName(kept.select(*updates.columns))
