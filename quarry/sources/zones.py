"""Layout of the sales zones: one tree per store, one folder per day and run.

``<root>/store_<store_id>/raw/sales/<sale_date>/<run>/sales_<sale_date>_<page>.json``
``<root>/store_<store_id>/stg/sales/<sale_date>/<run>/sales_<sale_date>_<page>.avro``

Which run counts for a day is said by the zone's listing, ``<root>/_listings-<zone>/``
(:mod:`quarry.sinks.parts`). A day that isn't listed is read from its own folder, where
other jobs may have put its files.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column
from pyspark.sql import functions as F

RAW = "raw"
STG = "stg"


def day_dir(root: str, zone: str, store_id, sale_date: str, run: str | None = None) -> str:
    day = f"{root.rstrip('/')}/store_{store_id}/{zone}/sales/{sale_date}"
    return f"{day}/{run}" if run else day


def day_dir_col(root: str, zone: str, run: Column) -> Column:
    """:func:`day_dir` as a column expression over ``store_id`` and ``sale_date``; ``run`` may be null."""
    day = F.concat(F.lit(f"{root.rstrip('/')}/store_"), F.col("store_id").cast("string"), F.lit(f"/{zone}/sales/"), F.col("sale_date"))
    return F.concat_ws("/", day, run)


def listings(root: str, zone: str) -> str:
    return f"{root.rstrip('/')}/_listings-{zone}"


def page_file_name(sale_date: str, page: int, ext: str) -> str:
    return f"sales_{sale_date}_{page}.{ext}"


def page_file_col(ext: str) -> Column:
    return F.concat(F.lit("sales_"), F.col("sale_date"), F.lit("_"), F.col("page").cast("string"), F.lit(f".{ext}"))


def path_parts(path: Column, zone: str) -> dict[str, Column]:
    """``store_id``, ``sale_date`` and ``file_name`` recovered from a file's full path."""
    pattern = rf"/store_(-?\d+)/{zone}/sales/([^/]+)/(?:[^/]+/)?([^/]+)$"
    return {
        "store_id": F.regexp_extract(path, pattern, 1).cast("bigint"),
        "sale_date": F.regexp_extract(path, pattern, 2),
        "file_name": F.regexp_extract(path, pattern, 3),
    }


def check_roots(raw_root: str | None, stg_root: str | None) -> None:
    """Both roots given, and neither inside the other unless they are the same tree."""
    if not raw_root:
        raise ValueError("missing raw zone root")
    if not stg_root:
        raise ValueError("missing staging zone root")
    a = posixpath.normpath(raw_root.rstrip("/"))
    b = posixpath.normpath(stg_root.rstrip("/"))
    if a != b and (a.startswith(b + "/") or b.startswith(a + "/")):
        raise ValueError(f"raw and staging roots overlap: {raw_root} and {stg_root}")
