"""Jobs stopped between two file operations, tables kept as folders, and text edge cases.

All rows, JSON texts and words below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import shutil
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from quarry.functions import json as J
from quarry.functions.dates import format_iso_local, parse_iso_local
from quarry.functions.text import has_term, token_set
from quarry.plans import payments, sales
from quarry.plans.rides import ride_envelope_of
from quarry.sinks import parts
from quarry.sinks.tables import read_table, upsert_table
from quarry.streaming import rides as streams


class Killed(BaseException):
    pass


def killed_at_every_step(monkeypatch, job, check):
    """Run ``job`` killed before its first write, its second, and so on, and ``check`` what readers see.

    Each write is also killed just before the last file that marks it complete. Returns the number of kills.
    """
    write, kills = DataFrameWriter.parquet, 0
    while True:
        left = [kills]

        def parquet(self, path, *args, **options):
            if left[0] == 0:
                raise Killed
            write(self, path, *args, **options)
            if left[0] == 1:
                os.remove(os.path.join(path.removeprefix("file:"), "_SUCCESS"))
                raise Killed
            left[0] -= 2

        monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
        try:
            job()
            return kills
        except Killed:
            kills += 1
        finally:
            monkeypatch.setattr(DataFrameWriter, "parquet", write)
        check()


def test_a_killed_upsert_leaves_the_old_table(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "totals")
    frame = lambda *rows: spark.createDataFrame(rows, streams.STATISTICS_DDL)
    rows = lambda: sorted(map(tuple, read_table(spark, path, streams.STATISTICS_DDL).collect()))
    upsert_table(spark, path, streams.STATISTICS_DDL, frame(("d1", 1.0), ("d2", 2.0)), ["driver_id"])

    def old_table():
        assert rows() == [("d1", 1.0), ("d2", 2.0)]

    job = lambda: upsert_table(spark, path, streams.STATISTICS_DDL, frame(("d2", 5.0), ("d3", 3.0)), ["driver_id"])
    assert killed_at_every_step(monkeypatch, job, old_table) == 6
    assert rows() == [("d1", 1.0), ("d2", 5.0), ("d3", 3.0)]


def test_an_upsert_rewrites_only_the_buckets_it_touches(spark, tmp_path):
    path = str(tmp_path / "totals")
    upsert_table(spark, path, streams.STATISTICS_DDL,
                 spark.range(1000).selectExpr("concat('d', id) AS driver_id", "1.0D AS total_distance"), ["driver_id"], buckets=100)
    before = parts.table_parts(spark, path, "bucket")
    upsert_table(spark, path, streams.STATISTICS_DDL, spark.createDataFrame([("d7", 2.0)], streams.STATISTICS_DDL), ["driver_id"], buckets=100)
    after = parts.table_parts(spark, path, "bucket")
    assert len(before) == 100 and sum(before[name] != run for name, run in after.items()) == 1
    total = read_table(spark, path, streams.STATISTICS_DDL).selectExpr("count(*)", "sum(total_distance)").first()
    assert tuple(total) == (1000, 1001.0)
    with pytest.raises(ValueError, match="another number of buckets"):
        upsert_table(spark, path, streams.STATISTICS_DDL, spark.createDataFrame([("d7", 2.0)], streams.STATISTICS_DDL), ["driver_id"])


def test_a_killed_restatement_leaves_every_month(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "payments")
    rows = [(i, 1, 1, i, Decimal(i), dt.datetime(2022, 1 + i % 7, 3)) for i in range(1, 15)]
    frame = spark.createDataFrame(rows, payments.PAYMENT_DDL)
    payments.write_monthly_partitions(frame, table)
    count = lambda: {r["month"]: r["payments"] for r in payments.partition_summary(spark, table).collect()}
    before = count()

    def old_months():
        assert count() == before and set(before.values()) == {2}

    march = frame.filter("payment_date = '2022-03-03' AND amount > 2")
    assert killed_at_every_step(monkeypatch, lambda: payments.replace_month(spark, table, "2022_03", march), old_months) == 4
    assert count() == before | {"2022_03": 1}


def test_a_killed_extraction_or_staging_loses_no_record(spark, tmp_path, monkeypatch):
    root, page = str(tmp_path / "zone"), '[{"client": "Ida Quill", "purchase_date": "d", "product": "%s", "price": 5}]'
    answers = lambda product: spark.createDataFrame([(1, "2022-08-09", 1, 200, page % product)], "store_id long, sale_date string, page int, status int, body string")
    products = lambda: [r["product"] for r in sales.read_staged(spark, root).collect()]
    sales.daily_run(spark, answers("lamp"), root, "token").count()

    def old_or_new():
        assert products() == ["lamp"]
        sales.stage_sales(spark, root, root)
        assert products() == ["lamp"]

    extract = lambda: sales.extract_sales(spark, answers("rug"), root, "token")
    assert killed_at_every_step(monkeypatch, extract, old_or_new) == 4

    def old():
        assert products() == ["lamp"]

    assert killed_at_every_step(monkeypatch, lambda: sales.stage_sales(spark, root, root), old) == 8
    assert products() == ["rug"]


def test_streams_read_a_table_kept_as_one_file_or_as_a_folder(spark, tmp_path):
    rides = spark.createDataFrame([("r1", "u", "d1", 1.5, 2.0), ("r2", "u", "d1", 2.0, 3.0), ("r1", "u", "d1", 1.5, 2.0)],
                                  streams.RIDES_DDL)
    folder, single = tmp_path / "folder", tmp_path / "single"
    rides.repartition(3).write.parquet(str(folder / "rides.parquet"))
    rides.coalesce(1).write.parquet(str(tmp_path / "parts"))
    os.makedirs(single)
    part = next(p for p in os.listdir(tmp_path / "parts") if p.endswith(".parquet"))
    shutil.copy(tmp_path / "parts" / part, single / "rides.parquet")
    for root in (folder, single):
        assert [tuple(r) for r in streams.stream_driver_totals(spark, str(root)).collect()] == [("d1", 3.5)]
        assert streams.stream_ride_dedup(spark, str(root)).count() == 2


def test_an_empty_payment_table_has_every_month(spark, tmp_path):
    table = str(tmp_path / "payments")
    payments.write_monthly_partitions(spark.createDataFrame([], payments.PAYMENT_DDL), table)
    assert [r["payments"] for r in payments.partition_summary(spark, table).collect()] == [0] * 7


def test_text_after_a_json_value_makes_it_invalid(spark):
    texts = ["[1]", ' {"a": null} ', "null", "[1] x", "[1] [2]", '{"a":1}}', "1,2", "1]", '1,"w":2', "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(J.parse(F.col("t")).isNotNull()).collect()
    assert [r[0] for r in rows] == [True] * 3 + [False] * 8


def test_search_and_index_agree(spark):
    texts = ["red-widget", "İstanbul", "ΟΔΟΣ ΑΣ'Α", "Red Widget9", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    for term in ("red", "widget", "red-widget", "İstanbul", "οδος", "ας", "widget9", "two words"):
        got = rows.select(has_term("t", term), F.array_contains(token_set("t"), term.lower())).collect()
        assert all(a == b for a, b in got), term


def test_iso_text_does_not_depend_on_the_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    texts = ["2024-03-10T02:30:00", "2024-03-10T02:30:00.000120", "2024-01-01T00:00:00.500000"]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.createDataFrame([(t,) for t in texts], "t string").select(format_iso_local(parse_iso_local("t")))
        assert [r[0] for r in rows.collect()] == texts
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_ride_envelope_keeps_rides_with_unknown_people(spark):
    rides = spark.createDataFrame([("r1", "u1", None, 1.0, 2.0), ("r2", "gone", "d1", 1.0, 2.0),
                                   ("r2", "gone", "d1", 1.0, 2.0)], streams.RIDES_DDL)
    drivers = spark.createDataFrame([("d1", "Ana", "Roe", "c1", None, None)], streams.DRIVERS_DDL)
    riders = spark.createDataFrame([("u1", "Ben", "Orr", False)], streams.USERS_DDL)
    got = {r["ride_uuid"]: (r["driver"] and r["driver"]["name"], r["user"] and r["user"]["name"])
           for r in ride_envelope_of(rides, drivers, riders).collect()}
    assert got == {"r1": (None, "Ben"), "r2": ("Ana", None)}
