"""Streams over split and repeated ride files, keyed upserts, document ids and payment partitions.

Ride ids, driver ids and JSON documents below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from quarry.operators.upsert import DuplicateKeyError, upsert_by_key
from quarry.plans import documents, payments
from quarry.plans.rides import driver_statistics_of
from quarry.sinks.tables import read_table, upsert_table
from quarry.streaming import rides as streams
from tests.compare import plan_text

RIDES = [("r1", "u1", "d1", 1.5, 3.0), ("r2", "u1", "d1", 2.25, 4.0), ("r3", "u2", "d2", None, 2.0),
         ("r4", "u2", None, 5.0, 6.0), ("r5", "u3", "d3", None, None), ("r6", "u3", "d2", 4.0, 8.0)]


def write_rides(spark, path, rows):
    spark.createDataFrame(rows, streams.RIDES_DDL).coalesce(1).write.parquet(path)


def test_driver_statistics_stream_equals_batch_across_restarts(spark, tmp_path):
    source, warehouse, ckpt = str(tmp_path / "in"), str(tmp_path / "wh"), str(tmp_path / "ckpt")
    parts = [[RIDES[0], RIDES[2]], [RIDES[1], RIDES[0], RIDES[3]], [RIDES[4], RIDES[5], RIDES[1]]]
    for i, part in enumerate(parts):
        write_rides(spark, f"{source}/part{i}", part)
        # A fresh query object each time: a restart from the same checkpoint.
        q = streams.start_driver_statistics_stream(spark, f"{source}/*", warehouse, ckpt,
                                                   trigger={"availableNow": True})
        q.awaitTermination()
    got = sorted(map(tuple, streams.read_statistics(spark, warehouse).collect()))
    assert got == [("d1", 3.75), ("d2", 4.0)]
    batch = sorted(map(tuple, driver_statistics_of(spark.createDataFrame(RIDES, streams.RIDES_DDL)).collect()))
    assert got == batch


def test_distinct_ride_stream_emits_each_ride_once(spark, tmp_path):
    source, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    for i, part in enumerate([RIDES[:3], RIDES[1:5], RIDES]):
        write_rides(spark, f"{source}/part{i}", part)
        q = streams.start_distinct_rides_stream(spark, f"{source}/*", out, ckpt, trigger={"availableNow": True})
        q.awaitTermination()
    got = sorted(map(tuple, spark.read.parquet(out).collect()), key=lambda r: r[0])
    assert got == sorted(RIDES, key=lambda r: r[0])


def test_batch_refresh_keeps_other_rows_and_is_repeatable(spark, tmp_path):
    warehouse = str(tmp_path / "wh")
    streams.ensure_tables(spark, warehouse)
    upsert_table(spark, streams.table_path(warehouse, "driver_statistics"), streams.STATISTICS_DDL,
                 spark.createDataFrame([("d9", 1.0), ("d1", 100.0)], streams.STATISTICS_DDL), ["driver_id"])
    rides = spark.createDataFrame(RIDES, streams.RIDES_DDL)
    first = sorted(map(tuple, streams.refresh_driver_statistics(spark, rides, warehouse).collect()))
    second = sorted(map(tuple, streams.refresh_driver_statistics(spark, rides, warehouse).collect()))
    assert first == second == [("d1", 3.75), ("d2", 4.0), ("d9", 1.0)]


def test_upsert_rejects_repeated_keys_and_leaves_table(spark, tmp_path):
    path = str(tmp_path / "t")
    upsert_table(spark, path, streams.STATISTICS_DDL, spark.createDataFrame([("a", 1.0)], streams.STATISTICS_DDL),
                 ["driver_id"])
    bad = spark.createDataFrame([("b", 1.0), ("b", 2.0)], streams.STATISTICS_DDL)
    with pytest.raises(DuplicateKeyError):
        upsert_table(spark, path, streams.STATISTICS_DDL, bad, ["driver_id"])
    assert [tuple(r) for r in read_table(spark, path, streams.STATISTICS_DDL).collect()] == [("a", 1.0)]
    with pytest.raises(DuplicateKeyError):
        upsert_by_key(spark.createDataFrame([("a", 1.0)], streams.STATISTICS_DDL), bad, ["driver_id"])


def test_upsert_laws(spark):
    target = spark.createDataFrame([("a", 1.0), ("b", 2.0)], streams.STATISTICS_DDL)
    updates = spark.createDataFrame([("b", 5.0), ("c", 3.0)], streams.STATISTICS_DDL)
    got = sorted(map(tuple, upsert_by_key(target, updates, ["driver_id"]).collect()))
    assert got == [("a", 1.0), ("b", 5.0), ("c", 3.0)]


DOC_DDL = "src_id bigint, given_ts timestamp_ntz, doc string"


def test_document_ids_dense_ordered_and_appended(spark, tmp_path):
    t0 = dt.datetime(2024, 1, 1)
    docs = [(i, None if i % 10 == 0 else t0 + dt.timedelta(minutes=i), '{"k": %d, "k": %d}' % (i, i + 1))
            for i in range(1, 201)]
    docs += [(500, None, "not json"), (501, t0, None), (7, t0, '{"k": 7}')]  # rejected rows and a repeated src_id
    table = str(tmp_path / "docs")
    first = spark.createDataFrame([d for d in docs if d[0] % 2 == 0], DOC_DDL)
    second = spark.createDataFrame([d for d in docs if d[0] % 2 == 1], DOC_DDL)
    _, rejected1 = documents.load_documents(spark, first, table, "2025-01-01 00:00:00")
    loaded, rejected2 = documents.load_documents(spark, second, table, "2025-01-01 00:00:00")
    rows = loaded.selectExpr("id", "src_id", "last_updated", "to_json(data) AS data").orderBy("id").collect()
    assert [r["id"] for r in rows] == list(range(1, len(rows) + 1))
    evens = [r for r in rows if r["src_id"] % 2 == 0]
    assert [r["src_id"] for r in evens] == sorted(r["src_id"] for r in evens)
    assert max(r["id"] for r in evens) == len(evens) < min(r["id"] for r in rows if r["src_id"] % 2 == 1)
    by_src = {r["src_id"]: r for r in rows if r["src_id"] != 7}
    assert by_src[10]["last_updated"] == dt.datetime(2025, 1, 1)
    assert by_src[11]["data"] == '{"k":12}'  # the last of a repeated key wins
    assert sorted(r["src_id"] for r in rejected1.collect() + rejected2.collect()) == [500, 501]


PAYMENT_DDL = ("payment_id bigint, customer_id bigint, staff_id int, rental_id bigint, amount decimal(12,2), "
               "payment_date timestamp_ntz")


def payment_rows():
    rows = []
    for i in range(1, 41):
        month = (i % 8) + 1  # months 1..8; month 8 lies outside the table
        rows.append((i, i % 5, 1, i, Decimal(i % 7 - 1), dt.datetime(2022, month, 1 + i % 27, 12)))
    return rows


def test_monthly_partitions_prune_and_restate(spark, tmp_path):
    pay = spark.createDataFrame(payment_rows(), PAYMENT_DDL)
    table = str(tmp_path / "payment_by_month")
    payments.write_monthly_partitions(pay, table)
    summary = {r["month"]: r["payments"] for r in payments.partition_summary(spark, table).collect()}
    assert sorted(summary) == payments.month_keys() and sum(summary.values()) == 35
    assert payments.payments_outside_partitions_of(pay).count() == 5

    in_range = payments.read_payments_in_range(spark, table, "2022-03-10 00:00:00", "2022-04-20 00:00:00")
    plan = plan_text(in_range)
    assert "PartitionFilters" in plan and "month" in plan.split("PartitionFilters")[1].split("\n")[0]
    expected = [r for r in payment_rows() if dt.datetime(2022, 3, 10) <= r[5] < dt.datetime(2022, 4, 20)]
    assert sorted(r["payment_id"] for r in in_range.collect()) == sorted(r[0] for r in expected)

    march = pay.filter("date_format(payment_date, 'yyyy_MM') = '2022_03' AND amount > 0")
    payments.replace_month(spark, table, "2022_03", march)
    payments.replace_month(spark, table, "2022_03", march)
    after = {r["month"]: r["payments"] for r in payments.partition_summary(spark, table).collect()}
    assert after["2022_03"] == march.count() and all(after[m] == summary[m] for m in after if m != "2022_03")
    with pytest.raises(ValueError):
        payments.replace_month(spark, table, "2022_03", pay)  # rows of other months: refused, nothing changed
    assert {r["month"]: r["payments"] for r in payments.partition_summary(spark, table).collect()} == after

    from pyspark.sql import functions as F
    failing = march.withColumn("amount", F.when(F.col("payment_id") > 0, F.raise_error("write failed"))
                               .otherwise(F.col("amount")).cast("decimal(12,2)"))
    with pytest.raises(Exception, match="write failed"):
        payments.replace_month(spark, table, "2022_03", failing)
    assert {r["month"]: r["payments"] for r in payments.partition_summary(spark, table).collect()} == after
