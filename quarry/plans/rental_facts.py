"""A reporting table of rentals, loaded in increments.

Each run reads the rentals and payments that are new since the last one and rewrites only
the months whose facts they change. Payments whose rental hasn't arrived wait in a part of
their own. How far the sources have been read is noted in the table's listing, which puts
facts, waiting payments and that note in force at once: a run that fails leaves all three
as they were, and one that is repeated finds nothing new.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import work_dir
from quarry.sinks import parts
from quarry.tables import TableSet

MONTH = "rental_month"
RENTAL_DDL = "customer_id bigint, store_id int, film_id bigint, category_name string, rental_hours double"
FACT_DDL = f"rental_id bigint, {RENTAL_DDL}, payments bigint, revenue decimal(22,2), loaded_run int"
COLUMNS = ["rental_id", "customer_id", MONTH, "store_id", "film_id", "category_name", "rental_hours", "payments", "revenue", "loaded_run"]
RENTAL_COLUMNS = COLUMNS[1:7]
WAITING = "waiting"
PROGRESS = "_progress"
RUN_TIMES = ("2022-07-01 00:00:00", "2022-07-15 00:00:00", None)


def described_rentals(rental: DataFrame, inventory: DataFrame, film: DataFrame, category: DataFrame) -> DataFrame:
    """Rentals with their copy's store and film and that film's category; null where one isn't found."""
    films = film.join(category.select("category_id", F.col("name").alias("category_name")), "category_id", "left").select("film_id", "category_name")
    copies = inventory.select("inventory_id", "store_id", "film_id").join(films, "film_id", "left")
    hours = F.timestamp_diff("MICROSECOND", "rental_date", "return_date") / F.lit(3.6e9)
    return rental.withColumn("rental_hours", hours).withColumn(MONTH, F.date_format("rental_date", "yyyy-MM")).join(
        copies, "inventory_id", "left").select("rental_id", *RENTAL_COLUMNS)


def read_facts(spark: SparkSession, table: str) -> DataFrame:
    """One row per rental loaded so far."""
    months = [m for m in parts.table_parts(spark, table, MONTH) if m != WAITING]
    return parts.read_parts(spark, table, FACT_DDL, MONTH, months).select(*COLUMNS)


def load_new_facts(spark: SparkSession, table: str, rental: DataFrame, payment: DataFrame, inventory: DataFrame,
                   film: DataFrame, category: DataFrame, before: str | None = None) -> DataFrame:
    """Load the rentals last updated, and the payments made, since the last run and ``before`` a time (default: all).

    A rental that was updated after it was loaded takes the place of its fact and keeps
    its payments; its ``rental_date`` must stay. Sources must not gain rows that are older
    than what was read. Returns the run's number, the facts added and the facts changed.
    """
    run, seen = (parts.table_note(spark, table, MONTH, PROGRESS) or "0 ").split(" ", 1)
    run = int(run) + 1

    def unseen(at: str) -> Column:
        old = F.col(at) >= F.lit(seen).cast("timestamp_ntz") if seen else F.lit(True)
        return old if before is None else old & (F.col(at) < F.lit(before).cast("timestamp_ntz"))

    rental, payment = rental.where(unseen("last_update")), payment.where(unseen("payment_date"))
    newest = rental.select(F.max("last_update").alias("at")).union(payment.select(F.max("payment_date"))).agg(F.max("at")).first()[0]
    if newest is None:
        return spark.createDataFrame([(run, 0, 0)], "run int, added bigint, changed bigint")
    upto = before or str(newest + dt.timedelta(microseconds=1))

    zero = F.lit(0).cast("decimal(22,2)")
    arrived = described_rentals(rental, inventory, film, category).select(
        *COLUMNS[:7], F.lit(0).cast("bigint").alias("payments"), zero.alias("revenue"), F.lit(run).alias("loaded_run"))
    paid = payment.groupBy("rental_id").agg(F.count("*").alias("payments"), F.sum("amount").cast("decimal(22,2)").alias("revenue"),
                                            F.lit(run).alias("loaded_run"))
    waiting = parts.read_parts(spark, table, FACT_DDL, MONTH, [WAITING]).select("rental_id", "payments", "revenue", "loaded_run")
    path = work_dir(spark, "facts")
    arrived.unionByName(paid.unionByName(waiting), allowMissingColumns=True).write.parquet(f"{path}/new")
    new = spark.read.parquet(f"{path}/new")

    changed = read_facts(spark, table).select("rental_id", MONTH).join(new, "rental_id", "left_semi").select(MONTH)
    months = [r[0] for r in changed.union(new.select(MONTH).where(F.col(MONTH).isNotNull())).distinct().collect()]
    current = parts.read_parts(spark, table, FACT_DDL, MONTH, [m for m in months if m != WAITING])
    # The latest version of the rental itself, with the payments of all rows.
    version = F.when(F.col(MONTH).isNotNull(), F.col("loaded_run"))
    merged = current.withColumn("loaded", F.lit(True)).unionByName(new.withColumn("loaded", F.lit(False))).groupBy("rental_id").agg(
        F.max_by(F.struct(*RENTAL_COLUMNS), version).alias("r"), F.sum("payments").alias("payments"),
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"), F.max("loaded_run").alias("loaded_run"), F.max("loaded").alias("loaded"))
    merged.select("rental_id", "r.*", "payments", "revenue", "loaded_run", "loaded").write.parquet(f"{path}/merged")
    merged = spark.read.parquet(f"{path}/merged")

    rows = merged.select(*COLUMNS).withColumn(MONTH, F.coalesce(MONTH, F.lit(WAITING)))
    parts.write_parts(rows, table, MONTH, [*months, WAITING], {PROGRESS: f"{run} {upto}"})
    touched = merged.where((F.col("loaded_run") == run) & F.col(MONTH).isNotNull())
    return touched.agg(F.lit(run).alias("run"), F.count(F.when(~F.col("loaded"), 1)).alias("added"),
                       F.count(F.when(F.col("loaded"), 1)).alias("changed"))


def rental_fact_load(spark: SparkSession, tables_dir: str, run_times: tuple = RUN_TIMES) -> DataFrame:
    """Load the facts as the sources stood at three times; returns the table."""
    t, table = TableSet(spark, tables_dir), f"{work_dir(spark, 'rental-facts')}/facts"
    for before in run_times:
        load_new_facts(spark, table, t.rental, t.payment, t.inventory, t.film, t.category, before)
    return read_facts(spark, table)


RENTAL_FACT_LOAD_SQL = """
WITH seen AS (
  SELECT rental_id, last_update AS seen_at, 0 AS payments, 0 AS amount FROM rental
  UNION ALL SELECT rental_id, payment_date, 1, amount FROM payment),
paid AS (
  SELECT rental_id, sum(payments)::bigint AS payments, sum(amount)::decimal(22,2) AS revenue,
         max(CASE WHEN seen_at < TIMESTAMP '2022-07-01' THEN 1 WHEN seen_at < TIMESTAMP '2022-07-15' THEN 2 ELSE 3 END) AS loaded_run
  FROM seen GROUP BY rental_id)
SELECT rental_id, r.customer_id, strftime(rental_date, '%Y-%m') AS rental_month, store_id, i.film_id, c.name AS category_name,
       (epoch_us(return_date) - epoch_us(rental_date)) / 3.6e9 AS rental_hours, payments, revenue, loaded_run
FROM rental r JOIN paid USING (rental_id) LEFT JOIN inventory i USING (inventory_id)
LEFT JOIN film f ON f.film_id = i.film_id LEFT JOIN category c ON c.category_id = f.category_id
"""
