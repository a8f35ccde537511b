"""Payment reports and the month-partitioned payment table.

The table keeps a folder ``month=YYYY_MM`` for each month of a fixed span
(January to July 2022 by default). Rows outside the span are never written;
:func:`payments_outside_partitions_of` lists them. A date-range read adds the
matching ``month`` bounds to its filter so that Spark prunes the folders it
does not need (``PartitionFilters`` in the plan) on top of the pushed
``payment_date`` filter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sinks import parts
from quarry.sources import storage
from quarry.tables import TableSet

MONEY = "decimal(22,2)"
PAYMENT_DDL = ("payment_id bigint, customer_id bigint, staff_id int, rental_id bigint, amount decimal(12,2), "
               "payment_date timestamp_ntz")
PAYMENT_COLUMNS = ["payment_id", "customer_id", "staff_id", "rental_id", "amount", "payment_date"]

# The table's partitions: the seven months January to July 2022.
FIRST_MONTH = dt.date(2022, 1, 1)
END_MONTH = dt.date(2022, 8, 1)  # exclusive


def month_keys(first: dt.date = FIRST_MONTH, end: dt.date = END_MONTH) -> list[str]:
    """``YYYY_MM`` for every month from ``first`` up to (not including) ``end``."""
    keys, y, m = [], first.year, first.month
    while dt.date(y, m, 1) < end:
        keys.append(f"{y:04d}_{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return keys


def _in_span(first: dt.date, end: dt.date):
    ts = F.col("payment_date")
    return (ts >= F.lit(first.isoformat()).cast("timestamp_ntz")) & (ts < F.lit(end.isoformat()).cast("timestamp_ntz"))


def month_key(ts) -> F.Column:
    return F.date_format(ts, "yyyy_MM")


# ---------------------------------------------------------------------------
# writing and reading the partitioned table


def write_monthly_partitions(payment: DataFrame, table_path: str, first: dt.date = FIRST_MONTH,
                             end: dt.date = END_MONTH) -> None:
    """Write the payments inside ``[first, end)`` to ``table_path``, partitioned by month.

    Rows are shuffled on (month, a hash of ``payment_id`` modulo a salt), so
    every month is spread over several writer tasks (a large month is never
    funnelled into one) while each task writes one file into one month,
    instead of every input task writing a small file into every month. All
    months come into force at once.
    """
    months = len(month_keys(first, end))
    salts = max(1, -(-int(payment.sparkSession.conf.get("spark.sql.shuffle.partitions")) // months))
    rows = (payment.filter(_in_span(first, end)).select(*PAYMENT_COLUMNS)
            .withColumn("month", month_key(F.col("payment_date")))
            .repartition(months * salts, "month", F.pmod(F.xxhash64("payment_id"), F.lit(salts)))
            .sortWithinPartitions("month"))
    parts.write_parts(rows, table_path, "month")


def stored_payments(spark: SparkSession, table_path: str) -> DataFrame:
    """The partitioned table with its ``month``; no rows when no payment is stored."""
    return parts.read_parts(spark, table_path, PAYMENT_DDL, "month")


def payments_outside_partitions_of(payment: DataFrame, first: dt.date = FIRST_MONTH,
                                   end: dt.date = END_MONTH) -> DataFrame:
    """Payments whose date falls outside ``[first, end)``, all columns unchanged."""
    return payment.filter(~_in_span(first, end) | F.col("payment_date").isNull()).select(*PAYMENT_COLUMNS)


def read_payments_in_range(spark: SparkSession, table_path: str, start: str, end: str) -> DataFrame:
    """Stored payments with ``start <= payment_date < end`` (timestamps, half-open).

    Only the month folders the range overlaps are listed and read.
    """
    start_ts = dt.datetime.fromisoformat(start)
    last_ts = dt.datetime.fromisoformat(end) - dt.timedelta(microseconds=1)
    table = stored_payments(spark, table_path)
    return (table.filter((F.col("month") >= start_ts.strftime("%Y_%m")) & (F.col("month") <= last_ts.strftime("%Y_%m")))
            .filter((F.col("payment_date") >= F.lit(start).cast("timestamp_ntz"))
                    & (F.col("payment_date") < F.lit(end).cast("timestamp_ntz")))
            .select(*PAYMENT_COLUMNS))


def replace_month(spark: SparkSession, table_path: str, month: str, rows: DataFrame) -> None:
    """Restate one month: the partition ends up holding exactly ``rows``.

    The new rows are written beside the old ones and then take their place in the
    table's listing: a failed or killed rewrite leaves the old month in place, other
    months are never touched, and empty ``rows`` leave an empty month.
    """
    outside = rows.filter(month_key(F.col("payment_date")) != F.lit(month)).limit(1).collect()
    if outside:
        raise ValueError(f"row outside month {month}: {outside[0]}")
    parts.write_parts(rows.select(*PAYMENT_COLUMNS).withColumn("month", F.lit(month)), table_path, "month", [month])


def partition_summary(spark: SparkSession, table_path: str, months: list[str] | None = None) -> DataFrame:
    """One row per partition month: rows stored and their total amount (0 for an empty month)."""
    months = months or month_keys()
    stored = (stored_payments(spark, table_path)
              .groupBy("month").agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount")))
    spine = spark.createDataFrame([(m,) for m in months], "month string")
    return (spine.join(stored, "month", "left")
            .select("month",
                    F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
                    F.coalesce("amount", F.lit(0)).cast(MONEY).alias("amount")))


def payment_monthly_partitions(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Write the partitioned payment table and summarise what each partition holds."""
    from quarry.session import work_dir

    table_path = table_path or storage.join(work_dir(spark, "payments"), "payment_by_month")
    write_monthly_partitions(TableSet(spark, tables_dir).payment, table_path)
    return partition_summary(spark, table_path)


def payments_outside_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payments_outside_partitions_of(TableSet(spark, tables_dir).payment)


def payments_in_range(spark: SparkSession, tables_dir: str, start: str = "2022-03-10 00:00:00",
                      end: str = "2022-04-20 00:00:00", table_path: str | None = None) -> DataFrame:
    """Write the partitioned table (unless given) and read one date range back from it."""
    from quarry.session import work_dir

    if table_path is None:
        table_path = storage.join(work_dir(spark, "payments"), "payment_by_month")
        write_monthly_partitions(TableSet(spark, tables_dir).payment, table_path)
    return read_payments_in_range(spark, table_path, start, end)


# ---------------------------------------------------------------------------
# revenue reports


def monthly_revenue_of(payment: DataFrame) -> DataFrame:
    """Per calendar month ``YYYY-MM``: payments, revenue, paying customers, refunds."""
    return (payment.groupBy(F.date_format("payment_date", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.sum("amount").cast(MONEY).alias("revenue"),
                 F.count_distinct("customer_id").alias("paying_customers"),
                 F.count(F.when(F.col("amount") < 0, 1)).alias("refunds")))


def monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_revenue_of(TableSet(spark, tables_dir).payment)


def store_monthly_revenue_of(payment: DataFrame, rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Revenue per (store of the rented copy, month); unresolved payments are left out.

    Payments are first summed per (rental, month), so each rental meets the
    join once per month instead of once per payment.
    """
    per_rental = (payment.groupBy("rental_id", F.date_format("payment_date", "yyyy-MM").alias("month"))
                  .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("revenue")))
    placed = (per_rental.join(rental.select("rental_id", "inventory_id"), "rental_id")
              .join(inventory.select("inventory_id", "store_id"), "inventory_id"))
    return (placed.groupBy("store_id", "month")
            .agg(F.sum("payments").cast("bigint").alias("payments"), F.sum("revenue").cast(MONEY).alias("revenue")))


def store_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return store_monthly_revenue_of(t.payment, t.rental, t.inventory)


def renter_spend_of(payment: DataFrame, renter: DataFrame) -> DataFrame:
    """Per paying customer: names, payments, total paid and latest payment date."""
    spend = payment.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("amount").cast(MONEY).alias("total"),
        F.max("payment_date").alias("last_payment"))
    return (spend.join(renter.select("customer_id", "first_name", "last_name"), "customer_id", "left")
            .select("customer_id", "first_name", "last_name", "payments", "total", "last_payment"))


def renter_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return renter_spend_of(t.payment, t.renter)


_SPAN = "payment_date >= TIMESTAMP '2022-01-01' AND payment_date < TIMESTAMP '2022-08-01'"

PAYMENT_MONTHLY_PARTITIONS_SQL = f"""
WITH months AS (SELECT strftime(make_date(2022, m, 1), '%Y_%m') AS month FROM range(1, 8) t(m)),
stored AS (SELECT strftime(payment_date, '%Y_%m') AS month, count(*) AS payments, sum(amount) AS amount
           FROM payment WHERE {_SPAN} GROUP BY 1)
SELECT month, coalesce(payments, 0) AS payments, CAST(coalesce(amount, 0) AS DECIMAL(22,2)) AS amount
FROM months LEFT JOIN stored USING (month)
"""

PAYMENTS_OUTSIDE_PARTITIONS_SQL = f"""
SELECT payment_id, customer_id, staff_id, rental_id, amount, payment_date
FROM payment WHERE NOT ({_SPAN}) OR payment_date IS NULL
"""

PAYMENTS_IN_RANGE_SQL = f"""
SELECT payment_id, customer_id, staff_id, rental_id, amount, payment_date
FROM payment
WHERE {_SPAN}
  AND payment_date >= TIMESTAMP '2022-03-10 00:00:00' AND payment_date < TIMESTAMP '2022-04-20 00:00:00'
"""

MONTHLY_REVENUE_SQL = """
SELECT strftime(payment_date, '%Y-%m') AS month, count(*) AS payments,
       CAST(sum(amount) AS DECIMAL(22,2)) AS revenue, count(DISTINCT customer_id) AS paying_customers,
       count(*) FILTER (WHERE amount < 0) AS refunds
FROM payment GROUP BY 1
"""

STORE_MONTHLY_REVENUE_SQL = """
SELECT i.store_id, strftime(p.payment_date, '%Y-%m') AS month, count(*) AS payments,
       CAST(sum(p.amount) AS DECIMAL(22,2)) AS revenue
FROM payment p JOIN rental r ON r.rental_id = p.rental_id JOIN inventory i ON i.inventory_id = r.inventory_id
GROUP BY 1, 2
"""

RENTER_SPEND_SQL = """
SELECT p.customer_id, c.first_name, c.last_name, p.payments, p.total, p.last_payment
FROM (SELECT customer_id, count(*) AS payments, CAST(sum(amount) AS DECIMAL(22,2)) AS total,
             max(payment_date) AS last_payment
      FROM payment GROUP BY customer_id) p
LEFT JOIN renter c ON c.customer_id = p.customer_id
"""


def late_fee_revenue_of(payment: DataFrame, rental: DataFrame, inventory: DataFrame,
                        film: DataFrame) -> DataFrame:
    """Per month ``YYYY-MM``: positive payments split into the film's rental rate and the late fee above it.

    A payment's base is the smaller of its amount and the rate of the film of
    its rental's copy; the fee is what exceeds the rate. Payments whose film
    cannot be resolved, and refunds or zero payments, are left out.
    """
    rate = (rental.select("rental_id", "inventory_id")
            .join(inventory.select("inventory_id", "film_id"), "inventory_id")
            .join(film.select("film_id", "rental_rate"), "film_id")
            .select("rental_id", "rental_rate"))
    paid = payment.filter(F.col("amount") > 0).select(
        "rental_id", "amount", F.date_format("payment_date", "yyyy-MM").alias("month"))
    split = paid.join(rate, "rental_id").select(
        "month", "amount", F.least(F.col("amount"), F.col("rental_rate")).alias("base"))
    return (split.groupBy("month")
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.sum("base").cast(MONEY).alias("base_revenue"),
                 F.sum(F.col("amount") - F.col("base")).cast(MONEY).alias("late_fees"),
                 F.count(F.when(F.col("amount") > F.col("base"), 1)).alias("late_payments")))


def late_fee_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return late_fee_revenue_of(t.payment, t.rental, t.inventory, t.film)


LATE_FEE_REVENUE_SQL = """
SELECT strftime(p.payment_date, '%Y-%m') AS month, count(*) AS payments,
       CAST(sum(least(p.amount, f.rental_rate)) AS DECIMAL(22,2)) AS base_revenue,
       CAST(sum(p.amount - least(p.amount, f.rental_rate)) AS DECIMAL(22,2)) AS late_fees,
       count(*) FILTER (WHERE p.amount > f.rental_rate) AS late_payments
FROM payment p JOIN rental r ON r.rental_id = p.rental_id JOIN inventory i ON i.inventory_id = r.inventory_id
JOIN film f ON f.film_id = i.film_id
WHERE p.amount > 0
GROUP BY 1
"""


def rewards_report_of(payment: DataFrame, renter: DataFrame, as_of: dt.date, min_payments: int = 7, min_amount: str = "20.00") -> DataFrame:
    """Renters with more payments and more money spent than these in the calendar month before that of ``as_of``."""
    end = as_of.replace(day=1)
    start = (end - dt.timedelta(days=1)).replace(day=1)
    earned = (payment.where(_in_span(start, end)).groupBy("customer_id")
              .agg(F.count("*").alias("payments"), F.sum("amount").cast(MONEY).alias("amount"))
              .where((F.col("payments") > min_payments) & (F.col("amount") > F.lit(min_amount).cast(MONEY))))
    return renter.select("customer_id", "first_name", "last_name", "email").join(earned, "customer_id")


def rewards_report(spark: SparkSession, tables_dir: str, as_of: dt.date | None = dt.date(2022, 7, 15)) -> DataFrame:
    """The rewards of the month before ``as_of`` (None: today)."""
    tables = TableSet(spark, tables_dir)
    return rewards_report_of(tables.payment, tables.renter, as_of or dt.date.today())


REWARDS_REPORT_SQL = """
SELECT r.customer_id, r.first_name, r.last_name, r.email, count(*) AS payments, CAST(sum(p.amount) AS DECIMAL(22,2)) AS amount
FROM renter r JOIN payment p USING (customer_id)
WHERE p.payment_date >= TIMESTAMP '2022-06-01' AND p.payment_date < TIMESTAMP '2022-07-01'
GROUP BY ALL HAVING count(*) > 7 AND sum(p.amount) > 20
"""
