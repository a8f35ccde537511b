"""Film-rental queries: rankings, revenue, inventory and integrity checks.

Each query has a pure function over DataFrames (``*_of``) and a job that reads
the tables from a folder. Joins aggregate first where the grouping allows it:
rentals are counted per copy before they meet the inventory, payments summed
per rental before they meet the rentals, so the large fact tables shrink before
every join after the first.

The ``*_SQL`` constants state the same results in plain SQL over the tables
(registered as views under their own names); the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import join_name
from quarry.operators.ranking import dense_rank_all, keep_top_ties, top_k, top_k_per_group
from quarry.tables import TableSet

MONEY = "decimal(22,2)"

# ---------------------------------------------------------------------------
# films_per_category


def films_per_category_of(category: DataFrame, film: DataFrame) -> DataFrame:
    """Films per category name, largest first; ids sharing a name merge."""
    per_id = film.groupBy("category_id").agg(F.count("film_id").alias("n"))
    return (per_id.join(category.select("category_id", F.col("name").alias("category_name")), "category_id")
            .groupBy("category_name").agg(F.sum("n").cast("bigint").alias("film_count"))
            .orderBy(F.col("film_count").desc(), F.col("category_name").asc()))


def films_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return films_per_category_of(t.category, t.film)


FILMS_PER_CATEGORY_SQL = """
SELECT c.name AS category_name, count(f.film_id) AS film_count
FROM category c JOIN film f ON f.category_id = c.category_id
GROUP BY c.name
ORDER BY film_count DESC, category_name
"""

# ---------------------------------------------------------------------------
# actor rental counts and top ten


def actor_rental_counts_of(actor: DataFrame, film_actor: DataFrame, inventory: DataFrame,
                           rental: DataFrame) -> DataFrame:
    """(rental, cast row) pairs per actor text ``first last``; namesakes merge.

    Rentals are counted per copy, then per film, before meeting the cast, so
    the join never multiplies individual rentals by cast size.
    """
    per_copy = rental.groupBy("inventory_id").agg(F.count(F.lit(1)).alias("n"))
    per_film = (per_copy.join(inventory.select("inventory_id", "film_id"), "inventory_id")
                .groupBy("film_id").agg(F.sum("n").alias("n")))
    per_actor = (film_actor.select("actor_id", "film_id").join(per_film, "film_id")
                 .groupBy("actor_id").agg(F.sum("n").alias("n")))
    named = per_actor.join(actor.select("actor_id", join_name("first_name", " ", "last_name").alias("actor")),
                           "actor_id")
    return named.groupBy("actor").agg(F.sum("n").cast("bigint").alias("rental_amount"))


def actor_rental_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return actor_rental_counts_of(t.actor, t.film_actor, t.inventory, t.rental)


def top_actors_by_rentals(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` actors whose films were rented most; ties by actor text."""
    counts = actor_rental_counts(spark, tables_dir)
    return top_k(counts, k, [F.col("rental_amount").desc(), F.col("actor").asc()])


ACTOR_RENTAL_COUNTS_SQL = """
SELECT coalesce(a.first_name, '') || ' ' || coalesce(a.last_name, '') AS actor,
       count(r.rental_id) AS rental_amount
FROM actor a
JOIN film_actor fa ON fa.actor_id = a.actor_id
JOIN inventory i ON i.film_id = fa.film_id
JOIN rental r ON r.inventory_id = i.inventory_id
GROUP BY 1
"""

TOP_ACTORS_BY_RENTALS_SQL = f"""
SELECT * FROM ({ACTOR_RENTAL_COUNTS_SQL}) x
ORDER BY rental_amount DESC, actor
LIMIT 10
"""

# ---------------------------------------------------------------------------
# revenue per category


def category_revenue_of(category: DataFrame, film: DataFrame, inventory: DataFrame, rental: DataFrame,
                        payment: DataFrame, as_written: bool = False) -> DataFrame:
    """Sum of payment amounts per category name.

    Default: a payment counts for the film of the copy of the rental with its
    ``rental_id``. ``as_written``: a payment counts once for every rental
    whose ``inventory_id`` equals the payment's ``rental_id``, with that
    rental's own copy and film (payments keyed by copy id).
    """
    paid = payment.groupBy("rental_id").agg(F.sum("amount").alias("amount"))
    if as_written:
        # Each payment key k meets every rental of copy k; the film is copy k's.
        rentals_per_copy = rental.groupBy("inventory_id").agg(F.count(F.lit(1)).alias("n"))
        per_copy = (paid.withColumnRenamed("rental_id", "inventory_id")
                    .join(rentals_per_copy, "inventory_id")
                    .select("inventory_id", (F.col("amount") * F.col("n")).alias("amount")))
    else:
        per_copy = (paid.join(rental.select("rental_id", "inventory_id"), "rental_id")
                    .groupBy("inventory_id").agg(F.sum("amount").alias("amount")))
    per_film = (per_copy.join(inventory.select("inventory_id", "film_id"), "inventory_id")
                .groupBy("film_id").agg(F.sum("amount").alias("amount")))
    per_category = (per_film.join(film.select("film_id", "category_id"), "film_id")
                    .groupBy("category_id").agg(F.sum("amount").alias("amount")))
    return (per_category.join(category.select("category_id", F.col("name").alias("category_name")), "category_id")
            .groupBy("category_name").agg(F.sum("amount").cast(MONEY).alias("total_sales")))


def _revenue(spark: SparkSession, tables_dir: str, as_written: bool = False) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return category_revenue_of(t.category, t.film, t.inventory, t.rental, t.payment, as_written)


def category_revenue_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every category with revenue, dense-ranked by total (equal totals share a rank)."""
    return dense_rank_all(_revenue(spark, tables_dir), [F.col("total_sales").desc()], "sales_rank")


def top_revenue_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every category tied for the highest rental revenue."""
    return keep_top_ties(_revenue(spark, tables_dir), "total_sales")


def top_revenue_category_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`top_revenue_category`, joining payments on the rental's copy id."""
    return keep_top_ties(_revenue(spark, tables_dir, as_written=True), "total_sales")


_CATEGORY_SALES_SQL = """
SELECT c.name AS category_name, CAST(sum(p.amount) AS DECIMAL(22,2)) AS total_sales
FROM category c
JOIN film f ON f.category_id = c.category_id
JOIN inventory i ON i.film_id = f.film_id
JOIN rental r ON r.inventory_id = i.inventory_id
JOIN payment p ON p.rental_id = r.{key}
GROUP BY c.name
"""

CATEGORY_REVENUE_RANKING_SQL = f"""
SELECT category_name, total_sales,
       CAST(dense_rank() OVER (ORDER BY total_sales DESC) AS BIGINT) AS sales_rank
FROM ({_CATEGORY_SALES_SQL.format(key='rental_id')}) s
"""

TOP_REVENUE_CATEGORY_SQL = f"""
SELECT category_name, total_sales FROM ({CATEGORY_REVENUE_RANKING_SQL}) r WHERE sales_rank = 1
"""

TOP_REVENUE_CATEGORY_AS_WRITTEN_SQL = f"""
SELECT category_name, total_sales FROM (
  SELECT *, dense_rank() OVER (ORDER BY total_sales DESC) AS sales_rank
  FROM ({_CATEGORY_SALES_SQL.format(key='inventory_id')}) s) r
WHERE sales_rank = 1
"""

# ---------------------------------------------------------------------------
# films without copies, copies and rentals per film


def films_not_in_inventory_of(film: DataFrame, inventory: DataFrame) -> DataFrame:
    """Titles of films no inventory row names; repeated titles give one row each."""
    return (film.join(inventory.select("film_id"), "film_id", "left_anti")
            .select(F.col("title").alias("non_inventory_films")))


def films_not_in_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return films_not_in_inventory_of(t.film, t.inventory)


FILMS_NOT_IN_INVENTORY_SQL = """
SELECT f.title AS non_inventory_films
FROM film f LEFT JOIN inventory i ON i.film_id = f.film_id
WHERE i.film_id IS NULL
"""


def film_rental_counts_of(film: DataFrame, inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """Per film: copies in stores and rentals of those copies, 0 when none."""
    per_copy = rental.groupBy("inventory_id").agg(F.count(F.lit(1)).alias("r"))
    per_film = (inventory.select("inventory_id", "film_id").join(per_copy, "inventory_id", "left")
                .groupBy("film_id")
                .agg(F.count(F.lit(1)).alias("copies"), F.sum(F.coalesce("r", F.lit(0))).alias("rentals")))
    return (film.select("film_id", "title").join(per_film, "film_id", "left")
            .select("film_id", "title",
                    F.coalesce("copies", F.lit(0)).cast("bigint").alias("copies"),
                    F.coalesce("rentals", F.lit(0)).cast("bigint").alias("rentals")))


def film_rental_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return film_rental_counts_of(t.film, t.inventory, t.rental)


FILM_RENTAL_COUNTS_SQL = """
SELECT f.film_id, f.title,
       (SELECT count(*) FROM inventory i WHERE i.film_id = f.film_id) AS copies,
       (SELECT count(*) FROM inventory i JOIN rental r ON r.inventory_id = i.inventory_id
        WHERE i.film_id = f.film_id) AS rentals
FROM film f
"""

# ---------------------------------------------------------------------------
# actors per category


def _appearances_per_category(actor: DataFrame, film_actor: DataFrame, film: DataFrame,
                              category: DataFrame) -> DataFrame:
    """Cast rows per (category name, actor text), counted per ids first."""
    per_ids = (film_actor.select("actor_id", "film_id")
               .join(film.select("film_id", "category_id"), "film_id")
               .groupBy("category_id", "actor_id").agg(F.count(F.lit(1)).alias("n")))
    named = (per_ids
             .join(category.select("category_id", F.col("name").alias("category_name")), "category_id")
             .join(actor.select("actor_id", join_name("first_name", " ", "last_name").alias("actor")),
                   "actor_id"))
    return named.groupBy("category_name", "actor").agg(F.sum("n").cast("bigint").alias("appearances"))


def top_actors_in_category_of(actor: DataFrame, film_actor: DataFrame, film: DataFrame, category: DataFrame,
                              name: str = "Children", k: int = 3) -> DataFrame:
    """The ``k`` actors with most cast rows in films of the category called exactly ``name``."""
    chosen = category.filter(F.col("name") == F.lit(name))
    counts = _appearances_per_category(actor, film_actor, film, chosen)
    ranked = top_k(counts, k, [F.col("appearances").desc(), F.col("actor").asc()],
                   rank_col="children_category_played_rank", rank_type="bigint")
    return ranked.select("actor", "children_category_played_rank",
                         F.col("appearances").alias("played_in_children_category"))


def top_actors_in_category(spark: SparkSession, tables_dir: str, name: str = "Children",
                           k: int = 3) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return top_actors_in_category_of(t.actor, t.film_actor, t.film, t.category, name, k)


def top_actors_per_category_of(actor: DataFrame, film_actor: DataFrame, film: DataFrame,
                               category: DataFrame, k: int = 3) -> DataFrame:
    """For every category name, its ``k`` actors with most cast rows."""
    counts = _appearances_per_category(actor, film_actor, film, category)
    ranked = top_k_per_group(counts, ["category_name"], k,
                             [F.col("appearances").desc(), F.col("actor").asc()], "actor_rank")
    return ranked.select("category_name", "actor_rank", "actor", "appearances")


def top_actors_per_category(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return top_actors_per_category_of(t.actor, t.film_actor, t.film, t.category, k)


_APPEARANCES_SQL = """
SELECT c.name AS category_name,
       coalesce(a.first_name, '') || ' ' || coalesce(a.last_name, '') AS actor,
       count(*) AS appearances
FROM actor a
JOIN film_actor fa ON fa.actor_id = a.actor_id
JOIN film f ON f.film_id = fa.film_id
JOIN category c ON c.category_id = f.category_id
{where}
GROUP BY 1, 2
"""

TOP_ACTORS_IN_CATEGORY_SQL = f"""
SELECT actor, children_category_played_rank, played_in_children_category FROM (
  SELECT actor, appearances AS played_in_children_category,
         CAST(row_number() OVER (ORDER BY appearances DESC, actor) AS BIGINT) AS children_category_played_rank
  FROM ({_APPEARANCES_SQL.format(where="WHERE c.name = 'Children'")}) x) y
WHERE children_category_played_rank <= 3
ORDER BY children_category_played_rank
"""

TOP_ACTORS_PER_CATEGORY_SQL = f"""
SELECT category_name, actor_rank, actor, appearances FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY category_name ORDER BY appearances DESC, actor) AS BIGINT)
         AS actor_rank
  FROM ({_APPEARANCES_SQL.format(where="")}) x) y
WHERE actor_rank <= 3
"""

# ---------------------------------------------------------------------------
# open (unreturned) rentals


def open_rentals_of(rental: DataFrame, renter: DataFrame, inventory: DataFrame, film: DataFrame,
                    as_of: str | None = None) -> DataFrame:
    """Unreturned rentals that began before ``as_of`` (default: now), with customer, phone and title."""
    limit = F.localtimestamp() if as_of is None else F.lit(as_of).cast("timestamp_ntz")
    open_ = rental.filter(F.col("return_date").isNull() & (F.col("rental_date") < limit))
    return (open_.select("rental_id", "rental_date", "customer_id", "inventory_id")
            .join(renter.select("customer_id", join_name("last_name", ", ", "first_name").alias("customer"),
                                "phone"), "customer_id")
            .join(inventory.select("inventory_id", "film_id"), "inventory_id")
            .join(film.select("film_id", "title"), "film_id")
            .select("rental_id", "rental_date", "customer", "phone", "title"))


def open_rentals(spark: SparkSession, tables_dir: str, as_of: str | None = "2022-07-15 00:00:00") -> DataFrame:
    t = TableSet(spark, tables_dir)
    return open_rentals_of(t.rental, t.renter, t.inventory, t.film, as_of)


def late_rentals(spark: SparkSession, tables_dir: str, as_of: str | None = "2022-07-15 00:00:00",
                 k: int = 5) -> DataFrame:
    """The first ``k`` open rentals by title, then customer, then phone (nulls last)."""
    rows = open_rentals(spark, tables_dir, as_of)
    ordered = top_k(rows, k, [F.col("title").asc(), F.col("customer").asc(), F.col("phone").asc_nulls_last(),
                              F.col("rental_id").asc()])
    return ordered.select("customer", "phone", "title")


OPEN_RENTALS_SQL = """
SELECT r.rental_id, r.rental_date,
       coalesce(c.last_name, '') || ', ' || coalesce(c.first_name, '') AS customer,
       c.phone, f.title
FROM rental r
JOIN renter c ON c.customer_id = r.customer_id
JOIN inventory i ON i.inventory_id = r.inventory_id
JOIN film f ON f.film_id = i.film_id
WHERE r.return_date IS NULL AND r.rental_date < TIMESTAMP '2022-07-15 00:00:00'
"""

LATE_RENTALS_SQL = f"""
SELECT customer, phone, title FROM ({OPEN_RENTALS_SQL}) o
ORDER BY title, customer, phone NULLS LAST
LIMIT 5
"""

# ---------------------------------------------------------------------------
# integrity and load checks


def rental_integrity_check_of(rental: DataFrame, payment: DataFrame) -> DataFrame:
    """Rentals whose dates or payments contradict each other, with sorted issue codes."""
    paid = payment.groupBy("rental_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.max(F.col("amount") < 0).alias("any_negative"),
        F.min("payment_date").alias("first_payment"),
    )
    joined = rental.select("rental_id", "rental_date", "return_date").join(paid, "rental_id", "left")
    # Codes listed in code-point order, so the compacted array is already sorted.
    issues = F.array_compact(F.array(
        F.when(F.col("any_negative"), F.lit("negative_payment")),
        F.when(F.col("return_date").isNull() & (F.col("payments") > 0), F.lit("open_but_paid")),
        F.when(F.col("first_payment") < F.col("rental_date"), F.lit("paid_before_rental")),
        F.when(F.col("return_date") < F.col("rental_date"), F.lit("return_before_rental")),
    ))
    return (joined.select("rental_id", issues.alias("issues"))
            .filter(F.size("issues") > 0))


def rental_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return rental_integrity_check_of(t.rental, t.payment)


# Checked tables: (table, key columns, [(reference column, referenced table, referenced key)]).
LOAD_CHECKS: list[tuple[str, list[str], list[tuple[str, str, str]]]] = [
    ("category", ["category_id"], []),
    ("film", ["film_id"], [("category_id", "category", "category_id")]),
    ("actor", ["actor_id"], []),
    ("film_actor", ["actor_id", "film_id"], [("actor_id", "actor", "actor_id"), ("film_id", "film", "film_id")]),
    ("inventory", ["inventory_id"], [("film_id", "film", "film_id")]),
    ("renter", ["customer_id"], []),
    ("rental", ["rental_id"], [("inventory_id", "inventory", "inventory_id"),
                               ("customer_id", "renter", "customer_id")]),
    ("payment", ["payment_id"], [("rental_id", "rental", "rental_id"), ("customer_id", "renter", "customer_id")]),
]


def rental_load_check_of(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: rows, repeated keys and rows with a dangling reference."""
    checks = []
    for name, keys, refs in LOAD_CHECKS:
        df = tables[name]
        orphan = F.lit(False)
        for i, (column, target, target_key) in enumerate(refs):
            flag = f"__found{i}"
            known = tables[target].select(F.col(target_key).alias(column)).distinct().withColumn(flag, F.lit(True))
            df = df.join(known, column, "left")
            orphan = orphan | (F.col(column).isNotNull() & F.col(flag).isNull())
        key = F.col(keys[0]) if len(keys) == 1 else F.struct(*keys)
        checks.append(df.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("rows"),
            (F.count(F.lit(1)) - F.count_distinct(key)).alias("duplicate_keys"),
            F.count(F.when(orphan, 1)).alias("orphan_rows"),
        ))
    result = checks[0]
    for other in checks[1:]:
        result = result.unionByName(other)
    return result.select("table_name", *[F.col(c).cast("bigint") for c in ("rows", "duplicate_keys", "orphan_rows")])


def rental_load_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return rental_load_check_of({name: t.read(name) for name, _, _ in LOAD_CHECKS})


RENTAL_INTEGRITY_CHECK_SQL = """
WITH p AS (
  SELECT rental_id, count(*) AS payments, bool_or(amount < 0) AS any_negative, min(payment_date) AS first_payment
  FROM payment GROUP BY rental_id),
j AS (
  SELECT r.rental_id, list_filter([
      CASE WHEN p.any_negative THEN 'negative_payment' END,
      CASE WHEN r.return_date IS NULL AND p.payments > 0 THEN 'open_but_paid' END,
      CASE WHEN p.first_payment < r.rental_date THEN 'paid_before_rental' END,
      CASE WHEN r.return_date < r.rental_date THEN 'return_before_rental' END], lambda x: x IS NOT NULL) AS issues
  FROM rental r LEFT JOIN p ON p.rental_id = r.rental_id)
SELECT rental_id, issues FROM j WHERE len(issues) > 0
"""

RENTAL_LOAD_CHECK_SQL = """
SELECT 'category' AS table_name, count(*) AS rows, count(*) - count(DISTINCT category_id) AS duplicate_keys,
       0::BIGINT AS orphan_rows FROM category
UNION ALL
SELECT 'film', count(*), count(*) - count(DISTINCT film_id),
       count(*) FILTER (WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM category))
FROM film
UNION ALL
SELECT 'actor', count(*), count(*) - count(DISTINCT actor_id), 0 FROM actor
UNION ALL
SELECT 'film_actor', count(*), count(*) - count(DISTINCT (actor_id, film_id)),
       count(*) FILTER (WHERE (actor_id IS NOT NULL AND actor_id NOT IN (SELECT actor_id FROM actor))
                          OR (film_id IS NOT NULL AND film_id NOT IN (SELECT film_id FROM film)))
FROM film_actor
UNION ALL
SELECT 'inventory', count(*), count(*) - count(DISTINCT inventory_id),
       count(*) FILTER (WHERE film_id IS NOT NULL AND film_id NOT IN (SELECT film_id FROM film))
FROM inventory
UNION ALL
SELECT 'renter', count(*), count(*) - count(DISTINCT customer_id), 0 FROM renter
UNION ALL
SELECT 'rental', count(*), count(*) - count(DISTINCT rental_id),
       count(*) FILTER (WHERE (inventory_id IS NOT NULL AND inventory_id NOT IN (SELECT inventory_id FROM inventory))
                          OR (customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM renter)))
FROM rental
UNION ALL
SELECT 'payment', count(*), count(*) - count(DISTINCT payment_id),
       count(*) FILTER (WHERE (rental_id IS NOT NULL AND rental_id NOT IN (SELECT rental_id FROM rental))
                          OR (customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM renter)))
FROM payment
"""

# ---------------------------------------------------------------------------
# durations and utilisation


def rental_duration_by_category_of(rental: DataFrame, inventory: DataFrame, film: DataFrame,
                                   category: DataFrame) -> DataFrame:
    """Per category name: returned rentals, mean and longest rental time in hours.

    Only rentals returned at or after their start count. Exact durations (in
    microseconds) are summed per copy first, so the join to films and categories
    carries one row per copy rather than one per rental.
    """
    micros = F.timestamp_diff("MICROSECOND", F.col("rental_date"), F.col("return_date"))
    returned = rental.filter(F.col("return_date") >= F.col("rental_date"))
    per_copy = returned.groupBy("inventory_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(micros).alias("s"), F.max(micros).alias("m"))
    per_category = (per_copy.join(inventory.select("inventory_id", "film_id"), "inventory_id")
                    .join(film.select("film_id", "category_id"), "film_id")
                    .join(category.select("category_id", F.col("name").alias("category_name")), "category_id")
                    .groupBy("category_name")
                    .agg(F.sum("n").alias("n"), F.sum("s").alias("s"), F.max("m").alias("m")))
    return per_category.select(
        "category_name", F.col("n").cast("bigint").alias("returned_rentals"),
        (F.col("s") / F.col("n") / 3.6e9).alias("mean_hours"),
        (F.col("m") / 3.6e9).alias("max_hours"))


def rental_duration_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return rental_duration_by_category_of(t.rental, t.inventory, t.film, t.category)


RENTAL_DURATION_BY_CATEGORY_SQL = """
SELECT c.name AS category_name, count(*) AS returned_rentals,
       sum(epoch_us(r.return_date) - epoch_us(r.rental_date)) / count(*) / 3.6e9 AS mean_hours,
       max(epoch_us(r.return_date) - epoch_us(r.rental_date)) / 3.6e9 AS max_hours
FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id
JOIN film f ON f.film_id = i.film_id JOIN category c ON c.category_id = f.category_id
WHERE r.return_date >= r.rental_date
GROUP BY 1
"""


def store_inventory_utilisation_of(inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """Per store: copies, copies rented at least once, rentals, and the share of copies ever rented."""
    per_copy = rental.groupBy("inventory_id").agg(F.count(F.lit(1)).alias("r"))
    copies = inventory.select("inventory_id", "store_id").join(per_copy, "inventory_id", "left")
    return (copies.groupBy("store_id")
            .agg(F.count(F.lit(1)).alias("copies"), F.count("r").alias("rented_copies"),
                 F.coalesce(F.sum("r"), F.lit(0)).cast("bigint").alias("rentals"))
            .withColumn("utilisation", F.col("rented_copies") / F.col("copies")))


def store_inventory_utilisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return store_inventory_utilisation_of(t.inventory, t.rental)


STORE_INVENTORY_UTILISATION_SQL = """
SELECT i.store_id, count(*) AS copies, count(r.n) AS rented_copies, CAST(coalesce(sum(r.n), 0) AS BIGINT) AS rentals,
       count(r.n) / count(*) AS utilisation
FROM inventory i LEFT JOIN (SELECT inventory_id, count(*) AS n FROM rental GROUP BY 1) r USING (inventory_id)
GROUP BY 1
"""
