"""Films whose renters overlap most, for recommendations.

Two films share a renter when one customer rented both. Listing the films of a renter in
pairs takes the square of their number, so a renter of a whole catalogue would fill one
task. Films are therefore dealt to groups, and a renter's films meet group by group.
All renters' films of two groups go to one task, or to a few if there are more pairs than
one task should count, so that a task holds no more counts from a larger table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_root
from quarry.tables import TableSet

RELATED = 5
FILMS_PER_GROUP = 256
PAIRS_PER_TASK = 1 << 20


def dealt(rented: DataFrame, groups: int) -> tuple[int, int]:
    """The number of tasks that count pairs, and of slices of the customers: more than one if there are few groups."""
    pairs = rented.groupBy("customer_id").count().agg(F.sum(F.col("count") * F.col("count") / 2)).first()[0] or 0
    tasks = int(pairs // PAIRS_PER_TASK) + 1
    return tasks, -(-4 * tasks // (groups * (groups + 1) // 2)) if tasks > 1 else 1  # several for a task, to even them out


def shared_renters(rented: DataFrame, films: int) -> DataFrame:
    """``(a, b, shared)`` for films that share renters, each two once; ``a`` and ``b`` hold ``film_id`` and ``renters``.

    ``rented`` holds each ``(customer_id, film_id)`` once, with the film's ``renters``. A row of the
    join is one customer's films of two groups: at most :data:`FILMS_PER_GROUP` squared pairs or so.
    """
    groups = -(-films // FILMS_PER_GROUP) or 1
    tasks, slices = dealt(rented, groups)
    held = rented.withColumn("part", F.pmod(F.xxhash64("film_id"), F.lit(groups)).cast("int")).groupBy("customer_id", "part").agg(
        F.collect_list(F.struct("film_id", "renters")).alias("films"))
    others = held.select("customer_id", F.col("part").alias("other_part"), F.col("films").alias("others"))
    met = held.join(others, "customer_id").where(F.col("part") <= F.col("other_part"))
    place = ["part", "other_part", "slice"]
    met = met.withColumn("slice", F.pmod(F.xxhash64("customer_id"), F.lit(slices))).repartition(tasks, *place)
    listed = met.select(*place, "others", F.explode("films").alias("a")).select(*place, "a", F.explode("others").alias("b"))
    listed = listed.where((F.col("part") != F.col("other_part")) | (F.col("a.film_id") < F.col("b.film_id")))
    counted = listed.groupBy(*place, "a", "b").agg(F.count("*").alias("shared"))
    return counted.groupBy("a", "b").agg(F.sum("shared").alias("shared")) if slices > 1 else counted.select("a", "b", "shared")


def related_films_of(rental: DataFrame, inventory: DataFrame, film: DataFrame, k: int = RELATED) -> DataFrame:
    """For each film the ``k`` others with the highest share of common renters, equal shares by id.

    The share is the number of customers who rented both films divided by that of
    customers who rented either. Films without a common renter don't appear.
    """
    checkpoint_root(rental.sparkSession)
    rented = (rental.join(inventory.select("inventory_id", "film_id"), "inventory_id").join(film.select("film_id"), "film_id", "left_semi")
              .select("customer_id", "film_id").distinct().checkpoint())
    rented = rented.join(rented.groupBy("film_id").agg(F.count("*").alias("renters")), "film_id")
    both = shared_renters(rented, film.count()).select("shared", F.explode(F.array(
        F.struct(F.col("a").alias("one"), F.col("b").alias("two")), F.struct(F.col("b").alias("one"), F.col("a").alias("two")))).alias("p"))
    either = F.col("p.one.renters") + F.col("p.two.renters") - F.col("shared")
    scored = both.select(F.col("p.one.film_id").alias("one"), F.col("p.two.film_id").alias("two"), "shared",
                         (F.col("shared") / either).alias("similarity"))
    place = F.row_number().over(Window.partitionBy("one").orderBy(F.desc("similarity"), "two"))
    return (scored.withColumn("position", place).where(F.col("position") <= k)
            .join(film.select(F.col("film_id").alias("two"), F.col("title").alias("related_title")), "two")
            .select(F.col("one").alias("film_id"), "position", F.col("two").alias("related_film_id"), "related_title",
                    F.col("shared").alias("shared_renters"), "similarity"))


def related_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = TableSet(spark, tables_dir)
    return related_films_of(tables.rental, tables.inventory, tables.film)


RELATED_FILMS_SQL = """
WITH rented AS (SELECT DISTINCT r.customer_id, i.film_id FROM rental r JOIN inventory i USING (inventory_id) JOIN film f USING (film_id)),
renters AS (SELECT film_id, count(*) AS n FROM rented GROUP BY 1),
shared AS (SELECT a.film_id, b.film_id AS other, count(*) AS n FROM rented a JOIN rented b USING (customer_id)
           WHERE a.film_id <> b.film_id GROUP BY 1, 2),
scored AS (SELECT s.film_id, s.other, s.n, s.n / (x.n + y.n - s.n) AS similarity
           FROM shared s JOIN renters x ON x.film_id = s.film_id JOIN renters y ON y.film_id = s.other),
placed AS (SELECT *, row_number() OVER (PARTITION BY film_id ORDER BY similarity DESC, other) AS position FROM scored)
SELECT p.film_id, CAST(p.position AS INT) AS position, p.other AS related_film_id, f.title AS related_title, p.n AS shared_renters, p.similarity
FROM placed p JOIN film f ON f.film_id = p.other WHERE p.position <= 5
"""
