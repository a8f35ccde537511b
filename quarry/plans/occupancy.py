"""When all copies of a film were out at once, to plan purchases.

Overlapping rentals of one copy are merged first, so that a copy is out once. The
merged intervals become events, +1 at their start and -1 at their end, and a running
sum over a film's events gives the copies out from each event to the next. Both steps
sort within one copy's or one store's film's rentals, never over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.tables import TableSet

AS_OF = "2022-09-01 00:00:00"


def merged_intervals(intervals: DataFrame, key: str) -> DataFrame:
    """``(key, start, end)``: the times covered by any of a key's intervals, those that meet joined."""
    earlier = Window.partitionBy(key).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy(key).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, 0)
    opens = F.coalesce(F.col("start") > F.max("end").over(earlier), F.lit(True))
    return (intervals.withColumn("opens", opens).withColumn("number", F.count(F.when(F.col("opens"), 1)).over(upto))
            .groupBy(key, "number").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("number"))


def film_sold_out_time_of(inventory: DataFrame, rental: DataFrame, as_of: str | None = None) -> DataFrame:
    """Per ``store_id, film_id``: ``copies``, ``peak_out`` and ``sold_out_hours``.

    A copy is out from its rental's start up to its return, or up to ``as_of`` (default:
    now) while it isn't returned. A rental that ends before or when it starts is ignored.
    """
    now = F.lit(as_of).cast("timestamp_ntz") if as_of else F.localtimestamp()
    end = F.coalesce("return_date", now)
    out = (rental.select("inventory_id", F.col("rental_date").alias("start"), end.alias("end")).where(F.col("end") > F.col("start")))
    copies = inventory.select("inventory_id", "store_id", "film_id")
    spans = merged_intervals(out, "inventory_id").join(copies, "inventory_id")
    # One row per film and instant: a copy returned when another goes out doesn't overlap with it.
    change = F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("by")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("by"))))
    events = spans.select("store_id", "film_id", change.alias("e")).groupBy("store_id", "film_id", F.col("e.at").alias("at")).agg(F.sum("e.by").alias("by"))
    in_time = Window.partitionBy("store_id", "film_id").orderBy("at")
    held = events.select("store_id", "film_id", F.sum("by").over(in_time).alias("out"),
                         F.timestamp_diff("MICROSECOND", "at", F.lead("at").over(in_time)).alias("micros"))
    owned = copies.groupBy("store_id", "film_id").agg(F.count("*").alias("copies"))
    return (held.join(owned, ["store_id", "film_id"]).groupBy("store_id", "film_id").agg(
                F.max("out").alias("peak"), F.sum(F.when(F.col("out") == F.col("copies"), F.col("micros"))).alias("full"))
            .join(owned, ["store_id", "film_id"], "right")
            .select("store_id", "film_id", "copies", F.coalesce("peak", F.lit(0)).cast("bigint").alias("peak_out"),
                    (F.coalesce("full", F.lit(0)) / F.lit(3.6e9)).alias("sold_out_hours")))


def film_sold_out_time(spark: SparkSession, tables_dir: str, as_of: str | None = AS_OF) -> DataFrame:
    tables = TableSet(spark, tables_dir)
    return film_sold_out_time_of(tables.inventory, tables.rental, as_of)


# Counts, at every start of a rental, the copies that are out then, and adds up the times between
# neighbouring instants at which all are.
FILM_SOLD_OUT_TIME_SQL = """
WITH spans AS (
  SELECT i.store_id, i.film_id, r.inventory_id, r.rental_date AS s, coalesce(r.return_date, TIMESTAMP '2022-09-01') AS e
  FROM rental r JOIN inventory i USING (inventory_id)
  WHERE coalesce(r.return_date, TIMESTAMP '2022-09-01') > r.rental_date),
instants AS (SELECT DISTINCT store_id, film_id, t FROM (
  SELECT store_id, film_id, s AS t FROM spans UNION ALL SELECT store_id, film_id, e FROM spans)),
steps AS (SELECT *, lead(t) OVER (PARTITION BY store_id, film_id ORDER BY t) AS next FROM instants),
counted AS (
  SELECT a.store_id, a.film_id, a.t, a.next, count(DISTINCT b.inventory_id) AS n
  FROM steps a JOIN spans b ON a.store_id = b.store_id AND a.film_id = b.film_id AND b.s <= a.t AND a.t < b.e
  GROUP BY ALL),
owned AS (SELECT store_id, film_id, count(*) AS copies FROM inventory GROUP BY ALL)
SELECT o.store_id, o.film_id, o.copies, coalesce(max(c.n), 0) AS peak_out,
       coalesce(sum(CASE WHEN c.n = o.copies THEN epoch_us(c.next) - epoch_us(c.t) END), 0) / 3.6e9 AS sold_out_hours
FROM owned o LEFT JOIN counted c USING (store_id, film_id) GROUP BY o.store_id, o.film_id, o.copies
"""
