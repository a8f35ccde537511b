"""Forecasts of daily rentals per store and film category, to plan staff and copies.

A store's rentals of one category on one day are few, so last week's number says little
about next week's. The forecast is the average of recent weeks, times how busy the day of
the week is over all stores and categories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from quarry.tables import TableSet

GROUP = ["store_id", "category_id"]
CUT_OFF = "2022-06-27"
DAYS_AHEAD = 28
DAYS_BACK = 84


def daily_rentals(rental: DataFrame, inventory: DataFrame, film: DataFrame) -> DataFrame:
    """``store_id, category_id, day, rentals``; rentals without a known store, category or date are left out."""
    copies = inventory.join(film.select("film_id", "category_id"), "film_id").select("inventory_id", *GROUP).dropna()
    return (rental.select("inventory_id", F.to_date("rental_date").alias("day")).dropna().join(copies, "inventory_id")
            .groupBy(*GROUP, "day").agg(F.count("*").alias("rentals")))


def forecast_rentals(daily: DataFrame, cut_off: str | None = None) -> DataFrame:
    """``store_id, category_id, day, forecast, naive, actual`` for the days from ``cut_off`` (default: today) on.

    ``naive`` repeats the number of the same weekday in the last week. A group that is
    younger than the time looked back on is averaged over its own age, at least a week. One
    whose rentals all lie further back gets 0.
    """
    start = F.lit(cut_off).cast("date") if cut_off else F.current_date()
    age = F.datediff(start, "day")
    past = daily.where(F.col("day") < start)
    # One row per group: its recent rentals, its age and the last seven days' numbers.
    last_week = [F.coalesce(F.sum(F.when(age == 7 - i, F.col("rentals"))), F.lit(0)) for i in range(7)]
    groups = past.groupBy(*GROUP).agg(
        F.coalesce(F.sum(F.when(age <= DAYS_BACK, F.col("rentals"))), F.lit(0)).alias("recent"),
        F.least(F.greatest(F.max(age), F.lit(7)), F.lit(DAYS_BACK)).alias("days"), F.array(*last_week).alias("last_week"))
    weekdays = past.where(age <= DAYS_BACK).groupBy(F.weekday("day").alias("weekday")).agg(F.sum("rentals").alias("n"))
    share = F.col("n") * 7 / F.sum("n").over(Window.partitionBy(F.lit(0)))  # of seven rows at most
    ahead = groups.withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(DAYS_AHEAD - 1)))).withColumn("day", F.date_add(start, F.col("i")))
    ahead = ahead.withColumn("weekday", F.weekday("day")).join(weekdays.select("weekday", share.alias("share")), "weekday", "left")
    return ahead.join(daily.where(F.col("day") >= start), [*GROUP, "day"], "left").select(
        *GROUP, "day", (F.col("recent") / F.col("days") * F.coalesce("share", F.lit(0.0))).alias("forecast"),
        F.get("last_week", F.col("i") % 7).alias("naive"), F.coalesce("rentals", F.lit(0)).alias("actual"))


def rental_demand_forecast(spark: SparkSession, tables_dir: str, cut_off: str | None = CUT_OFF,
                           errors: Observation | None = None) -> DataFrame:
    """Forecasts beside what happened.

    Reading the result also reports the squared errors of the forecast and of the naive one,
    as the observed metrics ``forecast_error`` and ``naive_error``.
    """
    t = TableSet(spark, tables_dir)
    squared = lambda c: F.sum(F.pow(F.col(c) - F.col("actual"), F.lit(2)))
    return forecast_rentals(daily_rentals(t.rental, t.inventory, t.film), cut_off).observe(
        errors or Observation(), squared("forecast").alias("forecast_error"), squared("naive").alias("naive_error")).drop("naive")
