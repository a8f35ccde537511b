"""quarry: Spark DataFrame jobs for three kinds of data work.

* Sales: page through a sales service, keep each page as a raw JSON file, stage
  the pages as schema-checked Avro files and report on the staged records.
* Taxi rides: per-driver and per-rider totals, integrity checks and a streaming
  job that keeps the ``driver_statistics`` table current.
* Film rentals: ranking, revenue, inventory and full-text queries over a rental
  data model, plus a month-partitioned payment table and JSON document loads.

Operators are plain functions from DataFrames to DataFrames
(:mod:`quarry.operators`, :mod:`quarry.functions`); sources and sinks touch
storage (:mod:`quarry.sources`, :mod:`quarry.sinks`); the jobs in
:mod:`quarry.plans` and :mod:`quarry.streaming` compose them.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
