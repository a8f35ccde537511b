"""Dense identity values 1, 2, 3, ... in a given order, computed in parallel.

A global ``row_number()`` without a partition would pull every row into one
task. Instead the rows are range-partitioned and sorted on the order columns
and written once to the shared checkpoint folder, so that both passes below
read the same placement. Each partition counts its rows; the running totals of
those counts (one row per partition, so a tiny table) give every partition its
starting id; each row adds its position inside the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_root

_LOW_BITS = (1 << 33) - 1  # monotonically_increasing_id keeps the in-partition index in the low 33 bits


def assign_dense_ids(df: DataFrame, order: Sequence[Column], id_col: str = "id",
                     start: int | Column = 1, id_type: str = "int",
                     num_partitions: int | None = None) -> DataFrame:
    """``df`` with ``id_col`` = start, start + 1, ... following ``order``, without gaps."""
    spark = df.sparkSession
    checkpoint_root(spark)  # the reliable checkpoint below needs the shared folder
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = (df.repartitionByRange(parts, *order)
              .sortWithinPartitions(*order)
              .withColumn("__part", F.spark_partition_id())
              .withColumn("__pos", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS)))
              .checkpoint(eager=True))
    counts = placed.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.withColumn(
        "__offset",
        F.coalesce(F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)),
    ).select("__part", "__offset")
    # One row per partition: bounded by the partition count, safe to broadcast.
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = placed.join(F.broadcast(offsets), "__part").withColumn(
        id_col, (start_col + F.col("__offset") + F.col("__pos")).cast(id_type))
    return numbered.drop("__part", "__pos", "__offset")
