"""Contiguous ids 1..n in key order, without a window over the whole table.

Hash keys risk collisions once a dimension holds around a billion keys; dense
ids do not. Rows are range-partitioned on the key and materialized, so every
partition holds a fixed, ordered key range. Each partition's row count gives
its offset (a window over one row per partition), and ids inside a partition
come from a window partitioned by the partition id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dense_key(df: DataFrame, order_cols: list[str], out_col: str = "dense_id",
              partitions: int | None = None) -> DataFrame:
    """Add ``out_col`` = 1-based position of each row in ``order_cols`` order.

    NULLs sort first. ``order_cols`` should be unique (a natural key); rows
    that tie get distinct ids in an unspecified order.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    order = [F.asc_nulls_first(c) for c in order_cols]
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True))
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).select("_pid", "_off")
    inside = Window.partitionBy("_pid").orderBy(*order)
    return (ranged.withColumn("_in", F.row_number().over(inside))
            .join(F.broadcast(offsets), "_pid")
            .withColumn(out_col, (F.col("_off") + F.col("_in")).cast("bigint"))
            .drop("_pid", "_off", "_in"))
