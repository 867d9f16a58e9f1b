"""Adding the one row of a global aggregate to every row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a single-row frame (a global aggregate) to every row.

    The single row is broadcast and matched on a constant key, so ``df`` is not
    shuffled.
    """
    k = "_attach_k"
    return df.withColumn(k, F.lit(1)).join(F.broadcast(one_row.withColumn(k, F.lit(1))), k).drop(k)
