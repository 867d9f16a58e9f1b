"""One deterministic survivor row per natural key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, key_cols: list[str], attr_cols: list[str]) -> DataFrame:
    """One row per distinct key (NULL equal to NULL), attributes from one input row.

    The survivor is the row with the fewest NULL attributes, and of those the
    smallest attribute tuple, so the choice does not depend on file order,
    partitioning or retries, and every attribute comes from the same input row.
    Repeated rows are dropped by a hash aggregate first; only distinct rows are
    sorted, and a key that holds a large share of the rows is reduced before
    each shuffle.
    """
    missing = sum((F.col(c).isNull().cast("int") for c in attr_cols), F.lit(0))
    best = F.min(F.struct(missing.alias("_missing"), *[F.col(c) for c in attr_cols])).alias("_survivor")
    rows = df.select(*key_cols, *attr_cols).distinct().groupBy(*key_cols).agg(best)
    return rows.select(*key_cols, *[F.col(f"_survivor.{c}").alias(c) for c in attr_cols])
