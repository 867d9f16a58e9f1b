"""Exact global ranks without a single-partition window.

A window ordered over a whole table runs in one task. Here distinct values are
cut into buckets at approximate quantiles (a small list of bounds on the
driver), a running count is taken inside each bucket with a partitioned
window, and each bucket's offset comes from a window over one row per bucket.
The result is exact; only the bucket sizes depend on the approximation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 256


def count_before(
    df: DataFrame,
    value_col: str,
    descending: bool = False,
    out_col: str = "n_before",
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Add ``out_col`` = number of rows of ``df`` whose value sorts strictly first.

    Rows with a NULL value get NULL and are not counted. With ``descending``
    larger values come first.
    """
    v = F.col(value_col)
    order_val = (-v if descending else v)
    counts = df.where(v.isNotNull()).groupBy(order_val.alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    probs = [i / buckets for i in range(1, buckets)]
    bounds = sorted(set(counts.select(F.col("_v").cast("double").alias("_d"))
                        .approxQuantile("_d", probs, 1.0 / (4 * buckets))))
    bound_arr = F.array(*[F.lit(float(b)) for b in bounds]) if bounds else F.array().cast("array<double>")
    d = F.col("_v").cast("double")
    bucketed = counts.withColumn("_b", F.size(F.filter(bound_arr, lambda b: b < d)))
    within = Window.partitionBy("_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    bucketed = bucketed.withColumn("_in", F.coalesce(F.sum("_n").over(within), F.lit(0)))
    per_bucket = bucketed.groupBy("_b").agg(F.sum("_n").alias("_bn"))
    # one row per bucket: at most ``buckets`` rows in this window
    offsets = per_bucket.withColumn(
        "_off",
        F.coalesce(F.sum("_bn").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_b", "_off")
    ranked = bucketed.join(F.broadcast(offsets), "_b").select(
        "_v", (F.col("_off") + F.col("_in")).cast("bigint").alias(out_col)
    )
    return df.join(ranked, order_val == ranked["_v"], "left").drop("_v")


def count_before_in_groups(df: DataFrame, group_col: str, value_col: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """For each group and distinct value: ``n_before``, the rows of the group with a smaller value, and ``group_rows``.

    All groups are ranked in one pass, without a job of its own for the bounds.
    There should be few groups, as each has one row of bounds that goes to every
    task. NULL values are left out.
    """
    counts = df.where(F.col(value_col).isNotNull()).groupBy(group_col, value_col).agg(F.count(F.lit(1)).alias("_n"))
    shares = F.array(*[F.lit(i / buckets) for i in range(1, buckets)])
    bounds = counts.groupBy(group_col).agg(F.percentile_approx(value_col, shares, 4 * buckets).alias("_bounds"))
    bucket = F.size(F.filter("_bounds", lambda b: b < F.col(value_col))).alias("_b")
    bucketed = counts.join(F.broadcast(bounds), group_col).select(group_col, value_col, "_n", bucket)
    before = (Window.unboundedPreceding, -1)
    own = F.sum("_n").over(Window.partitionBy(group_col, "_b").orderBy(value_col).rowsBetween(*before))
    # one row per bucket of a group
    sizes = bucketed.groupBy(group_col, "_b").agg(F.sum("_n").alias("_size"))
    earlier = F.sum("_size").over(Window.partitionBy(group_col).orderBy("_b").rowsBetween(*before))
    offsets = sizes.select(group_col, "_b", F.coalesce(earlier, F.lit(0)).alias("_earlier"),
                           F.sum("_size").over(Window.partitionBy(group_col)).alias("group_rows"))
    return bucketed.withColumn("_own", F.coalesce(own, F.lit(0))).join(F.broadcast(offsets), [group_col, "_b"]).select(
        group_col, value_col, (F.col("_earlier") + F.col("_own")).alias("n_before"), "group_rows")
