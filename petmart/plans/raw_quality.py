"""Quality checks of the raw flat sales table, each a single Spark job."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petmart.functions import null_safe_hash, parse_sale_date
from petmart.schema import DIMENSIONS, text_limits

# Label of each dimension in the conflict report, in dimension order.
DIMENSION_LABELS = {
    "dim_customers": "customers", "dim_sellers": "sellers", "dim_products": "products",
    "dim_stores": "stores", "dim_suppliers": "suppliers",
}


def natural_key_conflicts(raw: DataFrame) -> DataFrame:
    """Per dimension: natural keys whose rows disagree in the kept attributes.

    Rows are first reduced to distinct (key, attributes) tuples (map-side), then
    counted per key; NULL equals NULL and text is compared exactly.
    """
    parts = []
    for spec in DIMENSIONS:
        m = dict(spec.columns)
        keys = spec.raw_natural_key
        attrs = [m[c] for c in spec.attribute_columns]
        tuples = raw.groupBy(*keys, *attrs).agg(F.count(F.lit(1)).alias("_rows"))
        per_key = tuples.groupBy(*keys).agg(F.count(F.lit(1)).alias("_tuples"), F.sum("_rows").alias("_rows"))
        conflict = F.col("_tuples") > 1
        parts.append(per_key.agg(
            F.lit(DIMENSION_LABELS[spec.name]).alias("dimension"),
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
            F.count(F.lit(1)).cast("bigint").alias("natural_keys"),
            F.count(F.when(conflict, F.lit(1))).cast("bigint").alias("conflicting_keys"),
            F.coalesce(F.sum(F.when(conflict, F.col("_rows"))), F.lit(0)).cast("bigint").alias("conflicting_rows"),
        ))
    return reduce(DataFrame.unionByName, parts)


def sale_date_parse_audit(raw: DataFrame) -> DataFrame:
    """Distinct sale-date texts (and NULL) that do not parse, with their row counts."""
    return raw.where(parse_sale_date("sale_date").isNull()).groupBy("sale_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows")
    )


def raw_duplicate_summary(raw: DataFrame) -> DataFrame:
    """Rows, distinct rows and repeats over all columns (NULL equal to NULL).

    Rows are compared by a 128-bit hash, made of two that read the columns in
    opposite order, so that only two numbers of each row are shuffled and held.
    """
    hashes = null_safe_hash(*raw.columns).alias("_forwards"), null_safe_hash(*reversed(raw.columns)).alias("_backwards")
    groups = raw.select(*hashes).groupBy("_forwards", "_backwards").agg(F.count(F.lit(1)).alias("_n"))
    s = groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        F.count(F.when(F.col("_n") > 1, F.lit(1))).cast("bigint").alias("repeated_groups"),
    )
    return s.select("rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
                    "repeated_groups")


def raw_quality_flags(raw: DataFrame) -> DataFrame:
    """NULLs and values over the declared length per bounded text column, one scan."""
    limits = text_limits()
    stats = []
    for name, limit in limits.items():
        c = F.col(name)
        stats.append(F.struct(
            F.lit(name).alias("column_name"),
            F.lit(limit).alias("max_length"),
            F.count(F.when(c.isNull(), F.lit(1))).cast("bigint").alias("null_rows"),
            F.count(F.when(F.length(c) > limit, F.lit(1))).cast("bigint").alias("over_limit"),
            F.count(F.lit(1)).cast("bigint").alias("rows"),
        ))
    return raw.agg(F.array(*stats).alias("_s")).select(F.explode("_s").alias("_r")).select("_r.*")
