"""Checks of a star schema as Spark jobs: keys, references and report coverage."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from petmart.operators.lookup import attach_row
from petmart.plans.marts import MartInputs
from petmart.sources.tables import Star

MONEY = DecimalType(22, 2)

# Foreign-key column of the fact -> the star table it refers to.
FOREIGN_KEYS = (
    ("customer_key", "star_customers"),
    ("seller_key", "star_sellers"),
    ("product_key", "star_products"),
    ("store_key", "star_stores"),
    ("supplier_key", "star_suppliers"),
)


def _dim_frames(star: Star) -> dict[str, DataFrame]:
    return {
        "star_customers": star.customers, "star_sellers": star.sellers, "star_products": star.products,
        "star_stores": star.stores, "star_suppliers": star.suppliers,
    }


def fact_orphan_keys(star: Star) -> DataFrame:
    """NULL and dangling foreign keys of the fact, per key column.

    One scan of the fact: the five key columns are unpivoted and counted per
    value (map-side), then matched against the dimension keys.
    """
    dims = _dim_frames(star)
    values = star.facts.select(F.explode(F.array(*[
        F.struct(F.lit(fk).alias("fk_column"), F.col(fk).cast("bigint").alias("v")) for fk, _ in FOREIGN_KEYS
    ])).alias("e")).select("e.*").groupBy("fk_column", "v").agg(F.count(F.lit(1)).alias("n"))
    keys = reduce(DataFrame.unionByName, [
        dims[t].select(F.lit(fk).alias("fk_column"), dims[t].columns[0]).toDF("fk_column", "v")
        for fk, t in FOREIGN_KEYS
    ]).where(F.col("v").isNotNull()).distinct().withColumn("_hit", F.lit(True))
    j = values.join(keys, ["fk_column", "v"], "left")
    orphan = F.col("v").isNotNull() & F.col("_hit").isNull()
    out = j.groupBy("fk_column").agg(
        F.sum("n").cast("bigint").alias("facts"),
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).cast("bigint").alias("orphan_keys"),
        F.count(F.when(orphan, F.lit(1))).cast("bigint").alias("orphan_values"),
    )
    return out.select(
        "fk_column", "facts", "null_keys", "orphan_keys",
        (F.col("facts") - F.col("null_keys") - F.col("orphan_keys")).alias("matched"), "orphan_values",
    )


def star_key_uniqueness_check(star: Star) -> DataFrame:
    """Rows, distinct, NULL and repeated surrogate keys of each star table."""
    tables = {"star_facts": star.facts, **_dim_frames(star)}
    parts = []
    for name, df in tables.items():
        key = "fact_id" if name == "star_facts" else df.columns[0]
        per = df.groupBy(F.col(key).alias("k")).agg(F.count(F.lit(1)).alias("n"))
        parts.append(per.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
            F.count("k").cast("bigint").alias("distinct_keys"),
            F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_keys"),
            F.count(F.when(F.col("k").isNotNull() & (F.col("n") > 1), F.lit(1))).cast("bigint").alias("repeated_keys"),
        ))
    return reduce(DataFrame.unionByName, parts)


def mart_revenue_coverage(inp: MartInputs) -> DataFrame:
    """Facts and revenue each report join keeps and drops.

    Uses the per-key totals: a key's facts are kept when the key matches a
    dimension row, so only one row per key meets the dimension.
    """
    s = inp.star
    joins = {
        "customer": ("customer", [(s.customers, "customer_key")]),
        "product": ("product", [(s.products, "product_key")]),
        "store": ("store", [(s.stores, "store_key")]),
        "supplier": ("supplier", [(s.suppliers, "supplier_key")]),
        "supplier_product": ("supplier_product", [(s.suppliers, "supplier_key"), (s.products, "product_key")]),
    }
    total = inp.by("month").agg(
        F.sum("n_rows").alias("_all_n"), F.coalesce(F.sum("revenue_sum"), F.lit(0)).alias("_all_rev")
    )
    parts = [total.select(F.lit("time").alias("report_join"), F.col("_all_n").alias("_n"),
                          F.col("_all_rev").alias("_rev"), "_all_n", "_all_rev")]
    for name, (grouping, dims) in joins.items():
        t = inp.by(grouping)
        for dim, key in dims:
            t = t.join(dim.select(key), key, "left_semi")
        kept = t.agg(F.coalesce(F.sum("n_rows"), F.lit(0)).alias("_n"),
                     F.coalesce(F.sum("revenue_sum"), F.lit(0)).alias("_rev"))
        parts.append(_with_total(kept, total, name))
    out = reduce(DataFrame.unionByName, parts)
    return out.select(
        "report_join",
        F.col("_n").cast("bigint").alias("facts_kept"),
        F.col("_rev").cast(MONEY).alias("revenue_kept"),
        (F.col("_all_n") - F.col("_n")).cast("bigint").alias("facts_dropped"),
        (F.col("_all_rev") - F.col("_rev")).cast(MONEY).alias("revenue_dropped"),
    )


def _with_total(kept: DataFrame, total: DataFrame, name: str) -> DataFrame:
    return attach_row(kept, total).select(F.lit(name).alias("report_join"), "_n", "_rev", "_all_n", "_all_rev")
