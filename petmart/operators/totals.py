"""Additive per-key totals of the sales fact.

Every report of the marts is a function of a few additive measures per
dimension key, so the fact is reduced per key (map-side combine, one shuffle of
the reduced rows) before it meets any dimension. Joins then run on one row per
key instead of one row per sale, which also removes the skew of hot keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MEASURE_NAMES = ["n_rows", "qty_sum", "revenue_sum", "revenue_n", "last_sale"]

# Key sets of the report joins, in the column order the grouping uses.
GROUPINGS: dict[str, list[str]] = {
    "product": ["product_key"],
    "customer": ["customer_key"],
    "store": ["store_key"],
    "supplier": ["supplier_key"],
    "supplier_product": ["supplier_key", "product_key"],
    "month": ["yr", "mn"],
}
GROUPING_COLUMNS = ["product_key", "customer_key", "store_key", "supplier_key", "yr", "mn"]


def measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("qty").alias("qty_sum"),
        F.sum("revenue").alias("revenue_sum"),
        F.count("revenue").alias("revenue_n"),
        F.max("sale_date").alias("last_sale"),
    ]


def with_year_month(facts: DataFrame) -> DataFrame:
    return facts.withColumn("yr", F.year("sale_date")).withColumn("mn", F.month("sale_date"))


def totals_by(facts: DataFrame, grouping: str) -> DataFrame:
    """Per-key totals for one key set of ``GROUPINGS`` (NULL keys form a group)."""
    keys = GROUPINGS[grouping]
    src = with_year_month(facts) if grouping == "month" else facts
    return src.groupBy(*keys).agg(*measures())


def grouping_id_of(grouping: str) -> int:
    """Value of ``grouping_id()`` for a key set over ``GROUPING_COLUMNS``."""
    keys = set(GROUPINGS[grouping])
    n = len(GROUPING_COLUMNS)
    return sum(1 << (n - 1 - i) for i, c in enumerate(GROUPING_COLUMNS) if c not in keys)


def all_totals(facts: DataFrame) -> DataFrame:
    """Totals for every key set in one scan and one shuffle (grouping sets)."""
    src = with_year_month(facts)
    sets = [GROUPINGS[g] for g in GROUPINGS]
    return src.groupingSets(sets, *GROUPING_COLUMNS).agg(
        *measures(), F.grouping_id().alias("_gid")
    )


def write_totals(totals: DataFrame, path: str) -> DataFrame:
    """Store the totals of ``all_totals`` with one folder for each key set, so that a report reads only its own."""
    totals.write.partitionBy("_gid").parquet(path)
    return read_totals(totals.sparkSession, path, totals.schema)


def read_totals(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Totals that ``write_totals`` stored; without facts there are no files to take the schema from."""
    return spark.read.schema(schema).parquet(path)
