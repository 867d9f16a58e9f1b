"""Raw flat sales -> five deduplicated dimensions and the sales fact.

Surrogate keys are a null-safe hash of the natural key, so they are the same
on every run and on every retry of a task. Dimensions are written first and
read back; the fact then looks its keys up in the written tables, so a fact
row can only point to a dimension row that was published.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petmart.functions import null_safe_hash, parse_sale_date
from petmart.operators.dedup import first_per_key
from petmart.schema import DIMENSIONS, FACT_COLUMNS, DimSpec
from petmart.sinks.tables import write_parquet
from petmart.sources.tables import Star

FACT_TABLE = "fact_sales"

log = logging.getLogger(__name__)


def build_dim(raw: DataFrame, spec: DimSpec) -> DataFrame:
    """One row per distinct natural key of ``raw`` (NULL is a key of its own)."""
    renamed = raw.select(*[F.col(r).alias(o) for o, r in spec.columns])
    survivors = first_per_key(renamed, list(spec.natural_key), spec.attribute_columns)
    keyed = survivors.withColumn(spec.key_col, null_safe_hash(*spec.natural_key))
    return keyed.select(*spec.output_columns)


def build_fact(raw: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """One fact row per raw row with the keys found in the written dimensions.

    A key is NULL when any part of the natural key is NULL, because equality
    never matches NULL. ``fact_id`` is assigned right after the scan, before any
    shuffle, so it is unique for the run.

    The lookups carry no hints: Spark broadcasts a dimension's keys when their
    bytes allow it, and otherwise splits the partitions of hot keys as it runs.
    """
    needed = sorted({r for d in DIMENSIONS for r in d.raw_natural_key}
                    | {"sale_date", "sale_quantity", "sale_total_price", "product_price"})
    fact = raw.select(F.monotonically_increasing_id().alias("fact_id"), *needed)
    for spec in DIMENSIONS:
        tmp = [f"_nk_{i}" for i in range(len(spec.natural_key))]
        lookup = dims[spec.name].select(
            F.col(spec.key_col), *[F.col(c).alias(t) for c, t in zip(spec.natural_key, tmp)]
        )
        matches = [F.col(r) == F.col(t) for r, t in zip(spec.raw_natural_key, tmp)]
        fact = fact.join(lookup, matches, "left").drop(*tmp)
    return fact.select(
        "fact_id", "customer_key", "seller_key", "product_key", "store_key", "supplier_key",
        parse_sale_date("sale_date").alias("sale_date"),
        F.col("sale_quantity").alias("qty"),
        F.col("sale_total_price").alias("revenue"),
        F.col("product_price").alias("unit_price"),
    ).select(*FACT_COLUMNS)


def write_dim(spark: SparkSession, raw: DataFrame, spec: DimSpec, out_dir: str) -> DataFrame:
    """Build, write (replacing earlier contents) and read back one dimension."""
    path = f"{out_dir}/{spec.name}"
    write_parquet(build_dim(raw, spec), path)
    return spark.read.parquet(path)


def build_star(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Write the five dimensions, then the fact; return counts per written table.

    Returns rows (table_name, row_count, distinct_keys). Raises when a surrogate
    key repeats, which would mean a hash collision.
    """
    with ThreadPoolExecutor(max_workers=len(DIMENSIONS)) as pool:
        written = pool.map(lambda spec: write_dim(spark, raw, spec, out_dir), DIMENSIONS)
        dims = {spec.name: df for spec, df in zip(DIMENSIONS, written)}
    write_parquet(build_fact(raw, dims), f"{out_dir}/{FACT_TABLE}")
    raw_rows = raw.count()
    log.info("star build read %d raw rows", raw_rows)
    return summarize(spark, {name: spark.read.parquet(f"{out_dir}/{name}") for name in [*dims, FACT_TABLE]}, raw_rows)


def summarize(spark: SparkSession, tables: dict[str, DataFrame], numbered: int | None = None) -> DataFrame:
    """(table_name, row_count, distinct_keys) of the six written tables.

    Raises when a surrogate key repeats, which would mean a hash collision.
    ``numbered`` is how many rows were given a fact id, if all facts come from one
    build. Its lookups lose no row, so as many facts as ids means that each id is
    there once, and the ids need not be shuffled to count them.
    """
    keys = {spec.name: spec.key_col for spec in DIMENSIONS}
    keys[FACT_TABLE] = "fact_id"
    summary = None
    for name, key in keys.items():
        known = numbered is not None and name == FACT_TABLE
        part = tables[name].agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("row_count"),
            (F.lit(numbered).cast("long") if known else F.countDistinct(key)).alias("distinct_keys"),
        )
        summary = part if summary is None else summary.unionByName(part)
    rows = summary.collect()
    for r in rows:
        if r.row_count != r.distinct_keys:
            raise RuntimeError(f"surrogate key of {r.table_name} is not unique")
    return spark.createDataFrame(rows, "table_name string, row_count bigint, distinct_keys bigint")


def sales_by_natural_key(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per fact with the natural keys that its surrogate keys lead to, and its measures.

    Runs of a build may number facts differently; these rows are the same for all.
    """
    facts = tables[FACT_TABLE]
    for spec in DIMENSIONS:
        entity = spec.key_col.removesuffix("_key")
        names = {c: c if c.startswith(entity) else f"{entity}_{c}" for c in spec.natural_key}
        facts = facts.join(tables[spec.name].select(spec.key_col, *[F.col(c).alias(n) for c, n in names.items()]), spec.key_col, "left")
    return facts.select("customer_nk", "seller_nk", "product_nk", "store_name", "store_city", "store_country", "supplier_name",
                        "supplier_email", "sale_date", "qty", "revenue", "unit_price")


def read_built_star(spark: SparkSession, out_dir: str) -> Star:
    """The six tables written by ``build_star`` in ``out_dir``."""
    def t(name: str) -> DataFrame:
        return spark.read.parquet(f"{out_dir}/{name}")

    return Star(t(FACT_TABLE), *[t(spec.name) for spec in DIMENSIONS])
