"""Snowflake variant: country names moved out of the dimensions into their own table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petmart.sinks.tables import write_parquet
from petmart.sources.tables import Star

COUNTRY_TABLE = "dim_countries"


def country_key(col: str = "country") -> F.Column:
    """Key of a country text (NULL for NULL); the same text always gets the same key."""
    return F.when(F.col(col).isNotNull(), F.xxhash64(F.col(col)))


def build_countries(star: Star) -> DataFrame:
    """One row per distinct non-NULL country text of the four dimensions."""
    frames = [star.customers, star.sellers, star.stores, star.suppliers]
    names = reduce(DataFrame.unionByName, [d.select("country") for d in frames])
    return names.where(F.col("country").isNotNull()).distinct().select(
        country_key().alias("country_key"), "country"
    )


def snowflake_countries(spark: SparkSession, star: Star, out_dir: str) -> DataFrame:
    """Write the country table and the four dimensions with ``country_key``.

    Dimensions compute the key from their own text with the same function, so
    no join is needed and joining back on the key returns the original text.
    Raises if two countries share a key.
    """
    path = f"{out_dir}/{COUNTRY_TABLE}"
    write_parquet(build_countries(star), path)
    countries = spark.read.parquet(path)
    dup = countries.groupBy("country_key").count().where(F.col("count") > 1).limit(1).count()
    if dup:
        raise RuntimeError("two country names share a key")
    for name, d in (("dim_customers", star.customers), ("dim_sellers", star.sellers),
                    ("dim_stores", star.stores), ("dim_suppliers", star.suppliers)):
        cols = [country_key().alias("country_key") if c == "country" else F.col(c) for c in d.columns]
        write_parquet(d.select(*cols), f"{out_dir}/{name}")
    return countries
