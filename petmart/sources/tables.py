"""Parquet tables of the raw layer and of an existing star schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Star:
    """The six tables of a star schema as DataFrames."""

    facts: DataFrame
    customers: DataFrame
    sellers: DataFrame
    products: DataFrame
    stores: DataFrame
    suppliers: DataFrame


def read_star(spark: SparkSession, base_dir: str, prefix: str = "star_") -> Star:
    """Read a star written as ``<prefix>facts``, ``<prefix>customers`` ... in ``base_dir``."""
    def t(name: str) -> DataFrame:
        return read_table(spark, base_dir, prefix + name)

    return Star(t("facts"), t("customers"), t("sellers"), t("products"), t("stores"), t("suppliers"))
