"""One spelling for each label that reports group by."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petmart.sinks.tables import write_parquet
from petmart.sources.tables import Star

LABELS = {"star_customers": ["country"], "star_products": ["title", "category"], "star_stores": ["name", "city", "country"],
          "star_suppliers": ["name", "country"]}


def label_spellings(dim: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, label, conformed, dim_rows, spellings) for each distinct label of each column.

    Labels are spellings of one thing if they differ only in case and in spaces at
    their ends. The most frequent spelling, without such spaces, stands for all.
    """
    cells = dim.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("label")) for c in columns])).alias("c"))
    counted = cells.select("c.*").where("label is not null").groupBy("column_name", "label").agg(F.count(F.lit(1)).alias("dim_rows"))
    same = Window.partitionBy("column_name", F.lower(F.trim("label")))
    first = F.first(F.trim("label")).over(same.orderBy(F.desc("dim_rows"), "label"))
    return counted.select("column_name", "label", first.alias("conformed"), "dim_rows", F.count(F.lit(1)).over(same).alias("spellings"))


def conform(dim: DataFrame, spellings: DataFrame, columns: list[str]) -> DataFrame:
    """``dim`` with each label replaced by its conformed spelling; NULLs, other columns and the number of rows stay."""
    changes = spellings.where("label != conformed")
    for column in columns:
        own = changes.where(F.col("column_name") == column).select(F.col("label").alias("_label"), F.col("conformed").alias("_new"))
        dim = dim.join(own, F.col(column) == F.col("_label"), "left").withColumn(column, F.coalesce("_new", column)).drop("_label", "_new")
    return dim


def star_label_conform(spark: SparkSession, star: Star, out_dir: str) -> DataFrame:
    """Write the four dimensions that hold labels with one spelling each to ``out_dir``; return what became of every label."""
    dims = {"star_customers": star.customers, "star_products": star.products, "star_stores": star.stores, "star_suppliers": star.suppliers}
    found = []
    for table, columns in LABELS.items():
        path = f"{out_dir}/labels/{table}"
        write_parquet(label_spellings(dims[table], columns), path)
        spellings = spark.read.parquet(path)
        write_parquet(conform(dims[table], spellings, columns).select(*dims[table].columns), f"{out_dir}/{table}")
        found.append(spellings.select(F.lit(table).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, found)
