"""Report tables written as one graph: report rows and the things they are about, linked."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petmart.sinks.shapes import KEY_SEPARATOR, row_id

# Report columns that name a thing, with the label of its nodes.
ENTITY_LABELS = {"product": "product", "category": "category", "customer_nk": "customer_nk", "store": "store", "supplier": "supplier",
                 "city": "city", "country": "country", "supplier_country": "country", "yr": "yr", "mn": "mn"}


def linked_rows(name: str, report: DataFrame, row_key: list[str]) -> DataFrame:
    """(id, label, properties, entities) of a report's rows; ``entities`` holds a (label, value) for each thing named."""
    named = [F.struct(F.lit(label).alias("label"), F.col(column).cast("string").alias("value"))
             for column, label in ENTITY_LABELS.items() if column in report.columns]
    return report.select(row_id(name, row_key).alias("id"), F.lit(name).alias("label"), F.to_json(F.struct(*report.columns)).alias("properties"),
                         F.filter(F.array(*named), lambda e: e["value"].isNotNull()).alias("entities"))


def write_graph(spark: SparkSession, reports: dict[str, tuple[DataFrame, list[str]]], path: str) -> DataFrame:
    """Write ``<path>/nodes`` and ``<path>/relationships``, replacing earlier contents.

    ``reports`` gives each report with the columns that identify its rows. Nodes
    have ``id, label, properties`` (a JSON object); those of things are shared by
    all reports and have the property ``value``. Relationships lead from a report
    row (``from_id, from_label``) to a thing (``to_id, to_label``).
    Returns (label, nodes, relationships) for every label, from the written tables.
    """
    rows = reduce(DataFrame.unionByName, [linked_rows(n, df, key) for n, (df, key) in reports.items()]).checkpoint()
    links = rows.select(F.col("id").alias("from_id"), F.col("label").alias("from_label"), F.explode("entities").alias("to"))
    to_id = F.concat_ws(KEY_SEPARATOR, "to.label", "to.value").alias("to_id")
    links.select("from_id", "from_label", to_id, F.col("to.label").alias("to_label")).write.mode("overwrite").parquet(f"{path}/relationships")
    things = links.select(to_id.alias("id"), F.col("to.label").alias("label"), F.to_json(F.struct("to.value")).alias("properties")).distinct()
    rows.drop("entities").unionByName(things).write.mode("overwrite").parquet(f"{path}/nodes")
    return graph_summary(spark, path, [*reports, *dict.fromkeys(ENTITY_LABELS.values())])


def graph_summary(spark: SparkSession, path: str, labels: list[str]) -> DataFrame:
    """(label, nodes, relationships) of a written graph; a relationship counts for the labels of both its ends."""
    nodes = spark.read.parquet(f"{path}/nodes").groupBy("label").agg(F.count(F.lit(1)).alias("nodes"))
    ends = F.explode(F.array("from_label", "to_label")).alias("label")
    links = spark.read.parquet(f"{path}/relationships").select(ends).groupBy("label").agg(F.count(F.lit(1)).alias("relationships"))
    known = spark.createDataFrame([(label,) for label in labels], "label string")
    return known.join(nodes, "label", "left").join(links, "label", "left").fillna(0, ["nodes", "relationships"])
