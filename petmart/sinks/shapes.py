"""Report tables written in the shapes other stores load: documents, key/value
entries and wide-column partitions. All are plain Spark file writes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KEY_SEPARATOR = ":"


def write_documents(df: DataFrame, path: str) -> int:
    """One JSON object per row, NULL fields left out; replaces ``path``. Returns rows."""
    df.write.mode("overwrite").option("ignoreNullFields", "true").json(path)
    return df.sparkSession.read.schema(df.schema).json(path).count()


def _escaped(c: Column) -> Column:
    """Text of a key part with '\\' and ':' escaped by '\\'; NULL -> '\\N', which no escaped text equals."""
    text = c.cast("string")
    esc = F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), KEY_SEPARATOR, "\\\\" + KEY_SEPARATOR)
    return F.coalesce(esc, F.lit("\\N"))


def row_id(name: str, key_cols: list[str]) -> Column:
    """name:part:part..., which no other row of any report has."""
    return F.concat_ws(KEY_SEPARATOR, F.lit(name), *[_escaped(F.col(c)) for c in key_cols])


def key_value_rows(name: str, df: DataFrame, key_cols: list[str]) -> DataFrame:
    """(key, value): key = name:part:part..., value = the row as a JSON object."""
    value = F.to_json(F.struct(*[F.col(c) for c in df.columns]))
    return df.select(row_id(name, key_cols).alias("key"), value.alias("value"), F.lit(name).alias("report_name"))


def write_key_values(spark: SparkSession, reports: dict[str, tuple[DataFrame, list[str]]], path: str) -> DataFrame:
    """Write every report's entries into one key/value table; fail on a repeated key.

    Returns (report_name, entries) from the written table, for empty reports too.
    """
    parts = [key_value_rows(n, df, keys) for n, (df, keys) in reports.items()]
    table = parts[0]
    for p in parts[1:]:
        table = table.unionByName(p)
    table.write.mode("overwrite").parquet(path)
    written = spark.read.parquet(path)
    repeated = written.groupBy("key").count().where(F.col("count") > 1).limit(1).count()
    if repeated:
        raise RuntimeError("two report rows share a key")
    counts = written.groupBy("report_name").agg(F.count(F.lit(1)).alias("entries"))
    names = spark.createDataFrame([(name,) for name in reports], "report_name string")
    return names.join(counts, "report_name", "left").select("report_name", F.coalesce("entries", F.lit(0)).cast("bigint").alias("entries"))


def write_wide_column(df: DataFrame, path: str, partition_key: list[str], buckets: int | None = None) -> tuple[int, int]:
    """Write ``df`` with all rows of one partition key together and sorted by it.

    Rows are hash-partitioned on the key (as a wide-column store places a
    partition by the token of its key) and sorted inside each file, so a
    partition key never spans files. Key values stay columns rather than folder
    names, since titles can be longer than a folder name may be. Returns
    (rows, distinct partition keys).
    """
    n = buckets or max(1, df.sparkSession.sparkContext.defaultParallelism)
    cols = [F.col(c) for c in partition_key]
    df.repartition(n, *cols).sortWithinPartitions(*cols).write.mode("overwrite").parquet(path)
    back = df.sparkSession.read.parquet(path)
    r = back.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*cols)).alias("partitions"),
    ).first()
    return r.rows, r.partitions
