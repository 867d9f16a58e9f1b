"""Merge newly loaded raw rows into an existing star, or begin one with them.

Dimensions are upserted: a natural key already present keeps its surrogate key
(keys are a hash of the natural key, so they never change), and what the new
rows say about it replaces the old attributes, except where they say nothing.
New natural keys get their key. New facts look their keys up in the merged
dimensions and get fact ids above the existing ones.

A merge changes no table in place. It writes the merged dimensions and the new
facts to a folder of its own and then adds one row to the log ``merges``, which
tells readers where the tables are. So a merge that stops leaves the star as it
was and can be repeated at any later time, and a batch in the log is never
merged again. Merges into one star must run one after the other.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from petmart.plans import star
from petmart.schema import DIMENSIONS, RAW_COLUMNS, DimSpec
from petmart.sinks.tables import path_exists, write_parquet

LOG = "merge bigint, batch string, folder string, next_fact_id bigint"


def merge_dim(existing: DataFrame, new_raw: DataFrame, spec: DimSpec) -> DataFrame:
    """Existing dimension rows with the attributes that new raw rows change, and rows for new keys."""
    new, old = star.build_dim(new_raw, spec).alias("new"), existing.alias("old")
    return new.join(old, spec.key_col, "full_outer").select(
        spec.key_col, *[F.coalesce(f"new.{c}", f"old.{c}").alias(c) for c, _ in spec.columns])


def batch_fingerprint(rows: DataFrame) -> str:
    """The same text for the same rows in any order."""
    total = F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))
    n, hashes = rows.agg(F.count(F.lit(1)), total).first()
    return f"{n}:{hashes}"


def finished_merges(spark: SparkSession, star_dir: str) -> list[Row]:
    """The rows of the log, in order: one for each batch."""
    path = f"{star_dir}/merges"
    return sorted(spark.read.schema(LOG).parquet(path).collect()) if path_exists(spark, path) else []


def merged_tables(spark: SparkSession, star_dir: str) -> dict[str, DataFrame]:
    """The six tables of the star in ``star_dir`` with all finished merges; none if nothing was written yet."""
    folders = [star_dir] if path_exists(spark, f"{star_dir}/{star.FACT_TABLE}/_SUCCESS") else []
    folders += [f"{star_dir}/{m.folder}" for m in finished_merges(spark, star_dir)]
    if not folders:
        return {}
    dims = {spec.name: spark.read.parquet(f"{folders[-1]}/{spec.name}") for spec in DIMENSIONS}
    return dims | {star.FACT_TABLE: spark.read.parquet(*[f"{f}/{star.FACT_TABLE}" for f in folders])}


def merge_batch(spark: SparkSession, star_dir: str, new_raw: DataFrame, batch: str) -> bool:
    """Merge the rows of ``batch`` unless that was done before; returns whether it was done now."""
    done = finished_merges(spark, star_dir)
    if any(m.batch == batch for m in done):
        return False
    raw, tables, folder = new_raw.select(*RAW_COLUMNS), merged_tables(spark, star_dir), f"merged/{uuid.uuid4().hex}"
    next_id = done[-1].next_fact_id if done else _next_fact_id(tables[star.FACT_TABLE]) if tables else 0

    def merge_one(spec: DimSpec) -> DataFrame:
        path = f"{star_dir}/{folder}/{spec.name}"
        write_parquet(merge_dim(tables[spec.name], raw, spec) if tables else star.build_dim(raw, spec), path)
        return spark.read.parquet(path)

    with ThreadPoolExecutor(max_workers=len(DIMENSIONS)) as pool:
        dims = dict(zip([spec.name for spec in DIMENSIONS], pool.map(merge_one, DIMENSIONS)))
    path = f"{star_dir}/{folder}/{star.FACT_TABLE}"
    write_parquet(star.build_fact(raw, dims).withColumn("fact_id", F.col("fact_id") + next_id), path)
    _finish(spark, star_dir, (len(done), batch, folder, max(next_id, _next_fact_id(spark.read.parquet(path)))))
    return True


def _next_fact_id(facts: DataFrame) -> int:
    top = facts.agg(F.max("fact_id")).first()[0]
    return 0 if top is None else top + 1


def _finish(spark: SparkSession, star_dir: str, entry: tuple) -> None:
    spark.createDataFrame([entry], LOG).coalesce(1).write.mode("append").parquet(f"{star_dir}/merges")


def merge_into_star(spark: SparkSession, star_dir: str, new_raw: DataFrame) -> DataFrame:
    """Merge ``new_raw`` into the star in ``star_dir``, once for the same rows.

    ``star_dir`` holds the tables ``build_star`` writes. Returns rows
    (table_name, row_count, distinct_keys) of the merged star.
    """
    merge_batch(spark, star_dir, new_raw, batch_fingerprint(new_raw.select(*RAW_COLUMNS)))
    return star.summarize(spark, merged_tables(spark, star_dir))
