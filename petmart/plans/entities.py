"""Finds out which columns of the flat sales table describe which entity."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petmart.functions import null_safe_hash
from petmart.schema import DIMENSIONS, RAW_COLUMNS

# Ship this module's code with the task, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# the natural key of each dimension is tried as a key of every column
CANDIDATES = {spec.name.removeprefix("dim_"): spec.raw_natural_key for spec in DIMENSIONS}
TASK_ROWS = 50_000  # about as many rows meet in one task; a key with more is counted value by value
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
COUNTS = "col int, counted_rows long, agreeing_rows long"


def raw_entity_discovery(raw: DataFrame, candidates: dict[str, list[str]] | None = None, task_rows: int = TASK_ROWS) -> DataFrame:
    """(entity, column_name, counted_rows, agreeing_rows, agreement) for each candidate key and column.

    Rows count where the column and the whole key are present and another such row
    has the same key. Of these, the rows with their key's most frequent value agree;
    an agreement of 1 means that the key determines the column.

    Keys and values are compared by 64-bit hashes. One scan counts the rows of every
    candidate's keys. Then the candidates take turns: for each, the hashed rows are
    shuffled once by its key, and that shuffle's files are removed before the next one
    begins, so the disk holds one copy of the hashes at a time.
    """
    candidates = candidates or CANDIDATES
    spark, columns = raw.sparkSession, [c for c in RAW_COLUMNS if c in raw.columns]
    hashes = [F.when(F.col(c).isNotNull(), F.xxhash64(c)).alias(f"v{i}") for i, c in enumerate(columns)]
    keys = {entity: F.when(F.greatest(*[F.col(p).isNull() for p in parts], F.lit(False)), None).otherwise(null_safe_hash(*parts))
            for entity, parts in candidates.items()}
    found = []
    with _shuffles_removed(spark):
        sizes = _key_sizes(raw, keys, task_rows)
        for entity, key in keys.items():
            size, large = sizes.get(entity, (0, []))
            counts = _count_agreeing(raw.select(key.alias("key"), *hashes).where("key is not null"), size, large, task_rows)
            by_column = {r.col: (r.counted_rows, r.agreeing_rows) for r in counts.collect()}
            found += [(entity, c, *by_column.get(i, (0, 0))) for i, c in enumerate(columns)]
    result = spark.createDataFrame(found, "entity string, column_name string, counted_rows long, agreeing_rows long")
    return result.withColumn("agreement", F.try_divide("agreeing_rows", "counted_rows"))


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Let Spark remove the shuffle files of each query that is run inside as soon as it ends."""
    before = spark.conf.get(CLEAN_UP)
    spark.conf.set(CLEAN_UP, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEAN_UP, before)


def _key_sizes(raw: DataFrame, keys: dict[str, Column], task_rows: int) -> dict[str, tuple[int, list[int]]]:
    """For each candidate that any row has a key of: the number of such rows, and the keys with more than ``task_rows`` rows."""
    each = raw.select(F.posexplode(F.array(*keys.values())).alias("candidate", "key")).where("key is not null")
    per_key = each.groupBy("candidate", "key").agg(F.count(F.lit(1)).alias("n"))
    sizes = per_key.groupBy("candidate").agg(F.sum("n").alias("rows"), F.collect_list(F.when(F.col("n") > task_rows, F.col("key"))).alias("large"))
    entities = list(keys)
    return {entities[r.candidate]: (r.rows, r.large) for r in sizes.collect()}


def _count_agreeing(rows: DataFrame, size: int, large: list[int], task_rows: int) -> DataFrame:
    """Rows of COUNTS for ``rows`` of a key and values ``v0``, ``v1``...; ``large`` are the keys with more than ``task_rows`` rows."""
    parts = size // task_rows + 1
    if not large:
        counts = rows.repartition(parts, "key").mapInArrow(count_partition, COUNTS)
    else:
        keys = F.broadcast(rows.sparkSession.createDataFrame([(k,) for k in large], "key long"))
        small = rows.join(keys, "key", "left_anti").repartition(parts, "key").mapInArrow(count_partition, COUNTS)
        # counted before they are shuffled, and then by their values
        values = F.array(*[F.struct(F.lit(i).alias("col"), F.col(c).alias("value")) for i, c in enumerate(rows.columns[1:])])
        cells = rows.join(keys, "key", "left_semi").select("key", F.inline(F.filter(values, lambda v: v["value"].isNotNull())))
        per_value = cells.groupBy("key", "col", "value").agg(F.count(F.lit(1)).alias("n"))
        per_key = per_value.groupBy("key", "col").agg(F.sum("n").alias("counted_rows"), F.max("n").alias("agreeing_rows"))
        counts = small.unionByName(per_key.where("counted_rows > 1").drop("key"))
    return counts.groupBy("col").agg(F.sum("counted_rows").alias("counted_rows"), F.sum("agreeing_rows").alias("agreeing_rows"))


def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``mapInArrow`` body: one row of COUNTS for each column, from whole keys."""
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    known, keys = np.unique(table.column(0).to_numpy(), return_inverse=True)
    keys, counts = keys.astype(np.min_scalar_type(len(known))), []  # short numbers sort fastest
    for i, column in enumerate(table.columns[1:]):
        there = column.is_valid().to_numpy()
        counts.append((i, *_agreeing(keys[there], column.drop_null().to_numpy())))
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*counts), (pa.int32(), pa.int64(), pa.int64()))],
                                     names=["col", "counted_rows", "agreeing_rows"])


def _agreeing(keys: np.ndarray, values: np.ndarray) -> tuple[int, int]:
    """How many rows share their key with another one, and how many of these hold the key's most frequent value."""
    if not len(keys):
        return 0, 0
    order = np.argsort(values)
    order = order[np.argsort(keys[order], kind="stable")]
    keys, values = keys[order], values[order]
    starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]) | (values[1:] != values[:-1])])
    sizes, keys = np.diff(np.r_[starts, len(keys)]), keys[starts]
    firsts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    rows, most = np.add.reduceat(sizes, firsts), np.maximum.reduceat(sizes, firsts)
    return int(rows[rows > 1].sum()), int(most[rows > 1].sum())


def assign_columns(discovered: DataFrame, least: float = 0.9) -> DataFrame:
    """(column_name, entity, agreement) with the key that best determines each column, if it does for ``least`` of the rows.

    Of equally good keys the one that was tested on more rows wins. Columns left out
    belong to the sale itself.
    """
    best = discovered.groupBy("column_name").agg(F.max(F.struct("agreement", "counted_rows", "entity")).alias("best"))
    return best.where(F.col("best.agreement") >= least).select("column_name", "best.entity", "best.agreement")
