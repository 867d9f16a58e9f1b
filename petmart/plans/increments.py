"""The eighteen reports kept up to date while batches of facts arrive.

Every report is a function of additive totals per key (``operators.totals``), so
a new batch only adds its own totals to the stored ones; facts of earlier
batches are never read again. The stored totals are a new table after each
batch, and the log ``batches`` names the one that counts. A run that stops
leaves the log as it was, and a batch in the log is never added again.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from petmart.operators.totals import GROUPING_COLUMNS, all_totals, read_totals, write_totals
from petmart.plans.marts import REPORTS, MartInputs, Report
from petmart.sinks.tables import path_exists, write_parquet
from petmart.sources.tables import Star

LOG = "number bigint, batch string, totals string"
SUMMARY = "report_name string, row_count bigint, measure_total decimal(38,2)"


def add_totals(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Totals over the facts of both tables, with the columns and types of ``new``."""
    keys = [*GROUPING_COLUMNS, "_gid"]
    combine = {f.name: F.max if f.name == "last_sale" else F.sum for f in new.schema if f.name not in keys}
    summed = stored.unionByName(new).groupBy(*keys).agg(*[how(c).cast(new.schema[c].dataType).alias(c) for c, how in combine.items()])
    return summed.select(*new.columns)


def finished_batches(spark: SparkSession, mart_dir: str) -> list[Row]:
    """The rows of the log, in order: one for each batch."""
    path = f"{mart_dir}/batches"
    return sorted(spark.read.schema(LOG).parquet(path).collect()) if path_exists(spark, path) else []


def update_marts(spark: SparkSession, star: Star, batch: str, mart_dir: str, parallel_jobs: int = 6) -> DataFrame:
    """Take in the facts of ``star`` as ``batch`` and write all reports over the facts so far.

    The reports lie in ``<mart_dir>/reports/<number of the batch>``, as ``marts.report``
    gives them, NULLs included. For a batch that was taken in before they are written
    only if that run stopped before it had. Returns (report_name, row_count,
    measure_total), the last being the sum of a report's first measure.
    """
    done = finished_batches(spark, mart_dir)
    known = [b for b in done if b.batch == batch]
    if not known:
        new, folder = all_totals(star.facts), f"totals/{uuid.uuid4().hex}"
        stored = read_totals(spark, f"{mart_dir}/{done[-1].totals}", new.schema) if done else None
        write_totals(add_totals(stored, new) if done else new, f"{mart_dir}/{folder}")
        known = [Row(number=len(done), batch=batch, totals=folder)]
        spark.createDataFrame(known, LOG).coalesce(1).write.mode("append").parquet(f"{mart_dir}/batches")
    out = f"{mart_dir}/reports/{known[0].number}"
    if not path_exists(spark, f"{out}/summary/_SUCCESS"):
        totals = read_totals(spark, f"{mart_dir}/{known[0].totals}", all_totals(star.facts).schema)
        inputs = MartInputs(star, totals)

        def write(report: Report) -> Row:
            path = f"{out}/{report.name}"
            write_parquet(report.build(inputs), path, list(report.sort_key))
            written = spark.read.parquet(path)
            measure = next(c for c in written.columns if c not in report.row_key)
            return written.agg(F.lit(report.name), F.count(F.lit(1)), F.sum(F.col(measure).cast("decimal(38,2)")).cast("decimal(38,2)")).first()

        with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
            rows = [tuple(r) for r in pool.map(write, REPORTS)]
        spark.createDataFrame(rows, SUMMARY).coalesce(1).write.mode("overwrite").parquet(f"{out}/summary")
    return spark.read.schema(SUMMARY).parquet(f"{out}/summary")
