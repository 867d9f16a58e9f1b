"""The whole refresh: load new exports, rebuild the star, rebuild the marts.

The load remembers its files in a ledger. The star and the marts belong to a
version, which is named after the set of loaded files: their tables lie in
``<run_dir>/versions/<version>``, with a small marker table for each finished
step. So a restarted run goes on with the first unfinished step, a run without
new exports rebuilds nothing (one before the first export builds empty reports), and new exports lead to a new version while the
tables of the earlier one stay readable.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petmart.plans import marts, star
from petmart.schema import RAW_COLUMNS
from petmart.sinks.tables import path_exists
from petmart.sources import exports

log = logging.getLogger(__name__)

STEPS = ("load", "star", "marts")


def version_dir(spark: SparkSession, run_dir: str) -> str:
    """The folder of the star and the marts that belong to the files loaded so far."""
    files = exports.committed_files(spark, f"{run_dir}/load")
    if files is None:
        return f"{run_dir}/versions/empty"
    n, names = files.agg(F.count(F.lit(1)), F.hex(F.bit_xor(F.xxhash64("batch", "file_name")))).first()
    return f"{run_dir}/versions/{n}-{names}"


def _build(spark: SparkSession, step: str, run_dir: str, version: str) -> DataFrame:
    if step == "star":
        raw = exports.loaded_raw(spark, f"{run_dir}/load") or exports.no_records(spark)
        return star.build_star(spark, raw.select(*RAW_COLUMNS), f"{version}/star")
    return marts.build_marts(spark, star.read_built_star(spark, f"{version}/star"), f"{version}/marts")


def run_refresh(spark: SparkSession, deliveries: DataFrame, run_dir: str,
                stop_after: str | None = None) -> DataFrame:
    """Load what is new in ``deliveries`` and run the steps that this leaves unfinished.

    ``stop_after`` ends the run after the named step (used to resume later).
    Returns (report_name, row_count) of the eighteen written reports, or the
    summary of the last finished step when stopped early.
    """
    counts = exports.load_exports(spark, deliveries, f"{run_dir}/load")
    log.info("step load: %s", counts)
    if stop_after == "load":
        return spark.createDataFrame([(counts["files"], counts["good"], counts["bad"])],
                                     "files bigint, good_records bigint, bad_records bigint")
    version = version_dir(spark, run_dir)
    for step in STEPS[1:]:
        marker = f"{version}/_steps/{step}"
        if path_exists(spark, f"{marker}/_SUCCESS"):
            log.info("step %s already finished, skipped", step)
        else:
            summary = _build(spark, step, run_dir, version)
            log.info("step %s: %s", step, [r.asDict() for r in summary.collect()])
            summary.coalesce(1).write.mode("overwrite").parquet(marker)
        if step == stop_after:
            break
    return spark.read.parquet(marker)
