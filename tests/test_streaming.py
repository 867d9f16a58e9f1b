"""Streaming export load: restart from the checkpoint, re-delivery, late sales."""

from __future__ import annotations

import datetime
import tempfile

from pyspark.sql import functions as F

from petmart.plans import merge, star
from petmart.streaming import exports as stream


def _land(files, landing, rows, first):
    for seq, (name, at) in enumerate(rows, start=first):
        files.where((F.col("file_name") == name) & (F.col("arrived_at") == at)).coalesce(1).write.parquet(
            f"{landing}/{seq:04d}")


def test_update_log_keeps_latest_value(spark):
    base = tempfile.mkdtemp(prefix="log-")
    rows = [(1, 2020, 1, 5), (1, None, None, 1), (2, 2020, 1, 7), (3, 2021, 2, 1)]
    for b, yr, mn, v in rows:
        spark.createDataFrame([(yr, mn, v)], "yr int, mn int, v int").write.parquet(f"{base}/updates/batch_id={b}",
                                                                                     mode="append")
    got = {(r.yr, r.mn): r.v for r in stream.read_latest(spark, base, ["yr", "mn"]).collect()}
    assert got == {(2020, 1): 7, (None, None): 1, (2021, 2): 1}


def test_a_backlog_of_files_is_taken_in_by_size(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    # made-up export text for the test
    for i in range(5):
        rows = [(f"{i}.csv", datetime.datetime(2025, 1, i + 1), f"id\n{i}" + "," * 49)]
        spark.createDataFrame(rows, stream.DELIVERY_SCHEMA).coalesce(1).write.parquet(f"{base}/landing/{i}")
    for limit, batches in (({"bytes_per_batch": 1 << 30}, 1), ({"files_per_batch": 1}, 5)):
        target = f"{base}/star-{batches}"
        deliveries = stream.delivery_stream(spark, f"{base}/landing/*", **limit)
        stream.run_until_caught_up([stream.start_star_build(deliveries, target, f"{target}/checkpoint")])
        assert len(merge.finished_merges(spark, f"{target}/star")) == batches
        assert merge.merged_tables(spark, f"{target}/star")["fact_sales"].count() == 5


def test_a_streamed_star_is_merged_with_adaptive_execution(spark, monkeypatch):
    base, seen = tempfile.mkdtemp(prefix="stream-"), []
    # made-up export text for the test
    rows = [("1.csv", datetime.datetime(2025, 1, 1), "id\n1" + "," * 49)]
    spark.createDataFrame(rows, stream.DELIVERY_SCHEMA).coalesce(1).write.parquet(f"{base}/landing/1")
    monkeypatch.setattr(merge, "merge_batch", lambda session, _, good, __: seen.append((session.conf.get("spark.sql.adaptive.enabled"), good.count())))
    deliveries = stream.delivery_stream(spark, f"{base}/landing/*")
    stream.run_until_caught_up([stream.start_star_build(deliveries, f"{base}/out", f"{base}/ckpt")])
    assert seen == [("true", 1)]
