"""A merge upserts dimensions and adds a batch once; an interrupted refresh resumes."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from petmart.plans import merge, refresh, star
from petmart.schema import DIMENSIONS, RAW_COLUMNS
from petmart.sources.tables import read_table


def test_merge_has_the_keys_and_facts_of_a_full_rebuild(spark, sf01):
    raw = read_table(spark, sf01, "mock_data").select(*RAW_COLUMNS)
    old = raw.where(F.col("id") % 2 == 0)
    new = raw.where((F.col("id") % 2 != 0) | F.col("id").isNull())
    merged_dir = tempfile.mkdtemp(prefix="merge-")
    star.build_star(spark, old, merged_dir)
    before = {s.name: spark.read.parquet(f"{merged_dir}/{s.name}").collect() for s in DIMENSIONS}
    summary = {r.table_name: r for r in merge.merge_into_star(spark, merged_dir, new).collect()}
    full_dir = tempfile.mkdtemp(prefix="full-")
    star.build_star(spark, raw, full_dir)
    merged = merge.merged_tables(spark, merged_dir)
    for spec in DIMENSIONS:
        a = merged[spec.name]
        full = spark.read.parquet(f"{full_dir}/{spec.name}")
        own, other = a.select(spec.key_col, *spec.natural_key), full.select(spec.key_col, *spec.natural_key)
        assert own.exceptAll(other).count() == 0 and other.exceptAll(own).count() == 0, spec.name
        old_keys = {tuple(r[c] for c in spec.natural_key): r[spec.key_col] for r in before[spec.name]}
        now = {tuple(r[c] for c in spec.natural_key): r[spec.key_col] for r in a.collect()}
        assert all(now[k] == v for k, v in old_keys.items()), spec.name
    fa = merged["fact_sales"].drop("fact_id")
    fb = spark.read.parquet(f"{full_dir}/fact_sales").drop("fact_id")
    assert fa.exceptAll(fb).count() == 0 and fb.exceptAll(fa).count() == 0
    assert summary["fact_sales"].row_count == summary["fact_sales"].distinct_keys == raw.count()


def test_merge_replaces_attributes_and_adds_a_batch_once(spark, sf01):
    raw = read_table(spark, sf01, "mock_data").select(*RAW_COLUMNS).where("sale_customer_id is not null").limit(50)
    raw = spark.createDataFrame(raw.collect(), raw.schema)
    out = tempfile.mkdtemp(prefix="merge-")
    star.build_star(spark, raw, out)
    countries = {r.customer_nk: r.country for r in spark.read.parquet(f"{out}/dim_customers").collect()}
    moved = raw.withColumn("customer_email", F.lit("zz@new.example")).withColumn("customer_country", F.lit(None).cast("string"))
    for _ in range(2):
        merge.merge_into_star(spark, out, moved)
        tables = merge.merged_tables(spark, out)
        rows = tables["dim_customers"].collect()
        assert {r.email for r in rows} == {"zz@new.example"}
        assert {r.customer_nk: r.country for r in rows} == countries
        assert tables["fact_sales"].count() == 100


@pytest.mark.parametrize("writes", [0, 3, 5, 6])
def test_a_stopped_merge_loses_nothing_though_another_one_comes_first(spark, sf01, monkeypatch, writes):
    raw = read_table(spark, sf01, "mock_data").select(*RAW_COLUMNS).where("sale_customer_id is not null").limit(60)
    raw = spark.createDataFrame(raw.collect(), raw.schema)
    out = tempfile.mkdtemp(prefix="merge-")
    star.build_star(spark, raw, out)
    one, other = raw.withColumn("sale_quantity", F.lit(101)), raw.withColumn("sale_quantity", F.lit(102))
    left = [writes]

    def stops(write):
        def run(*args):
            left[0] -= 1
            if left[0] < 0:
                raise OSError("stopped")
            return write(*args)
        return run

    with monkeypatch.context() as stopped, pytest.raises(OSError):
        stopped.setattr(merge, "write_parquet", stops(merge.write_parquet))
        stopped.setattr(merge, "_finish", stops(merge._finish))
        merge.merge_into_star(spark, out, one)
    assert merge.merged_tables(spark, out)["fact_sales"].count() == 60
    for batch in (other, one, one, other):
        summary = {r.table_name: r.row_count for r in merge.merge_into_star(spark, out, batch).collect()}
    assert summary["fact_sales"] == 180 == merge.merged_tables(spark, out)["fact_sales"].select("fact_id").distinct().count()
    assert {r.qty for r in merge.merged_tables(spark, out)["fact_sales"].collect()} >= {101, 102}


def test_a_refresh_before_the_first_export_gives_empty_reports(spark, sf01):
    files = read_table(spark, sf01, "mock_csv")
    run = tempfile.mkdtemp(prefix="refresh-")
    assert {r.row_count for r in refresh.run_refresh(spark, files.limit(0), run).collect()} == {0}
    assert min(r.row_count for r in refresh.run_refresh(spark, files, run).collect()) > 0
