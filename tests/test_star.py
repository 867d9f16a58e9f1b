"""Star build invariants on the sf0.01 raw table and on the odd rows."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from petmart.plans import star
from petmart.schema import DIMENSIONS
from petmart.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf01", "odd"])
def built(request, spark):
    base = request.getfixturevalue(request.param)
    raw = read_table(spark, base, "mock_data")
    out = tempfile.mkdtemp(prefix="star-")
    summary = {r.table_name: r for r in star.build_star(spark, raw, out).collect()}
    return raw, out, summary


def test_fact_has_one_row_per_raw_row(built):
    raw, _, summary = built
    assert summary["fact_sales"].row_count == raw.count()
    assert summary["fact_sales"].distinct_keys == raw.count()


def test_one_dimension_row_per_natural_key(built):
    raw, _, summary = built
    for spec in DIMENSIONS:
        nk = raw.select(*spec.raw_natural_key).distinct().count()
        assert summary[spec.name].row_count == nk, spec.name
        assert summary[spec.name].distinct_keys == nk, spec.name


def test_survivor_attributes_come_from_one_raw_row(spark, built):
    raw, out, _ = built
    for spec in DIMENSIONS:
        dim = spark.read.parquet(f"{out}/{spec.name}")
        cols = [o for o, _ in spec.columns]
        src = raw.select(*[F.col(r).alias(o) for o, r in spec.columns])
        assert dim.select(*cols).subtract(src).count() == 0, spec.name


def test_fact_keys_give_back_raw_natural_keys(spark, built):
    """Per natural key, facts pointing at its row = raw rows with that key."""
    raw, out, _ = built
    facts = spark.read.parquet(f"{out}/fact_sales")
    for spec in DIMENSIONS:
        dim = spark.read.parquet(f"{out}/{spec.name}")
        via_fact = (facts.join(dim, spec.key_col).groupBy(*spec.natural_key).count())
        nk_cols = spec.raw_natural_key
        complete = None
        for c in nk_cols:
            cond = F.col(c).isNotNull()
            complete = cond if complete is None else complete & cond
        via_raw = raw.where(complete).groupBy(*[F.col(r).alias(o) for o, r in zip(spec.natural_key, nk_cols)]).count()
        assert via_fact.exceptAll(via_raw).count() == 0, spec.name
        assert via_raw.exceptAll(via_fact).count() == 0, spec.name
        unresolved = facts.where(F.col(spec.key_col).isNull()).count()
        assert unresolved == raw.where(~complete).count(), spec.name


def test_keys_are_stable_across_runs_and_shuffle_settings(spark, sf01):
    raw = read_table(spark, sf01, "mock_data")
    outs = []
    old = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    try:
        for parts, aqe in (("3", "false"), ("17", "true")):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            spark.conf.set("spark.sql.adaptive.enabled", aqe)
            out = tempfile.mkdtemp(prefix="star-")
            star.build_star(spark, raw, out)
            outs.append(out)
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    for spec in DIMENSIONS:
        a = spark.read.parquet(f"{outs[0]}/{spec.name}")
        b = spark.read.parquet(f"{outs[1]}/{spec.name}")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, spec.name
    fa = spark.read.parquet(f"{outs[0]}/fact_sales").drop("fact_id")
    fb = spark.read.parquet(f"{outs[1]}/fact_sales").drop("fact_id")
    assert fa.exceptAll(fb).count() == 0 and fb.exceptAll(fa).count() == 0


def test_rebuild_replaces_earlier_tables(spark, sf01):
    raw = read_table(spark, sf01, "mock_data")
    out = tempfile.mkdtemp(prefix="star-")
    star.build_star(spark, raw, out)
    star.build_star(spark, raw, out)
    assert spark.read.parquet(os.path.join(out, "fact_sales")).count() == raw.count()


def test_shuffled_lookups_give_the_same_facts(spark, sf01):
    """Dimensions too large to broadcast change nothing, hot and NULL keys included."""
    raw = read_table(spark, sf01, "mock_data")
    a, b = tempfile.mkdtemp(prefix="star-"), tempfile.mkdtemp(prefix="star-")
    star.build_star(spark, raw, a)
    limits = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    try:
        for name in limits:
            spark.conf.set(name, "-1")
        star.build_star(spark, raw, b)
    finally:
        for name in limits:
            spark.conf.unset(name)
    fa = spark.read.parquet(f"{a}/fact_sales").drop("fact_id")
    fb = spark.read.parquet(f"{b}/fact_sales").drop("fact_id")
    assert fa.count() == raw.count()
    assert fa.exceptAll(fb).count() == 0 and fb.exceptAll(fa).count() == 0


def test_a_second_run_leaves_the_first_result_readable(spark, sf01, odd):
    from petmart import jobs

    first = jobs.dim_stores(spark, sf01)
    before = first.count()
    jobs.dim_stores(spark, odd)
    assert first.count() == before > 0


def test_names_are_no_rarer_in_dimensions_than_in_raw_rows(spark, sf01):
    raw = read_table(spark, sf01, "mock_data")
    for spec, column in (("dim_sellers", "fname"), ("dim_products", "title"), ("dim_customers", "fname")):
        dim = next(d for d in DIMENSIONS if d.name == spec)
        built, source = star.build_dim(raw, dim), dict(dim.columns)[column]
        share = [df.agg(F.avg(F.col(c).isNull().cast("int"))).first()[0] for df, c in ((built, column), (raw, source))]
        assert share[0] <= share[1], spec
