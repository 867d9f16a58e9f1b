"""Queries without a plain SQL statement, checked against brute force or round trips."""

from __future__ import annotations

import math
import tempfile

from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampType

from petmart import jobs
from petmart.plans import marts, snowflake
from petmart.sources.tables import read_star


def test_spend_quantiles_within_rank_error(spark, sf01):
    got = jobs.customer_spend_quantiles(spark, sf01).collect()
    spend = sorted(r.total_spent for r in jobs.rpt_customer_avg_order(spark, sf01).collect()
                   if r.total_spent is not None)
    n = len(spend)
    for r in got:
        assert r.customers == n
        target = math.ceil(r.q * n)
        ranks = [i + 1 for i, v in enumerate(spend) if v == r.lifetime_value]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n, r


def test_geo_approx_close_to_exact(spark, sf01):
    exact = {r.country: r for r in jobs.rpt_customer_geo(spark, sf01).collect()}
    approx = {r.country: r for r in jobs.customer_geo_approx(spark, sf01).collect()}
    assert exact.keys() == approx.keys()
    for c, e in exact.items():
        a = approx[c]
        assert a.country_revenue == e.country_revenue
        if e.unique_customers < 100:
            assert a.unique_customers == e.unique_customers
        else:
            assert abs(a.unique_customers - e.unique_customers) <= 0.05 * e.unique_customers


def test_snowflake_join_back_gives_country_text(spark, sf01):
    star = read_star(spark, sf01)
    out = tempfile.mkdtemp(prefix="snow-")
    countries = snowflake.snowflake_countries(spark, star, out)
    assert countries.count() == countries.select("country").distinct().count()
    for name, original in (("dim_customers", star.customers), ("dim_stores", star.stores)):
        rewritten = spark.read.parquet(f"{out}/{name}")
        assert "country" not in rewritten.columns
        back = rewritten.join(countries, "country_key", "left").drop("country_key").select(*original.columns)
        assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0


def test_marts_build_writes_filled_reports(spark, sf01):
    star = read_star(spark, sf01)
    out = tempfile.mkdtemp(prefix="marts-")
    counts = {r.report_name: r.row_count for r in marts.build_marts(spark, star, out).collect()}
    assert len(counts) == 18
    for name, n in counts.items():
        written = spark.read.parquet(f"{out}/{name}")
        assert written.count() == n == marts.report(star, name).count(), name
        fillable = [f.name for f in written.schema if not isinstance(f.dataType, (DateType, TimestampType))]
        nulls = written.select(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in fillable]).first()
        assert sum(nulls) == 0, name
