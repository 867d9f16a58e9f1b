"""Reports from stored totals equal a rebuild; reach from monthly summaries stays near the exact number."""

from __future__ import annotations

import tempfile
from collections import defaultdict
from dataclasses import replace

from pyspark.sql import functions as F

from petmart import jobs
from petmart.plans import increments, marts
from petmart.sources.tables import read_star


def test_reports_over_two_batches_equal_a_rebuild(spark, sf01, monkeypatch):
    star, out = read_star(spark, sf01), tempfile.mkdtemp(prefix="marts-")
    parts = [replace(star, facts=star.facts.where(F.pmod("fact_id", F.lit(2)) == i)) for i in range(2)]
    increments.update_marts(spark, parts[0], "a", out)
    summary = {tuple(r) for r in increments.update_marts(spark, parts[1], "b", out).collect()}
    assert {tuple(r) for r in increments.update_marts(spark, parts[1], "b", out).collect()} == summary and len(summary) == 18
    assert len(increments.finished_batches(spark, out)) == 2
    inputs = marts.MartInputs.materialized(star)
    for report in marts.REPORTS:
        got, want = spark.read.parquet(f"{out}/reports/1/{report.name}").collect(), report.build(inputs).collect()
        assert sorted(map(repr, got)) == sorted(map(repr, want)), report.name


def test_reach_of_every_period_is_near_the_exact_number(spark, sf01):
    star = read_star(spark, sf01)
    sold = star.facts.join(star.customers, "customer_key").where("customer_nk is not null and sale_date is not null").select(
        "country", (F.year("sale_date") * 12 + F.month("sale_date") - 1).alias("month"), "customer_nk").distinct().collect()
    bought = defaultdict(lambda: defaultdict(set))
    for country, month, customer in sold:
        bought[country][month].add(customer)
    got = {(r.country, r.from_yr * 12 + r.from_mn - 1, r.to_yr * 12 + r.to_mn - 1): r.unique_customers
           for r in jobs.customer_reach_by_period(spark, sf01).collect()}
    n = 0
    for country, months in bought.items():
        for first in months:
            seen = set()
            for last in sorted(m for m in months if m >= first):
                seen |= months[last]
                assert abs(got[country, first, last] - len(seen)) <= max(1, 0.05 * len(seen))
                n += 1
    assert n == len(got)
