"""Distinct customers of any period, from one small summary for each country and month.

Distinct counts of months don't add up, since customers return. A HyperLogLog
sketch can be joined with others and then counts each customer once. Sketches are
kept for each country and month, so a period of any length is answered without
the facts, and a new month adds one sketch for each country.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petmart.sources.tables import Star

# 2^14 registers: a standard error of 0.8 % in at most 16 KB, however many customers there are
SKETCH_BITS = 14


def monthly_reach(star: Star) -> DataFrame:
    """(country, yr, mn, customers) with a sketch of the customers who bought in that month.

    Facts without a date, a known customer or its natural id are left out. A NULL
    country is a country of its own.
    """
    month = [F.year("sale_date").alias("yr"), F.month("sale_date").alias("mn")]
    bought = star.facts.where("sale_date is not null").select("customer_key", *month).distinct()  # before hot customers meet the join
    known = star.customers.where("customer_nk is not null").select("customer_key", "customer_nk", "country")
    return (bought.join(known, "customer_key").groupBy("country", "yr", "mn")
            .agg(F.hll_sketch_agg("customer_nk", SKETCH_BITS).alias("customers")))


def reach_by_period(months: DataFrame) -> DataFrame:
    """Distinct customers of each country between any two of its months, both included.

    Columns: ``country, from_yr, from_mn, to_yr, to_mn, unique_customers``. A
    country's sketches lie in one row; each first month joins the later ones one by one.
    """
    ordered = months.groupBy("country").agg(F.sort_array(F.collect_list(F.struct("yr", "mn", "customers"))).alias("months"))
    starts = ordered.select("country", "months", F.explode(F.sequence(F.lit(1), F.size("months"))).alias("first"))
    nothing = F.struct(F.element_at("months", F.col("first"))["customers"].alias("customers"),
                       F.array().cast("array<struct<yr:int,mn:int,unique_customers:bigint>>").alias("periods"))

    def add(state, month):
        joined = F.hll_union(state["customers"], month["customers"])
        period = F.struct(month["yr"].alias("yr"), month["mn"].alias("mn"), F.hll_sketch_estimate(joined).alias("unique_customers"))
        return F.struct(joined.alias("customers"), F.array_append(state["periods"], period).alias("periods"))

    later = F.slice("months", F.col("first"), F.size("months"))
    periods = F.aggregate(later, nothing, add, lambda state: state["periods"])
    return starts.select("country", F.element_at("months", F.col("first")).alias("start"), F.explode(periods).alias("to")).select(
        "country", F.col("start.yr").alias("from_yr"), F.col("start.mn").alias("from_mn"), F.col("to.yr").alias("to_yr"),
        F.col("to.mn").alias("to_mn"), "to.unique_customers")
