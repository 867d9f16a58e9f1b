"""Distributions: rollups and shares of totals, and approximate distinct counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from petmart.functions import safe_ratio
from petmart.operators.lookup import attach_row
from petmart.plans.marts import (
    MartInputs,
    _customers_joined,
    _stores_joined,
    rpt_customer_geo,
    rpt_supplier_countries,
)

MONEY = DecimalType(22, 2)

# Below this approximate count a country's distinct customers are counted exactly.
EXACT_BELOW = 1000


def store_geo_rollup(inp: MartInputs) -> DataFrame:
    """Revenue by store country and city, with country subtotals, a total and shares."""
    r = _stores_joined(inp).rollup("country", "city").agg(
        F.sum("revenue_sum").cast(MONEY).alias("location_revenue"),
        F.sum("n_rows").cast("bigint").alias("transactions"),
        F.grouping_id().alias("_gid"),
    )
    total = r.where(F.col("_gid") == 3).select(F.col("location_revenue").alias("_total"))
    level = F.when(F.col("_gid") == 0, "city").when(F.col("_gid") == 1, "country").otherwise("total")
    return attach_row(r, total).select(
        level.alias("level"), "country", "city", "location_revenue", "transactions",
        safe_ratio("location_revenue", "_total").alias("revenue_share"),
    )


def supplier_country_share(inp: MartInputs) -> DataFrame:
    """Supplier-country revenue and orders with shares of the totals."""
    c = rpt_supplier_countries(inp)
    tot = c.agg(F.sum("total_revenue").alias("_rev"), F.sum("num_orders").alias("_orders"))
    return attach_row(c, tot).select(
        "supplier_country", "total_revenue", "num_orders",
        safe_ratio("total_revenue", "_rev").alias("revenue_share"),
        safe_ratio("num_orders", "_orders").alias("orders_share"),
    )


def customer_country_share(inp: MartInputs) -> DataFrame:
    """Customer geography with shares of all distinct customers and of revenue."""
    g = rpt_customer_geo(inp)
    tot = _customers_joined(inp).agg(
        F.countDistinct("customer_nk").alias("_cust"), F.sum("revenue_sum").alias("_rev")
    )
    return attach_row(g, tot).select(
        "country", "unique_customers", "country_revenue",
        safe_ratio("unique_customers", "_cust").alias("customer_share"),
        safe_ratio("country_revenue", "_rev").alias("revenue_share"),
    )


def customer_geo_approx(inp: MartInputs, rsd: float = 0.01) -> DataFrame:
    """Customer geography with HyperLogLog++ distinct counts for very large facts.

    With ``rsd`` = 1% the 5% error bound is five standard deviations wide.
    Countries whose estimate is small are recounted exactly; that pass reads
    only their rows.
    """
    j = _customers_joined(inp)
    approx = j.groupBy("country").agg(
        F.approx_count_distinct("customer_nk", rsd).alias("_approx"),
        F.sum("revenue_sum").cast(MONEY).alias("country_revenue"),
    )
    small = approx.where(F.col("_approx") < EXACT_BELOW).select(F.col("country").alias("_c"))
    exact = (j.join(small, j["country"].eqNullSafe(small["_c"]), "left_semi")
             .groupBy(F.col("country").alias("_c")).agg(F.countDistinct("customer_nk").alias("_exact")))
    out = approx.join(exact, approx["country"].eqNullSafe(exact["_c"]), "left")
    return out.select(
        "country",
        F.coalesce("_exact", "_approx").cast("bigint").alias("unique_customers"),
        "country_revenue",
    )
