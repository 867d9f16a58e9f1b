"""The seller mart: what each seller sold, to how many customers, and how sellers compare."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from petmart.functions import mean_half_up, safe_ratio, unscaled
from petmart.operators.ranking import count_before
from petmart.sources.tables import Star

MONEY = DecimalType(22, 2)


def seller_mart(star: Star) -> DataFrame:
    """One row per seller, those without sales included; an order is one fact row.

    Facts are first reduced per seller and customer, so a seller who made a large
    share of the sales meets the rest as one row per customer. Rank and share are
    NULL for sellers without revenue.
    """
    pairs = star.facts.where("seller_key is not null").groupBy("seller_key", "customer_key").agg(
        F.count(F.lit(1)).alias("n"), F.sum("qty").alias("qty"), F.sum("revenue").alias("revenue"))
    sold = pairs.groupBy("seller_key").agg(
        F.sum("n").alias("orders"), F.sum("qty").alias("units"), F.sum("revenue").cast(MONEY).alias("revenue"),
        F.count("customer_key").alias("customers"))
    # one row per seller, read by the ranks, the country totals and the result
    sellers = star.sellers.select("seller_key", "fname", "lname", "country").join(sold, "seller_key", "left").select(
        "seller_key", "fname", "lname", "country", F.coalesce("orders", F.lit(0)).alias("orders"), "units", "revenue",
        F.coalesce("customers", F.lit(0)).alias("customers")).checkpoint(eager=True)
    countries = sellers.groupBy(F.col("country").alias("_country")).agg(F.sum("revenue").alias("_country_revenue"))
    ranked = count_before(sellers, "revenue", descending=True, out_col="_better")
    return ranked.join(countries, F.col("country").eqNullSafe(F.col("_country")), "left").select(
        "seller_key", "fname", "lname", "country", "orders", "units", "revenue",
        mean_half_up(unscaled("revenue", 2), "orders", 2, DecimalType(23, 2)).alias("avg_check"), "customers",
        (F.col("_better") + 1).cast("int").alias("revenue_rank"),
        safe_ratio("revenue", "_country_revenue").alias("country_share"))
