"""Why revenue changed from one year to the next: units, prices, or products that came and went."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from petmart.sources.tables import Star

MONEY = DecimalType(22, 2)
EFFECT = DecimalType(34, 8)  # sums of decimals don't depend on the order of the rows


def product_years(star: Star) -> DataFrame:
    """(category, product_key, yr, revenue, qty): what each product sold in each year.

    Facts are summed by product before they meet the products, so a product with
    many sales joins as a row a year. Sales without a date or a known product are left out.
    """
    dated = star.facts.where("sale_date is not null and product_key is not null")
    sold = dated.groupBy("product_key", F.year("sale_date").alias("yr")).agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("revenue"), F.coalesce(F.sum("qty"), F.lit(0)).alias("qty"))
    return sold.join(star.products.select("product_key", "category"), "product_key")


def year_pairs(sold: DataFrame) -> DataFrame:
    """Each product's sales of a year beside those of the year before, for years that follow a year with sales.

    A product that sold in only one of the two years has zeros for the other.
    Every row takes part as its own year and as the past of the next, so one
    grouping compares them, without a join of the sales with themselves.
    """
    years = sold.select("yr").distinct()
    compared = years.join(years.select((F.col("yr") + 1).alias("yr")), "yr", "left_semi")
    sides = F.array(F.struct("yr", F.lit(False).alias("past")), F.struct((F.col("yr") + 1).alias("yr"), F.lit(True).alias("past")))
    both = sold.select("category", "product_key", "revenue", "qty", F.explode(sides).alias("side"))

    def total(column: str, past: bool) -> Column:
        return F.sum(F.when(F.col("side.past") == past, F.col(column)).otherwise(0))

    return (both.groupBy("category", "product_key", F.col("side.yr").alias("yr"))
            .agg(total("revenue", False).alias("revenue"), total("qty", False).alias("qty"),
                 total("revenue", True).alias("past_revenue"), total("qty", True).alias("past_qty"))
            .join(compared, "yr", "left_semi"))


def revenue_change_drivers(star: Star) -> DataFrame:
    """Per category and year, the change of revenue since the year before, split into three effects.

    ``volume_effect`` is what more or fewer units would have brought at last
    year's mean price, ``price_effect`` is the rest of the change of products sold
    in both years, and ``assortment_effect`` belongs to products without units in
    one of them. Apart from rounding, the effects add up to the change.
    """
    change = F.col("revenue") - F.col("past_revenue")
    in_both = (F.col("qty") > 0) & (F.col("past_qty") > 0)
    volume = ((F.col("qty") - F.col("past_qty")) * F.col("past_revenue").cast("double") / F.col("past_qty")).cast(EFFECT)
    products = year_pairs(product_years(star)).withColumn("volume", F.when(in_both, volume).otherwise(0))

    def effect(value: Column, name: str) -> Column:
        return F.round(F.sum(value.cast(EFFECT)), 2).cast("double").alias(name)

    return products.groupBy("category", F.col("yr").cast("int").alias("yr")).agg(
        F.sum("revenue").cast(MONEY).alias("revenue"), F.sum("past_revenue").cast(MONEY).alias("previous_revenue"),
        effect(F.col("volume"), "volume_effect"), effect(F.when(in_both, change - F.col("volume")).otherwise(0), "price_effect"),
        effect(F.when(in_both, 0).otherwise(change), "assortment_effect"))
