"""Revenue over time: month and year comparisons and a seasonality index.

All run on the per-month totals of the fact (twelve rows a year), so a window over
all of them is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from petmart.functions import safe_ratio
from petmart.operators.lookup import attach_row
from petmart.plans.marts import MartInputs

MONEY = DecimalType(22, 2)
CHANGE = DecimalType(23, 2)


def _monthly(inp: MartInputs) -> DataFrame:
    m = inp.by("month").where(F.col("yr").isNotNull())
    return m.select(
        F.col("yr").cast("int").alias("yr"), F.col("mn").cast("int").alias("mn"),
        F.col("revenue_sum").cast(MONEY).alias("monthly_revenue"),
        (F.col("yr") * 12 + F.col("mn") - 1).alias("_idx"),
    )


def _pct(change: str, base: str) -> F.Column:
    return safe_ratio(F.col(change) * F.lit(100), base)


def _earlier(value: str, order: str, back: int) -> Column:
    """The value of the row whose ``order`` is exactly ``back`` lower; NULL if there is none."""
    return F.max(value).over(Window.orderBy(order).rangeBetween(-back, -back))


def monthly_revenue_change(inp: MartInputs) -> DataFrame:
    """Each month's revenue against the calendar month before and a year before."""
    j = _monthly(inp).withColumns({"prev_month_revenue": _earlier("monthly_revenue", "_idx", 1),
                                   "prev_year_revenue": _earlier("monthly_revenue", "_idx", 12)})
    j = j.withColumn("mom_change", (F.col("monthly_revenue") - F.col("prev_month_revenue")).cast(CHANGE))
    j = j.withColumn("yoy_change", (F.col("monthly_revenue") - F.col("prev_year_revenue")).cast(CHANGE))
    return j.select(
        "yr", "mn", "monthly_revenue", "prev_month_revenue", "prev_year_revenue", "mom_change", "yoy_change",
        _pct("mom_change", "prev_month_revenue").alias("mom_pct"),
        _pct("yoy_change", "prev_year_revenue").alias("yoy_pct"),
    )


def yearly_revenue_change(inp: MartInputs) -> DataFrame:
    """Each year's revenue against the year before."""
    y = inp.by("month").where(F.col("yr").isNotNull()).groupBy(F.col("yr").cast("int").alias("yr")).agg(
        F.sum("revenue_sum").cast(MONEY).alias("annual_revenue")
    )
    j = y.withColumn("prev_year_revenue", _earlier("annual_revenue", "yr", 1))
    j = j.withColumn("yoy_change", (F.col("annual_revenue") - F.col("prev_year_revenue")).cast(CHANGE))
    return j.select("yr", "annual_revenue", "prev_year_revenue", "yoy_change",
                    _pct("yoy_change", "prev_year_revenue").alias("yoy_pct"))


def month_seasonality_index(inp: MartInputs) -> DataFrame:
    """Mean revenue of each month of the year relative to the mean over all months."""
    m = _monthly(inp).where(F.col("monthly_revenue").isNotNull())
    overall = m.agg(F.avg("monthly_revenue").cast("double").alias("_overall"))
    per = m.groupBy("mn").agg(
        F.count(F.lit(1)).alias("months_present"),
        F.avg("monthly_revenue").cast("double").alias("avg_month_revenue"),
    )
    return attach_row(per, overall).select(
        "mn", "months_present", "avg_month_revenue",
        safe_ratio("avg_month_revenue", "_overall").alias("seasonality_index"),
    )


def category_monthly_revenue(inp: MartInputs) -> DataFrame:
    """Revenue, units and sales per product category and calendar month.

    Facts are reduced per (product_key, year, month) before meeting the product
    dimension, so a product that holds a large share of the sales reaches the
    join as one row per month. Facts with a NULL or unmatched product key are
    left out, as in the product mart; NULL dates form the NULL month.
    """
    f = inp.star.facts
    per = f.groupBy(
        "product_key", F.year("sale_date").alias("yr"), F.month("sale_date").alias("mn")
    ).agg(
        F.sum("revenue").alias("_rev"), F.sum("qty").alias("_qty"), F.count(F.lit(1)).alias("_n")
    )
    p = inp.star.products.select("product_key", "category")
    return per.join(p, "product_key").groupBy("category", "yr", "mn").agg(
        F.sum("_rev").cast(MONEY).alias("category_revenue"),
        F.sum("_qty").cast("bigint").alias("units_sold"),
        F.sum("_n").cast("bigint").alias("sales"),
    )
