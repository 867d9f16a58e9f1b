"""Products that the same customers buy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petmart.operators.lookup import attach_row
from petmart.sources.tables import Star

PRODUCTS_PER_BLOCK = 1000
PAIRS_PER_TASK = 1_000_000  # about as many pairs of products are made in one task, which counts them in memory


def purchases(star: Star) -> DataFrame:
    """Each (customer_nk, product_key) that has a sale, once."""
    sold = star.facts.select("customer_key", "product_key").dropna().distinct()
    buyers = star.customers.select("customer_key", "customer_nk").dropna()
    return (sold.join(buyers, "customer_key").join(star.products.select("product_key"), "product_key", "left_semi")
            .select("customer_nk", "product_key").distinct())


def common_buyers(bought: DataFrame, block: int = PRODUCTS_PER_BLOCK) -> DataFrame:
    """(product, other, common_buyers) for each two products with a common buyer, ``product`` being the smaller key.

    A customer's products are dealt into blocks of about ``block``, and each two
    blocks meet on their own. So a customer who bought everything is spread over
    many tasks instead of holding up one. There are as many tasks as the number of
    pairs asks for. By the size of the purchases there would be too few, since a few
    purchases make many pairs.
    """
    counted = bought.groupBy("customer_nk").agg(F.count(F.lit(1)).alias("n"))
    pairs = counted.agg(F.expr("sum(n * (n - 1) div 2)")).first()[0] or 0
    tasks = max(bought.sparkSession.sparkContext.defaultParallelism, pairs // PAIRS_PER_TASK + 1)
    sizes = counted.select("customer_nk", F.ceil(F.col("n") / block).alias("blocks"))
    dealt = bought.join(sizes, "customer_nk").withColumn("own", F.pmod(F.xxhash64("product_key"), F.col("blocks")))

    def meets(low: Column, high: Column, product: str) -> DataFrame:
        partner = F.explode(F.sequence(low, high)).alias("partner")
        return dealt.select("customer_nk", F.col("product_key").alias(product), "own", partner)

    left = meets(F.col("own"), F.col("blocks") - 1, "a").withColumnRenamed("own", "first").withColumnRenamed("partner", "second")
    right = meets(F.lit(0).cast("long"), F.col("own"), "b").withColumnRenamed("own", "second").withColumnRenamed("partner", "first")
    keys = ["customer_nk", "first", "second"]
    met = left.repartition(tasks, *keys).join(right.repartition(tasks, *keys), keys).where("first < second or a < b")
    return (met.groupBy(F.least("a", "b").alias("product"), F.greatest("a", "b").alias("other"))
            .agg(F.count(F.lit(1)).alias("common_buyers")))


def product_also_bought(star: Star, top: int = 10) -> DataFrame:
    """For each product the ``top`` others that most of its buyers bought too.

    ``share`` is the part of the product's buyers who bought the other one, and
    ``lift`` compares it with the part of all customers who did. Buying once or
    often is the same; equal numbers are ranked by key.
    """
    bought = purchases(star).checkpoint()
    counted = common_buyers(bought).checkpoint()
    both = counted.select(F.col("product").alias("product_key"), F.col("other").alias("other_product_key"), "common_buyers").union(
        counted.select("other", "product", "common_buyers"))
    order = Window.partitionBy("product_key").orderBy(F.desc("common_buyers"), "other_product_key")
    best = both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    buyers = bought.groupBy("product_key").agg(F.count(F.lit(1)).alias("buyers"))
    others = buyers.select(F.col("product_key").alias("other_product_key"), F.col("buyers").alias("other_buyers"))
    known = attach_row(best.join(buyers, "product_key").join(others, "other_product_key"),
                       bought.agg(F.countDistinct("customer_nk").alias("customers")))
    share = F.col("common_buyers") / F.col("buyers")
    return known.select("product_key", "rank", "other_product_key", "common_buyers", share.alias("share"),
                        (share / (F.col("other_buyers") / F.col("customers"))).alias("lift"))
