"""Recommendations from orders: which products are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def recommendation_lists(lines: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """Per product the ``k`` products that share most orders with it, best first.

    Columns: ``product_id`` and ``recommendations``, an array of (``rank``,
    ``recommended_product_id``, ``orders``); ties go to the smaller id.  Each order counts
    a product once.  Only products of the catalog take part.

    Pairs are counted from one side and before the catalog is looked up, so a
    bestseller that is in most orders costs one row per partner, and each task passes
    on its own best ``k`` before the ranks are final.
    """
    baskets = lines.filter(F.col("product_id").isNotNull()).groupBy("order_id").agg(F.sort_array(F.collect_set("product_id")).alias("items"))
    pairs = baskets.select(F.posexplode("items").alias("at", "a"), "items").select("a", F.explode(F.expr("slice(items, at + 2, size(items))")).alias("b"))
    counts = pairs.groupBy("a", "b").agg(F.count("*").alias("orders"))
    catalog = products.select("product_id").filter(F.col("product_id").isNotNull()).distinct()
    for side in ("a", "b"):
        counts = counts.join(catalog.withColumnRenamed("product_id", side), side, "left_semi")
    both = counts.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p"), "orders")
    best = Window.partitionBy("product_id").orderBy(F.desc("orders"), "recommended_product_id")
    ranked = both.select(F.col("p.a").alias("product_id"), F.col("p.b").alias("recommended_product_id"), "orders").withColumn("rank", F.row_number().over(best))
    top = F.sort_array(F.collect_list(F.struct("rank", "recommended_product_id", "orders")))
    return ranked.filter(F.col("rank") <= k).groupBy("product_id").agg(top.alias("recommendations"))


def recommendation_rows(lists: DataFrame) -> DataFrame:
    """One row per product and recommended product."""
    return lists.select("product_id", F.explode("recommendations").alias("r")).select("product_id", "r.recommended_product_id", "r.orders", "r.rank")
