"""Baskets: the sets that itemset mining counts.

Mining works on the exploded form, one ``(basket_id, item)`` row per distinct
member, which partitions evenly however large a basket is. Array baskets are
built only where the basket itself is the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def basket_members(pairs: DataFrame, basket: str, item: str) -> DataFrame:
    """Distinct (basket_id, item) with both non-null; a repeated pair counts once."""
    return (
        pairs.where(F.col(basket).isNotNull() & F.col(item).isNotNull())
        .select(F.col(basket).alias("basket_id"), F.col(item).alias("item"))
        .distinct()
    )


def basket_sizes(members: DataFrame) -> DataFrame:
    return members.groupBy("basket_id").agg(F.count(F.lit(1)).cast("int").alias("n_items"))


def members_of_large_baskets(members: DataFrame, threshold: int) -> DataFrame:
    """Members of baskets with strictly more than ``threshold`` distinct items."""
    large = basket_sizes(members).where(F.col("n_items") > threshold).select("basket_id")
    return members.join(large, "basket_id", "left_semi")


def build_baskets(members: DataFrame) -> DataFrame:
    """basket_id, items (sorted distinct array), n_items."""
    return members.groupBy("basket_id").agg(F.array_sort(F.collect_list("item")).alias("items")).select(
        "basket_id", "items", F.size("items").cast("int").alias("n_items"))


def item_support(members: DataFrame) -> DataFrame:
    """Number of baskets holding each item."""
    return members.groupBy("item").agg(F.count(F.lit(1)).alias("support"))


def basket_size_distribution(members: DataFrame) -> DataFrame:
    """Baskets per size, and baskets strictly larger. The window runs over the
    distinct sizes only, a table bounded by the largest basket."""
    from pyspark.sql import Window

    per_size = basket_sizes(members).groupBy("n_items").agg(F.count(F.lit(1)).alias("n_baskets"))
    larger = F.sum("n_baskets").over(Window.orderBy(F.desc("n_items")).rowsBetween(Window.unboundedPreceding, -1))
    return per_size.select("n_items", "n_baskets", F.coalesce(larger, F.lit(0)).cast("bigint").alias("n_baskets_larger"))
