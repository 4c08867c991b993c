"""Closed itemsets mined directly, without listing the subsets that say nothing new.

A closed itemset is all that some baskets have in common. Search goes from closed set to closed set: to one of them an item is
added, and everything that the remaining baskets share comes along (the closure). Items are added in order, and an
extension counts only if its closure brings in no earlier item; so every closed set is reached once, from one parent, and
no table of the sets found so far is needed. Two baskets that share 64 items make one closed set, not 2^64 itemsets.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revmine.operators.apriori import _validate_support
from revmine.session import materialize


def _numbered(nodes: DataFrame) -> DataFrame:
    return materialize(nodes.withColumn("node", F.monotonically_increasing_id()))


def _before(items: str, item: str) -> Column:
    return F.filter(items, lambda x: x < F.col(item))


def closed_frequent_itemsets(members: DataFrame, support: int) -> DataFrame:
    """Itemsets held by at least ``support`` baskets of which no larger set is in as many: items, size, support.

    ``members`` has distinct rows (basket_id, item).
    """
    _validate_support(support)
    counts = members.groupBy("item").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= support)
    members = materialize(members.join(counts.select("item"), "item", "left_semi").select("basket_id", "item"))
    baskets = members.select("basket_id").distinct()
    total = baskets.count()
    # what every basket holds; baskets without a frequent item hold nothing, and then an item's count is below the total anyway
    shared = counts.where(F.col("n") == total).agg(F.sort_array(F.collect_list("item")).alias("items"))
    nodes = _numbered(shared.select("items", F.lit(None).cast("string").alias("core"), F.lit(total).cast("bigint").alias("support")))
    places = baskets.withColumn("node", F.lit(nodes.first()["node"]))
    found = [nodes.where((F.size("items") > 0) & (F.col("support") >= support))]
    while True:
        held = places.join(members, "basket_id")
        grown = held.groupBy("node", "item").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= support).join(nodes, "node").where(
            (F.col("n") < F.col("support")) & (F.col("core").isNull() | (F.col("item") > F.col("core"))))
        grown = materialize(grown.select("node", "item", "n", _before("items", "item").alias("before")))
        at = materialize(held.join(grown.select("node", "item"), ["node", "item"]).select("node", "item", "basket_id"))
        common = at.join(members.withColumnRenamed("item", "other"), "basket_id").groupBy("node", "item", "other").agg(F.count(F.lit(1)).alias("shared"))
        closures = common.join(grown, ["node", "item"]).where(F.col("shared") == F.col("n")).groupBy("node", "item").agg(
            F.sort_array(F.collect_list("other")).alias("items"), F.first("n").alias("support"), F.first("before").alias("before"))
        new = _numbered(closures.where(_before("items", "item") == F.col("before")).select(F.col("node").alias("parent"), F.col("item").alias("core"), "items", "support"))
        if not new.limit(1).count():
            return reduce(DataFrame.unionByName, (n.select("items", F.size("items").alias("size"), "support") for n in found))
        places = materialize(at.join(new.select(F.col("parent").alias("_from"), F.col("core").alias("_by"), F.col("node").alias("new")),
                                     (F.col("node") == F.col("_from")) & (F.col("item") == F.col("_by"))).select("basket_id", F.col("new").alias("node")))
        nodes = new.select("node", "items", "core", "support")
        found.append(nodes)
