"""Items that many users visit in the same order."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revmine.session import materialize

#: Visits of a user from which the search for what follows is spread over several tasks.
SPLIT = 256


def frequent_sequences(visits: DataFrame, support: int) -> DataFrame:
    """Sequences of two or more items that at least ``support`` users visited one after the other: items, size, support.

    ``visits`` has one row for each (user_id, item) with the time ``at``. Other visits may lie between; visits at the same
    time have no order. As a user visits an item once, a sequence occurs at most once for each user, and counting rows counts users.

    Sequences grow by one item a round, from those that are frequent, by visits that end a frequent sequence of the round
    before. A user with very many visits is split by sequence.
    """
    common = visits.groupBy("item").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= support).select("item")
    known = visits.join(common, "item", "left_semi")
    sizes = known.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / SPLIT).cast("int").alias("parts"))
    known = materialize(known.join(sizes, "user_id").select("user_id", "item", "at", "parts"))
    found, levels = known.select("user_id", F.array("item").alias("items"), "at", "parts"), []
    while True:
        now = found.withColumn("part", F.pmod(F.xxhash64("items"), "parts").cast("int"))
        after = known.select("user_id", "item", F.col("at").alias("later"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
        grown = now.join(after, ["user_id", "part"]).where(F.col("later") > F.col("at")).select(
            "user_id", F.array_append("items", F.col("item")).alias("items"), F.col("later").alias("at"), "parts")
        level = materialize(grown.groupBy("items").agg(F.count(F.lit(1)).alias("support")).where(F.col("support") >= support))
        levels.append(level)
        if not level.limit(1).count():
            return reduce(DataFrame.unionByName, levels).select("items", F.size("items").alias("size"), "support")
        found = materialize(grown.join(level.select("items"), "items", "left_semi"))
        last = level.select(F.element_at("items", -1).alias("item")).distinct()
        known = materialize(known.join(last, "item", "left_semi"))
