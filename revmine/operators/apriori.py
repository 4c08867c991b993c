"""Exact frequent-itemset mining: level-wise Apriori, SON and FP-growth.

The support of an itemset is the number of baskets holding all its members.
Input is always the exploded form ``(basket_id, item)`` with distinct rows.

Level-wise mining keeps one row per *occurrence* of a frequent itemset in a
basket: ``(basket, set, last)``, where ``last`` is the largest member. Baskets,
items and the itemsets of a level go by numbers, so rows stay a few bytes wide
however long the ids and itemsets are. Level k+1 extends each occurrence by the
basket's frequent items greater than ``last`` (an equi-join on the basket),
counts the new itemsets with a partial-then-final aggregate, keeps those that
pass the threshold, and keeps only the occurrences of those. Every itemset is
generated once, from its prefix, so no pair is produced twice and nothing is
generated for an itemset whose prefix is not frequent.

Scale notes:

* The extension join is keyed on ``(basket, salt)``. A basket with
  more than ``split`` frequent items is split: its occurrences are spread over
  ``ceil(m / split)`` salts by a hash of the itemset and its members are
  replicated once per salt, so one very large basket is worked on by many
  tasks instead of one.
* Each level's occurrences are checkpointed (reliable checkpoint in the
  shared checkpoint folder), which cuts the lineage of the loop and makes a
  lost executor cost one level, not the whole run. So are the level's frequent
  itemsets, which keeps their numbers the same for every reader.
* The filter of occurrences by the level's frequent itemsets is a join.
  The frequent side is broadcast only when its measured size is below
  ``broadcast_bytes``; otherwise Spark plans a shuffle join, which AQE splits
  when one itemset holds a large share of the occurrences.

SON (two passes) runs the same loop with items numbered per chunk and a
scaled-down threshold (count * P >= s), then counts the union of the chunks'
local results over all baskets with :func:`count_support`, a containment join
keyed on each candidate's rarest member.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revmine.functions import md5_bucket
from revmine.session import materialize

ITEMSET_SCHEMA = "items array<string>, size int, support bigint"
DEFAULT_SPLIT = 256
DEFAULT_BROADCAST_BYTES = 64 << 20


def _validate_support(support: int) -> None:
    if not isinstance(support, int) or isinstance(support, bool) or support < 1:
        raise ValueError(f"support must be an integer >= 1, got {support!r}")


def _side(small: DataFrame, n_rows: int, row_bytes: int, broadcast_bytes: int) -> DataFrame:
    """``small`` as one side of a join, broadcast only when its estimated size is bounded."""
    return F.broadcast(small) if n_rows * row_bytes <= broadcast_bytes else small


def mine_levels(members: DataFrame, passes, *, chunked: bool, max_size: int | None = None,
                split: int = DEFAULT_SPLIT, broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Level-wise mining within groups of baskets.

    ``members``: ``(_chunk, basket_id, item)`` distinct rows. ``passes`` maps
    the count column of an itemset within its chunk to a boolean Column.
    Returns ``(_chunk, items, size, n)`` for every itemset that passes in its
    chunk, for every size. When ``chunked`` is false there is one chunk.
    """
    counts1 = members.groupBy("_chunk", "item").agg(F.count(F.lit(1)).alias("n"))
    level = materialize(counts1.where(passes(F.col("n"))).withColumn("_item", F.monotonically_increasing_id()))
    n_level = n_items = level.count()
    levels = [level.select("_chunk", F.array("item").alias("items"), F.lit(1).alias("size"), "n")]
    if n_level == 0:
        return levels[0]

    numbered = _side(level.select("_chunk", "item", "_item"), n_level, 96, broadcast_bytes)
    frequent = members.join(numbered, ["_chunk", "item"]).select("_chunk", "basket_id", "_item")
    baskets = materialize(frequent.groupBy("_chunk", "basket_id").agg(
        F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / F.lit(split))).cast("int").alias("_fan"))
        .withColumn("_basket", F.monotonically_increasing_id()))
    frequent = materialize(frequent.join(baskets, ["_chunk", "basket_id"]).select("_basket", "_item", "_fan"))
    occurrences = frequent.select("_basket", F.col("_item").alias("_set"), F.col("_item").alias("_last"), "_fan")
    names = level.select(F.col("_item").alias("_next"), "item")
    sets = level.select("_chunk", F.col("_item").alias("_set"), F.array("item").alias("items"))
    k = 1
    while max_size is None or k < max_size:
        k += 1
        left = occurrences.withColumn("_salt", F.pmod(F.xxhash64("_set"), F.col("_fan")).cast("int"))
        right = frequent.select("_basket", F.col("_item").alias("_next"),
                                F.explode(F.sequence(F.lit(0), F.col("_fan") - 1)).alias("_salt"))
        extended = left.join(right, ["_basket", "_salt"]).where(F.col("_next") > F.col("_last")).select(
            "_basket", "_set", "_next", "_fan")
        # most extensions fail the threshold: count them first, store only those that pass
        counts = extended.groupBy("_set", "_next").agg(F.count(F.lit(1)).alias("n")).where(passes(F.col("n")))
        level = materialize(
            counts.join(_side(sets, n_level, 48 + 40 * k, broadcast_bytes), "_set")
            .join(_side(names, n_items, 80, broadcast_bytes), "_next")
            .select("_chunk", "_set", "_next", F.array_append("items", F.col("item")).alias("items"), "n",
                    F.monotonically_increasing_id().alias("_id")))
        n_level = level.count()
        if n_level == 0:
            break
        levels.append(level.select("_chunk", F.array_sort("items").alias("items"), F.lit(k).alias("size"), "n"))
        if k == max_size:
            break
        passed = _side(level.select("_set", "_next", "_id"), n_level, 48, broadcast_bytes)
        occurrences = materialize(extended.join(passed, ["_set", "_next"]).select(
            "_basket", F.col("_id").alias("_set"), F.col("_next").alias("_last"), "_fan"))
        sets = level.select("_chunk", F.col("_id").alias("_set"), "items")
        # an item that ends a larger itemset also ends one of this level
        surviving = _side(level.select(F.col("_next").alias("_item")).distinct(), n_items, 32, broadcast_bytes)
        frequent = materialize(frequent.join(surviving, "_item", "left_semi"))

    result = levels[0]
    for lv in levels[1:]:
        result = result.unionByName(lv)
    if not chunked:
        result = result.withColumn("_chunk", F.lit(0))
    return result


def _with_chunk(members: DataFrame, chunks: int) -> DataFrame:
    if chunks == 1:
        return members.select(F.lit(0).alias("_chunk"), "basket_id", "item")
    return members.select(md5_bucket("basket_id", chunks).alias("_chunk"), "basket_id", "item")


def apriori(members: DataFrame, support: int, max_size: int | None = None,
            split: int = DEFAULT_SPLIT) -> DataFrame:
    """All itemsets with support >= ``support``: ``items, size, support``."""
    _validate_support(support)
    levels = mine_levels(_with_chunk(members, 1), lambda n: n >= support, chunked=False,
                         max_size=max_size, split=split)
    return levels.select("items", F.col("size").cast("int").alias("size"), F.col("n").cast("bigint").alias("support"))


def son_candidates(members: DataFrame, support: int, chunks: int, max_size: int | None = None,
                   split: int = DEFAULT_SPLIT) -> DataFrame:
    """SON pass one: itemsets locally frequent in at least one chunk.

    Chunk of a basket = MD5 bucket of its id among ``chunks``. Locally frequent
    means count-in-chunk * chunks >= support; counts only fall as itemsets
    grow, so every subset of a locally frequent itemset is locally frequent
    in the same chunk and the level-wise loop finds exactly these itemsets.
    """
    _validate_support(support)
    if not 1 <= chunks <= support:
        raise ValueError(f"chunks must be between 1 and support ({support}), got {chunks}")
    levels = mine_levels(_with_chunk(members, chunks), lambda n: n * chunks >= support, chunked=True,
                         max_size=max_size, split=split)
    return levels.select("items", F.col("size").cast("int").alias("size")).distinct()


def count_support(candidates: DataFrame, members: DataFrame) -> DataFrame:
    """Exact support of given itemsets (``items`` sorted distinct arrays).

    A containment join: each candidate is matched to the baskets holding its
    rarest member (the fewest baskets to check), and those pairs are kept
    where every other member is in the basket too, by a semi join on the
    unique ``(basket_id, item)`` rows. No candidate is compared with a basket
    that lacks its rarest member, and no key is shared by more rows than one
    item's baskets. Candidates found in no basket are left out.
    """
    cands = materialize(candidates.select("items").distinct().withColumn("_set", F.monotonically_increasing_id()))
    items = materialize(members.groupBy("item").agg(F.count(F.lit(1)).alias("_s")).withColumn("_item", F.monotonically_increasing_id()))
    baskets = materialize(members.select("basket_id").distinct().withColumn("_basket", F.monotonically_increasing_id()))
    held = materialize(members.join(items, "item").join(baskets, "basket_id").select("_basket", "_item"))
    parts = cands.select("_set", F.size("items").alias("_size"), F.explode("items").alias("item")).join(items, "item")
    numbered = materialize(parts.groupBy("_set", "_size").agg(F.array_sort(F.collect_list(F.struct("_s", "_item"))).alias("_m"))
                           .where(F.size("_m") == F.col("_size")).select("_set", F.col("_m._item").alias("_m")))
    holders = numbered.select("_set", "_m", F.col("_m")[0].alias("_item")).join(held, "_item")
    single = holders.where(F.size("_m") == 1).groupBy("_set").agg(F.count(F.lit(1)).alias("support"))
    others = holders.where(F.size("_m") > 1).select(
        "_set", "_basket", (F.size("_m") - 1).alias("_n"), F.explode(F.slice("_m", F.lit(2), F.size("_m"))).alias("_item"))
    hits = others.join(held, ["_basket", "_item"], "left_semi")
    contained = hits.groupBy("_set", "_basket", "_n").agg(F.count(F.lit(1)).alias("_h")).where(F.col("_h") == F.col("_n"))
    full = contained.groupBy("_set").agg(F.count(F.lit(1)).alias("support"))
    return single.unionByName(full).join(cands, "_set").select(
        "items", F.size("items").cast("int").alias("size"), F.col("support").cast("bigint").alias("support"))


def next_candidates(frequent: DataFrame) -> DataFrame:
    """Itemsets (``items``) of three or more members that are not in ``frequent`` though all their subsets with one member less are.

    Two itemsets that differ in their last member only make a candidate, so itemsets meet by what they have in common.
    """
    known = frequent.select("items")
    halves = known.where(F.size("items") > 1).select(
        F.slice("items", F.lit(1), F.size("items") - 1).alias("_start"), F.element_at("items", -1).alias("_last"))
    grown = halves.join(halves.withColumnRenamed("_last", "_next"), "_start").where(F.col("_last") < F.col("_next")).select(
        F.array_append(F.array_append("_start", F.col("_last")), F.col("_next")).alias("items"))
    new = grown.join(known, "items", "left_anti")
    parts = new.select("items", F.explode(F.transform("items", lambda x: F.array_remove("items", x))).alias("_part"))
    held = parts.join(known.withColumnRenamed("items", "_part"), "_part", "left_semi")
    return held.groupBy("items").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == F.size("items")).select("items")


def son(members: DataFrame, support: int, chunks: int = 2, max_size: int | None = None,
        split: int = DEFAULT_SPLIT) -> tuple[DataFrame, DataFrame]:
    """SON: (candidates, frequent). Pass two counts every candidate over all
    baskets and keeps those with support >= ``support``; the frequent itemsets
    do not depend on the chunking, the candidates do."""
    members = materialize(members)  # both passes read them several times
    candidates = materialize(son_candidates(members, support, chunks, max_size, split))
    counted = count_support(candidates, members)
    return candidates, counted.where(F.col("support") >= support)


def fpgrowth(baskets: DataFrame, support: int, max_size: int | None = None) -> DataFrame:
    """Frequent itemsets with Spark ML's parallel FP-growth.

    FP-growth takes a fraction of baskets; (s - 0.5) / n selects exactly the
    itemsets with count >= s, where s / n could round the wrong way.
    """
    from pyspark.ml.fpm import FPGrowth

    _validate_support(support)
    n = baskets.count()
    spark = baskets.sparkSession
    if n == 0 or support > n:
        return spark.createDataFrame([], ITEMSET_SCHEMA)
    model = FPGrowth(itemsCol="items", minSupport=(support - 0.5) / n, minConfidence=1.0).fit(baskets.select("items"))
    out = model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("bigint").alias("support"))
    out = out.select("items", F.size("items").cast("int").alias("size"), "support")
    if max_size is not None:
        out = out.where(F.col("size") <= max_size)
    return out


def frequent_itemsets(members: DataFrame, support: int, method: str = "apriori", chunks: int = 2,
                      max_size: int | None = None) -> DataFrame:
    """Every itemset with support >= ``support``, by the chosen method.

    ``apriori`` (default) runs the distributed level-wise loop over all
    baskets; ``son`` runs the two SON passes with ``chunks`` chunks;
    ``fpgrowth`` uses Spark ML. All three return the same rows.
    """
    if method == "apriori":
        return apriori(members, support, max_size)
    if method == "son":
        return son(members, support, chunks, max_size)[1]
    if method == "fpgrowth":
        from revmine.operators.baskets import build_baskets

        return fpgrowth(build_baskets(members), support, max_size)
    raise ValueError(f"unknown method {method!r}")


def itemset_key(items: str | Column = "items") -> Column:
    """A comma-joined text key of an itemset, for joins and reports."""
    return F.array_join(F.col(items) if isinstance(items, str) else items, ",")
