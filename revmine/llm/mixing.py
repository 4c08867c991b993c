"""Mixes documents so that each source takes its share of the words.

The rates of documents follow from entropy balancing: of all ways to reach a
source's target, take the one whose rates stay closest to "every document once".
Its solution tilts each document's rate exponentially by its size, with one
multiplier for each source, and levels off at ``MOST`` copies. The multipliers
solve a convex dual, here by Newton steps: each sums a histogram of document
sizes over the cluster and moves every source's multiplier.

Rates become whole copies without losing the target. Documents that are small
for their source are rounded along their sorted sizes, so that errors cancel; the
few large ones then absorb what is left, the largest first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revmine.llm.corpus import ROW_KEY, own_columns, read_documents, text_or_empty, with_row_key
from revmine.session import materialize

#: Weights of the sources, in order, repeating.
WEIGHTS = (5, 2, 1)
#: Most copies of a document.
MOST = 3
#: A document is large if it holds more than 1 / LARGE of its source's words; there are at most LARGE.
LARGE = 200
#: Documents that are rounded along one sorted list.
LIST = 10_000


def _same() -> Column:
    return F.col("source").eqNullSafe(F.col("_source"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """(source, documents, source_size, target) from (source, size): one row for each source.

    Sources share all words by weight. None gets more than ``MOST`` times its own words; what is over
    goes to the others by weight. So all below that limit get the same level for each unit of weight.
    """
    sources = sizes.groupBy("source").agg(F.count(F.lit(1)).alias("documents"), F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, weights)), ((rank - 1) % len(weights) + 1).cast("int"))
    limits = sources.withColumn("weight", weight.cast("double")).withColumn("limit", F.col("source_size") * MOST / F.col("weight"))
    every, before = Window.partitionBy(), Window.orderBy("limit", "source").rowsBetween(Window.unboundedPreceding, -1)
    sum_before = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0.0))
    level = (F.sum("source_size").over(every) - MOST * sum_before(F.col("source_size").cast("double"))) / (F.sum("weight").over(every) - sum_before("weight"))
    leveled = limits.withColumn("level", level)
    first = F.min(F.when(F.col("limit") >= F.col("level"), F.struct("limit", "level"))).over(every)["level"]
    return leveled.select("source", "documents", "source_size", F.least(first * F.col("weight"), F.col("source_size") * float(MOST)).alias("target"))


def _exact_sum(value: Column) -> Column:
    """A sum that doesn't depend on the order of the rows, as one of doubles does in its last digits."""
    return F.sum(value.cast("decimal(38,6)")).cast("double")


def _rate(tilt: Column) -> Column:
    """Copies of a document: 1 without tilt, between 0 and ``MOST``."""
    e = F.exp(F.least(F.greatest(tilt, F.lit(-40.0)), F.lit(40.0)))
    return MOST * e / (MOST - 1 + e)


def multipliers(sizes: DataFrame, targets: DataFrame, close: float = 1e-6) -> DataFrame:
    """``targets`` with ``multiplier``, by which a document's size tilts its rate.

    Newton steps on the dual, held inside a bracket that each step narrows, until all sources are
    within ``close`` of their targets. Sources at their limit need no multiplier: all rates are ``MOST``.
    """
    shape = materialize(sizes.where("size > 0").groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")))
    state = materialize(targets.withColumns({"full": F.col("target") >= F.col("source_size") * MOST * (1 - 1e-9), "multiplier": F.lit(0.0), "low": F.lit(-1e9), "high": F.lit(1e9), "gap": F.lit(1.0)}))
    unit = F.col("source_size") / F.col("documents")
    while state.where("not full and gap > 0").limit(1).count():
        tilt = F.col("multiplier") * F.col("size") / unit
        rate = _rate(tilt)
        words = F.col("n") * F.col("size")
        sums = shape.join(state.where("not full").select(F.col("source").alias("_source"), "multiplier", "source_size", "documents"), _same()).groupBy("source").agg(
            _exact_sum(words * rate).alias("taken"), _exact_sum(words * rate * (1 - rate / MOST) * F.col("size") / unit).alias("slope")).withColumnRenamed("source", "_source")
        moved = state.join(sums, _same(), "left").drop("_source")
        over = F.col("taken") - F.col("target")
        moved = moved.withColumns({"low": F.when(over < 0, F.col("multiplier")).otherwise(F.col("low")), "high": F.when(over > 0, F.col("multiplier")).otherwise(F.col("high"))})
        newton = F.col("multiplier") - over / F.greatest("slope", F.lit(1e-12))
        inside = (newton > F.col("low")) & (newton < F.col("high"))
        halved = F.when(F.col("high") > 1e8, F.greatest(2 * F.col("low"), F.lit(1.0))).when(F.col("low") < -1e8, F.least(2 * F.col("high"), F.lit(-1.0))).otherwise((F.col("low") + F.col("high")) / 2)
        gap = F.abs(over) / F.greatest("target", F.lit(1.0))
        gap = F.when(gap > close, gap).otherwise(0.0)
        state = materialize(moved.select("source", "documents", "source_size", "target", "full", F.when(F.coalesce(gap, F.lit(0.0)) == 0, F.col("multiplier")).when(inside, newton).otherwise(halved).alias("multiplier"),
                                         "low", "high", F.coalesce(gap, F.lit(0.0)).alias("gap")))
    return state.select("source", "documents", "source_size", "target", "full", "multiplier")


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Per document: ``_id``, ``_hash``, doc_id, size, source_size, target, ``rate`` and ``copies`` (0 to ``MOST``).

    ``size`` is the number of words. A null or empty text has none and is taken once. Documents without a
    source are a source of their own, the last. The result depends on the rows only, not on their order;
    repeated rows count each and may get different copies. Other columns are ignored.
    """
    size = F.regexp_count(text_or_empty(), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    sizes = materialize(with_row_key(docs).select(*ROW_KEY, F.col("doc_id").cast("long").alias("doc_id"), "source", size.alias("size")))
    solved = multipliers(sizes, source_targets(sizes, weights))
    tilt = F.col("multiplier") * F.col("size") * F.col("documents") / F.greatest("source_size", F.lit(1))
    rated = sizes.join(solved.withColumnRenamed("source", "_source"), _same()).drop("_source").withColumn("rate", F.when(F.col("full"), F.lit(float(MOST))).otherwise(_rate(tilt)))
    large = F.col("size") * LARGE > F.col("source_size")

    lists = F.pmod(F.xxhash64(*ROW_KEY), F.ceil(F.col("documents") / LIST))
    along = Window.partitionBy("source", "list").orderBy("size", *ROW_KEY).rowsBetween(Window.unboundedPreceding, 0)
    part = F.col("rate") - F.floor("rate")
    small = rated.where(~large).withColumn("list", lists).withColumn("sum", F.sum(part).over(along)).withColumn(
        "copies", (F.floor("rate") + F.floor(F.col("sum") + 0.5) - F.floor(F.col("sum") - part + 0.5)).cast("int")).drop("list", "sum")
    small = small.withColumn("copies", F.least("copies", F.lit(MOST)))

    # at most LARGE documents of each source meet here
    left = small.groupBy("source").agg(_exact_sum(F.col("size") * (F.col("rate") - F.col("copies"))).alias("left")).withColumnRenamed("source", "_source")
    item = F.struct("size", *ROW_KEY, "doc_id", "source_size", "target", "rate")
    big = rated.where(large).groupBy("source").agg(F.sort_array(F.collect_list(item), asc=False).alias("items")).join(left, _same(), "left").drop("_source")
    rounded = F.expr(f"""aggregate(items, named_struct('left', coalesce(left, 0D), 'copies', array_repeat(0, 0)), (s, d) -> named_struct(
        'left', s.left + d.size * (d.rate - least({MOST}, greatest(0, cast(round(d.rate + s.left / d.size) as int)))),
        'copies', concat(s.copies, array(least({MOST}, greatest(0, cast(round(d.rate + s.left / d.size) as int)))))), s -> s.copies)""")
    big = big.select("source", F.explode(F.arrays_zip("items", rounded.alias("copies"))).alias("d")).select("source", "d.items.*", F.col("d.copies").alias("copies"))
    columns = [*ROW_KEY, "doc_id", "source", "size", "source_size", "target", "rate", "copies"]
    return small.select(*columns).unionByName(big.select(*columns))


def mixture(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """The mixed corpus: ``docs`` with each document as often as it is taken, numbered by ``copy``."""
    copies = mix(docs, weights).groupBy(*ROW_KEY).agg(F.sum("copies").alias("_copies"), F.count(F.lit(1)).alias("_rows"))
    # rows repeated whole share their copies: the first of n takes the first n-th, and so on
    keyed = with_row_key(docs).join(copies.where("_copies > 0"), ROW_KEY)
    turn = F.when(F.col("_rows") == 1, F.lit(0)).otherwise(F.row_number().over(Window.partitionBy(*ROW_KEY).orderBy("n_chars")) - 1)
    own = F.floor((turn + 1) * F.col("_copies") / F.col("_rows")) - F.floor(turn * F.col("_copies") / F.col("_rows"))
    return keyed.withColumn("_own", own).where("_own > 0").select(*own_columns(docs), F.explode(F.sequence(F.lit(1), F.col("_own").cast("int"))).alias("copy"))


def mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    return mix(read_documents(spark, data_dir)).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies", "source")
