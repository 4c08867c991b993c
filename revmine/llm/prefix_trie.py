"""Builds the trie of all conversations: which begin alike, for how long, and what sharing saves.

The trie is a z-fast trie kept in tables. A compacted node stands for a run of turns that
is shared as a whole. It is filed under one handle: the hash of the turns up to its run's
two-fattest depth, the one that the highest power of two divides. A conversation finds the
node where it leaves the trie by fat binary search: it looks up its own beginning at
the two-fattest depth of what is left of it, and every answer halves the rest, so n turns
need about log2(n) lookups.

Conversations enter in batches. Of those that leave the trie at the same place with the
same next turn, a batch takes one, chosen by hash, and the others search again in the next.
So every batch adds whole branches and the number of batches grows with the logarithm of
the conversations. Totals are added up branch by branch, from the last batch to the first,
and each run is then expanded into a node for each turn.

Only hashes, counts and ids are shuffled, never texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revmine.llm.corpus import read, text_or_empty
from revmine.session import materialize

#: Range of ids that are written as one piece of a node's list of ids.
PIECE = 1 << 16

WORD = r"[^\x20\x09-\x0D]+"
EMPTY = hashlib.sha256(b"").hexdigest()


def two_fattest(low: Column, high: Column) -> Column:
    """The number in (``low``, ``high``] that the highest power of two divides."""
    apart = F.length(F.bin(low.bitwiseXOR(high).cast("long"))) - 1
    return high.bitwiseAND(F.call_function("shiftleft", F.lit(-1), apart))


def _hash(a: Column, b: Column) -> Column:
    return F.struct(a.alias("a"), b.alias("b"))


def _paths(turns: DataFrame) -> DataFrame:
    """Per conversation with turns: conv_id, n, ``path`` (hash of its first 1, 2, ... turns) and ``words`` (in as many turns)."""
    said = [text_or_empty("role"), text_or_empty("text")]
    short = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.xxhash64(F.lit(1), *said).alias("a"), F.xxhash64(F.lit(2), *said).alias("b"),
        F.regexp_count(said[1], F.lit(WORD)).cast("long").alias("words"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "a", "b")
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    # two hashes of 64 bits, each the sum without carry of the hashes of (depth, turn)
    at_depth = lambda c: F.bit_xor(F.xxhash64("depth", c)).over(so_far)
    rows = short.withColumn("depth", F.row_number().over(order)).select(
        "conv_id", F.struct("depth", _hash(at_depth("a"), at_depth("b")).alias("path"), F.sum("words").over(so_far).alias("words")).alias("turn"))
    listed = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return listed.select("conv_id", F.size("turns").alias("n"), F.col("turns.path").alias("path"), F.col("turns.words").alias("words"))


def _locate(waiting: DataFrame, nodes: DataFrame, longest: int) -> DataFrame:
    """Adds where each of ``waiting`` leaves the trie: ``left``, its depth, and ``edge``, the node within whose run that is."""
    handles = nodes.select("handle", "extent", F.col("low").alias("node_low"), F.col("high").alias("node_high"))
    found = waiting.withColumn("until", F.col("n"))
    for _ in range(longest.bit_length()):
        # who has arrived asks for a hash that no node has, another one each, so that these rows stay spread out
        probe = F.when(F.col("low") < F.col("until"), two_fattest(F.col("low"), F.col("until")))
        asked = found.withColumn("probe", probe).withColumn("key", F.coalesce(F.get("path", F.col("probe") - 1), _hash(F.xxhash64("conv_id"), F.lit(0).cast("long"))))
        met = asked.join(handles, F.col("key") == F.col("handle"), "left")
        whole = F.col("extent").eqNullSafe(F.get("path", F.col("node_high") - 1))
        low = F.when(F.col("handle").isNull(), F.col("low")).when(whole, F.col("node_high")).otherwise(F.col("node_low"))
        until = F.when(F.col("probe").isNull(), F.col("until")).when(F.col("handle").isNull(), F.col("probe") - 1).when(whole, F.col("until")).otherwise(F.col("node_low"))
        found = met.select("conv_id", "n", "path", low.alias("low"), until.alias("until"))
    edges = nodes.select(F.col("first").alias("edge"), "label")
    following = F.coalesce(F.get("path", F.col("low")), _hash(F.xxhash64("conv_id"), F.lit(0).cast("long")))
    alike = F.size(F.filter(F.zip_with("label", F.slice("path", F.col("low") + 1, F.size("label")), lambda x, y: x == y), lambda same: same))
    return found.join(edges, following == F.col("edge"), "left").select(
        "conv_id", "n", "path", "low", (F.col("low") + F.when(F.col("edge").isNull(), 0).otherwise(alike)).alias("left"), "edge")


def _filed(nodes: DataFrame) -> DataFrame:
    """``nodes`` (branch, batch, above, low, high, label) with the hashes that they are found by."""
    return nodes.select("branch", "batch", "above", "low", "high", "label", F.get("label", F.lit(0)).alias("first"), F.element_at("label", -1).alias("extent"),
                        F.get("label", two_fattest(F.col("low"), F.col("high")) - F.col("low") - 1).alias("handle"))


def _split(nodes: DataFrame, located: DataFrame) -> DataFrame:
    """``nodes``, each cut in two wherever a conversation leaves or ends within its run."""
    cuts = located.where("edge is not null and left > low").select("edge", "left").distinct()
    points = cuts.groupBy("edge").agg(F.collect_list("left").alias("cuts"))
    ends = F.array_sort(F.array_distinct(F.concat(F.coalesce("cuts", F.array().cast("array<int>")), F.array("high"))))
    pieces = nodes.join(points, F.col("first") == F.col("edge"), "left").withColumn("ends", ends).select("*", F.posexplode("ends").alias("piece", "end"))
    begin = F.when(F.col("piece") == 0, F.col("low")).otherwise(F.get("ends", F.col("piece") - 1))
    above = F.when(F.col("piece") == 0, F.col("above")).otherwise(F.get("label", begin - F.col("low") - 1))
    return _filed(pieces.select("branch", "batch", above.alias("above"), begin.alias("low"), F.col("end").alias("high"),
                                F.slice("label", begin - F.col("low") + 1, F.col("end") - begin).alias("label")))


def _insert_all(waiting: DataFrame, root: Column) -> tuple[DataFrame | None, int]:
    """The compacted nodes of all conversations of ``waiting`` (conv_id, n, path), and the number of batches."""
    waiting, nodes, batch = waiting.withColumn("low", F.lit(0)), None, 0
    while True:
        count, longest = waiting.agg(F.count(F.lit(1)), F.max("n")).first()
        if not count:
            return nodes, batch
        batch += 1
        located = waiting.select("*", F.col("low").alias("left"), F.lit(None).alias("edge")) if nodes is None else materialize(_locate(waiting, nodes, longest))
        leaving = located.where("left < n").withColumn("next", F.get("path", F.col("left")))
        taken = leaving.groupBy("next").agg(F.min(F.struct(F.xxhash64("conv_id"), "conv_id"))["conv_id"].alias("conv_id"))
        above = F.when(F.col("left") == 0, root).otherwise(F.get("path", F.col("left") - 1))
        branches = _filed(leaving.join(taken.select("conv_id"), "conv_id", "left_semi").select(
            F.col("conv_id").alias("branch"), F.lit(batch).alias("batch"), above.alias("above"), F.col("left").alias("low"), F.col("n").alias("high"),
            F.slice("path", F.col("left") + 1, F.col("n") - F.col("left")).alias("label")))
        nodes = materialize(branches if nodes is None else _split(nodes, located).unionByName(branches))
        waiting = materialize(leaving.join(taken.select("conv_id"), "conv_id", "left_anti").select("conv_id", "n", "path", F.col("left").alias("low")))


_SUMS = ("convs", "leaves", "saved", "children")


def _totals(nodes: DataFrame, batches: int) -> DataFrame:
    """``nodes`` with what is below each: ``convs``, ``member`` (the smallest), ``leaves``, ``saved`` and ``children``.

    ``nodes`` has ``ended`` and ``end_member`` (conversations that end at the node) and ``run_words``.
    """
    done: list[DataFrame] = []
    up = Window.partitionBy("branch").orderBy(F.col("high").desc()).rowsBetween(Window.unboundedPreceding, 0)
    for batch in range(batches, 0, -1):
        own = nodes.where(F.col("batch") == batch)
        if done:
            hung = reduce(DataFrame.unionByName, [_tops(d) for d in done]).groupBy(F.col("above").alias("extent")).agg(
                *(F.sum(c).alias(f"hung_{c}") for c in _SUMS), F.min("member").alias("hung_member"))
            own = own.join(hung, "extent", "left")
        else:
            own = own.select("*", *(F.lit(None).cast("long").alias(f"hung_{c}") for c in (*_SUMS, "member")))
        added = lambda c: F.coalesce(f"hung_{c}", F.lit(0))
        last = F.col("high") == F.max("high").over(Window.partitionBy("branch"))
        counted = own.withColumns({
            "convs": F.sum(F.col("ended") + added("convs")).over(up), "member": F.min(F.least("end_member", "hung_member")).over(up),
            "leaves": F.sum(added("leaves") + F.when(last & F.col("hung_convs").isNull(), 1).otherwise(0)).over(up),
            "children": added("children") + F.when(last, 0).otherwise(1)})
        saved = F.sum((F.col("convs") - 1) * F.col("run_words") + added("saved")).over(up)
        done.append(materialize(counted.withColumn("saved", saved).drop(*(f"hung_{c}" for c in (*_SUMS, "member")))))
    return reduce(DataFrame.unionByName, done)


def _tops(nodes: DataFrame) -> DataFrame:
    """What each branch of ``nodes`` adds to the node that it hangs from."""
    return nodes.where("top").select("above", "convs", "leaves", "saved", F.lit(1).alias("children"), "member")


def _digests(ends: DataFrame) -> DataFrame:
    """Per ``extent`` of ``ends`` (extent, conv_id): the SHA-256 of the ids in ascending order, joined by commas.

    Ids are written in pieces of at most ``PIECE`` and hashed as a stream, so a node where very many
    conversations end needs no more memory than others.
    """
    listed = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    pieces = ends.groupBy("extent", F.floor(F.col("conv_id") / PIECE).alias("piece")).agg(listed.alias("ids"))
    ordered = pieces.repartition("extent").sortWithinPartitions("extent", "piece").select("extent.a", "extent.b", "ids")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            found = []
            for a, b, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if (a, b) == node:
                    state.update(b"," + ids.encode())
                else:
                    if node:
                        found.append((*node, state.hexdigest()))
                    node, state = (a, b), hashlib.sha256(ids.encode())
            yield _rows(found)
        if node:
            yield _rows([(*node, state.hexdigest())])

    def _rows(found: list[tuple[int, int, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in found], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.string()))], ["a", "b", "ends_sha256"])

    return ordered.mapInArrow(digest, "a long, b long, ends_sha256 string").select(_hash(F.col("a"), F.col("b")).alias("extent"), "ends_sha256")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each different beginning (the first 0, 1, 2, ... turns) of the conversations in ``turns`` (conv_id, turn, role, text).

    conv_id: the smallest conversation that begins so; depth: the number of turns; parent_conv_id: conv_id of the
    beginning without its last turn (null at depth 0); n_convs: conversations that begin so; n_children: next
    turns; n_leaves: beginnings from here on that nothing follows; saved_tokens: words that are not read again if every
    beginning from here on is read once; ends_sha256: digest of the ids of the conversations that end here.

    Turns are ordered by ``turn``, null first, equal ones by content. Turns are equal if role and text are; null counts
    as empty. Repeated rows are turns of their own. Rows without a conv_id are left out. ``conversations`` (conv_id)
    names conversations that may have no turns and end at depth 0. Other columns are ignored; without conversations there are no rows.
    A conversation's own turns, 24 bytes each, are listed in one row.
    """
    spark = turns.sparkSession
    root = _hash(F.lit(0).cast("long"), F.lit(0).cast("long"))
    paths = materialize(_paths(turns))
    ends = paths.select("conv_id", F.element_at("path", -1).alias("extent"))
    if conversations is not None:
        silent = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct().join(paths, "conv_id", "left_anti")
        ends = ends.unionByName(silent.select("conv_id", root.alias("extent")))
    ended = ends.groupBy("extent").agg(F.count(F.lit(1)).alias("ended"), F.min("conv_id").alias("end_member"))
    # of equal conversations the smallest enters the trie
    nodes, batches = _insert_all(paths.select("conv_id", "n", "path").join(ended.select(F.col("end_member").alias("conv_id")), "conv_id", "left_semi"), root)
    at_root = ended.where(F.col("extent") == root).select(F.col("ended").alias("convs"), F.col("end_member").alias("member"))
    if nodes is None:
        empty = at_root.select(F.col("member").alias("conv_id"), "convs", F.lit(0).alias("children"), F.lit(1).alias("leaves"), F.lit(0).alias("saved"))
        return _result(empty.select("*", F.lit(0).alias("depth"), F.lit(None).alias("parent_conv_id"), root.alias("extent")), ends)
    words = paths.select(F.col("conv_id").alias("branch"), "words")
    run = nodes.join(words, "branch").join(ended, "extent", "left").select(
        "extent", "above", "branch", "batch", "low", "high", (F.col("low") == F.min("low").over(Window.partitionBy("branch"))).alias("top"),
        F.coalesce("ended", F.lit(0)).alias("ended"), "end_member",
        F.transform(F.slice("words", F.col("low") + 1, F.col("high") - F.col("low")), lambda w: w - F.coalesce(F.get("words", F.col("low") - 1), F.lit(0))).alias("run"))
    full = _totals(run.withColumn("run_words", F.element_at("run", -1)), batches)

    first = full.where("low = 0")
    whole = first.select("convs", "member", "leaves", "saved", F.lit(1).alias("children")).unionByName(
        at_root.select("convs", "member", F.lit(0).alias("leaves"), F.lit(0).alias("saved"), F.lit(0).alias("children"))).agg(
        F.min("member").alias("conv_id"), *(F.sum(c).alias(c) for c in _SUMS)).withColumns({"depth": F.lit(0), "parent_conv_id": F.lit(None).cast("long"), "extent": root})
    lowest = whole.first()["conv_id"]
    parents = full.select(F.col("extent").alias("above"), F.col("member").alias("parent"))
    known = first.withColumn("parent", F.lit(lowest)).unionByName(full.where("low > 0").join(parents, "above"))
    each = known.select("*", F.posexplode("run").alias("step", "read"))
    inner = F.col("step") < F.size("run") - 1
    before = F.coalesce(F.get("run", F.col("step") - 1), F.lit(0))
    expanded = each.select(
        F.col("member").alias("conv_id"), (F.col("low") + F.col("step") + 1).alias("depth"), F.when(F.col("step") == 0, F.col("parent")).otherwise(F.col("member")).alias("parent_conv_id"),
        "convs", F.when(inner, 1).otherwise(F.col("children")).alias("children"), "leaves", (F.col("saved") - (F.col("convs") - 1) * before).alias("saved"),
        F.when(~inner, F.col("extent")).alias("extent"))
    return _result(expanded.unionByName(whole), ends)


def _result(nodes: DataFrame, ends: DataFrame) -> DataFrame:
    # runs' inner nodes have no ends to look up
    shown = lambda df, digest: df.select(
        "conv_id", F.col("depth").cast("long"), F.col("parent_conv_id").cast("long"), F.col("convs").cast("long").alias("n_convs"), F.col("children").cast("long").alias("n_children"),
        F.col("leaves").cast("long").alias("n_leaves"), F.col("saved").cast("long").alias("saved_tokens"), digest.alias("ends_sha256"))
    outer = nodes.where("extent is not null").join(_digests(ends), "extent", "left")
    return shown(outer, F.coalesce("ends_sha256", F.lit(EMPTY))).unionByName(shown(nodes.where("extent is null"), F.lit(EMPTY)))


def prefix_trie_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trie of all conversations."""
    return prefix_trie(read(spark, data_dir, "conversations"))
