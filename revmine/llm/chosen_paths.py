"""Finds near duplicates by sending documents down trees of chosen min-hashes.

Every set of shingles has ``SKETCH`` min-hashes. A tree sends a set from its root along
``ROOTS`` of them, so two sets meet below the root once for each of these that they have in
common. Small nodes are compared exhaustively. A node that stays apart with more than ``SMALL`` sets branches
again, by min-hashes that the node itself chooses, until its parts are small. A pair
at the threshold of 0.8 meets in a tree with a probability of at least 0.94 and in one of
``TREES`` independent trees with more than 0.9999.

A large group of near copies never falls apart, however often its node branches. So a
large node is also searched at once, in chunks that all hold one common set: what
is linked to it counts as one team from then on. Where the sets outside the largest
team are few, each chunk gets them all, and the node is settled. A node whose sets are all
of one team needs no search, so later trees only look at what is still apart.

In a node, sets first compare sketches of one byte for each min-hash; a pair at the threshold
fails this with a probability of about 2e-5. Links are confirmed on full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revmine.llm import words
from revmine.llm.corpus import ROW_KEY, own_columns, read_documents, with_row_key
from revmine.llm.ngram_join import distinct_shingles
from revmine.operators.components import connected_components
from revmine.session import materialize

TREES, ROOTS, BRANCHES = 4, 3, 2
SKETCH = 128
#: Sets that a node may hold to be compared exhaustively.
SMALL = 1000
#: Share of equal sketch bytes from which a pair is compared in full, relative to the threshold.
LIKELY = 0.8

_FACTORS = np.random.default_rng(12).integers(1, 1 << 32, (SKETCH, 2), dtype=np.uint64).astype(np.uint32) | np.uint32(1)


def min_hashes(found: np.ndarray, first: np.ndarray) -> np.ndarray:
    """``SKETCH`` min-hashes of each row; ``first``: where each row's shingles begin."""
    small = (found >> np.uint64(32)).astype(np.uint32)
    least = np.empty((len(first), SKETCH), np.uint32)
    for i, (times, plus) in enumerate(_FACTORS):
        h = small * times + plus
        h = (h ^ (h >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
        least[:, i] = np.minimum.reduceat(h ^ (h >> np.uint32(13)), first)
    return least


def _binary(rows: np.ndarray) -> pa.Array:
    width = rows.shape[1]
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * width
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows))])


def sketched(docs: DataFrame, n: int) -> DataFrame:
    """Per document: row key, doc_id, ``n_shingles``, ``set_id`` (equal sets, equal id; null when empty), ``roots`` and ``sketch``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, at in words.slices(batch.column("text")):
                found, begin = distinct_shingles(data, at, n)
                size = np.diff(begin)
                full = np.flatnonzero(size)
                ids, least = np.zeros(len(size), np.int64), np.zeros((len(size), SKETCH), np.uint32)
                if len(full):
                    ids[full] = words.mix(np.add.reduceat(words.mix(found), begin[full]) + size[full].astype(np.uint64)).view(np.int64)
                    least[full] = min_hashes(found, begin[full])
                roots = words.mix(least[:, :TREES * ROOTS].astype(np.uint64) + (np.arange(TREES * ROOTS, dtype=np.uint64) << np.uint64(32))).view(np.int64)
                part = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays(
                    [part.column("_id"), part.column("_hash"), part.column("doc_id"), pa.array(size.astype(np.int64)), pa.array(ids, mask=size == 0),
                     pa.ListArray.from_arrays(pa.array(np.arange(len(size) + 1) * TREES * ROOTS, pa.int32()), pa.array(roots.ravel())),
                     _binary((least & 0xFF).astype(np.uint8))],
                    ["_id", "_hash", "doc_id", "n_shingles", "set_id", "roots", "sketch"])

    return with_row_key(docs).select("_id", "_hash", F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        scan, "_id long, _hash long, doc_id long, n_shingles long, set_id long, roots array<long>, sketch binary")


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of ``batches``, sorted by ``grp``, in tables that never end within a group."""
    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest is not None else table
        group = table.column("grp").to_numpy()
        last = int(np.flatnonzero(np.r_[True, group[1:] != group[:-1]])[-1])
        if last:
            yield table.slice(0, last)
        rest = table.slice(last)
    if rest is not None:
        yield rest


def _grouped(rows: DataFrame) -> DataFrame:
    return rows.repartition("grp").sortWithinPartitions("grp")


def likely_pairs(group: np.ndarray, team: np.ndarray, sketches: np.ndarray, least: int) -> np.ndarray:
    """Which rows have a partner of the same group and another team with ``least`` equal sketch bytes; ``group`` is sorted."""
    likely = np.zeros(len(group), bool)
    begin = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    left = np.repeat(np.r_[begin[1:], len(group)], np.diff(np.r_[begin, len(group)])) - np.arange(len(group))
    rows, apart = np.flatnonzero(left > 1), 1
    while len(rows):
        one = rows[team[rows] != team[rows + apart]]
        for part in np.array_split(one, len(one) // 50_000 + 1):
            close = part[np.count_nonzero(sketches[part] == sketches[part + apart], axis=1) >= least]
            likely[close] = likely[close + apart] = True
        apart += 1
        rows = rows[left[rows] > apart]
    return likely


def _likely(members: DataFrame, percent: int) -> DataFrame:
    """``members`` (grp, set_id, team, sketch) that may have a link within their group; groups with equal members become one."""
    least = int(SKETCH * LIKELY * percent / 100)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            table = table.combine_chunks()
            group, ids, team = (table.column(c).to_numpy() for c in ("grp", "set_id", "team"))
            sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(-1, SKETCH)
            kept = np.flatnonzero(likely_pairs(group, team, sketches, least))
            if len(kept):
                begin = np.flatnonzero(np.r_[True, group[kept][1:] != group[kept][:-1]])
                content = words.mix(np.add.reduceat(words.mix(ids[kept].view(np.uint64)), begin)).view(np.int64)
                content = np.repeat(content, np.diff(np.r_[begin, len(kept)]))
                yield pa.RecordBatch.from_arrays([pa.array(content), pa.array(ids[kept]), pa.array(team[kept])], ["grp", "set_id", "team"])

    return _grouped(members).mapInArrow(compare, "grp long, set_id long, team long").distinct()


def links_within(ids: np.ndarray, teams: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between ``sets`` that join all teams which similar sets connect."""
    place: dict[int, int] = {}
    root = [place.setdefault(t, i) for i, t in enumerate(teams.tolist())]

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    sizes = np.array([len(s) for s in sets])
    first = np.cumsum(sizes) - sizes
    terms = np.unique(np.concatenate(sets), return_inverse=True)[1]
    asked, links, apart = np.zeros(terms.max() + 1, bool), [], len(place)
    for i in range(len(sets)):
        if apart == 1:
            break
        own = terms[first[i]:first[i] + sizes[i]]
        asked[own] = True
        shared = np.add.reduceat(asked[terms], first)
        asked[own] = False
        for j in np.flatnonzero((100 + percent) * shared >= percent * (sizes + sizes[i])).tolist():
            a, b = find(i), find(j)
            if a != b:
                root[max(a, b)] = min(a, b)
                links.append((int(ids[i]), int(ids[j])))
                apart -= 1
    return links


def _confirmed(texts: DataFrame, members: DataFrame, n: int, percent: int) -> DataFrame:
    """Links (src, dst) within the groups of ``members`` (grp, set_id, team and the row key of a text), by full sets."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            group, ids, team = (table.column(c).to_numpy() for c in ("grp", "set_id", "team"))
            sets = []
            for part in table.column("text").chunks:
                for _, _, data, at in words.slices(part):
                    found, first = distinct_shingles(data, at, n)
                    sets += [found[x:y] for x, y in zip(first[:-1], first[1:])]
            begin = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
            links = []
            for a, b in zip(begin, np.r_[begin[1:], len(group)]):
                links += links_within(ids[a:b], team[a:b], sets[a:b], percent)
            yield pa.RecordBatch.from_arrays([pa.array([link[i] for link in links], pa.int64()) for i in (0, 1)], ["src", "dst"])

    # texts take less room than their shingles, so the sets are made where they are compared
    return _grouped(texts.join(members, ROW_KEY).select("grp", "set_id", "team", "text")).mapInArrow(search, "src long, dst long")


def _search_plan(members: DataFrame) -> DataFrame:
    """For each node of ``members`` (node, set_id, team) with several teams: how it is searched.

    ``chunks``: number of parts; ``top``: its largest team; ``pivot``: the set that all parts share; ``settled``: whether
    the parts together compare all that is apart.
    """
    teams = members.groupBy("node", "team").agg(F.count(F.lit(1)).alias("n"), F.min("set_id").alias("low"))
    nodes = teams.groupBy("node").agg(F.sum("n").alias("n"), F.max(F.struct("n", "team")).alias("top"), F.min("low").alias("pivot")).where("n > top.n")
    few, some = F.col("n") <= SMALL, F.col("n") - F.col("top.n") <= SMALL
    chunks = F.when(few, 1).when(some, F.ceil(F.col("top.n") / SMALL)).otherwise(F.ceil(F.col("n") / SMALL))
    return nodes.select("node", chunks.cast("int").alias("chunks"), F.col("top.team").alias("top"), "pivot", (few | some).alias("settled"))


def _dealt(members: DataFrame) -> DataFrame:
    """``members`` with their search plan, each in its chunk; those that all chunks need are in every one."""
    guest = (F.col("chunks") > 1) & F.when(F.col("settled"), F.col("team") != F.col("top")).otherwise(F.col("set_id") == F.col("pivot"))
    own = F.pmod(F.xxhash64("set_id", "node"), "chunks").cast("int")
    places = F.when(guest, F.sequence(F.lit(0), F.col("chunks") - 1)).otherwise(F.array(own))
    return members.select("node", "set_id", "team", F.explode(places).alias("chunk")).select(F.xxhash64("node", "chunk").alias("grp"), "set_id", "team")


def _child(number: int) -> Column:
    """The node below ``node`` that a set goes to by one of its min-hashes, which ``node`` chooses."""
    place = F.pmod(F.xxhash64("node", F.lit(number)), F.lit(SKETCH)).cast("int")
    return F.xxhash64("node", place, F.substring("sketch", place + 1, F.lit(1)))


def similar_teams(docs: DataFrame, sets: DataFrame, n: int, percent: int) -> DataFrame:
    """(set_id, team): which of ``sets`` (set_id, row, roots, sketch) similar sets connect; those linked with none are left out."""
    sketches = sets.select("set_id", "sketch")
    # kept in place by row key, so that each round only moves the texts that it compares
    texts = with_row_key(docs).select(*ROW_KEY, "text").repartition(*ROW_KEY).persist(StorageLevel.MEMORY_AND_DISK)
    rooted = sets.select("set_id", F.posexplode("roots").alias("place", "node"))
    fresh, again, teams, links = rooted.where(F.col("place") < ROOTS).select("node", "set_id"), None, None, None
    while True:
        if links is None:
            teamed = lambda nodes: nodes.withColumn("team", F.col("set_id"))
        else:
            # a team stands for all links found before
            known = links if teams is None else links.unionByName(teams.select(F.col("set_id").alias("src"), F.col("team").alias("dst")))
            teams = connected_components(known).select(F.col("node").alias("set_id"), F.col("component").alias("team"))
            teamed = lambda nodes: nodes.join(teams, "set_id", "left").withColumn("team", F.coalesce("team", "set_id"))
        planned = lambda nodes: nodes.join(_search_plan(nodes), "node")
        parts = [] if fresh is None else [planned(teamed(fresh))]
        if again is not None:
            # a node branches only if its first search leaves it large and apart
            open_nodes = materialize(planned(teamed(again)))
            below = open_nodes.where("not settled").select("node", "set_id", "team").join(sketches, "set_id").select(
                F.explode(F.array(*(_child(i) for i in range(BRANCHES)))).alias("node"), "set_id", "team").distinct()
            parts += [open_nodes.where("settled"), planned(below)]
        members = materialize(reduce(DataFrame.unionByName, parts))
        if links is not None and not members.limit(1).count():
            texts.unpersist()
            return teams
        likely = _likely(_dealt(members).join(sketches, "set_id"), percent)
        found = materialize(_confirmed(texts, likely.join(sets.select("set_id", "row.*"), "set_id"), n, percent).distinct())
        again = members.where("not settled").select("node", "set_id")
        # after the first tree, what it could not join is sought in all others at once
        fresh = rooted.where(F.col("place") >= ROOTS).select("node", "set_id") if links is None else None
        links = found


def near_duplicates(docs: DataFrame, n: int = 4, percent: int = 80) -> DataFrame:
    """Per document: ``_id``, ``_hash``, doc_id, n_shingles, component_id and kept.

    ``n_shingles`` is the size of the document's set of ``n``-word shingles, A-Z in lower case; a text with fewer
    words has its whole sequence as one, a null text or one without words has none and links with nothing.
    ``component_id`` is the smallest doc_id reachable by links of at least ``percent`` / 100 Jaccard similarity,
    its own included; it is null only where all ids of a group are. ``kept`` marks the documents that have it as their
    own id. Repeated rows are documents of their own. Other columns are ignored; an empty table gives no rows.
    """
    scanned = materialize(sketched(docs, n))
    full = scanned.where("set_id is not null")
    sets = materialize(full.groupBy("set_id").agg(
        F.min("doc_id").alias("low"), F.min(F.struct(*ROW_KEY)).alias("row"), F.first("roots").alias("roots"), F.first("sketch").alias("sketch")))
    teamed = sets.select("set_id", "low").join(similar_teams(docs, sets, n, percent), "set_id", "left").withColumn("team", F.coalesce("team", "set_id"))
    lowest = teamed.groupBy("team").agg(F.min("low").alias("component_id"))
    grouped = full.select(*ROW_KEY, "doc_id", "n_shingles", "set_id").join(teamed.join(lowest, "team").select("set_id", "component_id"), "set_id").drop("set_id")
    alone = scanned.where("set_id is null").select(*ROW_KEY, "doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return grouped.unionByName(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def without_near_duplicates(docs: DataFrame, n: int = 4, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest id; rows repeated whole stay once."""
    kept = near_duplicates(docs, n, percent).where("kept").select(*ROW_KEY).distinct()
    return with_row_key(docs).join(kept, ROW_KEY).dropDuplicates(ROW_KEY).select(*own_columns(docs))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near duplicates over all documents."""
    return near_duplicates(read_documents(spark, data_dir)).select("doc_id", "n_shingles", "component_id", "kept")
