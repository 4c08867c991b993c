"""Joins documents whose sets of word n-grams overlap strongly.

Two documents link when the Jaccard similarity of their sets reaches a
threshold; linked documents form groups. The work is split in three steps:

1. **Blocks.** Equal sets are taken once. Forty bands of four min-hashes put
   sets into blocks; a pair at the threshold of 0.8 misses every band with a
   probability below 1e-9, and pairs that share little never meet.
2. **T-occurrence search.** Inside a block, a document's shingles name inverted
   lists of documents, and a partner must occur in at least T of them. The short
   lists are merged and counted, the few longest are probed by binary search for
   the documents that can still reach T (DivideSkip). The count is exact.
3. **Groups.** Links become connected components.

A block larger than ``CHUNK`` sets is searched in chunks; then one set of each
chunk's groups meets the others', and what is still apart is searched against
every chunk, in slices of the same size. So a huge block, of near copies or of
texts that are only half alike, is spread over many tasks and loses no link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revmine.llm import words
from revmine.llm.corpus import ROW_KEY, own_columns, read_documents, with_row_key
from revmine.operators.components import connected_components
from revmine.session import materialize

BANDS, BAND_ROWS = 40, 4
#: Sets that one task searches at a time.
CHUNK = 4000

_FACTORS = np.random.default_rng(7).integers(1, 1 << 32, (BANDS * BAND_ROWS, 2), dtype=np.uint64).astype(np.uint32) | np.uint32(1)


def distinct_shingles(data: np.ndarray, at: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's distinct word ``n``-grams, A-Z in lower case, and where each row's begin."""
    data = words.lower_ascii(data)
    starts, ends, row = words.find_words(data, at)
    found, rows = words.shingles(words.Substrings(data).hashes(starts, ends), row, n)
    order = np.lexsort((found, rows))
    found, rows = found[order], rows[order]
    new = np.r_[True, (found[1:] != found[:-1]) | (rows[1:] != rows[:-1])][:len(found)]
    found, rows = found[new], rows[new]
    return found, np.searchsorted(rows, np.arange(len(at)))


def _bands(found: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each row, one hash for each band of min-hashes; ``first``: where each row's shingles begin."""
    small = (found >> np.uint64(32)).astype(np.uint32)
    bands = np.empty((len(first), BANDS), np.int64)
    for b in range(BANDS):
        total = np.full(len(first), b, np.uint64)
        for times, plus in _FACTORS[b * BAND_ROWS:(b + 1) * BAND_ROWS]:
            h = small * times + plus
            h = (h ^ (h >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            total = words.mix(total * np.uint64(0x100000001B3) + np.minimum.reduceat(h, first))
        bands[:, b] = total.view(np.int64)
    return bands


def shingle_sets(docs: DataFrame, n: int = 5) -> DataFrame:
    """Per document: its row key, doc_id, ``n_shingles``, ``set_id`` (equal sets, equal id; null when empty) and ``bands``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, at in words.slices(batch.column("text")):
                found, begin = distinct_shingles(data, at, n)
                size = np.diff(begin)
                full = np.flatnonzero(size)
                ids, bands = np.zeros(len(size), np.int64), np.zeros((len(size), BANDS), np.int64)
                if len(full):
                    ids[full] = words.mix(np.add.reduceat(words.mix(found), begin[full]) + size[full].astype(np.uint64)).view(np.int64)
                    bands[full] = _bands(found, begin[full])
                part = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays(
                    [part.column("_id"), part.column("_hash"), part.column("doc_id"), pa.array(size.astype(np.int64)),
                     pa.array(ids, mask=size == 0),
                     pa.ListArray.from_arrays(pa.array(np.arange(len(size) + 1) * BANDS, pa.int32()), pa.array(bands.ravel()))],
                    ["_id", "_hash", "doc_id", "n_shingles", "set_id", "bands"])

    return with_row_key(docs).select("_id", "_hash", F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        scan, "_id long, _hash long, doc_id long, n_shingles long, set_id long, bands array<long>")


def _blocks(sets: DataFrame) -> DataFrame:
    """(set_id, block): sets that share a band, directly or through others."""
    banded = sets.select("set_id", F.explode("bands").alias("band"))
    low = banded.groupBy("band").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high")).where("low < high")
    edges = banded.join(low.select("band", "low"), "band").where("set_id != low").select(
        F.col("set_id").alias("src"), F.col("low").alias("dst")).distinct()
    return connected_components(edges).select(F.col("node").alias("set_id"), F.col("component").alias("block"))


class Index:
    """Inverted lists of a block's sets, for searches by number of shared shingles."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets], np.int64)
        terms = np.concatenate(sets)
        order = np.argsort(terms, kind="stable")
        self.docs = np.repeat(np.arange(len(sets)), self.sizes)[order]
        self.terms, self.at = np.unique(terms[order], return_index=True)
        self.at = np.r_[self.at, len(order)]

    def search(self, query: np.ndarray, percent: int) -> np.ndarray:
        """The sets whose Jaccard similarity to ``query`` is at least ``percent`` / 100."""
        least = -(-percent * len(query) // 100)
        k = np.searchsorted(self.terms, query)
        k = k[k < len(self.terms)]
        k = k[np.isin(self.terms[k], query, assume_unique=True)]
        if len(k) < least:
            return np.zeros(0, np.int64)
        k = k[np.argsort(self.at[k + 1] - self.at[k], kind="stable")]
        longest = int(self.at[k[-1] + 1] - self.at[k[-1]])
        aside = min(least - 1, int(least / (0.01 * np.log2(longest + 1) + 1)))
        short, long = k[:len(k) - aside], k[len(k) - aside:]
        merged = np.concatenate([self.docs[self.at[i]:self.at[i + 1]] for i in short])
        count = np.bincount(merged, minlength=len(self.sizes))
        found = np.flatnonzero(count >= least - aside)
        shared = count[found]
        for i in long:
            docs = self.docs[self.at[i]:self.at[i + 1]]
            place = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
            shared = shared + (docs[place] == found)
        return found[(100 + percent) * shared >= percent * (len(query) + self.sizes[found])]


def _find(root: list[int], i: int) -> int:
    while root[i] != i:
        root[i] = root[root[i]]
        i = root[i]
    return i


def link_sets(ids: list[int], sets: list[np.ndarray], percent: int, groups: list[int], asks: list[bool]) -> list[tuple[int, int]]:
    """Links that join the groups of a block's sets.

    ``groups``: what is known to belong together already. ``asks``: the sets to search for; at least one
    of any two whose link is unknown must be among them. Links within a group are not needed, so the
    search ends once all sets are in one group.
    """
    place: dict[int, int] = {}
    root = [place.setdefault(g, i) for i, g in enumerate(groups)]
    apart, links = len(place), []
    index = Index(sets) if apart > 1 else None
    for i, query in enumerate(sets):
        if apart == 1:
            break
        if not asks[i]:
            continue
        for j in index.search(query, percent):
            a, b = _find(root, i), _find(root, int(j))
            if a != b:
                root[max(a, b)] = min(a, b)
                links.append((ids[i], ids[int(j)]))
                apart -= 1
    return links


_MEMBER = "block long, chunk long, set_id long, team long, asks boolean, shingles array<long>"


def _search(members: DataFrame, percent: int) -> DataFrame:
    """Links (src, dst) found within each (block, chunk) of ``members``."""

    def search(table: pa.Table) -> pa.Table:
        column = table.column("shingles").combine_chunks()
        flat = column.values.to_numpy(zero_copy_only=False).view(np.uint64)
        at = column.offsets.to_numpy()
        sets = [flat[a:b] for a, b in zip(at[:-1], at[1:])]
        links = link_sets(table.column("set_id").to_pylist(), sets, percent, table.column("team").to_pylist(), table.column("asks").to_pylist())
        return pa.table({"src": pa.array([a for a, _ in links], pa.int64()), "dst": pa.array([b for _, b in links], pa.int64())})

    return members.groupBy("block", "chunk").applyInArrow(search, "src long, dst long")


def _members(docs: DataFrame, chosen: DataFrame, n: int) -> DataFrame:
    """The shingles of each chosen set, read from one document that has it."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, at in words.slices(batch.column("text")):
                found, begin = distinct_shingles(data, at, n)
                part = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays(
                    [part.column("block"), part.column("chunk"), part.column("set_id"),
                     pa.ListArray.from_arrays(pa.array(begin, pa.int32()), pa.array(found.view(np.int64)))],
                    ["block", "chunk", "set_id", "shingles"])

    return with_row_key(docs).select(*ROW_KEY, "text").join(chosen, ROW_KEY).select(
        "block", "chunk", "set_id", "text").mapInArrow(scan, "block long, chunk long, set_id long, shingles array<long>")


def set_links(docs: DataFrame, sets: DataFrame, n: int, percent: int) -> DataFrame:
    """Links (src, dst) between set ids that connect every group of similar sets."""
    blocks = materialize(_blocks(sets))
    chunks = blocks.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / F.lit(CHUNK)).alias("chunks"))
    chosen = blocks.join(sets.select("set_id", "row"), "set_id").join(chunks, "block").select(
        "block", F.pmod(F.xxhash64("set_id"), "chunks").alias("chunk"), "set_id", "row.*")
    members = _members(docs, chosen, n)
    if not chunks.where("chunks > 1").limit(1).count():
        return _search(members.select("block", "chunk", "set_id", F.col("set_id").alias("team"), F.lit(True).alias("asks"), "shingles"), percent)
    members = materialize(members)
    links = materialize(_search(members.select("block", "chunk", "set_id", F.col("set_id").alias("team"), F.lit(True).alias("asks"), "shingles"), percent))
    split = members.join(chunks.where("chunks > 1"), "block")
    for only_first in (True, False):
        # first one set of each chunk's groups, then all sets outside their block's largest group
        teams = connected_components(links).select(F.col("node").alias("set_id"), F.col("component").alias("team"))
        known = split.join(teams, "set_id", "left").withColumn("team", F.coalesce("team", "set_id"))
        if only_first:
            first = known.groupBy("block", "chunk", "team").agg(F.min("set_id").alias("set_id"))
            spread = F.pmod(F.xxhash64("team"), F.ceil(F.count(F.lit(1)).over(_by_block()) / F.lit(CHUNK)))
            asked = known.join(first.select("set_id"), "set_id", "left_semi").select("block", spread.alias("chunk"), "set_id", "team", F.lit(True).alias("asks"), "shingles")
            links = materialize(links.unionByName(_search(asked, percent)))
            continue
        sizes = known.groupBy("block", "team").agg(F.count(F.lit(1)).alias("size"))
        largest = sizes.groupBy("block").agg(F.max(F.struct("size", "team")).alias("top"), F.sum("size").alias("size")).select(
            "block", F.col("top.team").alias("top"), F.ceil((F.col("size") - F.col("top.size")) / F.lit(CHUNK)).alias("slices"))
        known = known.join(largest.where("slices > 0"), "block")
        # each slice of the asking sets meets each chunk in a group of its own
        every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
        asks = known.where("team != top").withColumn("slice", F.pmod(F.xxhash64("set_id"), "slices")).withColumn("chunk", every("chunks"))
        rest = known.withColumn("slice", every("slices"))
        asks, rest = (part.select("block", (F.col("slice") * F.col("chunks") + F.col("chunk")).alias("chunk"), "set_id", "team", F.lit(asking).alias("asks"), "shingles")
                      for part, asking in ((asks, True), (rest, False)))
        links = links.unionByName(_search(rest.unionByName(asks), percent))
    return links


def _by_block():
    from pyspark.sql import Window

    return Window.partitionBy("block")


def near_duplicate_groups(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Per document: ``_id``, ``_hash``, doc_id, n_shingles and component_id.

    ``n_shingles`` is the size of the document's set of ``n``-word shingles; a text with fewer words has
    its whole sequence as one, a null text or one without words has none and links with nothing.
    ``component_id`` is the smallest doc_id reachable by links of at least ``percent`` / 100 Jaccard
    similarity, its own included; it is null only where all ids of a group are. Repeated rows are
    documents of their own. Other columns are ignored.
    """
    scanned = materialize(shingle_sets(docs, n))
    full = scanned.where("set_id is not null")
    sets = full.groupBy("set_id").agg(F.min("doc_id").alias("low"), F.min(F.struct(*ROW_KEY)).alias("row"), F.first("bands").alias("bands"))
    sets = materialize(sets)
    groups = connected_components(set_links(docs, sets, n, percent)).select(F.col("node").alias("set_id"), F.col("component").alias("team"))
    teamed = sets.select("set_id", "low").join(groups, "set_id", "left").withColumn("team", F.coalesce("team", "set_id"))
    lowest = teamed.groupBy("team").agg(F.min("low").alias("component_id"))
    known = teamed.join(lowest, "team").select("set_id", "component_id")
    joined = full.drop("bands").join(known, "set_id").select(*ROW_KEY, "doc_id", "n_shingles", "component_id")
    return joined.unionByName(scanned.where("set_id is null").select(*ROW_KEY, "doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def one_of_each_group(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without near duplicates: of each group the document with the smallest id stays.

    Of rows repeated whole, one stays. Documents without words are kept.
    """
    firsts = near_duplicate_groups(docs, n, percent).where("doc_id <=> component_id").select(*ROW_KEY).distinct()
    kept = with_row_key(docs).join(firsts, ROW_KEY)
    return kept.dropDuplicates(ROW_KEY).select(*own_columns(docs))


def near_duplicate_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near duplicates over all documents."""
    return near_duplicate_groups(read_documents(spark, data_dir)).select("doc_id", "n_shingles", "component_id")
