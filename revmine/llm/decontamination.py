"""Finds test questions that leaked into training documents, edited copies included.

1. Every run of ``SEED_WORDS`` words of a test item can be a seed. The documents
   that hold it are counted. Common phrases are no seeds where the item has a much
   rarer run nearby; as edits may break any run of a copy, all others stay.
2. Documents meet items by seed. Where the words around a seed include too few of
   the item's to reach the least score, it ends there.
3. The other passages are aligned with the item (Smith-Waterman). The score is the
   share of the item's words that the passage repeats in order, less its edits.

The texts are read twice, where they lie; no text is shuffled. Items are handled
``ITEMS`` at a time, which bounds what each task holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revmine.llm import words
from revmine.llm.corpus import ROW_KEY, own_columns, read, read_documents, text_or_empty, with_row_key

SEED_WORDS = 4
ITEMS = 20_000

#: A run of words is common if more than this share of documents holds it, and ``RARER`` times as many as hold the rarest
#: run of the same ``STRETCH`` words of the item.
COMMON, RARER, STRETCH = 0.001, 10, 8

_MATCH, _EDIT = 2, -1
_PUNCTUATION = words.WHITE_SPACE.copy()
_PUNCTUATION[[c for c in range(33, 127) if not chr(c).isalnum()]] = True


def word_sequence(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hash, row, start and end of each word; case (A-Z) and punctuation don't count."""
    data = words.lower_ascii(data)
    starts, ends, row = words.find_words(data, at, _PUNCTUATION)
    return words.Substrings(data).hashes(starts, ends), row, starts, ends


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Best local alignment of two word sequences: score, and where it begins and ends in ``passage``."""
    n = len(passage)
    place = np.arange(n + 1)
    above, begins = np.zeros(n + 1, np.int64), place.copy()
    best = (0, 0, 0)
    for word in item:
        step = np.where(passage == word, _MATCH, _EDIT)
        here, start = np.zeros(n + 1, np.int64), place.copy()
        options = np.stack([here[1:], above[:-1] + step, above[1:] + _EDIT])
        choice = options.argmax(0)
        here[1:] = options.max(0)
        start[1:] = np.where(choice == 1, begins[:-1], np.where(choice == 2, begins[1:], place[1:]))
        # words of the passage that the item lacks: the best cell to the left, less one for each word between
        left = here - _EDIT * place
        reach = np.maximum.accumulate(left)
        source = np.maximum.accumulate(np.where(left == reach, place, 0))
        here, start = reach + _EDIT * place, start[source]
        above, begins = here, start
        top = int(here.argmax())
        if here[top] > best[0]:
            best = int(here[top]), int(start[top]), top
    return best


class Items:
    """Test items with their seeds."""

    def __init__(self, ids: list[int], texts: pa.Array, least: float):
        data, at = words.buffers(texts)
        self.ids = ids
        h, row, _, _ = word_sequence(data[at[0]:at[-1]], at - at[0])
        self.words = np.split(h, np.searchsorted(row, np.arange(1, len(ids))))
        self.counts = [np.unique(own, return_counts=True) for own in self.words]
        #: how far from its seed's place an item may begin, for items that repeat themselves
        self.slack = np.zeros(len(self.words), np.int64)
        seeds, place = [], []
        for i, own in enumerate(self.words):
            n = min(SEED_WORDS, len(own))
            if n:
                found, _ = words.shingles(own, np.zeros(len(own), np.int64), n)
                # a run that comes again soon needs no second seed
                step = max(1, int((1 - least) * len(own)))
                _, first = np.unique(np.column_stack([found, (np.arange(len(found)) // step).astype(np.uint64)]), axis=0, return_index=True)
                self.slack[i] = step if len(first) < len(found) else 0
                seeds.append(found[first])
                place.append(np.column_stack([np.full(len(first), i), first, np.full(len(first), n)]))
        self.seeds = np.concatenate(seeds) if seeds else np.zeros(0, np.uint64)
        self.places = np.concatenate(place) if place else np.zeros((0, 3), np.int64)
        order = np.argsort(self.seeds, kind="stable")
        self.seeds, self.places = self.seeds[order], self.places[order]

    def leave_out_common(self, holders: np.ndarray, documents: int) -> None:
        """Keeps the seeds that are rare, given how many documents hold each one."""
        _, stretch = np.unique(np.column_stack([self.places[:, 0], self.places[:, 1] // STRETCH]), axis=0, return_inverse=True)
        rarest = np.full(len(holders), np.iinfo(np.int64).max)
        there = holders > 0
        np.minimum.at(rarest, stretch[there], holders[there])
        common = (holders > COMMON * documents) & (holders / RARER > rarest[stretch]) & (self.places[:, 2] == SEED_WORDS)
        self.seeds, self.places = self.seeds[there & ~common], self.places[there & ~common]

    def shared(self, item: int, passage: np.ndarray) -> int:
        """How many words of an item the passage has, in any order: no alignment matches more."""
        known, counts = self.counts[item]
        place = np.minimum(np.searchsorted(known, passage), len(known) - 1)
        return int(np.minimum(np.bincount(place[known[place] == passage], minlength=len(known)), counts).sum())

    def hits(self, h: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(word index, seed index) of every seed in a sequence of words."""
        at, seed = [], []
        if not len(self.seeds):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        for n in np.unique(self.places[:, 2]):
            factors = words.mix(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)
            count = len(h) - n + 1
            if count <= 0:
                continue
            total = sum(h[k:count + k] * factors[k] for k in range(n))
            found = words.mix(total)
            low = np.searchsorted(self.seeds, found)
            spots = np.flatnonzero((self.seeds[np.minimum(low, len(self.seeds) - 1)] == found) & (row[:count] == row[n - 1:]))
            high = np.searchsorted(self.seeds, found[spots], "right")
            size = high - low[spots]
            at.append(np.repeat(spots, size))
            seed.append(np.repeat(low[spots], size) + np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size))
        return (np.concatenate(at), np.concatenate(seed)) if at else (np.zeros(0, np.int64), np.zeros(0, np.int64))


def _joined(laid: np.ndarray, items: Items) -> Iterator[tuple[int, int, int, int]]:
    """(document, item, first begin, last begin) of sorted places less than the item's length apart."""
    group: list[int] = []
    for doc, item, begin in laid.tolist():
        if group and group[:2] == [doc, item] and begin - group[2] < len(items.words[item]):
            group[3] = begin
            continue
        if group:
            yield tuple(group)
        group = [doc, item, begin, begin]
    if group:
        yield tuple(group)


def _holders(docs: DataFrame, items: Items) -> np.ndarray:
    """How many documents hold each seed."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, at in words.slices(batch.column("text")):
                h, row, _, _ = word_sequence(data, at)
                spots, seed = items.hits(h, row)
                held = np.unique(np.column_stack([row[spots], np.searchsorted(items.seeds, items.seeds[seed])]), axis=0)
                seed, n = np.unique(held[:, 1], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(seed, pa.int64()), pa.array(n, pa.int64())], ["seed", "n"])

    # one row for each seed, which ``ITEMS`` bounds
    table = docs.select("text").mapInArrow(scan, "seed long, n long").groupBy("seed").agg(F.sum("n").alias("n")).toArrow()
    holders = np.zeros(len(items.seeds), np.int64)
    holders[table.column("seed").to_numpy()] = table.column("n").to_numpy()
    return holders[np.searchsorted(items.seeds, items.seeds)]


def _passages(docs: DataFrame, items: Items, least: float) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, at in words.slices(batch.column("text")):
                h, row, starts, ends = word_sequence(data, at)
                spots, seed = items.hits(h, row)
                bounds = np.searchsorted(row, np.arange(end - first + 1))
                best: dict[tuple[int, int], tuple[float, int, int]] = {}
                # where seeds lay an item over the same words, or over words less than its length apart, one alignment covers them
                laid = np.unique(np.column_stack([row[spots], items.places[seed, 0], spots - items.places[seed, 1]]), axis=0)
                for doc, item, begin, last in _joined(laid, items):
                    own, known = items.words[item], best.get((doc, item), (0,))[0]
                    # a few words stand in any text by chance, so such an item has to be the whole text
                    if known == 1 or len(own) < SEED_WORDS and len(own) != bounds[doc + 1] - bounds[doc]:
                        continue
                    # a passage with more words between the item's scores less than ``least``
                    added = int(_MATCH * (1 - least) * len(own)) + 1 + int(items.slack[item])
                    low, high = max(int(bounds[doc]), begin - added), min(int(bounds[doc + 1]), last + len(own) + added)
                    if items.shared(item, h[low:high]) < least * len(own):
                        continue
                    points, a, b = align(own, h[low:high])
                    score = points / (_MATCH * len(own))
                    if score >= least and score > known:
                        best[doc, item] = score, low + a, low + b
                if not best:
                    continue
                chars = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
                found = [(d, i, s, int(chars[starts[a]] - chars[at[d]]), int(chars[ends[b - 1]] - chars[at[d]])) for (d, i), (s, a, b) in best.items()]
                docs_at = pa.array([first + f[0] for f in found])
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).take(docs_at) for c in ("_id", "_hash", "doc_id")), pa.array([items.ids[f[1]] for f in found], pa.int64()),
                     pa.array([f[2] for f in found]), pa.array([f[3] for f in found], pa.int64()), pa.array([f[4] for f in found], pa.int64())],
                    ["_id", "_hash", "doc_id", "item_id", "score", "start", "end"])

    return docs.select(*ROW_KEY, F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        scan, "_id long, _hash long, doc_id long, item_id long, score double, start long, end long")


def leaked_items(docs: DataFrame, benchmark: DataFrame, least: float = 0.5) -> DataFrame:
    """One row for each document and test item (item_id, text) of which it holds a copy.

    Columns: ``_id``, ``_hash``, doc_id, item_id, ``score`` (``least`` to 1; 1: every word, in order) and the
    best passage's ``start`` and ``end`` in characters. Null and empty texts match nothing; items without
    words are left out, and one of fewer than ``SEED_WORDS`` words only matches a text that is nothing else; items with the same text each give a row, and so do repeated documents.
    """
    keyed = with_row_key(docs.select("doc_id", text_or_empty().alias("text")))
    tests = benchmark.select(F.col("item_id").cast("long").alias("item_id"), text_or_empty().alias("text")).distinct()
    blocks = max(1, -(-tests.count() // ITEMS))
    documents, found = keyed.count(), None
    for block in range(blocks):
        table = tests.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").toArrow()
        items = Items(table.column("item_id").to_pylist(), table.column("text"), least)
        items.leave_out_common(_holders(keyed, items), documents)
        if blocks == 1 or len(items.seeds):
            part = _passages(keyed, items, least)
            found = part if found is None else found.unionByName(part)
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.5) -> DataFrame:
    """``docs`` without the documents that hold a test item."""
    leaks = leaked_items(docs, benchmark, least).select(*ROW_KEY).distinct()
    return with_row_key(docs).join(leaks, ROW_KEY, "left_anti").select(*own_columns(docs))


def leaked_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which items of the benchmark."""
    return leaked_items(read_documents(spark, data_dir), read(spark, data_dir, "benchmark")).drop(*ROW_KEY)
