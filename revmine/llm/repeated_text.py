"""Removes long byte strings that also stand elsewhere in the corpus.

A suffix array of the corpus puts equal strings side by side. Sorting every
suffix would move hundreds of bytes for each byte of text, so only anchor
suffixes take part: in each window of ``length`` bytes, the ``CORE``-byte string
with the smallest hash starts the anchor. Equal windows have equal anchors, so
no repeat is missed.

1. Anchors are counted by the hash of their core; one that stands alone is done.
2. Each task sorts its remaining anchor suffixes and sends them as front-coded
   runs: per suffix the length of the prefix it shares with the one before, and
   the rest. Equal suffixes travel once, with their number.
3. The runs of a bucket are merged by a loser tree that keeps the known common
   prefix with the last winner and never compares those bytes again. Suffixes
   whose neighbours share less than a core drop out.
4. The windows around the rest are compared exactly, and repeated ones become
   spans of their documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revmine.llm import words
from revmine.llm.corpus import ROW_KEY, read_documents, text_or_empty, with_row_key
from revmine.session import materialize

#: Share of a window that its core takes.
CORE_SHARE = 0.5
#: Anchor suffixes that one task merges.
BUCKET = 100_000
#: A text longer than this is scanned in overlapping pieces.
PIECE_BITS = 22


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours."""
    count = len(values) - width + 1
    rows = np.concatenate([values, np.full(-len(values) % width, values.max(), values.dtype)]).reshape(-1, width)
    before = np.minimum.accumulate(rows, axis=1).ravel()
    after = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[:count], before[width - 1:width - 1 + count])


def find_anchors(data: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Core hash, row, position, and first and last window start of each anchor."""
    core = int(length * CORE_SHARE)
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none, none, none
    cores = words.Substrings(data).of_length(core)
    spot = np.uint64((1 << PIECE_BITS) - 1)
    ranked = (cores & ~spot) | np.arange(len(cores), dtype=np.uint64)
    best = (_sliding_min(ranked, length - core + 1) & spot).astype(np.int64)
    start = np.arange(len(best))
    row = np.repeat(np.arange(len(at) - 1), np.diff(at))[:len(best)]
    whole = start + length <= at[row + 1]
    start, row, best = start[whole], row[whole], best[whole]
    if not len(start):
        return none, none, none, none, none
    new = np.flatnonzero(np.r_[True, (best[1:] != best[:-1]) | (row[1:] != row[:-1])])
    last = np.r_[new[1:], len(start)] - 1
    spots = best[new]
    return cores[spots].view(np.int64), row[new], spots, start[new], start[last]


def _pieces(column: pa.Array, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Bytes, offsets, and for each offset's row its index in the column and its first byte's place in the text."""
    for first, end, data, at in words.slices(column):
        step = (1 << PIECE_BITS) - length
        if len(data) <= step:
            yield data, at, np.arange(first, end), np.zeros(end - first, np.int64)
            continue
        for row in range(end - first):
            text = data[at[row]:at[row + 1]]
            for begin in range(0, max(1, len(text) - length + 1), step):
                piece = text[begin:begin + step + length - 1]
                yield piece, np.array([0, len(piece)]), np.array([first + row]), np.array([begin])


_ANCHOR = "_id long, _hash long, core long, spot long, low long, high long"


def _anchors(docs: DataFrame, length: int) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, at, rows, begins in _pieces(batch.column("text"), length):
                core, row, spot, low, high = find_anchors(data, at, length)
                moved = begins[row] - at[row] if len(row) else row
                taken = pa.array(rows[row] if len(row) else row)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("_id").take(taken), batch.column("_hash").take(taken), pa.array(core, pa.int64()),
                     pa.array(spot + moved), pa.array(low + moved), pa.array(high + moved)],
                    ["_id", "_hash", "core", "spot", "low", "high"])

    return docs.select(*ROW_KEY, "text").mapInArrow(scan, _ANCHOR)


# --- sorted, front-coded runs ----------------------------------------------------------------


def shared_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of two strings that agree in their first ``known`` bytes."""
    most = min(len(a), len(b))
    step = 16
    while known < most:
        end = min(known + step, most)
        if a[known:end] == b[known:end]:
            known, step = end, step * 2
        elif end - known == 1:
            break
        else:
            step = (end - known) // 2
            if a[known:known + step] == b[known:known + step]:
                known += step
                step = max(1, end - known)
    return known


def front_code(suffixes: list[bytes]) -> tuple[np.ndarray, np.ndarray, bytes]:
    """For sorted suffixes: each one's common prefix with the one before, its rest's length, and all rests."""
    shared, sizes, rests, last = [], [], [], b""
    for suffix in suffixes:
        n = shared_prefix(last, suffix)
        shared.append(n)
        sizes.append(len(suffix) - n)
        rests.append(suffix[n:])
        last = suffix
    return np.array(shared, np.int32), np.array(sizes, np.int32), b"".join(rests)


def decode(shared: list[int], sizes: list[int], rests: bytes) -> Iterator[tuple[bytes, int]]:
    """The suffixes of a front-coded run, each with its common prefix with the one before."""
    last, at = b"", 0
    for n, size in zip(shared, sizes):
        last = last[:n] + rests[at:at + size]
        at += size
        yield last, n


def merge_runs(runs: list[Iterator[tuple[bytes, int]]]) -> Iterator[tuple[int, bytes, int]]:
    """Merges sorted runs; gives each winner's run, the suffix, and its common prefix with the winner before.

    A loser tree: every inner node holds the run that lost there and the prefix it shares with the run
    that beat it. When two runs meet, both prefixes refer to the same last winner: the one that shares
    more is smaller, and bytes are compared only when they are equal, and only beyond that prefix.
    """
    size = 1
    while size < len(runs):
        size *= 2
    heads: list[bytes | None] = [None] * size
    prefix = [0] * size
    losers = [-1] * size

    def advance(r: int) -> None:
        heads[r], prefix[r] = next(runs[r], (None, 0)) if r < len(runs) else (None, 0)

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser's prefix then refers to the winner."""
        x, y = heads[a], heads[b]
        if x is None or y is None:
            return (b, a) if x is None else (a, b)
        if prefix[a] != prefix[b]:
            return (a, b) if prefix[a] > prefix[b] else (b, a)
        n = shared_prefix(x, y, prefix[a])
        if n == len(x) or (n < len(y) and x[n] < y[n]):
            prefix[b] = n
            return a, b
        prefix[a] = n
        return b, a

    def build(node: int) -> int:
        if node >= size:
            advance(node - size)
            return node - size
        winner, losers[node] = play(build(2 * node), build(2 * node + 1))
        return winner

    winner = build(1)
    while heads[winner] is not None:
        yield winner, heads[winner], prefix[winner]
        advance(winner)
        node = (winner + size) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


def _runs(docs: DataFrame, wanted: DataFrame, length: int, buckets: int) -> DataFrame:
    """Front-coded runs of the wanted anchors' suffixes, one for each bucket and batch of documents."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[int, dict[tuple[bytes, bytes], list[tuple[int, int, int]]]] = {}
            data, at = words.buffers(batch.column("text"))
            for i, (key, digest, anchors) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("_id", "_hash", "anchors")))):
                text = data[at[i]:at[i + 1]].tobytes()
                for a in {(a["core"], a["spot"], a["low"], a["high"]) for a in anchors}:
                    core, spot, low, high = a
                    record = text[spot:high + length], text[low:spot]
                    found.setdefault(core % buckets, {}).setdefault(record, []).append((key, digest, spot))
            out = []
            for bucket, records in found.items():
                keys = sorted(records)
                shared, sizes, rests = front_code([suffix for suffix, _ in keys])
                places = [p for k in keys for p in records[k]]
                out.append({
                    "bucket": bucket, "shared": shared.tobytes(), "sizes": sizes.tobytes(), "rests": pa.compress(rests, "zstd", asbytes=True),
                    "rests_size": len(rests), "before": pa.compress(b"".join(k[1] for k in keys), "zstd", asbytes=True),
                    "before_sizes": np.array([len(k[1]) for k in keys], np.int32).tobytes(),
                    "counts": np.array([len(records[k]) for k in keys], np.int32).tobytes(), "places": np.array(places, np.int64).tobytes()})
            yield pa.RecordBatch.from_pylist(out, schema=_RUN)

    # every column comes along, so that what joins spans to these documents can reuse this shuffle of their texts
    return docs.join(wanted, ROW_KEY).mapInArrow(
        scan, "bucket long, shared binary, sizes binary, rests binary, rests_size long, before binary, before_sizes binary, counts binary, places binary")


_RUN = pa.schema([("bucket", pa.int64()), ("shared", pa.binary()), ("sizes", pa.binary()), ("rests", pa.binary()), ("rests_size", pa.int64()),
                  ("before", pa.binary()), ("before_sizes", pa.binary()), ("counts", pa.binary()), ("places", pa.binary())])


def merge_bucket(rows: list[dict], length: int) -> np.ndarray:
    """Repeated spans (_id, _hash, start, end) found by merging a bucket's runs."""
    core = int(length * CORE_SHARE)
    numbers = lambda b, kind=np.int32: np.frombuffer(b, kind)
    runs, before, places = [], [], []
    for row in rows:
        sizes = numbers(row["sizes"])
        runs.append(decode(numbers(row["shared"]).tolist(), sizes.tolist(), pa.decompress(row["rests"], row["rests_size"], "zstd", asbytes=True)))
        cuts = np.r_[0, np.cumsum(numbers(row["before_sizes"]))]
        left = pa.decompress(row["before"], int(cuts[-1]), "zstd", asbytes=True)
        before.append([left[a:b] for a, b in zip(cuts[:-1], cuts[1:])])
        ends = np.r_[0, np.cumsum(numbers(row["counts"]))]
        all_places = numbers(row["places"], np.int64).reshape(-1, 3)
        places.append([all_places[a:b] for a, b in zip(ends[:-1], ends[1:])])
    cluster: list[tuple[bytes, np.ndarray]] = []
    kept: list[tuple[bytes, np.ndarray]] = []
    spans: list[np.ndarray] = []

    size = 0

    def close(last: bool = False) -> None:
        nonlocal size
        if sum(len(where) for _, where in cluster) > 1:
            kept.extend(cluster)
            size += sum(len(text) for text, _ in cluster)
        cluster.clear()
        if last or size > 8 * words.SLICE_BYTES:
            spans.append(_repeated(kept, length))
            kept.clear()
            size = 0

    taken = [0] * len(runs)
    for r, suffix, shared in merge_runs(runs):
        k = taken[r]
        taken[r] += 1
        if shared < core:
            close()
        left, where = before[r][k], places[r][k]
        cluster.append((left + suffix, np.column_stack([where[:, :2], where[:, 2] - len(left)])))
    close(last=True)
    return np.concatenate(spans)


def _repeated(kept: list[tuple[bytes, np.ndarray]], length: int) -> np.ndarray:
    """(_id, _hash, start, end) of the runs of windows that stand in two places or more.

    ``kept``: strings, each with the documents and places where it begins.
    """
    hashes, starts, owners, first = [], [], [], 0
    while first < len(kept):
        end, size = first, 0
        while end < len(kept) and size < words.SLICE_BYTES:
            size += len(kept[end][0])
            end += 1
        at = np.r_[0, np.cumsum([len(text) for text, _ in kept[first:end]])]
        windows = np.diff(at) - length + 1
        owner = np.repeat(np.arange(end - first), windows)
        start = np.arange(len(owner)) - np.r_[0, np.cumsum(windows)][owner]
        data = np.frombuffer(b"".join(text for text, _ in kept[first:end]), np.uint8)
        hashes.append(words.Substrings(data).hashes(at[owner] + start, at[owner] + start + length))
        starts.append(start)
        owners.append(owner + first)
        first = end
    if not kept:
        return np.zeros((0, 4), np.int64)
    start, owner = np.concatenate(starts), np.concatenate(owners)
    _, group = np.unique(np.concatenate(hashes), return_inverse=True)
    weight = np.array([len(where) for _, where in kept])
    again = np.bincount(group, weights=weight[owner])[group] > 1
    start, owner = start[again], owner[again]
    if not len(start):
        return np.zeros((0, 4), np.int64)
    new = np.flatnonzero(np.r_[True, (np.diff(start) != 1) | (np.diff(owner) != 0)])
    last = np.r_[new[1:], len(start)] - 1
    copies = weight[owner[new]]
    where = np.concatenate([kept[o][1] for o in owner[new]])
    begin = where[:, 2] + np.repeat(start[new], copies)
    return np.column_stack([where[:, :2], begin, begin + np.repeat(start[last] - start[new], copies) + length])


def repeated_spans(docs: DataFrame, length: int = 400) -> DataFrame:
    """Per document (``_id``, ``_hash``) with repeated text: ``spans``, its repeated byte ranges.

    A span is covered by ``length``-byte strings that also start elsewhere in the corpus, in the same
    document or another. Spans of one document may overlap.
    """
    anchors = _anchors(docs, length)
    shared = anchors.groupBy("core").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("core")
    wanted = materialize(anchors.join(shared, "core").groupBy(*ROW_KEY).agg(F.collect_set(F.struct("core", "spot", "low", "high")).alias("anchors")))
    suffixes = wanted.agg(F.coalesce(F.sum(F.size("anchors")), F.lit(0))).first()[0]
    runs = _runs(docs, wanted, length, int(suffixes // BUCKET) + 1)

    def merge(table: pa.Table) -> pa.Table:
        found = merge_bucket(table.to_pylist(), length)
        return pa.table({name: pa.array(found[:, i], pa.int64()) for i, name in enumerate(("_id", "_hash", "start", "end"))})

    found = runs.groupBy("bucket").applyInArrow(merge, "_id long, _hash long, start long, end long")
    return found.groupBy(*ROW_KEY).agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def union_of_spans(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Sorted, disjoint and not touching."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def without_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Per document: doc_id, ``n_bytes``, ``removed`` (byte ranges) and ``kept`` (the remaining bytes).

    Removes each UTF-8 byte that is covered by a ``length``-byte string which also starts anywhere else.
    All copies go, the first one too. A null text is empty; texts shorter than ``length`` stay whole, and
    so do strings that only overlap two documents. A row repeated whole repeats its text. The remaining
    bytes may begin or end inside a character. Other columns are ignored.
    """
    keyed = with_row_key(docs.select("doc_id", text_or_empty().alias("text")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = words.buffers(batch.column("text"))
            removed = [union_of_spans(s) for s in batch.column("spans").to_pylist()]
            kept = []
            for i, gone in enumerate(removed):
                text = data[at[i]:at[i + 1]].tobytes()
                edges = [0, *(x for span in gone for x in span), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(at)), pa.array([[{"start": a, "end": b} for a, b in gone] for gone in removed], _SPANS), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "removed", "kept"])

    return keyed.join(repeated_spans(keyed, length), ROW_KEY, "left").select(F.col("doc_id").cast("long").alias("doc_id"), "text", "spans").mapInArrow(
        cut, "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def without_repeats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much repeated text each document loses, and a digest of what stays."""
    width = F.expr("aggregate(removed, 0L, (n, s) -> n + s.end - s.start)")
    return without_repeats(read_documents(spark, data_dir)).select(
        "doc_id", "n_bytes", width.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
