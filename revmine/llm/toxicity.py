"""Finds toxic words in running text and scores documents by them.

A linear-chain conditional random field gives every word the probability of
being part of a toxic passage, from the word itself, its beginnings and its
neighbours. A logistic model turns a document's probabilities into one score.

Labels exist for whole documents only, so the training words are labelled
first: a word of a toxic document counts as toxic if it, or its beginning,
stands in toxic documents clearly more often than in others. Training uses at
most ``SAMPLE`` documents of each class, chosen by a hash of their id; scoring
reads every text whole.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revmine.llm import words
from revmine.llm.corpus import read, read_documents, text_or_empty

#: Most documents of each class that the model is trained on.
SAMPLE = 1000
#: Words of a text that are handled in one row of a grid; what lies before and after them reaches them as messages.
STRETCH = 64
#: Most stretches with toxic words that the field is trained on; the sample's order is random.
TRAINING_STRETCHES = 1500
#: Bytes of a word's beginning that are features, besides the whole word.
BEGINNINGS = (5, 6, 7, 8, 10)
#: Standard errors by which a feature of toxic words must stand out.
CLEAR = 4.5

NOT_LETTERS = np.ones(256, bool)
NOT_LETTERS[128:] = False
NOT_LETTERS[list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")] = False


@dataclass
class Model:
    #: Hashes of the known features, sorted; their evidence for "toxic"; and that of any word.
    features: np.ndarray
    weights: np.ndarray
    bias: float
    #: exp of the score of going from label i to label j.
    moves: np.ndarray
    #: Logistic weights of ``document_evidence``.
    document: np.ndarray

    def evidence(self, found: np.ndarray) -> np.ndarray:
        """Evidence of each row of feature hashes."""
        total = np.full(len(found), self.bias)
        if len(self.features):
            likely = np.zeros(1 << 20, bool)
            likely[self.features >> np.uint64(44)] = True
            for k in range(found.shape[1]):
                hit = np.flatnonzero(likely[found[:, k] >> np.uint64(44)])
                place = np.minimum(np.searchsorted(self.features, found[hit, k]), len(self.features) - 1)
                total[hit] += np.where(self.features[place] == found[hit, k], self.weights[place], 0.0)
        return total


def word_features(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Feature hashes (words x features; 0: none), start, end and row of each word."""
    data = words.lower_ascii(data)
    starts, ends, row = words.find_words(data, at, NOT_LETTERS)
    text = words.Substrings(data)
    found = np.empty((len(starts), len(BEGINNINGS) + 1), np.uint64)
    for k, n in enumerate((1 << 40, *BEGINNINGS)):
        found[:, k] = words.mix(text.hashes(starts, np.minimum(ends, starts + n)) + np.uint64(k))
        if k:
            found[ends - starts <= n, k] = 0  # the whole word says it already
    return found, starts, ends, row


def stretches(row: np.ndarray) -> np.ndarray:
    """Indexes of words by stretch and place; -1 where a text is over."""
    if not len(row):
        return np.zeros((0, 1), np.int64)
    first = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
    place = np.arange(len(row)) - np.repeat(first, np.diff(np.r_[first, len(row)]))
    begin = np.flatnonzero(place % STRETCH == 0)
    size = np.diff(np.r_[begin, len(row)])
    grid = begin[:, None] + np.arange(size.max())
    grid[np.arange(size.max()) >= size[:, None]] = -1
    return grid


def messages(evidence: np.ndarray, grid: np.ndarray, row: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the words before and after each stretch say of its first and last word, as log odds of "toxic".

    The scores of all labellings of a stretch, by the labels of its two ends, are a product of 2 x 2
    matrices. With these, messages go from stretch to stretch through a whole text.
    """
    before, after = np.zeros(len(grid)), np.zeros(len(grid))
    if len(grid) < 2:
        return before, after
    live = grid >= 0
    odds = np.exp(np.clip(np.where(live, evidence[grid], 0.0), -30, 30))
    ends = np.zeros((2, 2, len(grid)))
    ends[0, 0], ends[1, 1] = 1.0, odds[:, 0]
    for t in range(1, grid.shape[1]):
        longer = ends[:, 0, None] * moves[0][:, None] + ends[:, 1, None] * moves[1][:, None]
        longer[:, 1] *= odds[:, t]
        ends = np.where(live[:, t], longer / longer.sum((0, 1)), ends)
    (m00, m01), (m10, m11) = moves.tolist()
    own = row[grid[:, 0]]
    joined = (own[1:] == own[:-1]).tolist()
    scores = ends.reshape(4, -1).T.tolist()
    ratio = 1.0
    for k, goes_on in enumerate(joined):
        q00, q01, q10, q11 = scores[k]
        last = (q01 + ratio * q11) / max(q00 + ratio * q10, 1e-300)
        ratio = (m01 + last * m11) / (m00 + last * m10) if goes_on else 1.0
        before[k + 1] = ratio
    ratio = 1.0
    for k in range(len(joined) - 1, -1, -1):
        q00, q01, q10, q11 = scores[k + 1]
        first = (q10 + q11 * ratio) / max(q00 + q01 * ratio, 1e-300)
        ratio = (m10 + m11 * first) / (m00 + m01 * first) if joined[k] else 1.0
        after[k] = ratio
    before[0] = after[-1] = 1.0
    return np.log(before), np.log(after)


def toxic_words(evidence: np.ndarray, row: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Each word's probability of "toxic", given the whole text that it stands in."""
    grid = stretches(row)
    return marginals(evidence, grid, moves, *messages(evidence, grid, row, moves))[0]


def marginals(evidence: np.ndarray, grid: np.ndarray, moves: np.ndarray, before: np.ndarray | float = 0.0, after: np.ndarray | float = 0.0) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward: each word's probability of "toxic", and the expected number of moves i to j inside the stretches."""
    e = np.where(grid >= 0, evidence[grid], 0.0) if len(evidence) else np.zeros(grid.shape)
    live = grid >= 0
    n = grid.shape[1]
    ahead, back = np.empty_like(e), np.zeros_like(e)
    odds = lambda x: np.exp(np.clip(x, -30, 30))
    for t in range(n):
        came = np.log((moves[0, 1] + moves[1, 1] * odds(ahead[:, t - 1])) / (moves[0, 0] + moves[1, 0] * odds(ahead[:, t - 1]))) if t else before
        ahead[:, t] = e[:, t] + came
    back[:, -1] = after
    for t in range(n - 2, -1, -1):
        r = odds(e[:, t + 1] + back[:, t + 1])
        back[:, t] = np.where(live[:, t + 1], np.log((moves[1, 0] + moves[1, 1] * r) / (moves[0, 0] + moves[0, 1] * r)), 0.0)
    p = 1 / (1 + odds(-(ahead + back)))
    a, b = odds(ahead[:, :-1]), odds(e[:, 1:] + back[:, 1:])
    joint = np.stack([moves[0, 0] + 0 * a, moves[0, 1] * b, moves[1, 0] * a, moves[1, 1] * a * b])
    joint = (joint / joint.sum(0))[:, live[:, 1:]].sum(1).reshape(2, 2)
    out = np.empty(len(evidence))
    out[grid[live]] = p[live]
    return out, joint


def _toxic_words(slots: np.ndarray, row: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Labels of words: toxic if in a toxic document and with a feature that toxic documents clearly prefer."""
    n, most = len(toxic), int(slots.max()) + 1
    pairs = np.unique(np.concatenate([slots[:, k] * n + row for k in range(slots.shape[1])]))
    slot, doc = pairs // n, pairs % n
    bad = np.bincount(slot, weights=toxic[doc], minlength=most)
    good = np.bincount(slot, weights=1 - toxic[doc], minlength=most)
    share = toxic[np.unique(row)].mean()
    every = bad + good
    # likelihood ratio test of "as frequent in toxic documents as anywhere"
    surplus = bad * np.log(np.maximum(bad, 0.5) / np.maximum(every * share, 1e-9)) + good * np.log(np.maximum(good, 0.5) / np.maximum(every * (1 - share), 1e-9))
    clear = (2 * surplus > CLEAR ** 2) & (bad * (1 - share) > 3 * good * share)
    clear[0] = False
    return clear[slots].any(1) & (toxic[row] > 0)


def _train_chain(slots: np.ndarray, grid: np.ndarray, labels: np.ndarray, rounds: int = 60) -> tuple[np.ndarray, float, np.ndarray]:
    """Fits feature weights and moves to labelled words by gradient ascent (Adam); slot 0 stands for no feature."""
    size = int(slots.max()) + 1
    counts = np.bincount(slots.ravel(), minlength=size)
    x = np.zeros(size + 5)
    x[size] = -3.0
    mean, square = np.zeros_like(x), np.zeros_like(x)
    inner = (grid[:, 1:] >= 0)
    steps = labels[grid[:, :-1][inner]] * 2 + labels[grid[:, 1:][inner]]
    seen = np.bincount(steps.astype(int), minlength=4).reshape(2, 2)
    for i in range(1, rounds + 1):
        p, joint = marginals(x[slots].sum(1) + x[size], grid, np.exp(x[size + 1:].reshape(2, 2)))
        gap = labels - p
        slope = np.zeros_like(x)
        for k in range(slots.shape[1]):
            slope[:size] += np.bincount(slots[:, k], weights=gap, minlength=size)
        slope[0] = 0
        slope[:size] = slope[:size] / np.maximum(counts, 1) - 0.002 * x[:size]
        slope[size] = gap.mean()
        slope[size + 1:] = ((seen - joint) / max(1, seen.sum())).ravel() - 0.002 * x[size + 1:]
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope * slope
        x += 0.15 * (mean / (1 - 0.9 ** i)) / (np.sqrt(square / (1 - 0.99 ** i)) + 1e-6)
    return x[:size], float(x[size]), np.exp(x[size + 1:].reshape(2, 2))


def document_evidence(p: np.ndarray, row: np.ndarray, n: int) -> np.ndarray:
    """What the logistic model sees of each of ``n`` documents."""
    total = np.bincount(row, weights=p, minlength=n)
    sure = np.bincount(row, weights=p > 0.5, minlength=n)
    size = np.bincount(row, minlength=n)
    top = np.zeros(n)
    np.maximum.at(top, row, p)
    return np.column_stack([np.ones(n), np.log1p(total), np.minimum(sure, 5), top, 10 * total / (size + 20), np.log1p(size) / 5])


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1.0, rounds: int = 25) -> np.ndarray:
    """Weighted ridge logistic regression by Newton's method; the first column is the intercept."""
    w = np.zeros(x.shape[1])
    keep = np.full(len(w), ridge)
    keep[0] = 1e-6
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (y - p)) - keep * w
        bend = (x * (weight * p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag(keep)
        step = np.linalg.solve(bend, slope)
        w += step / max(1.0, np.abs(step).max() / 3)
    return w


def train(texts: pa.Array, toxic: np.ndarray, share: np.ndarray) -> Model:
    """Fits the chain on two thirds of the documents and the document model on the rest.

    ``share``: how many documents of the corpus each one stands for.
    """
    data, at = words.buffers(texts)
    found, _, _, row = word_features(data[at[0]:at[-1]], at - at[0])
    features, slots = np.unique(np.r_[np.uint64(0), found.ravel()], return_inverse=True)
    slots = slots[1:].reshape(found.shape)
    for_chain = np.arange(len(toxic)) % 3 != 0
    own = for_chain[row] if len(row) else np.zeros(0, bool)
    labels = np.zeros(len(row))
    if own.any():
        labels[own] = _toxic_words(slots[own], row[own], np.where(for_chain, toxic, 0.0))
    model = Model(features[:0], np.zeros(0), -3.0, np.ones((2, 2)), np.zeros(0))
    if labels.any():
        # stretches with a toxic word, and as many others
        grid = stretches(row)
        marked = np.where(grid >= 0, labels[grid], 0).any(1)
        other = np.flatnonzero(~marked & own[grid[:, 0]])
        marked = np.flatnonzero(marked)[:TRAINING_STRETCHES]
        chosen = np.r_[marked, other[::max(1, len(other) // max(200, len(marked)))]]
        part = grid[chosen]
        spots = part[part >= 0]
        renamed = np.full(len(row) + 1, -1)
        renamed[spots] = np.arange(len(spots))
        used, compact = np.unique(np.r_[0, slots[spots].ravel()], return_inverse=True)
        weights, model.bias, model.moves = _train_chain(compact[1:].reshape(-1, slots.shape[1]), renamed[part], labels[spots])
        telling = np.abs(weights) > 0.2
        model.features, model.weights = features[used[telling]], weights[telling]
    p = toxic_words(model.evidence(found), row, model.moves)
    x = document_evidence(p, row, len(toxic))
    model.document = fit_logistic(x[~for_chain], toxic[~for_chain], share[~for_chain])
    return model


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Learns from the documents that ``labels`` (doc_id, toxic) names; null or missing labels are left out."""
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("double").alias("toxic"))
    totals = dict(known.groupBy("toxic").count().collect())
    chosen = None
    for label in (0.0, 1.0):
        part = known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
        chosen = part if chosen is None else chosen.unionByName(part)
    # at most 2 * SAMPLE rows, which one task learns from
    table = docs.select("doc_id", text_or_empty().alias("text")).join(F.broadcast(chosen), "doc_id")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches([pa.RecordBatch.from_arrays(b.columns, _LABELLED.names) for b in batches], _LABELLED).sort_by([("order", "ascending"), ("text", "ascending")])
        toxic = rows.column("toxic").to_numpy()
        share = np.array([totals[t] / min(totals[t], SAMPLE) for t in toxic])
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(train(rows.column("text"), toxic, share))])], ["model"])

    found = table.select(F.xxhash64("doc_id").alias("order"), "text", "toxic").repartition(1).mapInArrow(learn, "model binary").first()
    return pickle.loads(found[0]) if found else train(pa.array([], pa.string()), np.zeros(0), np.zeros(0))


_LABELLED = pa.schema([("order", pa.int64()), ("text", pa.string()), ("toxic", pa.float64())])


def score(docs: DataFrame, model: Model, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns, ``score`` (0 to 1) and ``spans``: toxic passages as character offsets.

    A null or empty text gets the score of a text without toxic words. Repeated rows are scored each.
    """
    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column(batch.schema.get_field_index("text"))
            for first, end, data, at in words.slices(text):
                found, starts, ends, row = word_features(data, at)
                p = toxic_words(model.evidence(found), row, model.moves)
                x = document_evidence(p, row, end - first)
                chars = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
                spans: list[list[dict]] = [[] for _ in range(end - first)]
                last = -2
                for i in np.flatnonzero(p > 0.5):
                    own, base = spans[row[i]], chars[at[row[i]]]
                    if own and i == last + 1:
                        own[-1]["end"] = int(chars[ends[i]] - base)
                    else:
                        own.append({"start": int(chars[starts[i]] - base), "end": int(chars[ends[i]] - base)})
                    last = i
                part = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(part.schema.get_field_index(c)) for c in keep), pa.array(1 / (1 + np.exp(-np.clip(x @ model.document, -30, 30)))), pa.array(spans, _SPANS)],
                    [*keep, "score", "spans"])

    kinds = {f.name: f.dataType.simpleString() for f in docs.schema}
    schema = ", ".join(f"`{c}` {kinds[c]}" for c in keep)
    return docs.select(*dict.fromkeys((*keep, "text"))).mapInArrow(tag, f"{schema}, score double, spans array<struct<start: long, end: long>>")


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def held_out() -> Column:
    """A fixed quarter of the documents, whose labels are never learned from."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def toxic_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores all documents with a model that has not seen the labels of the held-out quarter."""
    docs = read_documents(spark, data_dir)
    model = fit(docs, read(spark, data_dir, "labels").where(~held_out()))
    return score(docs, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "spans")
