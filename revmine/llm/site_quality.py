"""Scores text quality, with what is known about a document's site.

A logistic model judges each document by the shape of its text. Sites differ, so
its probabilities are also gathered by site and by section of a site. A small
group says little about itself: its rate is shrunk towards that of the level
above (hierarchical empirical Bayes), with a strength estimated from how much
the groups of that level differ. The final score adds the section's shrunk
log-odds, relative to the whole corpus, to the document's own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revmine.llm import words
from revmine.llm.corpus import read, read_documents, text_or_empty
from revmine.llm.toxicity import fit_logistic
from revmine.session import materialize

#: Most labelled documents that the text model is trained on.
SAMPLE = 8000

_KINDS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n", ".,;:?'\"()-", "!", "|/\\_=+<>", "#$%&*@^~`{}[]")
_KIND = np.full(256, len(_KINDS), np.int64)
for _i, _chars in enumerate(_KINDS):
    _KIND[list(_chars.encode())] = _i


def text_shape(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Per row: shares of kinds of characters, length, word length, and how far words and lines repeat."""
    n = len(at) - 1
    size = np.maximum(np.diff(at), 1)
    owner = np.repeat(np.arange(n), np.diff(at))
    kinds = np.bincount(owner * (len(_KINDS) + 1) + _KIND[data], minlength=n * (len(_KINDS) + 1)).reshape(n, -1) / size[:, None]
    columns = [np.ones(n), *np.sqrt(kinds).T, np.log1p(np.diff(at)) / 10]
    lines = np.ones(256, bool)
    lines[:] = False
    lines[10] = True
    for breaks in (words.WHITE_SPACE, lines):
        starts, ends, row = words.find_words(data, at, breaks)
        count = np.bincount(row, minlength=n)
        found = np.unique(np.column_stack([row.astype(np.uint64), words.Substrings(data).hashes(starts, ends)]), axis=0) if breaks is lines and len(row) else None
        different = np.bincount(found[:, 0].astype(np.int64), minlength=n) if found is not None else count
        columns += [np.log1p(np.bincount(row, weights=ends - starts, minlength=n) / np.maximum(count, 1)) / 5, 1 - different / np.maximum(count, 1)]
    return np.column_stack(columns)


def fit(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Logistic weights of ``text_shape``, from at most ``SAMPLE`` labelled documents (doc_id, quality 0 or 1)."""
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").cast("double").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, at in words.slices(batch.column("text")):
                part = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("quality"), pa.array(text_shape(data, at).tolist(), pa.list_(pa.float64()))], ["doc_id", "quality", "shape"])

    # the texts stay in their tasks; repeated ids must not add to the sample
    shapes = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")).join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", "text").mapInArrow(
        measure, "doc_id long, quality double, shape array<double>")
    table = shapes.orderBy(F.xxhash64("doc_id"), "doc_id", "shape").limit(SAMPLE).toArrow()
    if not len(table):
        return np.zeros(text_shape(np.zeros(0, np.uint8), np.zeros(2, np.int64)).shape[1])
    x = np.array(table.column("shape").to_pylist())
    return fit_logistic(x, table.column("quality").to_numpy(), np.ones(len(x)), ridge=0.01)


def text_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """doc_id, source, lang and ``text_score``, the model's probability of good quality."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, at in words.slices(batch.column("_text")):
                part = batch.slice(first, end - first)
                p = 1 / (1 + np.exp(-np.clip(text_shape(data, at) @ weights, -12, 12)))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("doc_id", "source", "lang")), pa.array(p)], ["doc_id", "source", "lang", "text_score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", "lang", text_or_empty().alias("_text")).mapInArrow(
        judge, "doc_id long, source string, lang string, text_score double")


def _log_odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def _shrunk(groups: DataFrame, above: Column, name: str) -> DataFrame:
    """Adds the posterior mean ``name`` of each group (n, total) around ``above``, its parent's.

    The prior is a beta distribution. Its strength, in documents, follows from the variance between
    groups beyond what their sizes explain; groups that don't differ are pulled in fully.
    """
    mean = F.col("total") / F.col("n")
    # weighted by size, so that small groups don't decide it
    spread = groups.agg(
        (F.sum(F.col("n") * F.pow(mean - above, 2)) / F.sum("n")).alias("between"),
        (F.sum(above * (1 - above)) / F.sum("n")).alias("chance"),
        F.avg(above * (1 - above)).alias("most")).first()
    real = max((spread["between"] or 0.0) - (spread["chance"] or 0.0), 1e-6)
    strength = max((spread["most"] or 0.0) / real - 1, 1.0)
    return groups.withColumn(name, (F.col("total") + strength * above) / (F.col("n") + strength))


def site_rates(scored: DataFrame) -> DataFrame:
    """(source, lang, prior, rate): each section's shrunk rate of good text, and that of the corpus."""
    # read several times below: one row for each section, instead of all texts again
    sections = materialize(scored.groupBy("source", "lang").agg(F.count(F.lit(1)).alias("n"), F.sum("text_score").alias("total")))
    whole = sections.agg(F.sum("n").alias("n"), F.sum("total").alias("total")).first()
    prior = min(max((whole["total"] or 0.5) / (whole["n"] or 1), 1e-4), 1 - 1e-4)
    sites = _shrunk(sections.groupBy("source").agg(F.sum("n").alias("n"), F.sum("total").alias("total")), F.lit(prior), "site_rate")
    joined = sections.join(sites.select(F.col("source").alias("_site"), "site_rate"), F.col("source").eqNullSafe(F.col("_site")))
    return _shrunk(joined, F.col("site_rate"), "rate").select("source", "lang", F.lit(prior).alias("prior"), "rate")


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: doc_id, ``text_score``, ``site_rate``, ``score`` (0 to 1, higher is better) and ``keep`` (score of at least 0.5).

    A null text counts as empty; null sources and languages are groups of their own; repeated rows are
    scored each. Without labels every text score is 0.5.
    """
    scored = text_quality(docs, fit(docs, labels))
    rates = site_rates(scored).select(F.col("source").alias("_source"), F.col("lang").alias("_lang"), "prior", "rate")
    joined = scored.join(rates, F.col("source").eqNullSafe(F.col("_source")) & F.col("lang").eqNullSafe(F.col("_lang")))
    odds = _log_odds(F.col("text_score")) + _log_odds(F.col("rate")) - _log_odds(F.col("prior"))
    return joined.select("doc_id", "text_score", F.col("rate").alias("site_rate"), (1 / (1 + F.exp(-odds))).alias("score")).withColumn("keep", F.col("score") >= 0.5)


def quality_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents, learned from the labelled ones."""
    return quality_scores(read_documents(spark, data_dir), read(spark, data_dir, "labels"))
