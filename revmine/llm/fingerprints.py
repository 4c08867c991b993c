"""Fingerprints whose agreement is the likeness of two texts.

A text's weighted terms are its word shingles, each weighing as often as it
occurs. Consistent weighted sampling gives every term, from gamma-distributed
numbers that depend on the term alone, a value that falls as its weight grows;
the smallest value's term and weight level are a sample. Two texts draw the same
sample with the probability of their generalised Jaccard similarity. Terms are
dealt to ``SAMPLES`` bins by hash and each bin draws one sample, so a text is
read once however many samples there are.

Everything is one expression over a text: no row is exploded and no Python runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revmine.llm.corpus import read_documents, text_or_empty

SHINGLE_WORDS = 5
SAMPLES = 128
#: Ids that are handled together to find each document's successor.
CELL = 4096


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _terms(text: Column) -> Column:
    """Hashes of the text's word shingles; a text with fewer words is one term."""
    hashes = F.transform(F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != ""), lambda w: F.xxhash64(w))

    def joined(words: Column) -> Column:
        each = F.transform(words, lambda h, i: F.xxhash64(h, *(F.get(words, i + k) for k in range(1, SHINGLE_WORDS))))
        return F.slice(each, F.lit(1), F.greatest(F.size(words) - (SHINGLE_WORDS - 1), F.least(F.size(words), F.lit(1))))

    return _let(hashes, joined)


def _weighted(terms: Column) -> Column:
    """Each different term once, with its number of occurrences."""
    def runs(ordered: Column) -> Column:
        last = F.filter(F.transform(ordered, lambda h, i: F.when(~h.eqNullSafe(F.get(ordered, i + 1)), i)), lambda i: i.isNotNull())
        return _let(last, lambda ends: F.transform(ends, lambda e, k: F.struct(
            F.get(ordered, e).alias("term"), (e - F.when(k == 0, -1).otherwise(F.get(ends, k - 1))).alias("weight"))))

    return _let(F.sort_array(terms), runs)


def _random(h: Column, shift: int) -> Column:
    """A number between 0 and 1 from 21 bits of a hash."""
    return (F.shiftrightunsigned(h, shift).bitwiseAND(F.lit((1 << 21) - 1)) + F.lit(0.5)) / F.lit(float(1 << 21))


def _gamma(h: Column) -> Column:
    """A gamma(2, 1) number: the sum of two exponential ones, each of which is minus the log of a random number."""
    return -F.log(_random(h, 0) * _random(h, 32))


def _sample(item: Column) -> Column:
    """Bin, value and identity of a weighted term's sample, packed so that the smallest value sorts first in its bin.

    The term's hash gives its own r, c and beta. Its weight's level is n = floor(ln weight / r + beta) and
    its value c / exp(r (n - beta + 1)), of which the logarithm is compared; equal values are ordered by
    identity. A term that occurs once has level 0.
    """
    h = item["term"]
    r, beta = _gamma(F.xxhash64(h, F.lit(1))), _random(h, 7)
    place = F.shiftleft(h.bitwiseAND(F.lit(SAMPLES - 1)), 56)
    identity = F.shiftrightunsigned(h, 36)

    def packed(fall: Column, name: Column) -> Column:
        # logarithms lie between -70 and 4
        return place.bitwiseOR(F.shiftleft(((F.log(_gamma(F.xxhash64(h, F.lit(2)))) - fall + 90) * 2e6).cast("long"), 28)).bitwiseOR(name)

    def heavier(r: Column) -> Column:
        level = F.floor(F.log(item["weight"]) / r + beta)
        return _let(level, lambda n: packed(r * (n - beta + 1), identity.bitwiseXOR(n * 40503).bitwiseAND(F.lit((1 << 28) - 1))))

    return F.when(item["weight"] == 1, packed(r * (1 - beta), identity)).otherwise(_let(r, heavier))


def fingerprint(text: Column) -> Column:
    """``SAMPLES`` samples, one for each bin, as numbers below 65536; -1 for a bin without terms."""
    nothing = F.array(*(F.lit((b << 56) + (1 << 56) - 1) for b in range(SAMPLES)))
    ordered = F.sort_array(F.concat(F.transform(_weighted(_terms(text)), _sample), nothing))

    def first_of_bins(packed: Column) -> Column:
        own = F.filter(packed, lambda p, i: ~F.shiftright(p, 56).eqNullSafe(F.shiftright(F.get(packed, i - 1), 56)))
        return F.transform(own, lambda p: F.when(p.bitwiseAND(F.lit((1 << 56) - 1)) == (1 << 56) - 1, F.lit(-1)).otherwise(p.bitwiseAND(F.lit(0xFFFF)).cast("int")))

    return _let(ordered, first_of_bins)


def written(samples: Column) -> Column:
    """A fingerprint as text: four hexadecimal digits for each sample, dashes where there is none."""
    return F.array_join(F.transform(samples, lambda s: F.when(s < 0, F.lit("----")).otherwise(F.lpad(F.lower(F.hex(s)), 4, "0"))), "")


def likeness(one: str, other: str) -> Column:
    """Share of equal samples among the bins that either text fills; 1 for two texts without terms."""
    pairs = F.zip_with(one, other, lambda a, b: F.when((a < 0) & (b < 0), F.lit(None)).otherwise(F.when(a == b, 1).otherwise(0)))
    return _let(F.array_compact(pairs), lambda p: F.when(F.size(p) == 0, F.lit(1.0)).otherwise(F.size(F.filter(p, lambda x: x == 1)) / F.size(p)))


def with_next(docs: DataFrame) -> DataFrame:
    """Adds ``next_text`` and ``next_samples`` of the document with the next higher doc_id; after the last comes the first.

    Ids are cut into cells of ``CELL`` numbers, which bounds what is sorted together, and each cell also
    gets the first document of the next one. Null ids come first; equal ids are ordered by text.
    """
    placed = docs.select(F.floor(F.coalesce("doc_id", F.lit(-1 << 62)) / CELL).alias("cell"), "doc_id", "text")
    first = placed.groupBy("cell").agg(F.min(F.struct("doc_id", "text")).alias("first"))
    # one number for each cell
    order = Window.orderBy("cell")
    before = placed.select("cell").distinct().select("cell", F.coalesce(F.lag("cell").over(order), F.max("cell").over(Window.partitionBy())).alias("before"))
    extra = first.join(before, "cell").select(F.col("before").alias("cell"), F.lit(None).cast("long").alias("doc_id"), "first.text", F.lit(True).alias("extra"))
    both = placed.withColumn("extra", F.lit(False)).unionByName(extra).withColumn("samples", fingerprint(F.col("text")))
    along = Window.partitionBy("cell").orderBy("extra", "doc_id", "text")
    return both.withColumns({"next_text": F.lead("text").over(along), "next_samples": F.lead("samples").over(along)}).where(~F.col("extra")).drop("cell", "extra")


def fingerprints(docs: DataFrame) -> DataFrame:
    """Per document: its fingerprint, that of an edited text, and how like its own it and the next document's are.

    In the edited text the last half of the characters gives way to the beginning of the next document.
    A null text is empty; a text without words has no samples. Repeated rows are fingerprinted each;
    other columns are ignored.
    """
    own = with_next(docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")))
    n, half = F.length("text"), F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    changed = own.select("doc_id", n.cast("long").alias("n_chars"), edited.alias("edited"), "samples", "next_samples")
    both = changed.select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"), "samples", "next_samples", fingerprint(F.col("edited")).alias("edited_samples"))
    return both.select("doc_id", "n_chars", "edited_sha256", written(F.col("samples")).alias("fingerprint"), written(F.col("edited_samples")).alias("edited_fingerprint"),
                       likeness("samples", "edited_samples").alias("near_edited"), likeness("samples", "next_samples").alias("near_next"))


def fingerprints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents."""
    return fingerprints(read_documents(spark, data_dir))
