"""Drops lines that unrelated documents share, such as notices and captions.

Lines are parsed like log messages, by a tree of fixed depth: the number of words,
then the leading words, then the closing ones. Words with digits, and all words
between the ends, are variable fields. What reaches the same leaf is one template.
A line of ``LONG`` words or more is also a template as a whole, with only its
numbers as fields: two texts hardly ever agree in so many words by chance, so
two unrelated documents are enough to make it boilerplate.

A template is boilerplate if some documents that hold it are unrelated to each
other, however many more hold it. Copies of one document also share their lines,
so each text has a sketch, the smallest hashes of its runs of words: copies have
most of them in common, even if edited, and other texts hardly any.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revmine.llm.corpus import DOCUMENT_COLUMNS, ROW_KEY, read_documents, text_or_empty, with_row_key
from revmine.session import materialize

#: Words that lead and close a template.
LEADING, CLOSING = 3, 2
#: Unrelated documents that make a template boilerplate.
LEAST_DOCUMENTS = 4
#: Words from which a line is also compared whole, and unrelated documents that such a line needs.
LONG, LEAST_OF_LONG = 50, 2
#: Words in a run, and hashes in a sketch; two texts are related if they share half of a sketch.
RUN, SKETCH = 5, 32
#: Sketches that are compared in one group; a common template's documents are spread over many.
GROUP = 1000


def templates(line: Column) -> Column:
    """The leaf that a line reaches and, of a long line, the hash of it all; without words, nothing."""
    words = F.filter(F.split(line, r"\s+"), lambda w: w != "")
    field = lambda w: F.when(w.rlike("[0-9]"), F.lit("*")).otherwise(w)

    def leaves(w: Column) -> Column:
        ends = [*(F.get(w, F.lit(i)) for i in range(LEADING)), *(F.get(w, F.size(w) - i) for i in range(1, CLOSING + 1))]
        # a line of numbers only has no fixed words: it is its own template
        fixed = F.coalesce(*(F.when(~e.rlike("[0-9]"), F.lit(True)) for e in ends))
        leaf = F.when(fixed, F.xxhash64(F.size(w), *map(field, ends))).otherwise(F.xxhash64(w))
        return F.when(F.size(w) >= LONG, F.array(leaf, F.xxhash64(F.regexp_replace(F.array_join(w, " "), "[0-9]+", "*")))).when(F.size(w) > 0, F.array(leaf))

    return F.get(F.transform(F.array(words), leaves), F.lit(0))


def _sketch(text: Column) -> Column:
    """The smallest hashes of a text's runs of words."""
    runs = lambda words: F.transform(words, lambda w, i: F.hash(w, *(F.get(words, i + k) for k in range(1, RUN))))
    return F.get(F.transform(F.array(F.split(text, r"\s+")), lambda words: F.slice(F.sort_array(F.array_distinct(runs(words))), 1, SKETCH)), F.lit(0))


def _unrelated(sketches: Column) -> Column:
    """Sketches of which no two are related, ``LEAST_DOCUMENTS`` at most; each of the others is related to one if there are fewer."""
    related = lambda a, b: 2 * F.size(F.array_intersect(a, b)) >= F.least(F.size(a), F.size(b))
    return F.aggregate(F.sort_array(sketches), F.array().cast("array<array<int>>"), lambda kept, s: F.when(
        (F.size(kept) >= LEAST_DOCUMENTS) | F.exists(kept, lambda k: related(k, s)), kept).otherwise(F.concat(kept, F.array(s))))


def template_lines(docs: DataFrame) -> DataFrame:
    """(``_id``, ``_hash``, line, whole, template) for each line with words, twice for a long one; ``docs`` has row keys."""
    # the text itself must not be carried along with each of its lines
    parsed = docs.select(*ROW_KEY, F.transform(F.split(text_or_empty(), "\n"), templates).alias("lines"))
    return parsed.select(*ROW_KEY, F.posexplode("lines").alias("line", "templates")).select(
        *ROW_KEY, "line", F.posexplode("templates").alias("whole", "template"))


def boilerplate(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """The templates of ``lines`` that recur in unrelated documents."""
    texts = lines.select("template", "whole", "_hash").distinct()
    least = F.when(F.col("whole") == 1, LEAST_OF_LONG).otherwise(LEAST_DOCUMENTS)
    recurring = texts.groupBy("template", "whole").agg(F.count(F.lit(1)).alias("texts")).where(F.col("texts") >= least)
    sketches = docs.select("_hash", _sketch(text_or_empty()).alias("sketch")).dropDuplicates(["_hash"])
    held = texts.join(recurring, ["template", "whole"]).join(sketches, "_hash")
    part = F.pmod("_hash", F.ceil(F.col("texts") / F.lit(GROUP))).alias("part")
    parts = held.groupBy("template", "whole", part).agg(_unrelated(F.collect_list("sketch")).alias("sketches"))
    return parts.groupBy("template", "whole").agg(_unrelated(F.flatten(F.collect_list("sketches"))).alias("sketches")).where(
        F.size("sketches") >= least).select("template", "whole")


def _without(lines: Column, gone: Column) -> Column:
    """``lines`` without those whose numbers are in the sorted list ``gone``: the stretches between them, put together."""
    stretch = lambda after, i: F.slice(lines, F.coalesce(F.get(gone, i - 1), F.lit(-1)) + 2, after - F.coalesce(F.get(gone, i - 1), F.lit(-1)) - 1)
    return F.flatten(F.transform(F.concat(gone, F.array(F.size(lines))), stretch))


def without_boilerplate(docs: DataFrame) -> DataFrame:
    """``docs`` without boilerplate lines, with ``n_chars`` of what is left and ``n_dropped`` lines.

    Every document stays, if need be with an empty text. A null text stays null, and lines without words
    stay where they are. Columns besides those of a documents table are left out.
    """
    keyed = with_row_key(docs.select(*DOCUMENT_COLUMNS))
    # read twice below: a few numbers for each line, instead of parsing all texts again
    lines = materialize(template_lines(keyed))
    gone = lines.join(boilerplate(keyed, lines), ["template", "whole"]).groupBy(*ROW_KEY).agg(F.sort_array(F.collect_set("line")).alias("gone"))
    kept = F.when(F.col("gone").isNull(), F.col("text")).otherwise(
        F.get(F.transform(F.array(F.split("text", "\n")), lambda lines: F.array_join(_without(lines, F.col("gone")), "\n")), F.lit(0)))
    return keyed.join(gone, ROW_KEY, "left").withColumn("text", kept).select(
        "doc_id", "text", "lang", "source", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"), F.coalesce(F.size("gone"), F.lit(0)).alias("n_dropped"))


def without_boilerplate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that unrelated documents share."""
    return without_boilerplate(read_documents(spark, data_dir))
