"""Cleans, deduplicates and mixes a documents table, stage by stage.

Each stage takes the documents that the stage before it kept. ``run`` writes every
stage's result as a table in the shared checkpoint folder and reads it again, so a
lost executor never costs more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revmine.llm import decontamination, line_templates, mixing, ngram_join, toxicity
from revmine.llm.corpus import DOCUMENT_COLUMNS, read, read_documents
from revmine.session import work_dir

#: Score from which a document is rejected as toxic.
TOXIC = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without those that a model, trained on the labelled ones, finds toxic."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    model = toxicity.fit(docs, read(spark, data_dir, "labels"))
    return toxicity.score(docs, model, DOCUMENT_COLUMNS).where(F.col("score") < TOXIC).select(*DOCUMENT_COLUMNS)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that unrelated ones share."""
    return line_templates.without_boilerplate(docs).select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return ngram_join.one_of_each_group(docs).select(*DOCUMENT_COLUMNS)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return decontamination.without_leaks(docs, read(spark, data_dir, "benchmark")).select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them; ``copy`` numbers each one's copies."""
    return mixing.mixture(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training corpus made from ``documents``, with ``labels`` and ``benchmark`` of the same folder."""
    docs, folder = read_documents(spark, data_dir), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
