"""Reading the document tables and telling their rows apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Columns of a documents table, in order.
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

ROW_KEY = ["_id", "_hash"]


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "documents")


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def with_row_key(docs: DataFrame) -> DataFrame:
    """Adds ``_id`` and ``_hash``, which join results back to a document.

    Ids may be missing or repeated, so the text's hash is part of the key.
    Rows that agree in both are the same document twice and get the same result.
    """
    return docs.withColumns({"_id": F.coalesce("doc_id", F.lit(-1)), "_hash": F.xxhash64(text_or_empty())})


def own_columns(docs: DataFrame) -> list[str]:
    """The columns of ``docs``, without any whose name the row key takes."""
    return [c for c in docs.columns if c not in ROW_KEY]
