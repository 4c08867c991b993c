"""Stored tables that change together or not at all.

A load writes its tables into a folder of their own. One row in the list of loads then makes them current, so
readers see all tables of one load, and a load that fails leaves the ones before it in place.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOADS = "number long, folder string"


def _current(spark: SparkSession, store: str) -> tuple[int, str] | None:
    try:
        last = spark.read.schema(LOADS).parquet(f"{store}/loads").agg(F.max(F.struct("number", "folder")).alias("last")).first()["last"]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return last and tuple(last)


def replace_tables(spark: SparkSession, store: str, frames: dict[str, DataFrame]) -> None:
    """Store ``frames`` by name and make them the current tables, once all of them are written."""
    folder, last = uuid.uuid4().hex, _current(spark, store)
    for name, df in frames.items():
        df.write.parquet(f"{store}/{folder}/{name}")
    # one file, which appears whole
    spark.createDataFrame([((last[0] if last else 0) + 1, folder)], LOADS).coalesce(1).write.mode("append").parquet(f"{store}/loads")


def stored_table(spark: SparkSession, store: str, name: str) -> DataFrame:
    """The current table ``name`` of a store."""
    last = _current(spark, store)
    if last is None:
        raise LookupError(f"nothing has been loaded into {store}")
    return spark.read.parquet(f"{store}/{last[1]}/{name}")
