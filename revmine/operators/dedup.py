"""Removing repeated rows and reporting repeated keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_by_key(df: DataFrame, key: str | list[str], copies: bool = True) -> DataFrame:
    """Keep one row per key.

    With ``copies`` (rows with equal keys are identical), whole-row
    ``distinct`` is exact and plans as a hash aggregate with a map-side partial
    step, so copies collapse before the shuffle; keeping the first value of
    each string column instead would plan as a sort aggregate. Otherwise an
    arbitrary row per key is kept.
    """
    if copies:
        return df.distinct()
    keys = [key] if isinstance(key, str) else key
    return df.dropDuplicates(keys)


def duplicate_key_report(df: DataFrame, key: str) -> DataFrame:
    """Keys stored in more than one row: row count, distinct versions (nulls
    compare equal) and the sorted names of columns whose values differ.

    Whole rows are first collapsed to distinct versions with a map-side
    partial aggregate, so a key repeated many times as exact copies shuffles
    little. Conflicting columns come from a per-column distinct count over the
    versions of each repeated key.
    """
    value_cols = [c for c in df.columns if c != key]
    versions = (
        df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    )
    per_key = versions.groupBy(key).agg(
        F.sum("_copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_versions"),
        *[F.count_distinct(F.to_json(F.struct(F.col(c).alias("v")))).alias(f"_d_{c}") for c in value_cols],
    ).where(F.col("n_rows") > 1)
    conflict = F.array(*[F.when(F.col(f"_d_{c}") > 1, F.lit(c)) for c in value_cols])
    return per_key.select(
        key,
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.col("n_versions").cast("bigint").alias("n_versions"),
        F.array_sort(F.filter(conflict, lambda x: x.isNotNull())).alias("conflicting_columns"),
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
