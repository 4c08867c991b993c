"""Bounded-memory summaries: heavy hitters and uniform per-group samples."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _misra_gries(batches, key: str, capacity: int):
    """Misra-Gries summary of one partition, fed batch by batch.

    Each Arrow batch is counted with a vectorised value_counts and merged into
    the running counters; when more than ``capacity`` counters exist, the
    (capacity+1)-th largest count is subtracted from all and non-positive
    counters are dropped. Memory stays at ``capacity`` counters plus one batch.
    """
    summary = pd.Series(dtype="int64")
    for pdf in batches:
        counts = pdf[key].value_counts()
        summary = summary.add(counts, fill_value=0).astype("int64")
        if len(summary) > capacity:
            cut = summary.nlargest(capacity + 1).iloc[-1]
            summary = summary[summary > cut] - cut
    yield pd.DataFrame({key: summary.index.astype(str), "n": summary.values.astype("int64")})


def heavy_hitters(df: DataFrame, key: str, phi: float, eps: float) -> DataFrame:
    """Keys holding at least ``phi`` of the rows, with counts within ``eps * N``.

    Per-partition Misra-Gries summaries with ``ceil(1/eps) - 1`` counters are
    merged by a distributed sum and one more prune (mergeable summaries, Agarwal
    et al. 2012): each estimate undercounts by at most eps * N. Reporting
    estimates >= (phi - eps) * N finds every key with phi * N rows and none
    with fewer than (phi - eps) * N.
    """
    capacity = max(1, math.ceil(1.0 / eps) - 1)
    rows = df.where(F.col(key).isNotNull()).select(key)
    n_rows = rows.count()
    partial = rows.mapInPandas(lambda it: _misra_gries(it, key, capacity), f"{key} string, n long")
    merged = partial.groupBy(key).agg(F.sum("n").alias("n"))
    kth = merged.orderBy(F.desc("n")).limit(capacity + 1).agg(F.min("n"), F.count(F.lit(1))).first()
    cut = int(kth[0]) if kth[1] > capacity else 0
    estimates = merged.select(key, (F.col("n") - F.lit(cut)).cast("double").alias("estimate"))
    return estimates.where(F.col("estimate") >= (phi - eps) * n_rows)


def uniform_key(seed: int, column: str) -> F.Column:
    """A seeded pseudo-random number in [0, 1) per value of ``column``."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(column)), F.lit(1 << 53)).cast("double") / float(1 << 53)


def sample_per_group(df: DataFrame, group: str, row_id: str, m: int, seed: int,
                     oversample: float = 3.0) -> DataFrame:
    """``min(m, r)`` rows of each group chosen uniformly without replacement:
    the m rows with the smallest seeded key.

    No group is sorted whole. Rows whose key is below ``oversample * m / r``
    are kept first (about 3m per group, however large the group); only groups
    where that kept fewer than ``min(m, r)`` rows, which is rare, are redone
    over all their rows. The m smallest keys are always among the kept rows,
    so the sample is exact.
    """
    keyed = df.select(group, row_id, uniform_key(seed, row_id).alias("_u"))
    sizes = keyed.groupBy(group).agg(F.count(F.lit(1)).alias("_r"))
    cut = F.least(F.lit(1.0), F.lit(oversample * m) / F.col("_r"))
    kept = keyed.join(sizes, group).where(F.col("_u") < cut)
    short = (kept.groupBy(group).agg(F.count(F.lit(1)).alias("_k"))
             .join(sizes, group, "right").where(F.coalesce("_k", F.lit(0)) < F.least(F.lit(m), F.col("_r")))
             .select(group))
    redo = keyed.join(short, group, "left_semi")
    pool = kept.drop("_r").join(short, group, "left_anti").unionByName(redo)
    w = Window.partitionBy(group).orderBy("_u", row_id)
    return pool.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= m).select(group, row_id)
