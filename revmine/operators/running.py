"""Running totals by key and time that no busy key gathers in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Seconds that one task looks at together for a key.
SPAN = 86_400


def sums_before(rows: DataFrame, keys: dict[str, str], values: dict[str, Column], at: str = "at", span: int = SPAN) -> DataFrame:
    """``rows`` with, for each name and key column of ``keys``, the sums of ``values`` over the rows of the same key at a smaller ``at``.

    The sums are named ``<name>_<value>``, and are 0 where there is no such row or the key is null. ``at`` is a whole number.
    Time is cut into spans: a window adds up the rows within a key's span, and the totals of its earlier
    spans, one row each, are joined to them. So a key with a tenth of all rows is as many groups as it has spans.
    """
    slot, found = F.floor(F.col(at) / span), rows
    for name, key in keys.items():
        totals = rows.where(F.col(key).isNotNull()).groupBy(key, slot.alias("_slot")).agg(*(F.sum(v).alias(f"_{n}") for n, v in values.items()))
        earlier = Window.partitionBy(key).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
        before = totals.select(key, "_slot", *(F.sum(f"_{n}").over(earlier).alias(f"_before_{n}") for n in values))
        within = Window.partitionBy(key, "_slot").orderBy(at).rangeBetween(Window.unboundedPreceding, -1)
        placed = found.withColumn("_slot", slot).select("*", *(F.sum(v).over(within).alias(f"_within_{n}") for n, v in values.items()))
        total = lambda n: F.when(F.col(key).isNull(), 0).otherwise(F.coalesce(f"_before_{n}", F.lit(0)) + F.coalesce(f"_within_{n}", F.lit(0)))
        found = placed.join(before, [key, "_slot"], "left").select(*found.columns, *(total(n).alias(f"{name}_{n}") for n in values))
    return found
