"""Exact set-similarity join (Jaccard) by prefix filtering.

Two sets with Jaccard >= t share at least ``ceil(t * |A|)`` members, so if
every set lists its members in one global order, rarest first, two similar
sets must share a member among their first ``|A| - ceil(t * |A|) + 1``
(Chaudhuri et al. 2006; Bayardo et al. 2007). Candidate pairs come only from
those prefix members, and the most common members, the ones that would pair
up everything, sit at the end of every set and so rarely join at all.
Candidates are then verified exactly by counting shared members with joins.
Nothing is compared all-against-all.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revmine.session import materialize


#: Slices of the members of one set that are equally frequent.
SLICES = 64


def jaccard_join(members: DataFrame, threshold: float, min_overlap: int = 1,
                 min_size: int = 1) -> DataFrame:
    """Pairs of sets (``set_a < set_b``) with Jaccard >= ``threshold`` and at
    least ``min_overlap`` shared members.

    ``members``: distinct ``(set_id, token)`` rows. Returns ``set_a, set_b,
    n_common, jaccard``.
    """
    members = materialize(members.select("set_id", "token"))
    sizes = members.groupBy("set_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= max(min_size, min_overlap))
    m = members.join(sizes, "set_id")
    freq = m.groupBy("token").agg(F.count(F.lit(1)).alias("_f"))
    # a set's order is numbered slice by slice, so that a very large set is spread over tasks
    ordered = m.join(freq, "token").withColumn("_slice", F.pmod(F.xxhash64("token"), F.lit(SLICES)))
    part = ["set_id", "_f", "_slice"]
    earlier = Window.partitionBy("set_id").orderBy("_f", "_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = ordered.groupBy(*part).agg(F.count(F.lit(1)).alias("_size")).select(
        *part, F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    ranked = ordered.join(slices, part).withColumn(
        "_pos", F.col("_before") + F.row_number().over(Window.partitionBy(*part).orderBy("token")))
    need = F.greatest(F.ceil(F.col("_n") * F.lit(threshold) - F.lit(1e-9)), F.lit(min_overlap))
    prefix = ranked.where(F.col("_pos") <= F.col("_n") - need + 1).select("set_id", "token", "_n")
    a = prefix.select(F.col("set_id").alias("set_a"), "token", F.col("_n").alias("_na"))
    b = prefix.select(F.col("set_id").alias("set_b"), "token", F.col("_n").alias("_nb"))
    candidates = (
        a.join(b, "token")
        .where((F.col("set_a") < F.col("set_b"))
               & (F.col("_nb") >= F.col("_na") * threshold - 1e-9)
               & (F.col("_na") >= F.col("_nb") * threshold - 1e-9))
        .select("set_a", "set_b", "_na", "_nb").distinct()
    )
    tokens_a = members.select(F.col("set_id").alias("set_a"), "token")
    tokens_b = members.select(F.col("set_id").alias("set_b"), "token")
    shared = (candidates.join(tokens_a, "set_a").join(tokens_b, ["set_b", "token"])
              .groupBy("set_a", "set_b", "_na", "_nb").agg(F.count(F.lit(1)).alias("n_common")))
    jac = F.col("n_common") / (F.col("_na") + F.col("_nb") - F.col("n_common"))
    return shared.select("set_a", "set_b", "n_common", jac.alias("jaccard")).where(
        (F.col("jaccard") >= threshold - 1e-12) & (F.col("n_common") >= min_overlap))


#: Min-hashes that two sets must share in one band to be compared.
BAND_ROWS = 5
#: How likely two sets right at the threshold may miss every band.
MISS = 1e-11


def _with_bands(batches: Iterator[pa.RecordBatch], bands_each: int) -> Iterator[pa.RecordBatch]:
    """(kind, n, bands) for each (kind, tokens): one hash for each band of min-hashes."""
    every = np.random.default_rng(11).integers(1, 1 << 32, (bands_each, BAND_ROWS, 2), dtype=np.uint64).astype(np.uint32) | np.uint32(1)
    for batch in batches:
        tokens = batch.column("tokens")
        at = tokens.offsets.to_numpy()
        if len(at) < 2:
            continue
        small = (tokens.values.to_numpy(zero_copy_only=False)[at[0]:at[-1]].view(np.uint64) >> np.uint64(32)).astype(np.uint32)
        bands = np.empty((len(at) - 1, bands_each), np.uint64)
        for b, factors in enumerate(every):
            total = np.full(len(at) - 1, b + 1, np.uint64)
            for times, plus in factors:
                h = small * times + plus
                h = (h ^ (h >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
                total = (total ^ np.minimum.reduceat(h, at[:-1] - at[0])) * np.uint64(0x9E3779B97F4A7C15)
                total ^= total >> np.uint64(29)
            bands[:, b] = total
        offsets = pa.array(np.arange(len(at)) * bands_each, pa.int32())
        yield pa.RecordBatch.from_arrays(
            [batch.column("kind"), pa.array(np.diff(at).astype(np.int32)), pa.ListArray.from_arrays(offsets, pa.array(bands.ravel().view(np.int64)))],
            ["kind", "n", "bands"])


def near_equal_sets(sets: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of sets (``set_a < set_b``) with Jaccard >= ``threshold``, for sets whose members are all common.

    ``sets``: set_id and ``tokens``, an array of distinct 64-bit hashes; empty sets pair with nothing. Where every
    member is in many sets, one shared member says little, so sets meet only if they agree in a band of min-hashes.
    There are so many bands that a pair at the threshold misses all of them with a probability of ``MISS``: 64 at 0.8,
    and far more at low thresholds. Pairs that meet are compared on their whole sets. Equal sets are compared once, and their ids put in at the end.
    """
    members = materialize(sets.select("set_id", F.sort_array("tokens").alias("tokens"))).where(F.size("tokens") > 0).select(
        "set_id", F.xxhash64("tokens").alias("kind"), "tokens")
    kinds = materialize(members.groupBy("kind").agg(F.first("tokens").alias("tokens"), F.count(F.lit(1)).alias("copies")))
    bands_each = math.ceil(math.log(MISS) / math.log1p(-threshold ** BAND_ROWS)) if threshold < 1 else 1
    banded = kinds.select("kind", "tokens").mapInArrow(lambda batches: _with_bands(batches, bands_each), "kind long, n int, bands array<long>").select("kind", "n", F.explode("bands").alias("band"))
    # few bands hold more than one kind: only those are kept, so that the join does not read and sort all bands twice
    shared = materialize(banded.withColumn("held", F.count(F.lit(1)).over(Window.partitionBy("band"))).where(F.col("held") > 1).drop("held"))
    a, b = (shared.select("band", F.col("kind").alias(f"kind_{x}"), F.col("n").alias(f"n_{x}")) for x in "ab")
    near = (F.col("n_b") >= F.col("n_a") * threshold - 1e-9) & (F.col("n_a") >= F.col("n_b") * threshold - 1e-9)
    met = materialize(a.join(b, "band").where((F.col("kind_a") < F.col("kind_b")) & near).select("kind_a", "kind_b").distinct())
    compared = kinds.join(met.select(F.explode(F.array("kind_a", "kind_b")).alias("kind")), "kind", "left_semi")
    tokens_a, tokens_b = (compared.select(F.col("kind").alias(f"kind_{x}"), F.col("tokens").alias(f"tokens_{x}")) for x in "ab")
    common = F.size(F.array_intersect("tokens_a", "tokens_b"))
    similar = met.join(tokens_a, "kind_a").join(tokens_b, "kind_b").select(
        "kind_a", "kind_b", (common / (F.size("tokens_a") + F.size("tokens_b") - common)).alias("jaccard")).where(F.col("jaccard") >= threshold - 1e-12)
    equal = kinds.where(F.col("copies") > 1).select(F.col("kind").alias("kind_a"), F.col("kind").alias("kind_b"), F.lit(1.0).alias("jaccard"))
    ids_a, ids_b = (members.select(F.col("kind").alias(f"kind_{x}"), F.col("set_id").alias(f"id_{x}")) for x in "ab")
    pairs = materialize(similar.unionByName(equal)).join(ids_a, "kind_a").join(ids_b, "kind_b").where(
        (F.col("kind_a") != F.col("kind_b")) | (F.col("id_a") < F.col("id_b")))
    return pairs.select(F.least("id_a", "id_b").alias("set_a"), F.greatest("id_a", "id_b").alias("set_b"), "jaccard")
