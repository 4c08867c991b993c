"""For each row of one table, the rows of another with the largest inner products, exact."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revmine.operators.ranking import global_rank
from revmine.session import materialize

#: Items that a task holds at a time, about 100 bytes each, and how many of them are multiplied at once.
HELD, STEP = 250_000, 2048
#: Users that are scored together.
USERS = 512


class Items:
    """Numbered vectors, longest first."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        length = np.linalg.norm(vectors, axis=1)
        order = np.lexsort((ids, -length))
        self.ids, self.vectors, self.length = ids[order], vectors[order], length[order]

    def improve(self, users: np.ndarray, seen: list[np.ndarray], ids: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best items of each user, with those that were known before (``ids`` and ``scores``, best first).

        No product is larger than the product of both lengths, so a user is done as soon as that is below the last of their best.
        """
        k, length = ids.shape[1], np.linalg.norm(users, axis=1)
        for first in range(0, len(self.ids), STEP):
            # rounding may lift a product a little above the bound
            rows = np.flatnonzero(length * self.length[first] * (1 + 1e-9) + 1e-12 >= scores[:, -1])
            if not len(rows):
                break
            own, products = self.ids[first:first + STEP], users[rows] @ self.vectors[first:first + STEP].T
            for row, found in zip(rows, products):
                near = np.flatnonzero(found >= scores[row, -1])
                near = near[~np.isin(own[near], seen[row])]
                both, points = np.r_[ids[row], own[near]], np.r_[scores[row], found[near]]
                best = np.lexsort((both, -points))[:k]
                ids[row], scores[row] = both[best], points[best]
        return ids, scores


def best_products(users: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """(uid, iid, score) of the ``k`` items (iid, features) with the largest product with each of ``users`` (uid, features, seen).

    Items listed in ``seen`` are left out; equal scores are ordered by iid. Items are taken ``HELD`` at a time, the
    longest first, so a task's memory does not grow with their number, and most users need only the first few.
    """
    length = F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x)
    ranked = global_rank(items.select("iid", F.col("features").cast("array<double>").alias("features")).withColumn("length", length), [F.desc("length"), F.asc("iid")], "place")
    ranked = materialize(ranked)
    state = users.select("uid", F.col("features").cast("array<double>").alias("features"), F.coalesce("seen", F.array().cast("array<long>")).cast("array<long>").alias("seen"),
                         F.array_repeat(F.lit(-1).cast("long"), k).alias("ids"), F.array_repeat(F.lit(float("-inf")), k).alias("scores"))
    count = ranked.count()
    for first in range(0, count, HELD):
        table = ranked.where(F.col("place").between(first + 1, first + HELD)).select("iid", "features").toArrow()
        width = len(table.column("features")[0])
        held = Items(table.column("iid").to_numpy().astype(np.int64), table.column("features").combine_chunks().flatten().to_numpy().reshape(-1, width))

        def improve(batches: Iterator[pa.RecordBatch], held: Items = held) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, USERS):
                    part = batch.slice(start, USERS)
                    flat = lambda c: part.column(c).flatten().to_numpy().reshape(part.num_rows, -1).copy()
                    seen = [np.array(s, np.int64) for s in part.column("seen").to_pylist()]
                    ids, scores = held.improve(flat("features"), seen, flat("ids"), flat("scores"))
                    listed = lambda values: pa.ListArray.from_arrays(pa.array(np.arange(part.num_rows + 1) * k, pa.int32()), pa.array(values.ravel()))
                    yield pa.RecordBatch.from_arrays([part.column("uid"), part.column("features"), part.column("seen"), listed(ids), listed(scores)], ["uid", "features", "seen", "ids", "scores"])

        state = state.mapInArrow(improve, "uid long, features array<double>, seen array<long>, ids array<long>, scores array<double>")
        if count > HELD:
            state = materialize(state)
    pairs = state.select("uid", F.explode(F.arrays_zip("ids", "scores")).alias("best")).where("best.ids >= 0")
    return pairs.select("uid", F.col("best.ids").alias("iid"), F.col("best.scores").alias("score"))
