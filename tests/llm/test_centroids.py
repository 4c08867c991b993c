"""Clusters in whole numbers against a search that compares every centroid."""

import hashlib
import math
import random

import numpy as np
import pytest

from revmine.llm import centroids


def by_hand(rows, k, rounds, dimensions, scale=64):
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows
            if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centres = [v for _, v in order[:k]]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    choose = lambda v: min((distance(v, c), n) for n, c in enumerate(centres))
    for _ in range(rounds):
        members = {}
        for _, v in kept:
            members.setdefault(choose(v)[1], []).append(v)
        for n, own in members.items():
            centres[n] = [sum(column) // len(own) for column in zip(*own)]
    found = [(i, *choose(v)[::-1]) for i, v in kept]
    own = {}
    for _, n, d in found:
        own[n] = own.get(n, 0) + d
    return [(i, n, d, own[n], sum(own.values()), hashlib.sha256(",".join(map(str, centres[n])).encode()).hexdigest()) for i, n, d in found]


@pytest.fixture(scope="module")
def rows():
    numbers = random.Random(5)
    middles = [[numbers.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    made = [(i, [m + numbers.gauss(0, 0.3) for m in numbers.choice(middles)]) for i in range(300)]
    odd = [(900, None), (901, []), (902, [1.0] * 5), (903, [1.0] * 5 + [None]), (904, [math.nan] * 6), (905, [math.inf] + [0.0] * 5),
           (906, [0.0] * 6), (906, [0.0] * 6), (907, [-0.0] * 6), (None, [0.5] * 6), made[0]]
    return made + odd


SCHEMA = "vec_id long, embedding array<double>, cluster string, distance string, label int"


@pytest.mark.parametrize("partitions", [1, 7])
def test_clusters_equal_those_of_a_full_search(spark, rows, partitions):
    table = spark.createDataFrame([(*r, "other", None, 1) for r in rows], SCHEMA).repartition(partitions)
    found = centroids.cluster(table, k=7, rounds=3, dimensions=6)
    key = lambda r: (r[0] is None, r)
    assert sorted(map(tuple, found.collect()), key=key) == sorted(by_hand(rows, 7, 3, 6), key=key)


def test_few_or_no_vectors(spark):
    two = spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 4.0])], "vec_id long, embedding array<double>")
    assert {r.distance for r in centroids.cluster(two, dimensions=2).collect()} == {0}
    assert centroids.cluster(two.limit(0), dimensions=2).count() == 0
    huge = spark.createDataFrame([(i, [s * 1e30, 0.0]) for i, s in enumerate((1, -1, 0))], two.schema)
    assert centroids.cluster(huge, k=1, dimensions=2).count() == 3


def test_bounds_skip_most_centroids_and_never_the_nearest():
    numbers = np.random.default_rng(1)
    middles = numbers.normal(0, 100, (40, 64))
    vectors = np.floor(middles[numbers.integers(0, 40, 3000)] + numbers.normal(0, 15, (3000, 64))).astype(np.int64)
    centres = vectors[:40]
    chosen, distance, compared = centroids.nearest(vectors, centres, centroids.rotation(vectors))
    every = ((vectors[:, None] - centres) ** 2).sum(2)
    assert (chosen == every.argmin(1)).all() and (distance == every.min(1)).all()
    assert compared < every.size / 4
