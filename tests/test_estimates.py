"""Laws of the estimates, samples, similarity joins, graph jobs and models.
Inputs built here are made up for the tests."""

import itertools
import os
import random

import numpy as np
from pyspark.sql import functions as F

from revmine.functions import nfc_frame
from revmine.operators.similarity import jaccard_join, near_equal_sets
from revmine.operators.sketches import heavy_hitters, sample_per_group
from revmine.plans import approx, graph
from revmine.sources import tables


def test_heavy_hitters_guarantee(spark):
    keys = ["hot"] * 300 + ["warm"] * 40 + [f"k{i}" for i in range(660)]
    df = spark.createDataFrame([(k,) for k in keys], "business_id string").repartition(7)
    n = len(keys)
    phi, eps = 0.03, 0.01
    got = {r.business_id: r.estimate for r in heavy_hitters(df, "business_id", phi, eps).collect()}
    assert "hot" in got and "warm" in got
    assert abs(got["hot"] - 300) <= eps * n and abs(got["warm"] - 40) <= eps * n
    assert all(k in ("hot", "warm") for k in got)


def test_sample_per_group_laws(spark):
    data = [(f"g{g}", f"r{g}_{i}") for g in range(6) for i in range(g * 4)]
    df = spark.createDataFrame(data, "business_id string, review_id string")
    a = sample_per_group(df, "business_id", "review_id", 5, seed=1).collect()
    b = sample_per_group(df, "business_id", "review_id", 5, seed=1).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    counts = {}
    for r in a:
        counts[r.business_id] = counts.get(r.business_id, 0) + 1
    assert counts == {f"g{g}": min(5, g * 4) for g in range(1, 6)}
    assert len({r.review_id for r in a}) == len(a)


def test_jaccard_join_matches_brute_force(spark):
    sets = {"a": {1, 2, 3, 4}, "b": {1, 2, 3, 5}, "c": {1, 2, 3, 4, 5}, "d": {9}, "e": {9}, "f": {1, 9, 7}}
    df = spark.createDataFrame([(k, str(t)) for k, v in sets.items() for t in v], "set_id string, token string")
    for t in (0.3, 0.6, 0.8):
        got = {(r.set_a, r.set_b) for r in jaccard_join(df, t).collect()}
        want = {(x, y) for x, y in itertools.combinations(sorted(sets), 2)
                if len(sets[x] & sets[y]) / len(sets[x] | sets[y]) >= t}
        assert got == want


def test_near_equal_sets_match_brute_force(spark):
    draw = random.Random(3)
    sets = {}
    for family in range(12):
        core = draw.sample(range(400), 60)
        for copy in range(8):
            sets[f"{copy}-{family}"] = frozenset(core[copy * 2 % 14:] + draw.sample(range(400), copy // 2))
    sets |= {"same": sets["3-4"], "one": frozenset([7]), "another": frozenset([7]), "empty": frozenset(), "none": frozenset()}
    df = spark.createDataFrame([(k, [*v]) for k, v in sets.items()], "set_id string, tokens array<long>").select(
        "set_id", F.transform("tokens", lambda t: F.xxhash64(t)).alias("tokens"))
    want = {(x, y): len(sets[x] & sets[y]) / len(sets[x] | sets[y]) for x, y in itertools.combinations(sorted(sets), 2) if sets[x] | sets[y]}
    got = [(r.set_a, r.set_b, r.jaccard) for r in near_equal_sets(df, 0.8).collect()]
    assert sorted(got) == sorted((x, y, j) for (x, y), j in want.items() if j >= 0.8)
    assert len(got) > 50


def test_near_equal_sets_with_equal_sets_repeated_and_missing_ids(spark):
    ten = [*range(10)]
    rows = [("a", ten), ("b", ten), ("c", ten), ("c", ten), (None, ten), ("d", ten[:9]), ("e", None), ("f", [])]
    pairs = near_equal_sets(spark.createDataFrame(rows, "set_id string, tokens array<long>").select(
        "set_id", F.transform("tokens", lambda t: F.xxhash64(t)).alias("tokens")), 0.8)
    got = sorted((r.set_a, r.set_b, r.jaccard) for r in pairs.collect())
    equal = [("a", "b", 1.0), *[("a", "c", 1.0)] * 2, *[("b", "c", 1.0)] * 2]
    assert got == sorted(equal + [("a", "d", 0.9), ("b", "d", 0.9), *[("c", "d", 0.9)] * 2, ("d", "d", 0.9)])
    # equal and similar sets get their ids by the same joins: one scan for the pairs and one for each of their sides
    assert pairs._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") <= 3


def test_texts_are_split_once_for_all_shingles(spark):
    reviews = spark.createDataFrame([("r1", "Good food and good wine")], "review_id string, text string")
    runs = approx.review_shingles(reviews).select(F.explode("_sh"))
    assert runs._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1


def test_normalising_texts_reads_them_once(spark, scratch):
    # made-up texts, one of them with a letter and its accent apart
    texts = ["plain", "Cafe\u0301", "Caf\u00e9", "", None]
    spark.createDataFrame([*enumerate(texts)], "n int, text string").write.parquet(f"{scratch}/texts")
    normal = nfc_frame(spark.read.parquet(f"{scratch}/texts").distinct(), "text", "normal")
    assert [tuple(r) for r in normal.orderBy("n").collect()] == [
        (0, "plain", "plain"), (1, "Cafe\u0301", "Caf\u00e9"), (2, "Caf\u00e9", "Caf\u00e9"), (3, "", ""), (4, None, None)]
    assert normal._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1


def test_pagerank_matches_power_iteration(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("a", "c"), ("d", "c")]
    nodes = ["a", "b", "c", "d", "e"]
    n = len(nodes)
    idx = {v: i for i, v in enumerate(nodes)}
    out = {v: [d for s, d in edges if s == v] for v in nodes}
    r = np.full(n, 1.0 / n)
    for _ in range(500):
        new = np.full(n, (1 - 0.85) / n)
        dangling = sum(r[idx[v]] for v in nodes if not out[v])
        new += 0.85 * dangling / n
        for s, d in edges:
            new[idx[d]] += 0.85 * r[idx[s]] / len(out[s])
        r = new
    ndf = spark.createDataFrame([(v,) for v in nodes], "node string")
    edf = spark.createDataFrame(edges, "src string, dst string")
    got = {x.node: x.rank for x in graph.pagerank(ndf, edf).collect()}
    assert all(abs(got[v] - r[idx[v]]) < 1e-8 for v in nodes)


def test_components_on_small_graph(spark):
    users = spark.createDataFrame(
        [("u1", ["u2"]), ("u2", []), ("u3", ["u4", "ghost", "u3"]), ("u4", None), ("u5", ["u1"])],
        "user_id string, friends array<string>")
    got = {r.user_id: (r.component, r.component_size) for r in graph.friend_graph_components(users).collect()}
    assert got == {"u1": ("u1", 3), "u2": ("u1", 3), "u5": ("u1", 3), "u3": ("u3", 2), "u4": ("u3", 2)}


def test_hll_within_five_percent(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    est = approx.approx_distinct_reviewers_by_business_job(spark, d)
    exact = (tables.reviews(spark, d).where(F.col("user_id").isNotNull() & F.col("business_id").isNotNull())
             .groupBy("business_id").agg(F.count_distinct("user_id").alias("n")))
    worst = est.join(exact, "business_id").agg(F.max(F.abs(F.col("n_users_est") - F.col("n")) / F.col("n"))).first()[0]
    assert worst <= 0.05


def test_pagerank_rounds_carry_numbers_only(spark, monkeypatch):
    from revmine.plans import graph

    frames, store = [], graph.materialize
    monkeypatch.setattr(graph, "materialize", lambda df: frames.append(df) or store(df))
    graph.pagerank(spark.createDataFrame([("a",), ("b",)], "node string"), spark.createDataFrame([("a", "b")], "src string, dst string"), tol=0.1)
    rounds = [df for df in frames if "_old" in df.columns]
    assert rounds and all(kind in ("bigint", "double") for df in rounds for _, kind in df.dtypes)
