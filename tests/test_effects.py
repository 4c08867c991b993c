"""Adjusted ratings against a dense solution of the same equations, on made-up reviews."""

import random

import numpy as np

from revmine.plans.effects import reviewer_adjusted_ratings
from revmine.sources import tables


def test_effects_agree_with_a_dense_solution(spark):
    draw = random.Random(1)
    strict = {f"u{i}": draw.choice([-1, 0, 1]) for i in range(60)}
    good = {f"b{i}": draw.choice([2, 3, 4]) for i in range(25)}
    made = []
    for i in range(700):
        u, b = draw.choice([*strict]), draw.choice([*good] + ["b0"] * 15)
        made.append((f"r{i}", u, b, float(min(5, max(1, good[b] + strict[u] + draw.choice([0, 0, 1]))))))
    odd = [("x1", None, "b1", 5.0), ("x2", "u1", None, 5.0), ("x3", "u1", "b1", 6.0), ("x4", "u1", "b1", None), ("x5", "u1", "only odd", 0.0)]
    reviews = spark.createDataFrame([(i, u, b, s, 0, 0, 0, "", "") for i, u, b, s in made + odd + made[:50]], tables.REVIEWS)

    users, businesses = sorted({r[1] for r in made}), sorted({r[2] for r in made})
    a, stars = np.zeros((len(made), len(users) + len(businesses))), np.array([r[3] for r in made])
    for i, (_, u, b, _) in enumerate(made):
        a[i, businesses.index(b)] = a[i, len(businesses) + users.index(u)] = 1
    effects = np.linalg.solve(a.T @ a + 5 * np.eye(a.shape[1]), a.T @ (stars - stars.mean()))
    found = {r.business_id: r for r in reviewer_adjusted_ratings(reviews).collect()}
    assert sorted(found) == businesses
    for i, b in enumerate(businesses):
        own = [r[3] for r in made if r[2] == b]
        assert found[b].n_reviews == len(own) and abs(found[b].avg_stars - np.mean(own)) < 1e-9
        assert abs(found[b].adjusted_stars - stars.mean() - effects[i]) < 1e-6


def test_one_review_and_none(spark):
    one = spark.createDataFrame([("r", "u", "b", 4.0, 0, 0, 0, "", "")], tables.REVIEWS)
    assert [tuple(r) for r in reviewer_adjusted_ratings(one).collect()] == [("b", 1, 4.0, 4.0)]
    assert reviewer_adjusted_ratings(one.limit(0)).count() == 0
