"""Best inner products against scoring every pair, and recommendations on made-up ratings."""

import random

import numpy as np

from revmine.operators import best_products as module


def test_best_products_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(module, "HELD", 150)
    monkeypatch.setattr(module, "STEP", 20)
    draw = np.random.default_rng(4)
    items = draw.normal(size=(400, 6)) * draw.gamma(1, 1, (400, 1))
    items[50:60] = items[40:50]  # ties
    users, seen = draw.normal(size=(30, 6)), [sorted(draw.choice(400, n, replace=False).tolist()) for n in [0, 395, 400, *[20] * 27]]
    users[5] = 0
    found = module.best_products(
        spark.createDataFrame([(i, u.tolist(), s) for i, (u, s) in enumerate(zip(users, seen))], "uid long, features array<double>, seen array<long>"),
        spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(items)], "iid long, features array<double>"), 10).collect()
    for i, u in enumerate(users):
        left = [(-round(float(u @ v), 9), j) for j, v in enumerate(items) if j not in seen[i]]
        assert sorted((-round(r.score, 9), r.iid) for r in found if r.uid == i) == sorted(left)[:10]
