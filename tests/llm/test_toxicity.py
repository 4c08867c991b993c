"""Tagging of toxic words against brute force, and odd rows. Words and labels are made up for the tests."""

import numpy as np
from pyspark.sql import functions as F

from revmine.llm import toxicity


def by_hand(evidence, moves):
    """Probabilities of one text, word by word in plain forward and backward sums."""
    weights = [np.array([1.0, np.exp(e)]) for e in evidence]
    ahead, back = [weights[0] / weights[0].sum()], [np.ones(2)]
    for w in weights[1:]:
        step = (ahead[-1] @ moves) * w
        ahead.append(step / step.sum())
    for w in weights[:0:-1]:
        step = moves @ (w * back[-1])
        back.append(step / step.sum())
    both = [a * b for a, b in zip(ahead, back[::-1])]
    return [b[1] / b.sum() for b in both]


def test_every_word_is_judged_by_its_whole_text():
    numbers = np.random.default_rng(3)
    sizes = [200, 1, 64, 65, 128, 3, 1000]
    row = np.repeat([0, 1, 3, 4, 5, 6, 9], sizes)
    evidence = numbers.normal(-1, 3, len(row))
    # labels that tend to last carry far, also beyond a stretch
    for moves in (np.array([[1.0, 0.02], [0.03, 1.0]]), np.array([[1.0, 0.5], [0.2, 0.7]])):
        found = toxicity.toxic_words(evidence, row, moves)
        expected = np.concatenate([by_hand(evidence[row == r], moves) for r in np.unique(row)])
        assert np.abs(found - expected).max() < 1e-9
    assert len(toxicity.toxic_words(np.zeros(0), np.zeros(0, int), np.ones((2, 2)))) == 0


def test_labels_far_from_any_evidence_follow_from_the_other_end():
    """Labels that never change: one telling word decides 300 others."""
    evidence = np.zeros(301)
    evidence[-1] = 5.0
    found = toxicity.toxic_words(evidence, np.zeros(301, int), np.array([[1.0, 1e-12], [1e-12, 1.0]]))
    assert np.allclose(found, 1 / (1 + np.exp(-5)), atol=1e-6)


def test_odd_rows_are_scored_each(spark):
    clean, insult = "the garden was quiet and the tea was warm", "you zorgish blatherer"
    rows = [(i, f"{clean} {i} {insult if i % 2 else clean}", "x") for i in range(200)]
    labels = spark.createDataFrame([*((i, i % 2) for i in range(200)), (None, 1), (5, None)], "doc_id long, toxic int")
    odd = [(900, None, "x"), (901, "", "x"), (902, f"{clean} " * 20_000 + insult, "x"), (None, insult, None), rows[1], (903, " \n", "x")]
    docs = spark.createDataFrame([*rows, *odd], "doc_id long, text string, score string")
    found = toxicity.score(docs.repartition(3), toxicity.fit(docs, labels)).select("doc_id", "score", F.size("spans").alias("n"))
    scores = [tuple(r) for r in found.collect()]
    assert len(scores) == 206 and all(0 <= s <= 1 for _, s, _ in scores)
    known = {d: (s, n) for d, s, n in scores}
    assert known[900] == known[901] == known[903] and known[900][1] == 0
    assert known[902][1] == 1 and known[None][0] > 0.5
    assert all((known[i][0] > 0.5) == (i % 2 == 1) for i in range(200))
