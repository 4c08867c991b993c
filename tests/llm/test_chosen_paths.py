"""Near duplicates by trees of min-hashes against a comparison of all pairs; the texts are made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from revmine.llm import chosen_paths


def shingles(text, n=4):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i:i + n]) for i in range(max(1, len(found) - n + 1))} if found else set()


def by_hand(rows):
    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and group[i] != group[j] and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    lowest = {g: min((d for (d, _), h in zip(rows, group) if h == g and d is not None), default=None) for g in group}
    return Counter((d, len(s), lowest[g], d == lowest[g]) for (d, _), s, g in zip(rows, sets, group))


def words(numbers, n):
    return ["".join(numbers.choices("abcdefgh", k=4)) for _ in range(n)]


def edited(numbers, base, times):
    text = list(base)
    for _ in range(times):
        text[numbers.randrange(len(text))] = "changed"
    return text


@pytest.fixture(scope="module")
def rows():
    numbers = random.Random(2)
    base, form = words(numbers, 150), words(numbers, 60)
    texts = [edited(numbers, base, numbers.randrange(5)) for _ in range(60)]
    texts += [edited(numbers, form, 1) + words(numbers, 40) for _ in range(40)]
    texts += [words(numbers, 50) for _ in range(20)] + [words(numbers, 30_000)] * 2
    rows = [(i + 10, " ".join(t)) for i, t in enumerate(texts)]
    odd = ["One two", "one TWO", "one two three", "", None, " \n\t ", "é ü ñ ç", "é ü ñ ç ß"]
    return [*rows, *((i + 500, t) for i, t in enumerate(odd)), rows[0], (None, rows[1][1]), (None, "no id at all"), (3, rows[2][1] + " end")]


@pytest.mark.parametrize("small", [250, 8])
def test_groups_equal_those_of_all_pairs(spark, rows, monkeypatch, small):
    monkeypatch.setattr(chosen_paths, "SMALL", small)
    docs = spark.createDataFrame([(*r, "own", 1) for r in rows], "doc_id long, text string, _hash string, set_id int").repartition(3)
    found = chosen_paths.near_duplicates(docs).select("doc_id", "n_shingles", "component_id", "kept").collect()
    assert Counter(map(tuple, found)) == by_hand(rows)


def test_one_of_each_group_stays(spark, rows):
    docs = spark.createDataFrame(rows[:100], "doc_id long, text string")
    kept = chosen_paths.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {d for d, _, _, own in by_hand(rows[:100]) if own}
    assert chosen_paths.near_duplicates(docs.limit(0)).count() == 0


def test_sketches_tell_similarity():
    numbers = np.random.default_rng(4)
    one = np.unique(numbers.integers(0, 1 << 63, 900, dtype=np.uint64))
    other = np.unique(np.r_[one[:800], numbers.integers(0, 1 << 63, 100, dtype=np.uint64)])
    least = chosen_paths.min_hashes(np.r_[one, other], np.array([0, len(one)]))
    assert abs((least[0] == least[1]).mean() - 0.8) < 0.15
