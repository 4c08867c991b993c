"""Apriori, SON and FP-growth agree with brute force on random baskets, and
their results have the laws of frequent itemsets."""

import random
from itertools import combinations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from revmine.operators import apriori
from revmine.operators.baskets import basket_members, build_baskets
from revmine.operators.closed import closed_frequent_itemsets
from revmine.plans.mining import sampled_frequent_itemsets
from revmine.session import materialize
from tests.helpers import counting_reads

baskets_strategy = st.lists(
    st.sets(st.sampled_from(["a", "b", "c", "d", "e", "f", "A", "10", "9"]), min_size=0, max_size=6),
    min_size=0, max_size=12)


def brute_force(baskets, support):
    counts = {}
    for b in baskets:
        for k in range(1, len(b) + 1):
            for combo in combinations(sorted(b), k):
                counts[combo] = counts.get(combo, 0) + 1
    return sorted((",".join(c), n) for c, n in counts.items() if n >= support)


def as_members(spark, baskets):
    rows = [(f"u{i}", item) for i, b in enumerate(baskets) for item in b]
    rows += rows[:3]  # repeated pairs count once
    df = spark.createDataFrame(rows, "user_id string, business_id string")
    return basket_members(df, "user_id", "business_id")


def got(df):
    return sorted((",".join(r["items"]), r["support"]) for r in df.collect())


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(baskets=baskets_strategy, support=st.integers(min_value=1, max_value=4))
def test_methods_agree_with_brute_force(spark, baskets, support):
    members = as_members(spark, baskets)
    want = brute_force(baskets, support)
    assert got(apriori.apriori(members, support)) == want
    chunks = min(support, 3)
    candidates, frequent = apriori.son(members, support, chunks)
    assert got(frequent) == want
    cand = {",".join(r["items"]) for r in candidates.collect()}
    assert {w for w, _ in want} <= cand
    assert got(apriori.fpgrowth(build_baskets(members), support)) == want


def test_downward_closed_and_chunk_invariant(spark):
    baskets = [{"a", "b", "c"}, {"a", "b"}, {"a", "c", "d"}, {"b", "c", "d"}, {"a", "b", "c", "d"}, {"d"}]
    members = as_members(spark, baskets)
    one = got(apriori.apriori(members, 2))
    names = {n for n, _ in one}
    for n in names:
        parts = n.split(",")
        for k in range(1, len(parts)):
            for sub in combinations(parts, k):
                assert ",".join(sub) in names
    for chunks in (1, 2):
        assert got(apriori.son(members, 2, chunks)[1]) == one


def test_both_passes_share_one_read_of_the_baskets(spark):
    baskets = [{"a", "b", "c"}, {"a", "b"}, {"b", "c"}, {"d"}]
    pairs, read = counting_reads(as_members(spark, baskets))
    assert got(apriori.son(pairs, 2, 2)[1]) == brute_force(baskets, 2)
    assert read.value == sum(map(len, baskets))


def test_empty_and_large_support(spark):
    members = as_members(spark, [{"a"}, {"a", "b"}])
    assert apriori.apriori(members, 5).count() == 0
    empty = members.limit(0)
    assert apriori.apriori(empty, 1).count() == 0
    assert apriori.fpgrowth(build_baskets(empty), 1).count() == 0


def test_large_basket_is_split(spark):
    big = [set(f"i{j:03d}" for j in range(40)), set(f"i{j:03d}" for j in range(0, 40, 2)), {"i000", "i001"}]
    members = as_members(spark, big)
    # a small split forces several salts per basket; the answer must not change
    split = got(apriori.apriori(members, 2, max_size=2, split=4))
    pairs = {}
    for b in big:
        for x in b:
            pairs[x] = pairs.get(x, 0) + 1
        for combo in combinations(sorted(b), 2):
            pairs[combo] = pairs.get(combo, 0) + 1
    want = sorted((k if isinstance(k, str) else ",".join(k), n) for k, n in pairs.items() if n >= 2)
    assert split == want


def test_baskets_with_very_much_in_common(spark):
    shared = {f"i{j:03d}" for j in range(64)}
    members = as_members(spark, [shared | {"x"}, shared | {"y"}, {"i000", "x"}])
    found = got(closed_frequent_itemsets(members, 2))
    assert found == sorted([("i000", 3), ("i000,x", 2), (",".join(sorted(shared)), 2)])


def test_next_candidates_have_all_subsets_but_are_new(spark):
    known = ["a", "b", "c", "d", "ab", "ac", "bc", "bd", "cd", "abd"]
    frequent = spark.createDataFrame([(list(k),) for k in known], "items array<string>")
    assert {"".join(r["items"]) for r in apriori.next_candidates(frequent).collect()} == {"abc", "bcd"}


def test_itemsets_of_a_sample_are_complete_or_say_so(spark):
    numbers = random.Random(4)
    baskets = [{x for x in "abcdefgh" if numbers.random() < (0.7 if x < "e" else 0.25)} or {"a"} for _ in range(120)]
    members, want = as_members(spark, baskets), brute_force(baskets, 24)
    proofs = set()
    for fraction, slack in ((0.6, 0.5), (0.2, 1.6)):
        found = sampled_frequent_itemsets(members, 0.2, fraction, slack=slack).collect()
        complete = {r["complete"] for r in found}
        assert len(complete) == 1 and set(got_rows(found)) <= set(want)
        if complete == {True}:
            assert got_rows(found) == want and all(r["in_sample"] for r in found)
        else:
            assert not all(r["in_sample"] for r in found)
        proofs |= complete
    assert proofs == {True, False}


def got_rows(found):
    return sorted((",".join(r["items"]), r["support"]) for r in found)


def test_pairs_alone_store_no_occurrences_of_pairs(spark, monkeypatch):
    stored = []

    def note(df):
        stored.append(df.columns)
        return materialize(df)

    monkeypatch.setattr(apriori, "materialize", note)
    members = as_members(spark, [{"a", "b", "c"}, {"a", "b"}, {"b", "c"}])
    assert got(apriori.apriori(members, 2, max_size=2)) == [("a", 2), ("a,b", 2), ("b", 3), ("b,c", 2), ("c", 2)]
    # rows that stand for an itemset in a basket carry numbers only, and the last level has none
    assert not [c for c in stored if "_basket" in c and "_set" in c]
    stored.clear()
    assert got(apriori.apriori(members, 2, max_size=3)) == [("a", 2), ("a,b", 2), ("b", 3), ("b,c", 2), ("c", 2)]
    assert [c for c in stored if "_basket" in c and "_set" in c] == [["_basket", "_set", "_last", "_fan"]]
