"""Document jobs against brute force, on small rows made up for the tests.

The rows include null, empty and long texts, repeated rows, null and repeated ids
and a clashing extra column.
"""

import hashlib
import random
import re
import time
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from revmine.llm import (decontamination, fingerprints, line_templates, mixing, ngram_join, repeated_text,
                         site_quality, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _hash string"


def words(n, seed):
    numbers = random.Random(seed)
    return ["".join(numbers.choices("abcdefgh", k=4)) for _ in range(n)]


def sample_texts():
    base = words(120, 1)
    near = [*base[:60], "changed", *base[61:]]
    far = [*base[:40], *words(80, 2)]
    shared = " ".join(words(90, 3))
    return [" ".join(base), " ".join(near), " ".join(far), " ".join(base), f"start {shared} end", f"{shared} and {shared}", " ".join(words(4000, 4)),
            "One two", "one TWO", "é" * 450, "x" + "é" * 450, "", None, " \n\t ", "same line\nsame line\n" * 3]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", f"s{i % 3}" if i % 5 else None, len(t or ""), "extra") for i, t in enumerate(sample_texts())]
    return spark.createDataFrame([*rows, rows[0], (None, "no id at all", None, None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def word_set(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


@pytest.mark.parametrize("chunk", [4000, 1])
def test_near_duplicate_groups(docs, monkeypatch, chunk):
    monkeypatch.setattr(ngram_join, "CHUNK", chunk)
    rows = [(r.doc_id, word_set(r.text)) for r in docs.select("doc_id", "text").collect()]
    group = list(range(len(rows)))
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    lowest = {g: min((d for (d, _), h in zip(rows, group) if h == g and d is not None), default=None) for g in group}
    expected = Counter((d, len(s), lowest[g]) for (d, s), g in zip(rows, group))
    found = ngram_join.near_duplicate_groups(docs).select("doc_id", "n_shingles", "component_id").collect()
    assert Counter(map(tuple, found)) == expected


def test_no_task_gets_a_whole_block_of_half_similar_texts(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "CHUNK", 20)
    search, largest = ngram_join._search, []

    def measured(members, percent):
        largest.append(members.groupBy("block", "chunk").count().agg(F.max("count")).first()[0])
        return search(members, percent)

    monkeypatch.setattr(ngram_join, "_search", measured)
    form = words(150, 1)
    docs = spark.createDataFrame([(i, " ".join([*form, *words(50, 7000 + i)])) for i in range(120)], "doc_id long, text string")
    assert ngram_join.near_duplicate_groups(docs).where("component_id = doc_id").count() == 120
    assert len(largest) == 3 and max(largest) < 60


def test_one_document_of_each_group_stays(docs):
    kept = [r.doc_id for r in ngram_join.one_of_each_group(docs).collect()]
    assert sorted(kept, key=str) == sorted([0, 2, 4, 6, 7, 9, 10, 11, 12, 13, 14, None], key=str)


def test_repeated_text(docs):
    texts = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    seen = Counter(t[i:i + 400] for _, t in texts for i in range(len(t) - 399))
    expected = Counter()
    for doc_id, text in texts:
        gone = set()
        for i in range(len(text) - 399):
            if seen[text[i:i + 400]] > 1:
                gone.update(range(i, i + 400))
        expected[doc_id, len(text), bytes(b for i, b in enumerate(text) if i not in gone)] += 1
    found = repeated_text.without_repeats(docs).select("doc_id", "n_bytes", "kept").collect()
    assert Counter((r.doc_id, r.n_bytes, bytes(r.kept)) for r in found) == expected


def test_repeated_text_shuffles_the_texts_once(spark, capsys):
    rows = spark.createDataFrame([(i, t, "en", None, None, None) for i, t in enumerate(sample_texts())], SCHEMA)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = repeated_text.without_repeats(rows)
        assert len(found.collect()) == len(sample_texts())
        found.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "ReusedExchange" in capsys.readouterr().out


def test_runs_merge_in_order_with_their_common_prefixes():
    numbers = random.Random(5)
    runs = [sorted(bytes(numbers.choices(b"ab", k=numbers.randrange(1, 12))) for _ in range(n)) for n in (30, 0, 17, 1, 25)]
    coded = []
    for run in runs:
        shared, sizes, rests = repeated_text.front_code(run)
        coded.append(repeated_text.decode(shared.tolist(), sizes.tolist(), rests))
    merged = list(repeated_text.merge_runs(coded))
    assert [s for _, s, _ in merged] == sorted(s for run in runs for s in run)
    for (_, a, _), (_, b, n) in zip(merged, merged[1:]):
        assert n == repeated_text.shared_prefix(a, b)


def test_fingerprints(docs):
    rows = sorted(((r.doc_id if r.doc_id is not None else -1, r.text or "") for r in docs.collect()))
    found = sorted(fingerprints.fingerprints(docs).collect(), key=lambda r: (r.doc_id if r.doc_id is not None else -1, r.edited_sha256))
    expected = []
    for i, (doc_id, text) in enumerate(rows):
        half, after = len(text) // 2, rows[(i + 1) % len(rows)][1]
        expected.append((doc_id, hashlib.sha256((text[:len(text) - half] + after[:half]).encode()).hexdigest()))
    assert [(r.doc_id if r.doc_id is not None else -1, r.edited_sha256) for r in found] == sorted(expected)
    prints = {r.doc_id: r.fingerprint for r in found}
    assert prints[0] == prints[3] and prints[0] != prints[1]
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in found)
    assert next(r.near_next for r in found if r.doc_id == 0 and r.near_next < 1) > 0.7


def test_likeness_is_generalised_jaccard_similarity(spark):
    """Weighted and unweighted texts, short and long: within five standard errors of the exact value, averaged over texts."""
    def weights(text):
        found = text.split()
        return Counter(tuple(found[i:i + 5]) for i in range(len(found) - 4))

    rows, exact = [], {"twice": [], "long": [], "edited": []}
    for kind, n, texts in (("twice", 1500, 12), ("long", 128_000, 2), ("edited", 1500, 12)):
        for i in range(texts):
            base = [f"{w}{k}" for k, w in enumerate(words(n, 9000 + i))]
            other = [*base, *base] if kind != "edited" else [*base[:n // 2], *base[:n // 2], *words(n // 2, 9500 + i)]
            a, b = weights(" ".join(base)), weights(" ".join(other))
            exact[kind].append(sum((a & b).values()) / sum((a | b).values()))
            rows.append((kind, " ".join(base), " ".join(other)))
    prints = spark.createDataFrame(rows, "kind string, a string, b string").repartition(4).select(
        "kind", fingerprints.fingerprint(F.col("a")).alias("a"), fingerprints.fingerprint(F.col("b")).alias("b"))
    found = {r.kind: r.mean for r in prints.groupBy("kind").agg(F.avg(fingerprints.likeness("a", "b")).alias("mean")).collect()}
    for kind, values in exact.items():
        assert abs(found[kind] - sum(values) / len(values)) < 5 * (0.25 / (fingerprints.SAMPLES * len(values))) ** 0.5, kind


def test_leaks_are_found_though_edited(spark, docs):
    item = words(120, 1)[10:50]
    edited = [*item[:12], "new", *item[13:25], *item[27:]]
    tests = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(words(40, 99))), (3, ""), (4, None)], "item_id long, text string")
    found = decontamination.leaked_items(docs.unionByName(docs.limit(1).withColumns({"doc_id": F.lit(77).cast("long"), "text": F.lit("before " + " ".join(edited) + " after")})), tests)
    scores = {(r.doc_id, r.item_id): r.score for r in found.collect()}
    assert set(scores) == {(0, 1), (1, 1), (3, 1), (2, 1), (77, 1)}
    assert scores[0, 1] == 1 and 0.7 < scores[77, 1] < 1
    assert decontamination.without_leaks(docs, tests).where("doc_id < 4").count() == 0


def test_common_phrases_are_no_seeds(spark):
    item, phrase = words(24, 30), "at the end of the day"
    docs = spark.createDataFrame([(i, " ".join([*words(20, 600 + i), phrase, *words(20, 700 + i)])) for i in range(40)] + [(99, " ".join([*item[:12], phrase, *item[12:]]))], "doc_id long, text string")
    items = decontamination.Items([1], pa.array([" ".join([*item[:12], phrase, *item[12:]])]), 0.5)
    before = len(items.seeds)
    items.leave_out_common(decontamination._holders(docs, items), docs.count())
    assert len(items.seeds) == before - 3  # the phrase's own runs of four words
    assert set(range(24 + 6 - 3)) - set(items.places[:, 1].tolist()) == {12, 13, 14}


def test_repetitive_items_and_texts(spark):
    tests = spark.createDataFrame([(1, "ha " * 300 + "oh"), (2, "ha " * 300)], "item_id long, text string")
    began = time.time()
    found = decontamination.leaked_items(spark.createDataFrame([(1, "ha " * 20_000), (2, "ha " * 200 + "oh"), (3, "oh ha oh")], "doc_id long, text string"), tests)
    scores = {(r.doc_id, r.item_id): round(r.score, 2) for r in found.collect()}
    assert scores == {(1, 1): 1.0, (1, 2): 1.0, (2, 1): 0.67, (2, 2): 0.67}
    assert time.time() - began < 60


def test_very_short_items_have_to_be_the_whole_text(spark):
    tests = spark.createDataFrame([(1, "Yes"), (2, "not so fast")], "item_id long, text string")
    rows = [(1, "yes, we can"), (2, "yes"), (3, "Not so fast!"), (4, "he said not so fast and left"), (5, "")]
    found = decontamination.leaked_items(spark.createDataFrame(rows, "doc_id long, text string"), tests)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(2, 1), (3, 2)}


@pytest.mark.parametrize("percent", [10, 15, 20, 25])
def test_single_copies_are_found_with_many_words_replaced(spark, percent):
    numbers = random.Random(percent)
    items = [words(40, 1000 + i) for i in range(60)]
    copies = [[f"new{k}" if numbers.random() < percent / 100 else w for k, w in enumerate(item)] for item in items]
    texts = [" ".join([*words(30, 2000 + i), *copy, *words(30, 3000 + i)]) for i, copy in enumerate(copies)]
    # half of the items also stand somewhere unchanged, which makes the seeds that a copy keeps the more frequent ones
    rows = [*enumerate(texts), *((100 + i, " ".join(item)) for i, item in enumerate(items[::2]))]
    tests = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.leaked_items(spark.createDataFrame(rows, "doc_id long, text string"), tests).collect()}
    # two points for a kept word and one less for a replaced one, over the best stretch; half of all points are enough
    points = [[2 if a == b else -1 for a, b in zip(item, copy)] for item, copy in zip(items, copies)]
    best = [max(sum(p[a:b]) for a in range(40) for b in range(a + 1, 41)) for p in points]
    assert found == {(i, i) for i, n in enumerate(best) if n >= 40} | {(100 + i, 2 * i) for i in range(30)}


def test_boilerplate_lines_go_and_copies_stay(spark):
    notice = "Posted on 2021-03-04 by the editors"
    rows = [(i, " ".join(words(60, 100 + i)) + f"\n{notice.replace('04', str(10 + i))}\n" + " ".join(words(30, 200 + i))) for i in range(8)]
    copies = [(50 + i, "\n".join(" ".join(words(25, 300 + k)) for k in range(4))) for i in range(8)]
    docs = spark.createDataFrame([*rows, *copies, (90, ""), (91, None)], "doc_id long, text string").withColumns(
        {"lang": F.lit("en"), "source": F.lit("s"), "n_chars": F.lit(0).cast("long")})
    found = {r.doc_id: r for r in line_templates.without_boilerplate(docs).collect()}
    assert all(found[i].text == rows[i][1].split("\n")[0] + "\n" + rows[i][1].split("\n")[2] for i, _ in rows)
    assert all(found[i].text == text for i, text in copies)
    assert found[90].text == "" and found[91].text is None and len(found) == 18


def test_no_number_of_sharers_saves_a_boilerplate_line(spark, monkeypatch):
    monkeypatch.setattr(line_templates, "GROUP", 40)
    common, notice, own = "the of and to in a is that it for on with".split(), "All rights reserved by the town library", "A line that only the copies have"
    # texts with the same frequent words, and one text with many edited copies that hold the notice too
    unrelated = [" ".join(w for pair in zip(words(60, 5000 + i), random.Random(i).choices(common, k=60)) for w in pair) for i in range(150)]
    base = words(200, 4999)
    copies = [" ".join([*base[:i], f"edit{i}", *base[i + 1:]]) + f"\n{own}" for i in range(200)]
    docs = spark.createDataFrame([(i, f"{text}\n{notice}") for i, text in enumerate(unrelated + copies)], "doc_id long, text string").withColumns(
        {"lang": F.lit("en"), "source": F.lit("s"), "n_chars": F.lit(0).cast("long")})
    found = {r.doc_id: r.text for r in line_templates.without_boilerplate(docs).collect()}
    assert found == dict(enumerate(unrelated + copies))


def test_long_lines_go_from_two_unrelated_documents_on(spark):
    passage, ends = words(70, 6000), words(70, 6001)
    # the same beginning, end and length by chance, but another middle
    alike = [*ends[:5], *words(60, 6002), *ends[-5:]]
    own = [" ".join(words(300, 6100 + i)) for i in range(6)]
    second = [" ".join(passage), " ".join(passage), " ".join(ends), " ".join(alike), "a short line of few words", "a short line of few words"]
    docs = spark.createDataFrame([(i, f"{a}\n{b}") for i, (a, b) in enumerate(zip(own, second))], "doc_id long, text string").withColumns(
        {"lang": F.lit("en"), "source": F.lit("s"), "n_chars": F.lit(0).cast("long")})
    found = {r.doc_id: r.text for r in line_templates.without_boilerplate(docs).collect()}
    assert found == {i: a if i < 2 else f"{a}\n{b}" for i, (a, b) in enumerate(zip(own, second))}


def test_a_text_may_lose_very_many_lines(spark):
    notice = "All rights reserved by the town library"
    rows = [(i, "\n".join([*words(40, 6500 + i), *[notice, f"left {i}"] * (100_000 if i == 0 else 1), "", notice])) for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {"lang": F.lit("en"), "source": F.lit("s"), "n_chars": F.lit(0).cast("long")})
    began = time.monotonic()
    found = {r.doc_id: r for r in line_templates.without_boilerplate(docs).collect()}
    assert time.monotonic() - began < 60
    kept = {i: [line for line in text.split("\n") if line != notice] for i, text in rows}
    # "left 0" to "left 5" are one template, too
    assert {i: r.text.split("\n") for i, r in found.items()} == {i: [line for line in lines if not line.startswith("left")] for i, lines in kept.items()}
    assert found[0].n_dropped == 200_001


def test_mix_does_not_depend_on_the_order_of_rows(spark):
    numbers = random.Random(10)
    rows = [(i, " ".join(["w"] * min(3000, int(numbers.paretovariate(1.2) * 20))), numbers.choice(["a", "a", "b", "c", None])) for i in range(1500)]
    one = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    other = spark.createDataFrame(rows[::-1], "doc_id long, text string, source string").repartition(11, "text")
    columns = ["doc_id", "target", "rate", "copies"]
    assert sorted(map(tuple, mixing.mix(one).select(*columns).collect())) == sorted(map(tuple, mixing.mix(other).select(*columns).collect()))


def test_mix_reaches_its_targets(spark):
    numbers = random.Random(9)
    rows = [(i, " ".join(["w"] * min(3000, int(numbers.paretovariate(1.2) * 20))), "a" if i % 3 else numbers.choice(["b", "c", None])) for i in range(1500)]
    docs = spark.createDataFrame([*rows, (9000, None, "a"), (9001, "", "z"), rows[0]], "doc_id long, text string, source string")
    mixed = mixing.mix(docs).toPandas()
    assert len(mixed) == 1503 and mixed.copies.between(0, 3).all()
    mixed["taken"] = mixed["size"] * mixed.copies
    sources = mixed.groupby(mixed.source.fillna("-")).agg(size=("size", "sum"), target=("target", "max"), taken=("taken", "sum"))
    assert abs(sources.target.sum() - mixed["size"].sum()) < 1e-3 * mixed["size"].sum()
    assert (sources.target <= 3 * sources["size"] + 1e-6).all()
    assert ((sources.taken - sources.target).abs() <= 0.02 * sources.target + 1).all()


def test_empty_tables_give_empty_results(spark, nothing):
    tests = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    for result in (ngram_join.near_duplicate_groups(nothing), repeated_text.without_repeats(nothing), fingerprints.fingerprints(nothing),
                   line_templates.without_boilerplate(nothing), mixing.mix(nothing), decontamination.leaked_items(nothing, tests),
                   site_quality.quality_scores(nothing, labels), toxicity.score(nothing, toxicity.fit(nothing, labels))):
        assert result.count() == 0


def test_models_hold_on_unseen_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    known = labels.where(~toxicity.held_out())
    unseen = labels.where(toxicity.held_out())
    found = toxicity.score(docs, toxicity.fit(docs, known)).join(unseen, "doc_id").toPandas()
    guess = found.score >= 0.3
    assert (guess & (found.toxic == 1)).sum() >= 0.8 * (found.toxic == 1).sum()
    assert (guess & (found.toxic == 0)).sum() <= 0.02 * len(found)
    good = site_quality.quality_scores(docs, known).join(unseen, "doc_id").toPandas()
    assert (good.keep == (good.quality == 1)).mean() > 0.97
