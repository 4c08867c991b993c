"""Loading the site's files, erasing users, refreshing the listing and searching texts. All rows and ids are made up for the tests."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from revmine.plans import dumps, search, upkeep
from revmine.operators.sequences import frequent_sequences
from revmine.sources import tables
from revmine.sources.store import stored_table
from tests.helpers import rows

ODD_TEXT = ' a "quoted" \\ back\nslash\ttab é   \U0001f35c '
USER, FRIEND, REVIEW = "u" * 22, "f" * 22, "-_" * 11


def write(folder, name, lines):
    os.makedirs(f"{folder}/{name}", exist_ok=True)
    with open(f"{folder}/{name}/part.txt", "w", encoding="utf-8") as out:
        out.write("".join(f"{line}\n" for line in lines))


def test_a_failed_import_leaves_the_stored_tables(spark, scratch):
    line = '{"date": "2020-01-01", "extra": [1], "text": " a \\"quoted\\" \\\\ back\\nslash\\ttab \\u00e9   \U0001f35c ", "stars": 4, "review_id": "1"}'
    write(scratch, "reviews", [line, line, '{"review_id": "2"}', "{}"])
    write(scratch, "businesses", ['{"business_id": "b", "attributes": {"price_range": 2}, "hours": {"monday": "7:0-9:0"}}'])
    write(scratch, "pairs", ["user_id,business_id", "u,b", "u,c", "v,b", "broken"])
    load = lambda: dumps.import_site_files(spark, f"{scratch}/store", *(f"{scratch}/{n}" for n in ("reviews", "businesses", "pairs")))
    load()
    found = stored_table(spark, f"{scratch}/store", "reviews")
    assert found.columns == tables.REVIEWS.fieldNames()
    assert sorted((r.review_id or "", r.stars, r.text, r.date) for r in found.collect() if r.text) == [("1", 4.0, ODD_TEXT, "2020-01-01")] * 2
    assert found.count() == 4
    business = stored_table(spark, f"{scratch}/store", "businesses").first()
    assert (business.attributes.price_range, business.attributes.wifi, business.hours.monday) == (2, None, "7:0-9:0")
    assert {tuple(r.items) for r in dumps.report_on_store(spark, f"{scratch}/store", f"{scratch}/out", support=2).select("items").collect()} == {("b",)}
    for bad in ('{"review_id": "3"', '[{"review_id": "3"}]', '{"review_id": "3"} {}', "7", "", '{"review_id": "3", "stars": "many"}'):
        write(scratch, "reviews", ['{"review_id": "new"}', bad])
        with pytest.raises(Exception):
            load()
        assert stored_table(spark, f"{scratch}/store", "reviews").count() == 4
    write(scratch, "reviews", ['{"review_id": "new"}'])
    load()
    assert [r.review_id for r in stored_table(spark, f"{scratch}/store", "reviews").collect()] == ["new"]


def test_erased_users_are_in_no_table(spark, scratch):
    at = datetime.datetime(2021, 1, 1)
    made = {
        "users": spark.createDataFrame([(USER, [FRIEND]), (FRIEND, [FRIEND, USER, "x", None, "x", USER]), ("x", None)], "user_id string, friends array<string>"),
        "reviews": spark.createDataFrame([(REVIEW, USER), ("r2", FRIEND), ("r3", None)], "review_id string, user_id string"),
        "review_feed": spark.createDataFrame([(i, at, p) for i, p in enumerate([f'{{"user_id": "{USER}"', f"op {REVIEW}.", f"x{USER}", f"{REVIEW}_", "", None])], tables.REVIEW_FEED),
        "pair_lines": spark.createDataFrame([("f", i, v) for i, v in enumerate([f"{USER},b", f"{USER},b", f'"{USER}",c', f"{FRIEND},b"])], tables.PAIR_LINES),
    }
    requests = spark.createDataFrame([(USER,), (USER,), (None,)], "user_id string")
    kept = upkeep.erase_users(made, requests)
    assert {r.user_id: r.friends for r in kept["users"].collect()} == {FRIEND: [FRIEND, "x", None, "x"], "x": None}
    assert {r.review_id for r in kept["reviews"].collect()} == {"r2", "r3"}
    assert {r.event_id for r in kept["review_feed"].collect()} == {2, 3, 4, 5}
    assert [r.line for r in kept["pair_lines"].collect()] == [f"{FRIEND},b"]
    again = upkeep.erase_users(kept, requests)
    assert all(rows(again[name]) == rows(kept[name]) and again[name].columns == made[name].columns for name in kept)


def test_a_refreshed_listing_stays_as_it_is(spark):
    listed = [("b1", 1.0, 9, "x"), ("b1", 2.0, 9, "x"), ("b1", 1.0, 9, "y"), ("b2", 2.5, 4, None), ("b3", 1.5, 1, "z"), ("b3", 1.5, 1, "z")]
    businesses = spark.createDataFrame(listed, "business_id string, stars double, review_count long, name string")
    reviews = spark.createDataFrame([("b1", s) for s in (3.0, 3.0, 3.0, 4.0, None, 6.0)] + [("b3", 0.0), ("other", 5.0), (None, 5.0)], "business_id string, stars double")
    new = upkeep.refreshed_listing(businesses, reviews)
    assert rows(new) == [("b1", 3.5, 6, "x"), ("b1", 3.5, 6, "y"), ("b2", 2.5, 0, None), ("b3", 1.5, 1, "z")]
    assert rows(upkeep.refreshed_listing(new, reviews)) == rows(new)


def test_search_ranks_short_texts_with_rare_words_first(spark, scratch):
    texts = ["Noodle soup!", "noodle soup and much, much more about other things", "soup", "tea", "", "NOODLE noodle"]
    made = spark.createDataFrame([(str(i), "u", "b", 5.0, 0, 0, 0, t, "") for i, t in enumerate(texts)] * 2, tables.REVIEWS)
    search.build_index(made, f"{scratch}/index")
    found = search.search(spark, f"{scratch}/index", {7: "noodle, SOUP", 8: "nothing like it"}, k=3).collect()
    assert [(r.query_no, r.review_id) for r in sorted(found, key=lambda r: r["rank"])] == [(7, "0"), (7, "5"), (7, "2")]
    assert search.search(spark, f"{scratch}/index", {1: "absent"}).count() == 0


def test_postings_name_reviews_by_number(spark, scratch):
    made = spark.createDataFrame([(i, "u", "b", 5.0, 0, 0, 0, t, "") for i, t in (("x", "b a B c b"), ("y", "a"), ("z", ""))], tables.REVIEWS)
    search.build_index(made, f"{scratch}/index")
    postings = spark.read.parquet(f"{scratch}/index/postings")
    assert dict(postings.dtypes) == {"word": "string", "number": "bigint", "times": "int", "words": "int"}
    named = postings.join(spark.read.parquet(f"{scratch}/index/reviews"), "number").select("review_id", "word", "times", "words")
    assert rows(named) == [("x", "a", 1, 5), ("x", "b", 3, 5), ("x", "c", 1, 5), ("y", "a", 1, 1)]
    # equal scores: the smaller ids win, whatever the numbers
    same = spark.createDataFrame([(i, "u", "b", 5.0, 0, 0, 0, "tea", "") for i in "dbeac"], tables.REVIEWS)
    search.build_index(same, f"{scratch}/same")
    assert [r.review_id for r in search.search(spark, f"{scratch}/same", {1: "tea"}, k=2).orderBy("rank").collect()] == ["a", "b"]


def test_building_the_index_does_not_split_texts_for_a_sample(spark, scratch, monkeypatch):
    texts = ["b a B", "a", "", None, "c a", "a a b"]
    made = spark.createDataFrame([(str(i), "u", "b", 5.0, 0, 0, 0, t, "") for i, t in enumerate(texts)], tables.REVIEWS)
    split = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(search, "word_tokens", F.udf(lambda text: split.add(1) or text.lower().split(), "array<string>"))
    search.build_index(made, f"{scratch}/index")
    assert split.value == 2 * len(texts)  # once for the postings and once for the size
    assert tuple(spark.read.parquet(f"{scratch}/index/size").first()) == (6, 9)
    files = spark.read.parquet(f"{scratch}/index/postings").select("word", "number", F.input_file_name().alias("file")).collect()
    for file in {r.file for r in files}:
        held = [(r.word, r.number) for r in files if r.file == file]
        assert held == sorted(held)


def test_many_words_are_looked_up_in_short_lists(spark):
    words = [f"w{i:04}" for i in range(3000)]
    df = spark.createDataFrame([(w,) for w in (*words[::500], "w00005", None)], "word string")
    for n in (0, 1, 10, 11, 3000):
        asked = words[:n]
        assert sorted(r.word for r in df.where(search._one_of("word", asked)).collect()) == [w for w in words[::500] if w in asked]
    assert df.where(search._one_of("word", words[:25]))._jdf.queryExecution().analyzed().toString().count(" IN (") == 3


def test_sequences_keep_their_order(spark):
    made = [("u1", "a", 1), ("u1", "b", 2), ("u1", "c", 3), ("u2", "a", 1), ("u2", "c", 5), ("u2", "b", 4), ("u3", "b", 1), ("u3", "a", 1), ("u3", "c", 2)]
    visits = spark.createDataFrame(made, "user_id string, item string, at long")
    found = {tuple(r["items"]): r.support for r in frequent_sequences(visits, 2).collect()}
    assert found == {("a", "b"): 2, ("a", "c"): 3, ("b", "c"): 3, ("a", "b", "c"): 2}
    assert frequent_sequences(visits.limit(0), 1).count() == 0
