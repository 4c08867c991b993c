"""Exported files as input, repeated merges and topics. All rows are made up for the tests."""

import datetime
import itertools
import os

from revmine.operators.similarity import jaccard_join
from revmine.plans import mining, statistics
from revmine.sources import feed, tables
from revmine.sources.pairs import read_pair_csv
from tests.helpers import rows
from tests.test_golden import PAIRS, reviews

AT = datetime.datetime(2020, 1, 1)


def test_jobs_read_exported_files(spark, scratch):
    reviews(spark).write.json(f"{scratch}/reviews.json")
    os.mkdir(f"{scratch}/pair_lines.csv")
    with open(f"{scratch}/pair_lines.csv/part.csv", "w") as out:
        out.write("user_id,business_id\n" + "".join(f"{u},{b}\n" for u, b in PAIRS))
    assert rows(tables.reviews(spark, scratch).select(*reviews(spark).columns)) == rows(reviews(spark))
    assert statistics.review_statistics(tables.reviews(spark, scratch)).first()["n_review"] == 8
    found = {tuple(r["items"]) for r in mining.frequent_businesses_job(spark, scratch, support=3).collect()}
    assert {("97",), ("98",), ("100",), ("101",)} <= found


def test_lines_are_numbered_across_the_blocks_of_a_file(spark, scratch):
    with open(f"{scratch}/pairs.csv", "w") as out:
        out.write("".join(f"u{i},b{i}\n" for i in range(1, 2001)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        found = read_pair_csv(spark, f"{scratch}/pairs.csv").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((r.line_no, r.line) for r in found) == [(i, f"u{i},b{i}") for i in range(1, 2001)]


def test_an_object_may_repeat_a_key(spark):
    payloads = ['{"review_id": "r1", "x": 1, "x": "2", "stars": 4}', '{"review_id": "r2", "stars": 1, "stars": 5}',
                '{"review_id": "r3", "x": 1, "x": }', "{'review_id': 'r4'}", '{"op": "delete", "op": "none", "review_id": "r5"}']
    found = spark.createDataFrame([(i, AT, p) for i, p in enumerate(payloads)], tables.REVIEW_FEED)
    assert {(r.review_id, r.op, r.stars) for r in feed.parse_feed(found).collect()} == {("r1", "upsert", 4.0), ("r2", "upsert", 5.0)}
    assert {r.event_id: r.reason for r in feed.feed_rejects(found).collect()} == {2: "malformed", 3: "malformed", 4: "bad_op"}


def test_similar_sets_with_a_very_large_one(spark):
    sets = {"a": range(3000), "b": range(100, 3000), "c": range(2500), "d": range(5), "e": range(1, 5)}
    members = spark.createDataFrame([(k, str(t)) for k, v in sets.items() for t in v], "set_id string, token string")
    want = {(a, b) for a, b in itertools.combinations(sets, 2) if len({*sets[a]} & {*sets[b]}) / len({*sets[a]} | {*sets[b]}) >= 0.8}
    assert {(r.set_a, r.set_b) for r in jaccard_join(members, 0.8).collect()} == want
