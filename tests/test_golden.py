"""Small hand-built inputs with known answers: ties, repeats, unknown ids,
threshold boundaries, and the report formats. Ids and rows are made up for
these tests."""

import json
import os

from pyspark.sql import functions as F

from revmine.functions import md5_bucket
from revmine.operators import apriori
from revmine.operators.baskets import basket_members, members_of_large_baskets
from revmine.plans import  statistics
from revmine.sources.pairs import pair_line_rejects, parse_pair_lines
from tests.helpers import counting_reads

REVIEWS = [
    ("r1", "u1", "b1", 5.0, "2018-01-01 00:00:00"),
    ("r2", "u1", "b1", 3.0, "2018-12-31 23:59:59"),
    ("r3", "u1", "b2", 4.0, "2017-12-31 23:59:59"),
    ("r4", "u2", "b1", 4.0, "2019-01-01 00:00:00"),
    ("r5", "u2", "b3", 5.0, "2018-06-15 12:00:00"),
    ("r6", "u10", "b3", 3.0, "2016-03-02 08:30:00"),
    ("r7", "u10", "b4", 1.0, "2018-07-04 19:00:00"),
    ("r8", "u3", "b9", 2.0, "2015-05-05 10:00:00"),
]
BUSINESSES = [
    ("b1", "Alder Cafe", "Las Vegas", "NV", 4.5, "Cafes, Bakeries"),
    ("b2", "Birch Diner", "Henderson", "NV", 3.0, "Diners"),
    ("b3", 'Cedar "Bar"', "Phoenix", "AZ", 4.0, "Bars, Cafes"),
    ("b4", "Dune Spa", "Las Vegas", "NV", 2.5, None),
    ("b5", "Elm Books", "Toronto", "ON", 5.0, "Books"),
]
PAIRS = [(1, 100), (1, 100), (1, 101), (1, 98), (2, 100), (2, 101), (2, 98), (2, 99), (3, 100), (3, 101), (3, 97),
         (4, 100), (4, 101), (4, 98), (5, 97), (5, 99), (6, 102), (6, 97)]


def reviews(spark):
    return spark.createDataFrame(REVIEWS, "review_id string, user_id string, business_id string, stars double, date string")


def businesses(spark):
    return spark.createDataFrame(BUSINESSES, "business_id string, name string, city string, state string, "
                                             "stars double, categories string")


def pairs(spark):
    return spark.createDataFrame([(str(u), str(b)) for u, b in PAIRS], "user_id string, business_id string")


def test_review_statistics(spark):
    row = statistics.review_statistics(reviews(spark)).first()
    assert (row.n_review, row.n_review_2018, row.n_user, row.n_business) == (8, 4, 4, 5)
    assert [(e.id, e.n) for e in row.top10_user] == [("u1", 3), ("u10", 2), ("u2", 2), ("u3", 1)]
    assert [(e.id, e.n) for e in row.top10_business] == [("b1", 3), ("b3", 2), ("b2", 1), ("b4", 1), ("b9", 1)]


def test_review_statistics_read_the_reviews_once(spark):
    rows = [("u1", None, "2018-01-01"), ("u1", None, "2018-01-01"), (None, "b1", "2017-01-01"), (None, None, None), ("u2", "b1", "2018")]
    made, read = counting_reads(spark.createDataFrame(rows, "user_id string, business_id string, date string"))
    row = statistics.review_statistics(made).first()
    assert (row.n_review, row.n_review_2018, row.n_user, row.n_business) == (5, 3, 2, 1)
    assert [tuple(e) for e in row.top10_user] == [("u1", 2), ("u2", 1)]
    assert [tuple(e) for e in row.top10_business] == [("b1", 2)]
    assert read.value == len(rows)
    assert tuple(statistics.review_statistics(made.limit(0)).first()) == (0, 0, 0, [], 0, [])


def _sets(df):
    return sorted((",".join(r["items"]), r["support"]) for r in df.collect())


def test_frequent_by_user_and_business(spark):
    by_user = basket_members(pairs(spark), "user_id", "business_id")
    assert _sets(apriori.apriori(by_user, 3)) == sorted([
        ("100", 4), ("101", 4), ("97", 3), ("98", 3), ("100,101", 4), ("100,98", 3), ("101,98", 3),
        ("100,101,98", 3)])
    by_business = basket_members(pairs(spark), "business_id", "user_id")
    assert _sets(apriori.apriori(by_business, 3)) == sorted([
        ("1", 3), ("2", 4), ("3", 3), ("4", 3), ("1,2", 3), ("1,4", 3), ("2,4", 3), ("1,2,4", 3)])


def test_heavy_threshold_is_strict(spark):
    members = basket_members(pairs(spark), "user_id", "business_id")
    assert _sets(apriori.apriori(members_of_large_baskets(members, 3), 1)) == sorted([
        ("100", 1), ("101", 1), ("98", 1), ("99", 1), ("100,101", 1), ("100,98", 1), ("100,99", 1), ("101,98", 1),
        ("101,99", 1), ("98,99", 1), ("100,101,98", 1), ("100,101,99", 1), ("100,98,99", 1), ("101,98,99", 1),
        ("100,101,98,99", 1)])
    assert apriori.apriori(members_of_large_baskets(members, 4), 1).count() == 0


def test_md5_chunks(spark):
    got = spark.createDataFrame([(str(u),) for u in range(1, 7)], "u string").select(
        "u", md5_bucket("u", 2).alias("c")).collect()
    assert {r.u: r.c for r in got} == {"1": 0, "3": 0, "6": 0, "2": 1, "4": 1, "5": 1}


def test_pair_line_parsing(spark):
    # made-up raw lines covering headers, quotes, carriage returns and short lines
    lines = [("f", 1, "user_id,business_id"), ("f", 2, "a,b"), ("f", 3, '"x""y","z"'), ("f", 4, "c,d\r"),
             ("f", 5, ""), ("f", 6, "lonely"), ("f", 7, "e,f,extra"), ("f", 8, "g,"), ("g", 1, "user_id,business_id"),
             ("g", 2, "h,i")]
    df = spark.createDataFrame(lines, "source_file string, line_no bigint, line string")
    got = sorted((r.source_file, r.line_no, r.user_id, r.business_id) for r in parse_pair_lines(df).collect())
    assert got == [("f", 2, "a", "b"), ("f", 3, 'x"y', "z"), ("f", 4, "c", "d"), ("f", 7, "e", "f"), ("g", 2, "h", "i")]
    causes = {(r.source_file, r.line_no): r.cause for r in pair_line_rejects(df).collect()}
    assert causes == {("f", 1): "header", ("f", 5): "too_few_fields", ("f", 6): "too_few_fields",
                      ("f", 8): "empty_field", ("g", 1): "header"}


def test_support_must_be_positive(spark):
    import pytest

    members = basket_members(pairs(spark), "user_id", "business_id")
    with pytest.raises(ValueError):
        apriori.apriori(members, 0)
    with pytest.raises(ValueError):
        apriori.son_candidates(members, 3, 4)
    assert F is not None


def test_json_lines_and_sql_views(spark, scratch):
    from revmine.sources.jsonl import read_json_fields
    from revmine.sources.tables import REVIEWS
    from revmine.sources.views import sql_over_views

    path = os.path.join(scratch, "reviews.json")
    with open(path, "w") as f:
        for rid, u, b, s, d in REVIEWS_ROWS:
            f.write(json.dumps({"review_id": rid, "user_id": u, "business_id": b, "stars": s, "date": d}) + "\n")
    r = read_json_fields(spark, path, REVIEWS)
    row = statistics.review_statistics(r).first()
    assert (row.n_review, row.n_review_2018, row.n_user, row.n_business) == (8, 4, 4, 5)
    nv = sql_over_views(spark, {"reviews": r, "businesses": businesses(spark)},
                        "SELECT r.user_id, r.business_id FROM reviews r JOIN businesses b USING (business_id) "
                        "WHERE b.state = 'NV'")
    assert nv.count() == 5


REVIEWS_ROWS = REVIEWS
