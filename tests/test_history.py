"""Features as of a review, versions, cohorts and rating shifts, on rows made up for the tests."""

import datetime
import random

from revmine.operators.running import sums_before
from revmine.plans import history
from revmine.sources import tables
from tests.helpers import rows
from pyspark.sql import functions as F

AT = datetime.datetime(2021, 6, 1)


def made_reviews(spark, made):
    return spark.createDataFrame([(i, u, b, s, 0, 0, 0, "", d) for i, u, b, s, d in made], tables.REVIEWS)


def some_reviews(n, seed):
    """Reviews within a few days, many in the same second; some ids, stars and dates are missing or odd."""
    draw = random.Random(seed)
    for i in range(n):
        second = draw.choice([0, 1, 2, 86_399, 86_400, 86_401, 200_000, draw.randrange(500_000)])
        date = (datetime.datetime(2021, 1, 1) + datetime.timedelta(seconds=second)).isoformat(sep=draw.choice(" T"))
        yield (f"r{i}", draw.choice(["u1", "u2", None]), draw.choice(["b1", "b1", "b1", "b2", None]),
               draw.choice([1.0, 4.0, 5.0, 6.0, None]), draw.choice([date] * 9 + ["2021-02-30 10:00:00"]))


def test_features_count_strictly_earlier_reviews_only(spark):
    made = list(some_reviews(300, 5))
    known = [(*r[:4], r[4].replace("T", " ")) for r in made if r[4] != "2021-02-30 10:00:00"]

    def seen(row, column):
        earlier = [r for r in known if row[column] is not None and r[column] == row[column] and r[4] < row[4]]
        stars = [r[3] for r in earlier if r[3] is not None]
        return len(earlier), round(sum(stars) / len(stars), 6) if stars else None

    want = {r[0]: (*seen(r, 2), *seen(r, 1)) for r in known}
    found = {r[0]: r[1:] for r in rows(history.review_asof_features(made_reviews(spark, made + made[:40])))}
    assert found == want
    # reviews written later change nothing
    later = [(f"x{i}", "u1", "b1", 1.0, "2022-01-01 00:00:00") for i in range(20)]
    again = {r[0]: r[1:] for r in rows(history.review_asof_features(made_reviews(spark, made + later)))}
    assert {k: again[k] for k in want} == want


def test_running_sums_do_not_depend_on_the_span(spark):
    made = spark.createDataFrame([(i, "k" if i % 3 else None, i % 17) for i in range(100)], "id long, key string, at long")
    results = [rows(sums_before(made, {"own": "key"}, {"n": F.lit(1), "ids": F.col("id")}, span=span)) for span in (1, 5, 1000)]
    assert results[0] == results[1] == results[2]
    assert sums_before(made.limit(0), {"own": "key"}, {"n": F.lit(1)}).count() == 0


def test_a_rating_shifts_at_its_strongest_cut(spark):
    day = lambda i: f"2021-01-{i + 1:02d} 08:00:00"
    made = [(f"a{i}", "u", "drop", 5.0 if i < 12 else 1.0, day(i)) for i in range(25)]
    made += [(f"b{i}", "u", "flat", 3.0, day(i)) for i in range(25)] + [(f"c{i}", "u", "few", 3.0, day(i)) for i in range(19)]
    made += [(f"d{i}", "u", "once", 3.0, day(0)) for i in range(40)]
    found = {r[0]: r[1:] for r in rows(history.rating_shift_points(made_reviews(spark, made + made)))}
    assert found == {"drop": ("2021-01-13 08:00:00", 12, 5.0, 13, 1.0), "flat": ("2021-01-11 08:00:00", 10, 3.0, 15, 3.0)}


def test_cohorts(spark):
    made = [("1", "a", "b", 5.0, "2020-11-05"), ("2", "a", "b", 5.0, "2021-01-01"), ("3", "A", "b", 5.0, "2020-11-30"),
            ("4", "c", "b", 5.0, "2021-01-01"), ("5", None, "b", 5.0, "2021-01-01"), ("6", "d", "b", 5.0, "2021-13-01"), ("7", "d", "b", 5.0, None)]
    found = rows(history.reviewer_cohort_retention(made_reviews(spark, made + made)))
    assert found == [("2020-11", 0, 2, 2, 1.0), ("2020-11", 2, 1, 2, 0.5), ("2021-01", 0, 1, 1, 1.0)]
