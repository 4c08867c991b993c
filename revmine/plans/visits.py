"""Who visited what before whom: word of mouth among friends, and where reviewers go next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revmine.operators.sequences import frequent_sequences
from revmine.plans.history import TIMED_REVIEWS_SQL, timed_reviews
from revmine.session import materialize
from revmine.sources import tables


def first_visits(reviews: DataFrame) -> DataFrame:
    """(user_id, business_id, at): when each user first reviewed each business."""
    known = timed_reviews(reviews, ["user_id", "business_id"]).where("user_id is not null and business_id is not null")
    return known.groupBy("user_id", "business_id").agg(F.min("at").alias("at"))


def friend_led_visits(reviews: DataFrame, users: DataFrame) -> DataFrame:
    """Per business its visitors, and how many of them came after a friend from their own list had been there.

    Friends are matched by (friend, business), a pair that occurs once, so neither a busy business nor a user with
    thousands of friends is one task's work.
    """
    visits = materialize(first_visits(reviews))
    friends = users.select("user_id", F.explode("friends").alias("friend")).where("friend is not null and friend <> user_id").distinct()
    known = friends.join(visits.select(F.col("user_id").alias("friend")).distinct(), "friend", "left_semi")
    asked = visits.join(known, "user_id")
    before = visits.select(F.col("user_id").alias("friend"), "business_id", F.col("at").alias("earlier"))
    led = asked.join(before, ["friend", "business_id"]).where(F.col("earlier") < F.col("at")).select("user_id", "business_id").distinct()
    n_led = led.groupBy("business_id").agg(F.count(F.lit(1)).alias("n_friend_led"))
    counts = visits.groupBy("business_id").agg(F.count(F.lit(1)).alias("n_visitors")).join(n_led, "business_id", "left")
    some = F.coalesce("n_friend_led", F.lit(0)).cast("bigint")
    return counts.select("business_id", "n_visitors", some.alias("n_friend_led"), (some / F.col("n_visitors")).alias("share"))


def frequent_business_sequences(reviews: DataFrame, share: float = 0.001, least: int = 5) -> DataFrame:
    """Businesses that at least ``share`` of all users, and ``least`` users, reviewed one after the other in the same order."""
    visits = materialize(first_visits(reviews))
    users = visits.select("user_id").distinct().count()
    support = max(least, -int(-users * share // 1))
    found = frequent_sequences(visits.withColumnRenamed("business_id", "item"), support)
    return found.withColumnRenamed("items", "businesses")


def friend_led_visits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return friend_led_visits(tables.reviews(spark, data_dir), tables.users(spark, data_dir))


def frequent_business_sequences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequent_business_sequences(tables.reviews(spark, data_dir))


_VISITS = f"""{TIMED_REVIEWS_SQL},
v AS (SELECT user_id, business_id, min(rt) AS rt FROM timed WHERE user_id IS NOT NULL AND business_id IS NOT NULL GROUP BY 1, 2)"""

FRIEND_LED_VISITS_SQL = f"""
WITH {_VISITS},
f AS (SELECT DISTINCT user_id, friend FROM (SELECT user_id, unnest(friends) AS friend FROM users) WHERE friend <> user_id),
led AS (SELECT DISTINCT v.user_id, v.business_id FROM v JOIN f USING (user_id)
        JOIN v w ON w.user_id = f.friend AND w.business_id = v.business_id AND w.rt < v.rt)
SELECT business_id, count(*) AS n_visitors, count(led.user_id) AS n_friend_led, count(led.user_id) / count(*) AS share
FROM v LEFT JOIN led USING (user_id, business_id) GROUP BY 1
"""

FREQUENT_BUSINESS_SEQUENCES_SQL = f"""
WITH RECURSIVE {_VISITS},
s AS (SELECT greatest(5, ceil(count(DISTINCT user_id) / 1000)) AS s FROM v),
grown(user_id, items, rt, size) AS (
  SELECT user_id, [business_id], rt, 1 FROM v
  UNION ALL
  SELECT g.user_id, list_append(g.items, v.business_id), v.rt, g.size + 1 FROM grown g JOIN v ON v.user_id = g.user_id AND v.rt > g.rt, s
  QUALIFY count(*) OVER (PARTITION BY list_append(g.items, v.business_id)) >= any_value(s.s) OVER ())
SELECT items AS businesses, CAST(size AS INTEGER) AS size, count(*) AS support FROM grown WHERE size > 1 GROUP BY 1, 2
"""
