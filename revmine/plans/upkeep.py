"""Keeping stored tables right: erasing users who asked for it, and refreshing the business listing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revmine.plans.quality import REVIEW_FEED_UPSERT_SQL, review_feed_upsert_job
from revmine.session import work_dir
from revmine.sources import tables

#: An id within other text: 22 id characters with no other one beside them.
ID_IN_TEXT = r"((?<![A-Za-z0-9_-])[A-Za-z0-9_-]{22}(?![A-Za-z0-9_-]))"

#: Tables that name users in ``user_id``, and those that may name them anywhere in a text column.
BY_USER = ("users", "reviews", "tips", "venue_reviews")
BY_TEXT = {"review_feed": "payload", "pair_lines": "line"}


def _without_ids(rows: DataFrame, text: str, ids: DataFrame) -> DataFrame:
    """``rows`` whose ``text`` holds none of ``ids`` (id)."""
    key = F.md5(text)
    held = rows.select(key.alias("_key"), F.explode(F.regexp_extract_all(text, F.lit(ID_IN_TEXT))).alias("id"))
    return rows.withColumn("_key", key).join(held.join(ids, "id", "left_semi").select("_key").distinct(), "_key", "left_anti").select(*rows.columns)


def _without_friends(users: DataFrame, gone: DataFrame) -> DataFrame:
    """``users`` with the ids of ``gone`` (user_id) left out of their friends lists, whose order and repeats stay."""
    named = users.select("user_id", F.explode("friends").alias("friend")).join(gone.select(F.col("user_id").alias("friend")), "friend", "left_semi")
    lost = named.groupBy("user_id").agg(F.collect_set("friend").alias("_lost"))
    stay = F.filter("friends", lambda f: f.isNull() | ~F.array_contains("_lost", f))
    return users.join(lost, "user_id", "left").withColumn("friends", F.when(F.col("_lost").isNull(), F.col("friends")).otherwise(stay)).select(*users.columns)


def erase_users(stored: dict[str, DataFrame], requests: DataFrame) -> dict[str, DataFrame]:
    """The tables of ``stored``, by name, without anything about the users of ``requests`` (user_id).

    Their own rows go, and so do raw feed events and pair lines that name them or one of their reviews, readable or not.
    Other users' friends lists lose their ids. Doing it again changes nothing.
    """
    gone = requests.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    reviews = [stored[t].join(gone, "user_id", "left_semi").select(F.col("review_id").alias("id")) for t in ("reviews", "venue_reviews") if t in stored]
    ids = reduce(DataFrame.unionByName, reviews, gone.select(F.col("user_id").alias("id"))).distinct()
    kept = {}
    for name, rows in stored.items():
        kept[name] = _without_ids(rows, BY_TEXT[name], ids) if name in BY_TEXT else rows.join(gone, "user_id", "left_anti").select(*rows.columns)
    if "users" in kept:
        kept["users"] = _without_friends(kept["users"], gone)
    return kept


def write_without_users(spark: SparkSession, data_dir: str, requests: DataFrame, out: str | None = None) -> DataFrame:
    """Write every table of ``data_dir`` that names users without those of ``requests``, and count what was done.

    Tables go to ``<out>/<table>.parquet``. One row per table: rows_removed, rows_changed (kept rows with a shorter friends list) and rows_left.
    """
    folder = out or work_dir(spark, "without_users")
    stored = {name: tables.read_table(spark, data_dir, name) for name in (*BY_USER, *BY_TEXT)}
    counts = []
    for name, kept in erase_users(stored, requests).items():
        path = tables.table_path(folder, name)
        kept.write.parquet(path)
        written = spark.read.parquet(path)
        left = written.count()
        changed = 0
        if name == "users":
            before = stored[name].select("user_id", F.size("friends").alias("before")).distinct()
            changed = written.select("user_id", F.size("friends").alias("after")).join(before, "user_id").where("after < before").count()
        counts.append((name, stored[name].count() - left, changed, left))
    return spark.createDataFrame(counts, "table_name string, rows_removed long, rows_changed long, rows_left long")


def refreshed_listing(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """``businesses`` with the review count and the stars, to the nearest half, that ``reviews`` give them.

    A mean just between two half steps goes up. A business without reviews of one to five whole stars keeps its listed stars.
    Rows that are equal afterwards appear once.
    """
    rated = F.col("stars").isin(1.0, 2.0, 3.0, 4.0, 5.0)
    found = reviews.where(F.col("business_id").isNotNull()).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(rated).alias("_rated"), F.sum(F.when(rated, F.col("stars")).cast("bigint")).alias("_stars"))
    # whole numbers, so that a mean between two steps is recognised
    halves = F.floor((4 * F.col("_stars") + F.col("_rated")) / (2 * F.col("_rated")))
    new = {"stars": F.when(F.col("_rated") > 0, halves / 2).otherwise(F.col("stars")), "review_count": F.coalesce("_n", F.lit(0)).cast("bigint")}
    return businesses.join(found, "business_id", "left").withColumns(new).select(*businesses.columns).distinct()


def business_listing_refresh_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the listing as the reviews, merged with the latest feed, make it; to ``out`` or a fresh folder under the checkpoint folder."""
    path = out or work_dir(spark, "business_listing")
    refreshed_listing(tables.businesses(spark, data_dir), review_feed_upsert_job(spark, data_dir)).write.parquet(path)
    return spark.read.schema(tables.BUSINESSES).parquet(path)


BUSINESS_LISTING_REFRESH_SQL = f"""
WITH cur AS ({REVIEW_FEED_UPSERT_SQL}),
n AS (SELECT business_id, count(*) AS n, avg(stars) FILTER (WHERE stars IN (1, 2, 3, 4, 5)) AS mean FROM cur GROUP BY 1)
SELECT DISTINCT b.* REPLACE (coalesce(floor(n.mean * 2 + 0.5) / 2, b.stars) AS stars, coalesce(n.n, 0) AS review_count)
FROM businesses b LEFT JOIN n USING (business_id)
"""
