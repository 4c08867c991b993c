"""Review statistics: counts, top lists, per-key profiles and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revmine.functions import text_length, year_prefix
from revmine.operators.dedup import distinct_by_key
from revmine.operators.ranking import global_rank, top_k
from revmine.session import materialize
from revmine.sources import tables


def distinct_reviews(reviews: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per review_id; repeated rows of a review are identical copies.

    With ``columns``, only review_id and those columns are kept, before the
    dedup: copies are identical, so deduplicating the narrow rows is exact and
    the shuffle carries only what the caller needs.
    """
    if columns is not None:
        reviews = reviews.select("review_id", *[c for c in columns if c != "review_id"])
    return distinct_by_key(reviews, "review_id")


def _top_list(counts: DataFrame, key: str, k: int) -> DataFrame:
    """The k keys with the highest ``n`` as one sorted array<struct<id, n>>."""
    best = counts.where(F.col(key).isNotNull()).select(key, "n").orderBy(F.desc("n"), F.asc(key)).limit(k)
    ordered = F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("neg"), F.col(key).alias("id"), "n")))
    return best.agg(F.transform(ordered, lambda e: F.struct(e["id"].alias("id"), e["n"].alias("n"))).alias("top"))


def review_statistics(reviews: DataFrame, year: str = "2018", k: int = 10) -> DataFrame:
    """Six-field report: n_review, n_review_<year>, n_user, top users,
    n_business, top businesses. One row.

    The reviews are read once, into their counts by user and by business. The
    totals and both top lists come from these counts.
    """
    counts = materialize(reviews.groupingSets([["user_id"], ["business_id"]], "user_id", "business_id").agg(
        F.grouping("user_id").alias("by_business"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(year_prefix("date") == F.lit(year)).alias("n_year"),
    ))
    # every review counts once by user; rows by business have no user, and the other way round
    by_user = F.col("by_business") == 0
    totals = counts.agg(
        F.coalesce(F.sum(F.when(by_user, F.col("n"))), F.lit(0)).alias("n_review"),
        F.coalesce(F.sum(F.when(by_user, F.col("n_year"))), F.lit(0)).alias("n_review_year"),
        F.count("user_id").alias("n_user"),
        F.count("business_id").alias("n_business"),
    )
    top_users = _top_list(counts, "user_id", k).scalar()
    top_businesses = _top_list(counts, "business_id", k).scalar()
    return totals.select(
        "n_review",
        F.col("n_review_year").alias(f"n_review_{year}"),
        "n_user",
        top_users.alias(f"top{k}_user"),
        "n_business",
        top_businesses.alias(f"top{k}_business"),
    )


def reviews_per_year(reviews: DataFrame) -> DataFrame:
    """Rows and distinct review ids per four-character year prefix (null is a group)."""
    return reviews.groupBy(year_prefix("date").alias("year")).agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_distinct("review_id").alias("n_distinct_reviews"),
    )


def reviews_per_user(reviews: DataFrame) -> DataFrame:
    return reviews.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_distinct("business_id").alias("n_businesses"),
        F.avg("stars").alias("avg_stars"),
    )


def reviews_per_business(reviews: DataFrame) -> DataFrame:
    return reviews.where(F.col("business_id").isNotNull()).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_distinct("user_id").alias("n_users"),
        F.avg("stars").alias("avg_stars"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def review_counts(reviews: DataFrame, key: str) -> DataFrame:
    """Rows per non-null key, repeats included (partial then final aggregate)."""
    return reviews.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n_reviews"))


def top_users(reviews: DataFrame, k: int = 10) -> DataFrame:
    counts = review_counts(reviews, "user_id")
    best = top_k(counts, [F.desc("n_reviews"), F.asc("user_id")], k)
    return best.select(F.col("rank").cast("int").alias("rank"), "user_id", "n_reviews")


def top_businesses(reviews: DataFrame, k: int = 10) -> DataFrame:
    counts = review_counts(reviews, "business_id")
    best = top_k(counts, [F.desc("n_reviews"), F.asc("business_id")], k)
    return best.select(F.col("rank").cast("int").alias("rank"), "business_id", "n_reviews")


def business_review_ranking(reviews: DataFrame) -> DataFrame:
    """Every reviewed business ranked by review count, then id; no shared ranks."""
    counts = review_counts(reviews, "business_id")
    ranked = global_rank(counts, [F.desc("n_reviews"), F.asc("business_id")])
    return ranked.select("business_id", "n_reviews", F.col("rank").cast("bigint").alias("rank"))


def business_star_histogram(reviews: DataFrame) -> DataFrame:
    r = reviews.where(F.col("business_id").isNotNull())
    whole = [F.count_if(F.col("stars") == float(v)).alias(f"n{v}") for v in range(1, 6)]
    other = F.count_if(F.col("stars").isNull() | ~F.col("stars").isin(1.0, 2.0, 3.0, 4.0, 5.0)).alias("n_other")
    return r.groupBy("business_id").agg(*whole, other)


def review_length_by_stars(reviews: DataFrame) -> DataFrame:
    """Per star value (null included): count, mean and max text length in code
    points, and how many texts are empty or only white space."""
    d = distinct_reviews(reviews, ["stars", "text"]).select("stars", "text")
    length = text_length("text")
    return d.groupBy("stars").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.avg(length).alias("avg_length"),
        F.max(length).cast("bigint").alias("max_length"),
        F.count_if(F.col("text").rlike(r"^(?U)\s*$")).alias("n_empty"),
    )


# --- jobs over a folder of tables ---------------------------------------------------------

def review_statistics_job(spark: SparkSession, data_dir: str, year: str = "2018", k: int = 10,
                          out: str | None = None) -> DataFrame:
    result = review_statistics(tables.reviews(spark, data_dir), year, k)
    if out:
        from revmine.sinks.reports import write_statistics_report
        write_statistics_report(result, out)
    return result


def reviews_per_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews_per_year(tables.reviews(spark, data_dir))


def reviews_per_user_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews_per_user(tables.reviews(spark, data_dir))


def reviews_per_business_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews_per_business(tables.reviews(spark, data_dir))


def top_users_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return top_users(tables.reviews(spark, data_dir), k)


def top_businesses_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return top_businesses(tables.reviews(spark, data_dir), k)


def business_review_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return business_review_ranking(tables.reviews(spark, data_dir))


def business_star_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return business_star_histogram(tables.reviews(spark, data_dir))


def review_length_by_stars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_length_by_stars(tables.reviews(spark, data_dir))


def distinct_reviews_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    result = distinct_reviews(tables.reviews(spark, data_dir))
    if out:
        result.write.mode("errorifexists").parquet(out)
    return result


# --- equivalent SQL (DuckDB dialect) stating what the queries above return -------------------

REVIEW_STATISTICS_SQL = """
SELECT count(*) AS n_review,
       count(*) FILTER (WHERE substr(date, 1, 4) = '2018') AS n_review_2018,
       count(DISTINCT user_id) AS n_user,
       (SELECT list({'id': user_id, 'n': n} ORDER BY n DESC, user_id)
          FROM (SELECT user_id, count(*) AS n FROM reviews WHERE user_id IS NOT NULL
                GROUP BY user_id ORDER BY n DESC, user_id LIMIT 10)) AS top10_user,
       count(DISTINCT business_id) AS n_business,
       (SELECT list({'id': business_id, 'n': n} ORDER BY n DESC, business_id)
          FROM (SELECT business_id, count(*) AS n FROM reviews WHERE business_id IS NOT NULL
                GROUP BY business_id ORDER BY n DESC, business_id LIMIT 10)) AS top10_business
FROM reviews
"""

REVIEWS_PER_YEAR_SQL = """
SELECT substr(date, 1, 4) AS year, count(*) AS n_reviews, count(DISTINCT review_id) AS n_distinct_reviews
FROM reviews GROUP BY 1
"""

REVIEWS_PER_USER_SQL = """
SELECT user_id, count(*) AS n_reviews, count(DISTINCT business_id) AS n_businesses, avg(stars) AS avg_stars
FROM reviews WHERE user_id IS NOT NULL GROUP BY user_id
"""

REVIEWS_PER_BUSINESS_SQL = """
SELECT business_id, count(*) AS n_reviews, count(DISTINCT user_id) AS n_users, avg(stars) AS avg_stars,
       min(date) AS first_date, max(date) AS last_date
FROM reviews WHERE business_id IS NOT NULL GROUP BY business_id
"""

TOP_USERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_reviews DESC, user_id) AS INTEGER) AS rank, user_id, n_reviews
FROM (SELECT user_id, count(*) AS n_reviews FROM reviews WHERE user_id IS NOT NULL GROUP BY user_id)
QUALIFY rank <= 10
"""

TOP_BUSINESSES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_reviews DESC, business_id) AS INTEGER) AS rank, business_id, n_reviews
FROM (SELECT business_id, count(*) AS n_reviews FROM reviews WHERE business_id IS NOT NULL GROUP BY business_id)
QUALIFY rank <= 10
"""

BUSINESS_REVIEW_RANKING_SQL = """
SELECT business_id, n_reviews, row_number() OVER (ORDER BY n_reviews DESC, business_id) AS rank
FROM (SELECT business_id, count(*) AS n_reviews FROM reviews WHERE business_id IS NOT NULL GROUP BY business_id)
"""

BUSINESS_STAR_HISTOGRAM_SQL = """
SELECT business_id,
       count(*) FILTER (WHERE stars = 1.0) AS n1, count(*) FILTER (WHERE stars = 2.0) AS n2,
       count(*) FILTER (WHERE stars = 3.0) AS n3, count(*) FILTER (WHERE stars = 4.0) AS n4,
       count(*) FILTER (WHERE stars = 5.0) AS n5,
       count(*) FILTER (WHERE stars IS NULL OR stars NOT IN (1.0, 2.0, 3.0, 4.0, 5.0)) AS n_other
FROM reviews WHERE business_id IS NOT NULL GROUP BY business_id
"""

DISTINCT_REVIEWS_SQL = """
SELECT DISTINCT ON (review_id) review_id, user_id, business_id, stars, useful, funny, cool, text, date
FROM reviews
"""

REVIEW_LENGTH_BY_STARS_SQL = """
SELECT stars, count(*) AS n_reviews, avg(length(text)) AS avg_length, max(length(text)) AS max_length,
       count(*) FILTER (WHERE regexp_matches(text, '^\\s*$')) AS n_empty
FROM (SELECT DISTINCT ON (review_id) * FROM reviews) GROUP BY stars
"""


def review_text_terms(reviews: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent words of the texts of each star value 1 to 5.

    Words are lower-cased runs of Unicode letters and digits. Counting is a
    partial-then-final aggregate over (stars, word); each star value's top k
    is its own TakeOrderedAndProject plan, so no task ever holds a whole
    vocabulary.
    """
    from functools import reduce

    from revmine.functions import word_tokens

    d = distinct_reviews(reviews, ["stars", "text"]).where(F.col("stars").isin(1.0, 2.0, 3.0, 4.0, 5.0))
    words = d.select("stars", F.explode(word_tokens("text")).alias("word"))
    counts = words.groupBy("stars", "word").agg(F.count(F.lit(1)).alias("n"))
    per_star = [
        top_k(counts.where(F.col("stars") == s), [F.desc("n"), F.asc("word")], k)
        for s in (1.0, 2.0, 3.0, 4.0, 5.0)
    ]
    best = reduce(lambda a, b: a.unionByName(b), per_star)
    return best.select("stars", F.col("rank").cast("int").alias("rank"), "word", "n")


def review_text_terms_job(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return review_text_terms(tables.reviews(spark, data_dir), k)


REVIEW_TEXT_TERMS_SQL = """
WITH d AS (SELECT DISTINCT ON (review_id) * FROM reviews),
w AS (SELECT stars, unnest(regexp_extract_all(lower(text), '[\\p{L}\\p{N}]+')) AS word
      FROM d WHERE stars IN (1, 2, 3, 4, 5)),
c AS (SELECT stars, word, count(*) AS n FROM w GROUP BY 1, 2)
SELECT stars, CAST(row_number() OVER (PARTITION BY stars ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM c QUALIFY rank <= 20
"""
