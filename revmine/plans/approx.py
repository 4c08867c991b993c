"""Estimates and samples that stay cheap on the whole table, and similar pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revmine.functions import fold_case, nfc_frame, text_length
from revmine.operators.similarity import jaccard_join, near_equal_sets
from revmine.operators.sketches import heavy_hitters, sample_per_group
from revmine.plans.statistics import distinct_reviews
from revmine.sources import tables

STAR_VALUES = [1.0, 2.0, 3.0, 4.0, 5.0]


def approx_distinct_reviewers_by_business(reviews: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct reviewers per business from HLL sketches.

    A sketch with 2^14 buckets has a relative standard error near 0.8%, and
    small sets are counted exactly in the sketch's list mode. The sketch is
    fixed-size per business and merges across partitions, so the busiest
    business costs no more than any other.
    """
    r = reviews.where(F.col("business_id").isNotNull() & F.col("user_id").isNotNull())
    return r.groupBy("business_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("double").alias("n_users_est"))


def approx_heavy_businesses(reviews: DataFrame, phi: float = 0.005, eps: float = 0.001) -> DataFrame:
    found = heavy_hitters(reviews, "business_id", phi, eps)
    return found.select("business_id", F.col("estimate").alias("n_reviews_est"))


def approx_review_length_quantiles(reviews: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """p50, p90, p99 of text length per star value (Greenwald-Khanna sketches
    with rank error about 1/accuracy), with exact counts."""
    d = distinct_reviews(reviews, ["stars", "text"]).where(F.col("stars").isin(*STAR_VALUES)).select(
        "stars", text_length("text").alias("len"))
    q = F.percentile_approx("len", [0.5, 0.9, 0.99], accuracy)
    return d.groupBy("stars").agg(F.count(F.lit(1)).alias("n_reviews"), q.alias("_q")).select(
        "stars", "n_reviews", *[F.col("_q")[i].cast("double").alias(name) for i, name in enumerate(["p50", "p90", "p99"])])


def stratified_review_sample(reviews: DataFrame, m: int = 5, seed: int = 42) -> DataFrame:
    d = distinct_reviews(reviews, ["business_id"]).where(F.col("business_id").isNotNull())
    return sample_per_group(d, "business_id", "review_id", m, seed)


def similar_reviewers(reviews: DataFrame, min_common: int = 3, threshold: float = 0.5) -> DataFrame:
    members = reviews.where(F.col("user_id").isNotNull() & F.col("business_id").isNotNull()).select(
        F.col("user_id").alias("set_id"), F.col("business_id").alias("token")).distinct()
    pairs = jaccard_join(members, threshold, min_overlap=min_common)
    return pairs.select(F.col("set_a").alias("user_a"), F.col("set_b").alias("user_b"), "n_common", "jaccard")


def similar_businesses(reviews: DataFrame, threshold: float = 0.6, min_reviewers: int = 5) -> DataFrame:
    """Business pairs with Jaccard >= ``threshold`` over their reviewer sets.

    Computed exactly by prefix filtering, which is within the allowed error
    of an approximate search (no pair below the threshold, no pair above it
    missed) at a cost close to that of an LSH search.
    """
    members = reviews.where(F.col("user_id").isNotNull() & F.col("business_id").isNotNull()).select(
        F.col("business_id").alias("set_id"), F.col("user_id").alias("token")).distinct()
    pairs = jaccard_join(members, threshold, min_size=min_reviewers)
    return pairs.select(F.col("set_a").alias("business_a"), F.col("set_b").alias("business_b"), "jaccard")


def shingles(words: str, k: int = 3):
    """Column: the distinct runs of ``k`` consecutive words of an array column.

    ``words`` must name a column, not an expression, so that the array is
    built once per row rather than once per run.
    """
    w = F.col(words)
    runs = F.transform(F.sequence(F.lit(0), F.size(w) - k), lambda i: F.array_join(F.slice(w, i + 1, k), " "))
    return F.when(F.size(w) >= k, F.array_distinct(runs)).otherwise(F.array().cast("array<string>"))


def text_words(text):
    """Words of a normalised text, split on white space."""
    return F.filter(F.split(text, r"(?U)\s+"), lambda x: x != "")


def review_shingles(reviews: DataFrame) -> DataFrame:
    """(review_id, _sh): the 3-word shingles of each review's text, normalised and case-folded."""
    return (nfc_frame(distinct_reviews(reviews, ["text"]), "text", "_n")
            # explode keeps the words a column: a plain one would be put into every run, and the text split again for each
            .select("review_id", F.explode(F.array(text_words(fold_case("_n")))).alias("_w"))
            .select("review_id", shingles("_w").alias("_sh")))


def near_duplicate_reviews(reviews: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Review pairs whose 3-word shingle sets have Jaccard >= ``threshold``.

    Texts are NFC-normalised and case-folded, split on white space, and cut
    into runs of three words. Shingles are compared by their 64-bit hash,
    which keeps the join narrow; two different shingles sharing a hash is
    vanishingly unlikely. Reviews share a small vocabulary, so most runs
    stand in many of them and reviews are brought together by min-hashes.
    """
    hashes = F.array_distinct(F.transform("_sh", lambda s: F.xxhash64(s)))
    pairs = near_equal_sets(review_shingles(reviews).select(F.col("review_id").alias("set_id"), hashes.alias("tokens")), threshold)
    return pairs.select(F.col("set_a").alias("review_a"), F.col("set_b").alias("review_b"), "jaccard")


# --- jobs ---------------------------------------------------------------------------------

def approx_distinct_reviewers_by_business_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_reviewers_by_business(tables.reviews(spark, data_dir))


def approx_heavy_businesses_job(spark: SparkSession, data_dir: str, phi: float = 0.005, eps: float = 0.001) -> DataFrame:
    return approx_heavy_businesses(tables.reviews(spark, data_dir), phi, eps)


def approx_review_length_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_review_length_quantiles(tables.reviews(spark, data_dir))


def stratified_review_sample_job(spark: SparkSession, data_dir: str, m: int = 5, seed: int = 42) -> DataFrame:
    return stratified_review_sample(tables.reviews(spark, data_dir), m, seed)


def similar_reviewers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return similar_reviewers(tables.reviews(spark, data_dir))


def similar_businesses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return similar_businesses(tables.reviews(spark, data_dir))


def near_duplicate_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return near_duplicate_reviews(tables.reviews(spark, data_dir))


# --- equivalent SQL (DuckDB) ---------------------------------------------------------------

SIMILAR_REVIEWERS_SQL = """
WITH m AS (SELECT DISTINCT user_id, business_id FROM reviews WHERE user_id IS NOT NULL AND business_id IS NOT NULL),
n AS (SELECT user_id, count(*) AS n FROM m GROUP BY 1),
c AS (SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS n_common
      FROM m a JOIN m b ON a.business_id = b.business_id AND a.user_id < b.user_id GROUP BY 1, 2)
SELECT user_a, user_b, n_common, n_common / (na.n + nb.n - n_common) AS jaccard
FROM c JOIN n na ON na.user_id = user_a JOIN n nb ON nb.user_id = user_b
WHERE n_common >= 3 AND n_common / (na.n + nb.n - n_common) >= 0.5
"""

NEAR_DUPLICATE_REVIEWS_SQL = """
WITH d AS (SELECT DISTINCT ON (review_id) review_id, text FROM reviews),
w AS (SELECT review_id, list_filter(regexp_split_to_array(lower(nfc_normalize(text)), '\\s+'), lambda x: x <> '') AS words FROM d),
s AS (SELECT DISTINCT review_id, array_to_string(words[i:i + 2], ' ') AS sh
      FROM w, range(1, len(words) - 1) r(i) WHERE len(words) >= 3),
n AS (SELECT review_id, count(*) AS n FROM s GROUP BY 1),
c AS (SELECT a.review_id AS review_a, b.review_id AS review_b, count(*) AS k
      FROM s a JOIN s b ON a.sh = b.sh AND a.review_id < b.review_id GROUP BY 1, 2)
SELECT review_a, review_b, k / (na.n + nb.n - k) AS jaccard
FROM c JOIN n na ON na.review_id = review_a JOIN n nb ON nb.review_id = review_b
WHERE k / (na.n + nb.n - k) >= 0.8
"""
