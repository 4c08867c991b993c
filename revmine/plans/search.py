"""Full-text search over reviews: an index stored as tables, and ranked answers from it.

The index lists, for every word, the reviews that hold it. Each of its files is sorted by word, so a search reads only
the parts of the files that hold its words, whatever the size of the index. Common words spread over many files.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revmine.functions import word_tokens
from revmine.plans.statistics import distinct_reviews
from revmine.session import work_dir
from revmine.sources import tables

QUERIES = {1: "cold coffee, rude staff", 2: "best noodle soup", 3: "CLEAN table friendly service"}


def _word_counts(words: Column) -> Column:
    """The distinct words of a sorted array, each with how often it is there."""
    starts = F.filter(F.transform(words, lambda w, i: F.when((i == 0) | (F.get(words, i - 1) != w), F.struct(w.alias("word"), i.alias("at")))), lambda s: s.isNotNull())
    # the inner array holds one element, so that the starts are found once and not for every word
    return F.flatten(F.transform(F.array(starts), lambda found: F.transform(found, lambda s, i: F.struct(
        s["word"].alias("word"), (F.coalesce(F.get(found, i + 1)["at"], F.size(words)) - s["at"]).alias("times")))))


def build_index(reviews: DataFrame, path: str) -> None:
    """Store the index of all reviews at ``path``: ``reviews`` (number, review_id, text), ``postings`` (word, number, times, words)
    and ``size`` (reviews, words). Postings name a review by its number, which takes less room than its id."""
    spark = reviews.sparkSession
    distinct_reviews(reviews, ["text"]).select(F.monotonically_increasing_id().alias("number"), "review_id", F.coalesce("text", F.lit("")).alias("text")).write.parquet(f"{path}/reviews")
    texts = spark.read.parquet(f"{path}/reviews").select("number", F.explode(F.array(F.sort_array(word_tokens("text")))).alias("sorted"))
    postings = texts.select("number", F.size("sorted").alias("words"), F.inline(_word_counts(F.col("sorted")))).select("word", "number", "times", "words")
    # placing words by range would count all words twice, the first time for a sample; rebalancing splits the files of common words too
    postings.hint("rebalance", "word").sortWithinPartitions("word", "number").write.parquet(f"{path}/postings")
    spark.read.parquet(f"{path}/reviews").agg(
        F.count(F.lit(1)).alias("reviews"), F.coalesce(F.sum(F.size(word_tokens("text"))), F.lit(0)).alias("words")).write.parquet(f"{path}/size")


def _one_of(column: str, values: list[str]) -> Column:
    """Whether ``column`` is one of ``values``, asked in short lists: files are searched for each value of a short list, but for the whole range of a long one."""
    values, each = sorted(values), max(10, math.ceil(len(values) / 100))
    lists = [F.col(column).isin(values[i:i + each]) for i in range(0, len(values), each)]
    return reduce(or_, lists, F.lit(False))


def search(spark: SparkSession, path: str, queries: dict[int, str], k: int = 10) -> DataFrame:
    """The ``k`` reviews that match each numbered query best: query_no, rank, review_id, score.

    Reviews are scored by BM25 (k1 = 1.2, b = 0.75): rare words count more, long reviews less. Equal scores are ordered by id.
    """
    asked = spark.createDataFrame([*queries.items()], "query_no int, query string").select(
        "query_no", F.explode(F.array_distinct(word_tokens("query"))).alias("word"))
    words = [r.word for r in asked.select("word").distinct().collect()]  # the words of the queries
    size = spark.read.parquet(f"{path}/size").first()
    postings = spark.read.parquet(f"{path}/postings").where(_one_of("word", words))
    holders = postings.groupBy("word").agg(F.count(F.lit(1)).alias("d"))
    weights = asked.join(holders, "word").select("query_no", "word", F.log(1 + (size.reviews - F.col("d") + 0.5) / (F.col("d") + 0.5)).alias("weight"))
    mean = size.words / size.reviews if size.words else 1.0
    part = F.col("weight") * 2.2 * F.col("times") / (F.col("times") + 0.3 + 0.9 * F.col("words") / F.lit(mean))
    # one row for each word of the queries
    scores = postings.join(F.broadcast(weights), "word").groupBy("query_no", "number").agg(F.round(F.sum(part), 6).alias("score"))
    # ids decide between equal scores, so all reviews that score as well as the last one stay until theirs are known
    best = scores.withColumn("_r", F.rank().over(Window.partitionBy("query_no").orderBy(F.desc("score")))).where(F.col("_r") <= k)
    named = best.join(spark.read.parquet(f"{path}/reviews").select("number", "review_id"), "number")
    rank = F.row_number().over(Window.partitionBy("query_no").orderBy(F.desc("score"), "review_id"))
    return named.withColumn("rank", rank).where(F.col("rank") <= k).select("query_no", "rank", "review_id", "score")


def review_text_search_job(spark: SparkSession, data_dir: str, queries: dict[int, str] | None = None, k: int = 10, index: str | None = None) -> DataFrame:
    """Build the index of all reviews, at ``index`` or a fresh folder under the checkpoint folder, and answer ``queries`` from it."""
    path = index or work_dir(spark, "review_index")
    build_index(tables.reviews(spark, data_dir), path)
    return search(spark, path, queries or QUERIES, k)


REVIEW_TEXT_SEARCH_SQL = f"""
WITH q AS (SELECT DISTINCT query_no, unnest(regexp_extract_all(lower(query), '[\\p{{L}}\\p{{N}}]+')) AS word
           FROM (VALUES {", ".join(f"({n}, '{q}')" for n, q in QUERIES.items())}) t(query_no, query)),
r AS (SELECT review_id, regexp_extract_all(lower(text), '[\\p{{L}}\\p{{N}}]+') AS words FROM (SELECT DISTINCT ON (review_id) * FROM reviews)),
s AS (SELECT count(*) AS n, avg(len(words)) AS l FROM r),
p AS (SELECT word, review_id, len, count(*) AS f FROM (SELECT review_id, len(words) AS len, unnest(words) AS word FROM r) GROUP BY ALL),
d AS (SELECT word, ln(1 + (any_value(n) - count(*) + 0.5) / (count(*) + 0.5)) AS w FROM p, s GROUP BY word),
c AS (SELECT query_no, review_id, round(sum(w * 2.2 * f / (f + 0.3 + 0.9 * len / l)), 6) AS score
      FROM q JOIN p USING (word) JOIN d USING (word), s GROUP BY 1, 2)
SELECT query_no, CAST(row_number() OVER (PARTITION BY query_no ORDER BY score DESC, review_id) AS INTEGER) AS rank, review_id, score
FROM c QUALIFY rank <= 10
"""
