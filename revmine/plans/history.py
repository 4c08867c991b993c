"""What was known when: features as of each review, versions, cohorts and shifts of a rating."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revmine.operators.running import sums_before
from revmine.plans.quality import REVIEW_FEED_PARSE_SQL
from revmine.plans.statistics import distinct_reviews
from revmine.session import work_dir
from revmine.sources import feed as feed_source
from revmine.sources import tables
from revmine.streaming.feed import REVIEW_TIME_SQL, review_time

VERSION_FIELDS = ["user_id", "business_id", "stars", "text", "date"]


def timed_reviews(reviews: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct reviews whose date is a real time: review_id, ``columns`` and ``at``, the time in seconds."""
    dated = distinct_reviews(reviews, [*columns, "date"]).withColumn("at", F.unix_seconds(review_time()))
    return dated.where(F.col("at").isNotNull()).select("review_id", *columns, "at")


def review_asof_features(reviews: DataFrame) -> DataFrame:
    """For each review, the number and mean stars of the reviews of its business, and of its user, that are strictly older.

    Reviews of the same second don't count for each other, so later reviews never change a row.
    A null id has no other reviews. Reviews without a readable time are left out everywhere.
    """
    known = timed_reviews(reviews, ["business_id", "user_id", "stars"])
    seen = sums_before(known, {"business": "business_id", "user": "user_id"},
                       {"n": F.lit(1), "stars": F.col("stars"), "rated": F.col("stars").isNotNull().cast("bigint")})
    mean = lambda of: F.when(F.col(f"{of}_rated") > 0, F.col(f"{of}_stars") / F.col(f"{of}_rated")).alias(f"{of}_avg")
    count = lambda of: F.col(f"{of}_n").cast("bigint").alias(f"{of}_n")
    return seen.select("review_id", count("business"), mean("business"), count("user"), mean("user"))


def rating_shift_points(reviews: DataFrame, least: int = 10) -> DataFrame:
    """Per business, the moment that divides its reviews into the two parts whose mean stars differ most.

    A part has ``least`` reviews or more. The difference is weighed by the sizes of both parts, as the sum of squares
    that the cut explains; of equal cuts the earliest is taken. A business with fewer reviews has no row.
    """
    known = timed_reviews(reviews, ["business_id", "stars"]).where(F.col("business_id").isNotNull() & F.col("stars").isin(1.0, 2.0, 3.0, 4.0, 5.0))
    moments = known.groupBy("business_id", "at").agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("stars"))
    cuts = sums_before(moments, {"before": "business_id"}, {"n": F.col("n"), "stars": F.col("stars")})
    whole = moments.groupBy("business_id").agg(F.sum("n").alias("all_n"), F.sum("stars").alias("all_stars")).where(F.col("all_n") >= 2 * least)
    sides = cuts.select("business_id", "at", "before_n", "before_stars").join(whole, "business_id").select(
        "business_id", "at", F.col("before_n").cast("bigint").alias("n_before"), (F.col("before_stars") / F.col("before_n")).alias("avg_before"),
        (F.col("all_n") - F.col("before_n")).cast("bigint").alias("n_after"),
        ((F.col("all_stars") - F.col("before_stars")) / (F.col("all_n") - F.col("before_n"))).alias("avg_after"),
    ).where((F.col("n_before") >= least) & (F.col("n_after") >= least))
    strength = F.round(F.col("n_before") * F.col("n_after") / (F.col("n_before") + F.col("n_after")) * (F.col("avg_after") - F.col("avg_before")) ** 2, 6)
    best = sides.groupBy("business_id").agg(F.min(F.struct((-strength).alias("weak"), "at", "n_before", "avg_before", "n_after", "avg_after")).alias("cut"))
    days = F.date_from_unix_date(F.floor(F.col("cut.at") / 86_400).cast("int")).cast("string")
    part = lambda size, top: F.lpad((F.pmod(F.floor(F.col("cut.at") / size), F.lit(top))).cast("string"), 2, "0")
    clock = F.concat_ws(":", part(3600, 24), part(60, 60), part(1, 60))
    return best.select("business_id", F.concat_ws(" ", days, clock).alias("shifted_at"), "cut.n_before", "cut.avg_before", "cut.n_after", "cut.avg_after")


def reviewer_cohort_retention(reviews: DataFrame) -> DataFrame:
    """Of the users whose first review is in a month, how many review ``months_since`` months later.

    A user's months are gathered in one row, at most one entry for each month; rows without a user or a month are left out.
    """
    dated = reviews.where(F.col("user_id").isNotNull() & F.col("date").rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])"))
    users = dated.groupBy("user_id").agg(F.collect_set(F.substring("date", 1, 7)).alias("months"))
    number = lambda month: F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int")
    active = users.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
    counts = active.groupBy("cohort", (number("month") - number("cohort")).alias("months_since")).agg(F.count(F.lit(1)).alias("n_users"))
    # everyone is active in the first month
    size = F.max(F.when(F.col("months_since") == 0, F.col("n_users"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_size", size).withColumn("share", F.col("n_users") / F.col("cohort_size"))


def review_versions(reviews: DataFrame, events: DataFrame) -> DataFrame:
    """Every version of each review with the time it was valid.

    The stored review comes first, valid from no known time, then each upsert of ``events`` in order of arrival. A version ends
    when the review's next event arrives; a delete only ends one. Versions without an end are the reviews as they are now.
    """
    first = distinct_reviews(reviews).select("review_id", *VERSION_FIELDS, F.lit(None).cast("timestamp").alias("arrived_at"),
                                             F.lit(None).cast("bigint").alias("event_id"), F.lit("upsert").alias("op"))
    every = first.unionByName(events.select(*first.columns))
    order = Window.partitionBy("review_id").orderBy(F.col("arrived_at").asc_nulls_first(), "event_id")
    written = F.col("op") == "upsert"
    number = F.count_if(written).over(order.rowsBetween(Window.unboundedPreceding, 0)).cast("int")
    placed = every.withColumns({"version": number, "valid_to": F.lead("arrived_at").over(order)}).where(written)
    return placed.select("review_id", "version", F.col("arrived_at").alias("valid_from"), "valid_to", *VERSION_FIELDS)


# --- jobs ---------------------------------------------------------------------------------

def review_asof_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_asof_features(tables.reviews(spark, data_dir))


def rating_shift_points_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_shift_points(tables.reviews(spark, data_dir))


def reviewer_cohort_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviewer_cohort_retention(tables.reviews(spark, data_dir))


def review_version_history_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the history as a table, to ``out`` or a fresh folder under the checkpoint folder, and read it back."""
    path = out or work_dir(spark, "review_versions")
    review_versions(tables.reviews(spark, data_dir), feed_source.parse_feed(tables.review_feed(spark, data_dir))).write.parquet(path)
    return spark.read.parquet(path)


# --- equivalent SQL (DuckDB) ---------------------------------------------------------------

TIMED_REVIEWS_SQL = f"""
timed AS (SELECT * FROM (SELECT *, {REVIEW_TIME_SQL} AS rt FROM (SELECT DISTINCT ON (review_id) * FROM reviews)) WHERE rt IS NOT NULL)
"""

_EARLIER = "ORDER BY rt RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING"
REVIEW_ASOF_FEATURES_SQL = f"""
WITH {TIMED_REVIEWS_SQL}
SELECT review_id,
       CASE WHEN business_id IS NULL THEN 0 ELSE count(*) OVER b END AS business_n,
       CASE WHEN business_id IS NOT NULL THEN avg(stars) OVER b END AS business_avg,
       CASE WHEN user_id IS NULL THEN 0 ELSE count(*) OVER u END AS user_n,
       CASE WHEN user_id IS NOT NULL THEN avg(stars) OVER u END AS user_avg
FROM timed WINDOW b AS (PARTITION BY business_id {_EARLIER}), u AS (PARTITION BY user_id {_EARLIER})
"""

RATING_SHIFT_POINTS_SQL = f"""
WITH {TIMED_REVIEWS_SQL},
r AS (SELECT business_id, rt, count(*) AS n, sum(stars) AS s FROM timed
      WHERE business_id IS NOT NULL AND stars IN (1, 2, 3, 4, 5) GROUP BY 1, 2),
c AS (SELECT *, sum(n) OVER b - n AS nb, sum(s) OVER b - s AS sb, sum(n) OVER w AS na, sum(s) OVER w AS sa FROM r
      WINDOW b AS (PARTITION BY business_id ORDER BY rt), w AS (PARTITION BY business_id)),
k AS (SELECT business_id, rt, CAST(nb AS BIGINT) AS n_before, sb / nb AS avg_before, CAST(na - nb AS BIGINT) AS n_after,
             (sa - sb) / (na - nb) AS avg_after FROM c WHERE nb >= 10 AND na - nb >= 10)
SELECT business_id, strftime(rt, '%Y-%m-%d %H:%M:%S') AS shifted_at, n_before, avg_before, n_after, avg_after FROM k
QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY
  round(n_before * n_after / (n_before + n_after) * power(avg_after - avg_before, 2), 6) DESC, rt) = 1
"""

REVIEWER_COHORT_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT user_id, substr(date, 1, 7) AS month FROM reviews
           WHERE user_id IS NOT NULL AND regexp_matches(date, '^[0-9]{4}-(0[1-9]|1[0-2])')),
c AS (SELECT *, min(month) OVER (PARTITION BY user_id) AS cohort FROM m),
n AS (SELECT cohort, CAST((CAST(substr(month, 1, 4) AS INT) - CAST(substr(cohort, 1, 4) AS INT)) * 12
             + CAST(substr(month, 6, 2) AS INT) - CAST(substr(cohort, 6, 2) AS INT) AS INTEGER) AS months_since,
             count(DISTINCT user_id) AS n_users FROM c GROUP BY 1, 2),
s AS (SELECT cohort, count(DISTINCT user_id) AS cohort_size FROM c GROUP BY 1)
SELECT cohort, months_since, n_users, cohort_size, n_users / cohort_size AS share FROM n JOIN s USING (cohort)
"""

REVIEW_VERSION_HISTORY_SQL = f"""
WITH e AS (SELECT review_id, op, arrived_at, event_id, user_id, business_id, stars, text, date FROM ({REVIEW_FEED_PARSE_SQL})
           UNION ALL SELECT DISTINCT ON (review_id) review_id, 'upsert', NULL, NULL, user_id, business_id, stars, text, date FROM reviews),
v AS (SELECT *, lead(arrived_at) OVER w AS valid_to FROM e WINDOW w AS (PARTITION BY review_id ORDER BY arrived_at NULLS FIRST, event_id))
SELECT review_id, CAST(row_number() OVER (PARTITION BY review_id ORDER BY arrived_at NULLS FIRST, event_id) AS INTEGER) AS version,
       arrived_at AS valid_from, valid_to, user_id, business_id, stars, text, date
FROM v WHERE op = 'upsert'
"""
