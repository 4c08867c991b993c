"""Partition layout: how rows spread over partitions, as read and when keyed.

Placing reviews by business puts every review of a business in one partition,
so later per-business aggregates and joins need no further shuffle. The
profile shows the price: the partition of the busiest business is as large
as that business.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revmine.functions import md5_bucket
from revmine.sources import tables


def partition_profile(df: DataFrame, layout: str) -> DataFrame:
    """(layout, partition_id, n_items) for every partition of ``df``, empty
    ones included with 0. Only the partition count is read on the driver; the
    rows are counted where they lie."""
    n = df.rdd.getNumPartitions()
    counts = df.select(F.spark_partition_id().alias("partition_id")).groupBy("partition_id").agg(
        F.count(F.lit(1)).alias("n_items"))
    ids = df.sparkSession.range(n).select(F.col("id").cast("int").alias("partition_id"))
    return ids.join(counts, "partition_id", "left").select(
        F.lit(layout).alias("layout"), "partition_id", F.coalesce("n_items", F.lit(0)).cast("bigint").alias("n_items"))


def place_by_key(df: DataFrame, key: str, n: int) -> DataFrame:
    """Rows placed in ``n`` partitions by the portable MD5 bucket of ``key``
    (null keys in partition 0); partition i holds exactly bucket i."""
    bucket = F.coalesce(md5_bucket(key, n), F.lit(0))
    return df.repartitionById(n, bucket)


def layout_comparison(reviews: DataFrame, n: int = 8) -> DataFrame:
    """Rows per partition as read ('default') and placed by business ('keyed')."""
    as_read = partition_profile(reviews.select("business_id"), "default")
    keyed = partition_profile(place_by_key(reviews.select("business_id"), "business_id", n), "keyed")
    return as_read.unionByName(keyed)


def keyed_partition_profile(reviews: DataFrame, n: int = 8) -> DataFrame:
    """Rows and distinct businesses in each of the ``n`` keyed partitions."""
    placed = place_by_key(reviews.select("business_id"), "business_id", n)
    per = placed.select(F.spark_partition_id().alias("partition_id"), "business_id").groupBy("partition_id").agg(
        F.count(F.lit(1)).alias("n_items"), F.count_distinct("business_id").alias("n_keys"))
    ids = reviews.sparkSession.range(n).select(F.col("id").cast("int").alias("partition_id"))
    return ids.join(per, "partition_id", "left").select(
        "partition_id", F.coalesce("n_items", F.lit(0)).cast("bigint").alias("n_items"),
        F.coalesce("n_keys", F.lit(0)).cast("bigint").alias("n_keys"))


def write_keyed(reviews: DataFrame, path: str, n: int = 8, mode: str = "errorifexists") -> None:
    """Write the reviews laid out in ``n`` partitions by business: part file i
    holds bucket i."""
    place_by_key(reviews, "business_id", n).write.mode(mode).parquet(path)


def layout_comparison_job(spark: SparkSession, data_dir: str, n: int = 8, out: str | None = None) -> DataFrame:
    result = layout_comparison(tables.reviews(spark, data_dir), n)
    if out:
        from revmine.sinks.reports import write_layout_report
        write_layout_report(result, out)
    return result


def keyed_partition_profile_job(spark: SparkSession, data_dir: str, n: int = 8, out: str | None = None) -> DataFrame:
    reviews = tables.reviews(spark, data_dir)
    if out:
        write_keyed(reviews, out, n)
    return keyed_partition_profile(reviews, n)


KEYED_PARTITION_PROFILE_SQL = """
WITH p AS (SELECT coalesce(CAST(('0x' || substr(md5(business_id), 1, 8)) AS BIGINT) % 8, 0) AS partition_id, business_id
           FROM reviews)
SELECT CAST(r.i AS INTEGER) AS partition_id, count(p.partition_id) AS n_items, count(DISTINCT p.business_id) AS n_keys
FROM range(8) r(i) LEFT JOIN p ON p.partition_id = r.i GROUP BY r.i
"""
