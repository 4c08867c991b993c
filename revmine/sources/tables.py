"""Explicit schemas and readers for the review tables.

Tables are read by name from a folder holding ``<name>.parquet``, or, as
exported, ``<name>.json`` (JSON Lines) and ``pair_lines.csv``. Reading with a declared schema keeps jobs independent of schema inference and lets
Catalyst prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from revmine.sources.jsonl import read_json_fields
from revmine.sources.pairs import read_pair_csv

REVIEWS = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("useful", T.LongType()),
    T.StructField("funny", T.LongType()),
    T.StructField("cool", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("date", T.StringType()),
])

BUSINESSES = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("review_count", T.LongType()),
    T.StructField("is_open", T.LongType()),
    T.StructField("attributes", T.StructType([
        T.StructField("price_range", T.LongType()),
        T.StructField("wifi", T.StringType()),
        T.StructField("outdoor_seating", T.BooleanType()),
        T.StructField("accepts_cards", T.BooleanType()),
    ])),
    T.StructField("categories", T.StringType()),
    T.StructField("hours", T.StructType([
        T.StructField(day, T.StringType())
        for day in ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")
    ])),
])

USERS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("review_count", T.LongType()),
    T.StructField("member_since", T.StringType()),
    T.StructField("useful", T.LongType()),
    T.StructField("funny", T.LongType()),
    T.StructField("cool", T.LongType()),
    T.StructField("fans", T.LongType()),
    T.StructField("elite", T.ArrayType(T.IntegerType())),
    T.StructField("friends", T.ArrayType(T.StringType())),
    T.StructField("average_stars", T.DoubleType()),
])

TIPS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("compliment_count", T.LongType()),
])

CHECKINS = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("date", T.StringType()),
])

REVIEW_FEED = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

PAIR_LINES = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "reviews": REVIEWS,
    "businesses": BUSINESSES,
    "users": USERS,
    "tips": TIPS,
    "checkins": CHECKINS,
    "review_feed": REVIEW_FEED,
    "pair_lines": PAIR_LINES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema, from Parquet or else from its exported form."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    try:
        return reader.parquet(table_path(data_dir, name))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND" or name not in SCHEMAS:
            raise
        exported = f"{data_dir.rstrip('/')}/{name}"
        if name == "pair_lines":
            return read_pair_csv(spark, f"{exported}.csv")
        return read_json_fields(spark, f"{exported}.json", SCHEMAS[name])


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews")


def businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "businesses")


def users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "users")


def tips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tips")


def checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "checkins")


def review_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "review_feed")


def pair_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pair_lines")
