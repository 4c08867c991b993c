"""Partition layouts keep every row and key in place; mining plans stay in the JVM."""

import os

from pyspark.sql import functions as F

from revmine.functions import md5_bucket
from revmine.operators import apriori
from revmine.operators.baskets import basket_members
from revmine.plans import layout
from revmine.sources import tables


def test_layout_profiles(spark, data_root):
    reviews = tables.reviews(spark, os.path.join(data_root, "odd"))
    n_rows = reviews.count()
    prof = layout.layout_comparison(reviews, 8).collect()
    for name in ("default", "keyed"):
        part = [r for r in prof if r.layout == name]
        assert sum(r.n_items for r in part) == n_rows
        assert sorted(r.partition_id for r in part) == list(range(len(part)))
    assert len([r for r in prof if r.layout == "keyed"]) == 8


def test_keyed_placement_puts_each_key_in_its_bucket(spark, data_root):
    reviews = tables.reviews(spark, os.path.join(data_root, "odd")).select("business_id")
    placed = layout.place_by_key(reviews, "business_id", 8).select(
        "business_id", F.spark_partition_id().alias("p"))
    wrong = placed.where(F.col("p") != F.coalesce(md5_bucket("business_id", 8), F.lit(0))).count()
    assert wrong == 0
    per = layout.keyed_partition_profile(tables.reviews(spark, os.path.join(data_root, "odd")), 8).collect()
    n_keys = reviews.where(F.col("business_id").isNotNull()).distinct().count()
    assert sum(r.n_keys for r in per) == n_keys


def test_more_partitions_than_keys_reports_empty_ones(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",)], "business_id string")
    per = layout.keyed_partition_profile(df, 16).collect()
    assert len(per) == 16 and sum(r.n_items for r in per) == 3
    assert sum(1 for r in per if r.n_items == 0) >= 14


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_mining_plan_has_no_python_and_no_cartesian(spark):
    pairs = spark.createDataFrame([("u1", "a"), ("u1", "b"), ("u2", "a"), ("u2", "b"), ("u3", "a")],
                                  "user_id string, business_id string")
    members = basket_members(pairs, "user_id", "business_id")
    for df in (apriori.apriori(members, 2), apriori.count_support(
            spark.createDataFrame([(["a", "b"],)], "items array<string>"), members)):
        plan = _plan(df)
        for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert banned not in plan
