"""The site's own files: loading them into tables, and SQL over them as they are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revmine.operators.baskets import basket_members
from revmine.plans.mining import frequent_with_report
from revmine.plans.statistics import review_statistics
from revmine.sinks.reports import write_statistics_report
from revmine.sources import tables
from revmine.sources.jsonl import read_json_inferred, read_json_objects
from revmine.sources.pairs import parse_pair_lines, read_pair_csv
from revmine.sources.store import replace_tables, stored_table
from revmine.sources.views import sql_over_views

#: How ratings differ by price: a business counts for every price range that one of its rows holds.
RATINGS_BY_PRICE = """
WITH priced AS (SELECT DISTINCT business_id, attributes.price_range FROM businesses WHERE attributes.price_range IS NOT NULL),
rated AS (SELECT business_id, count(*) AS n, sum(stars) AS total, count(stars) AS n_stars FROM reviews GROUP BY business_id)
SELECT price_range, count(*) AS n_businesses, coalesce(sum(n), 0) AS n_reviews, sum(total) / nullif(sum(n_stars), 0) AS avg_stars
FROM priced LEFT JOIN rated USING (business_id) GROUP BY price_range
"""


def import_site_files(spark: SparkSession, store: str, reviews: str, businesses: str, pairs: str) -> None:
    """Load JSON Lines dumps of reviews and businesses and CSV files of user-business pairs into the tables of ``store``.

    Each argument is a file, a folder or a pattern. All three tables (``reviews``, ``businesses``, ``pairs``) are replaced
    together. A line of a dump that is not one JSON object, or holds a value of another type, fails the load and
    leaves the stored tables as they were.
    """
    replace_tables(spark, store, {
        "reviews": read_json_objects(spark, reviews, tables.REVIEWS),
        "businesses": read_json_objects(spark, businesses, tables.BUSINESSES),
        "pairs": parse_pair_lines(read_pair_csv(spark, pairs)),
    })


def report_on_store(spark: SparkSession, store: str, out: str, support: int = 5, chunks: int = 2) -> DataFrame:
    """Write the review statistics and the itemset report of a store's tables to ``out``; returns the frequent business sets."""
    write_statistics_report(review_statistics(stored_table(spark, store, "reviews")), f"{out}/statistics")
    members = basket_members(stored_table(spark, store, "pairs"), "user_id", "business_id")
    return frequent_with_report(members, support, chunks, f"{out}/itemsets")


def sql_over_dumps(spark: SparkSession, dumps: dict[str, str], query: str = RATINGS_BY_PRICE) -> DataFrame:
    """The rows of an SQL query over JSON Lines dumps, by table name. Fields and types are found from all their lines."""
    return sql_over_views(spark, {name: read_json_inferred(spark, path) for name, path in dumps.items()}, query)
