"""Market-basket jobs: pairs, baskets, frequent itemsets and what is derived from them.

A user's distinct businesses form a basket (or, turned around, a business's
distinct users). Mining is exact: every itemset of any size whose support,
the number of baskets holding all its members, is at least ``s``.

Default supports are chosen per job so the result stays a readable size on
these tables; every job takes ``support`` as a parameter.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revmine.operators import apriori as mining
from revmine.operators import itemsets as sets
from revmine.operators.baskets import (
    basket_members,
    basket_size_distribution,
    build_baskets,
    item_support,
    members_of_large_baskets,
)
from revmine.operators.closed import closed_frequent_itemsets
from revmine.operators.ranking import top_k
from revmine.plans.enrich import DETAIL_COLUMNS, member_details, state_pairs
from revmine.session import materialize
from revmine.sources import tables
from revmine.sources.pairs import parse_pair_lines

HEAVY_THRESHOLD = 70


def pairs_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_pair_lines(tables.pair_lines(spark, data_dir))


def user_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """(basket_id = user_id, item = business_id) from the exported pair files."""
    return basket_members(pairs_from_lines(spark, data_dir), "user_id", "business_id")


def review_members(reviews: DataFrame) -> DataFrame:
    """User baskets straight from the reviews table."""
    return basket_members(reviews, "user_id", "business_id")


def _baskets_out(members: DataFrame) -> DataFrame:
    return build_baskets(members).select(F.col("basket_id").alias("user_id"), "items", "n_items")


def frequent_with_report(members: DataFrame, support: int, chunks: int, report_out: str | None) -> DataFrame:
    """Frequent itemsets; when ``report_out`` is given, also the SON candidate
    and frequent-itemset text report."""
    if report_out is None:
        return mining.apriori(members, support)
    candidates, frequent = mining.son(members, support, chunks)
    from revmine.sinks.reports import write_itemset_report

    write_itemset_report(sets.report_lines(candidates, frequent), report_out)
    return frequent


# --- jobs over a folder of tables ---------------------------------------------------------

def pair_lines_parse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairs_from_lines(spark, data_dir)


def user_baskets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _baskets_out(user_members(spark, data_dir))


def heavy_user_baskets_job(spark: SparkSession, data_dir: str, threshold: int = HEAVY_THRESHOLD) -> DataFrame:
    return _baskets_out(members_of_large_baskets(user_members(spark, data_dir), threshold))


def basket_size_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket_size_distribution(user_members(spark, data_dir))


def business_support_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_support(user_members(spark, data_dir)).select(F.col("item").alias("business_id"), "support")


def frequent_businesses_job(spark: SparkSession, data_dir: str, support: int = 5, chunks: int = 2,
                            report_out: str | None = None) -> DataFrame:
    """Sets of businesses reviewed together by at least ``support`` users."""
    mining._validate_support(support)
    return frequent_with_report(user_members(spark, data_dir), support, chunks, report_out)


def frequent_users_job(spark: SparkSession, data_dir: str, support: int = 8, chunks: int = 2,
                       report_out: str | None = None) -> DataFrame:
    """Sets of users who reviewed at least ``support`` common businesses."""
    mining._validate_support(support)
    members = basket_members(pairs_from_lines(spark, data_dir), "business_id", "user_id")
    return frequent_with_report(members, support, chunks, report_out)


def frequent_businesses_heavy_users_job(spark: SparkSession, data_dir: str, support: int = 3,
                                        threshold: int = HEAVY_THRESHOLD, chunks: int = 2,
                                        report_out: str | None = None) -> DataFrame:
    """Frequent business sets among baskets of more than ``threshold`` businesses;
    support is counted among those baskets only."""
    mining._validate_support(support)
    members = members_of_large_baskets(user_members(spark, data_dir), threshold)
    return frequent_with_report(members, support, chunks, report_out)


def son_candidates_job(spark: SparkSession, data_dir: str, support: int = 5, chunks: int = 2) -> DataFrame:
    return mining.son_candidates(user_members(spark, data_dir), support, chunks)


def itemset_report_job(spark: SparkSession, data_dir: str, support: int = 5, chunks: int = 2,
                       out: str | None = None) -> DataFrame:
    candidates, frequent = mining.son(user_members(spark, data_dir), support, chunks)
    lines = sets.report_lines(candidates, frequent)
    if out:
        from revmine.sinks.reports import write_itemset_report
        write_itemset_report(lines, out)
    return lines


def co_reviewed_business_sets_job(spark: SparkSession, data_dir: str, support: int = 8) -> DataFrame:
    return mining.apriori(review_members(tables.reviews(spark, data_dir)), support)


def frequent_business_pairs_job(spark: SparkSession, data_dir: str, support: int = 8) -> DataFrame:
    pairs = mining.apriori(review_members(tables.reviews(spark, data_dir)), support, max_size=2)
    return pairs.where(F.col("size") == 2).select(
        F.col("items")[0].alias("business_a"), F.col("items")[1].alias("business_b"),
        F.col("support").alias("n_users"))


def top_co_reviewed_pairs(members: DataFrame, k: int = 100, probe_items: int = 200) -> DataFrame:
    """The k business pairs with most common users, exactly, without counting
    every co-occurring pair.

    Pairs among the ``probe_items`` most supported items are counted first;
    the k-th best of those counts, T, is a lower bound on the true k-th best.
    A pair's count never exceeds its members' supports, so only pairs of
    items with support >= T can reach the top k, and those are mined exactly
    at support T.
    """
    support = item_support(members)
    probe = support.orderBy(F.desc("support"), F.asc("item")).limit(probe_items).select("item")
    probe_members = members.join(F.broadcast(probe), "item", "left_semi")  # at most probe_items rows
    probe_pairs = mining.apriori(probe_members, 1, max_size=2).where(F.col("size") == 2)
    kth = probe_pairs.orderBy(F.desc("support")).limit(k).agg(F.min("support"), F.count(F.lit(1))).first()
    bound = int(kth[0]) if kth[0] is not None and kth[1] >= k else 1
    pairs = mining.apriori(members, bound, max_size=2).where(F.col("size") == 2)
    named = pairs.select(F.col("items")[0].alias("business_a"), F.col("items")[1].alias("business_b"),
                         F.col("support").alias("n_users"))
    best = top_k(named, [F.desc("n_users"), F.asc("business_a"), F.asc("business_b")], k)
    return best.select(F.col("rank").cast("int").alias("rank"), "business_a", "business_b", "n_users")


def top_co_reviewed_pairs_job(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    return top_co_reviewed_pairs(review_members(tables.reviews(spark, data_dir)), k)


def itemset_size_summary_job(spark: SparkSession, data_dir: str, support: int = 5) -> DataFrame:
    return sets.size_summary(frequent_businesses_job(spark, data_dir, support))


def maximal_frequent_itemsets_job(spark: SparkSession, data_dir: str, support: int = 5) -> DataFrame:
    return sets.maximal_itemsets(frequent_businesses_job(spark, data_dir, support))


def closed_frequent_itemsets_job(spark: SparkSession, data_dir: str, support: int = 5) -> DataFrame:
    """Mined directly, so low supports work where the list of all frequent itemsets would be endless."""
    return closed_frequent_itemsets(user_members(spark, data_dir), support)


def association_rules_job(spark: SparkSession, data_dir: str, support: int = 5,
                          min_confidence: float = 0.5) -> DataFrame:
    members = user_members(spark, data_dir)
    n_baskets = members.select("basket_id").distinct().count()
    frequent = mining.apriori(members, support)
    return sets.association_rules(frequent, n_baskets, min_confidence)


def frequent_itemsets_by_state(reviews: DataFrame, businesses: DataFrame, support: int = 5) -> DataFrame:
    """Frequent business sets within each state, mined in one pass.

    The state is folded into the basket key (user, state) and prefixed to
    every item, so all states are mined by one level-wise loop; itemsets
    never mix states because a basket holds one state's businesses only.
    """
    states = businesses.where(F.col("state").isNotNull() & F.col("business_id").isNotNull()).select(
        "business_id", "state").distinct()
    r = reviews.where(F.col("user_id").isNotNull() & F.col("business_id").isNotNull()).select(
        "user_id", "business_id")
    tagged = r.join(states, "business_id").select(
        F.concat_ws("\u0001", "state", "user_id").alias("basket_id"),
        F.concat_ws("\u0001", "state", "business_id").alias("item")).distinct()
    found = mining.apriori(tagged, support)
    state = F.split(F.col("items")[0], "\u0001").getItem(0)
    return found.select(
        state.alias("state"),
        F.transform("items", lambda x: F.split(x, "\u0001").getItem(1)).alias("items"), "size", "support")


def frequent_itemsets_by_state_job(spark: SparkSession, data_dir: str, support: int = 5) -> DataFrame:
    return frequent_itemsets_by_state(tables.reviews(spark, data_dir), tables.businesses(spark, data_dir), support)


def itemset_business_details_job(spark: SparkSession, data_dir: str, support: int = 5) -> DataFrame:
    frequent = mining.apriori(user_members(spark, data_dir), support)
    members = frequent.where(F.col("size") >= 2).select(F.explode("items").alias("business_id")).distinct()
    return member_details(tables.businesses(spark, data_dir), members)


def state_heavy_user_itemset_details(reviews: DataFrame, businesses: DataFrame, state: str = "NV",
                                     threshold: int = HEAVY_THRESHOLD, support: int = 2) -> DataFrame:
    """Pairs of one state, heavy-user baskets, frequent sets, then member
    details with the largest frequent set size of each member. One plan, no
    files between the stages."""
    pairs = state_pairs(reviews, businesses, state).where(F.col("user_id").isNotNull())
    members = members_of_large_baskets(basket_members(pairs, "user_id", "business_id"), threshold)
    frequent = mining.apriori(members, support).where(F.col("size") >= 2)
    best = frequent.select(F.explode("items").alias("business_id"), "size").groupBy("business_id").agg(
        F.max("size").alias("max_size"))
    return businesses.join(best, "business_id").select(*DETAIL_COLUMNS, F.col("max_size").cast("int"))


def state_heavy_user_itemset_details_job(spark: SparkSession, data_dir: str, state: str = "NV",
                                         threshold: int = HEAVY_THRESHOLD, support: int = 2,
                                         out: str | None = None) -> DataFrame:
    result = state_heavy_user_itemset_details(tables.reviews(spark, data_dir), tables.businesses(spark, data_dir),
                                              state, threshold, support)
    if out:
        from revmine.sinks.files import write_csv
        write_csv(result, out)
    return result


def sampled_frequent_itemsets(members: DataFrame, support_fraction: float = 0.1, fraction: float = 0.5,
                              seed: int = 7, slack: float = 0.8) -> DataFrame:
    """Itemsets that at least ``support_fraction`` of all baskets hold, found in a sample of baskets: ``items, size,
    support, in_sample, complete``.

    Baskets are sampled by a seeded hash of their id, so a basket is kept or dropped whole, and mined at a threshold
    lowered by ``slack``. What is found is counted over all baskets, so supports are exact. So are the smallest itemsets
    that the sample did not show: if none of them is frequent, no larger one can be, and the result is proven
    ``complete``. Otherwise they are added (``in_sample`` is false), and itemsets that contain them may be missing.
    """
    from revmine.functions import md5_bucket

    buckets = 10_000
    keep = md5_bucket(F.concat(F.lit(f"{seed}:"), F.col("basket_id")), buckets) < int(fraction * buckets)
    baskets = members.groupBy("basket_id").agg(F.first(keep).alias("sampled")).agg(
        F.count(F.lit(1)).alias("all"), F.count_if("sampled").alias("sampled")).first()
    support = max(1, math.ceil(round(support_fraction * baskets["all"], 6)))
    found = mining.apriori(members.where(keep), max(2, int(support_fraction * baskets["sampled"] * slack)))
    frequent = materialize(mining.count_support(found, members).where(F.col("support") >= support))
    # single members and pairs are counted where they occur; larger sets need all their subsets to be frequent
    small = mining.apriori(members, support, max_size=2).join(frequent, "items", "left_anti")
    large = mining.count_support(mining.next_candidates(frequent), members).where(F.col("support") >= support)
    missed = materialize(small.unionByName(large))
    return frequent.withColumn("in_sample", F.lit(True)).unionByName(missed.withColumn("in_sample", F.lit(False))).withColumn(
        "complete", F.lit(missed.isEmpty()))


def sampled_frequent_itemsets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampled_frequent_itemsets(user_members(spark, data_dir))


# --- equivalent SQL (DuckDB) ---------------------------------------------------------------
# Frequent itemsets of every size come from a recursive CTE that grows each
# basket's sorted itemsets one member at a time and, within each step, keeps
# only new itemsets whose count of baskets (times the chunk count) reaches the
# support, exactly the level-wise definition.

PARSED_PAIRS_SQL = """
parsed_lines AS (
  SELECT source_file, line_no,
         list_transform(regexp_extract_all(regexp_replace(line, '\\r$', ''), '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
                        lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                                  THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END) AS f
  FROM pair_lines),
pairs AS (
  SELECT source_file, line_no, f[1] AS user_id, f[2] AS business_id FROM parsed_lines
  WHERE len(f) >= 2 AND f[1] <> '' AND f[2] <> '' AND f[1] <> 'user_id')
"""

PAIR_LINES_PARSE_SQL = f"WITH {PARSED_PAIRS_SQL} SELECT * FROM pairs"

_USER_MEMBERS = "SELECT DISTINCT user_id AS basket_id, business_id AS item FROM pairs"
_BUSINESS_MEMBERS = "SELECT DISTINCT business_id AS basket_id, user_id AS item FROM pairs"
_REVIEW_MEMBERS = ("SELECT DISTINCT user_id AS basket_id, business_id AS item FROM reviews "
                   "WHERE user_id IS NOT NULL AND business_id IS NOT NULL")


def _itemsets_sql(members: str, support: int, chunks: int = 1, min_basket: int = 0,
                  max_size: int = 1000, with_pairs: bool = True) -> str:
    """SQL for (items, size, support, chunk) of itemsets passing within chunks."""
    prefix = f"{PARSED_PAIRS_SQL}," if with_pairs else ""
    return f"""
WITH RECURSIVE {prefix}
members AS (
  SELECT basket_id, item, CAST(('0x' || substr(md5(basket_id), 1, 8)) AS BIGINT) % {chunks} AS chunk
  FROM ({members}) QUALIFY count(*) OVER (PARTITION BY basket_id) > {min_basket}),
singles AS (
  SELECT * FROM members QUALIFY count(*) OVER (PARTITION BY chunk, item) * {chunks} >= {support}),
grown(chunk, basket_id, last_item, items, size) AS (
  SELECT chunk, basket_id, item, [item], 1 FROM singles
  UNION ALL
  SELECT g.chunk, g.basket_id, s.item, list_append(g.items, s.item), g.size + 1
  FROM grown g JOIN singles s ON s.chunk = g.chunk AND s.basket_id = g.basket_id AND s.item > g.last_item
  WHERE g.size < {max_size}
  QUALIFY count(*) OVER (PARTITION BY g.chunk, g.items, s.item) * {chunks} >= {support})
"""


def _frequent_sql(members: str, support: int, min_basket: int = 0, max_size: int = 1000,
                  with_pairs: bool = True) -> str:
    return (_itemsets_sql(members, support, 1, min_basket, max_size, with_pairs)
            + ", frequent AS (SELECT items, CAST(size AS INTEGER) AS size, count(*) AS support "
              "FROM grown GROUP BY items, size)")


FREQUENT_BUSINESSES_SQL = _frequent_sql(_USER_MEMBERS, 5) + " SELECT * FROM frequent"
FREQUENT_USERS_SQL = _frequent_sql(_BUSINESS_MEMBERS, 8) + " SELECT * FROM frequent"
FREQUENT_BUSINESSES_HEAVY_USERS_SQL = _frequent_sql(_USER_MEMBERS, 3, min_basket=70) + " SELECT * FROM frequent"
SON_CANDIDATES_SQL = (_itemsets_sql(_USER_MEMBERS, 5, 2)
                      + " SELECT DISTINCT items, CAST(size AS INTEGER) AS size FROM grown")
CO_REVIEWED_BUSINESS_SETS_SQL = (_frequent_sql(_REVIEW_MEMBERS, 8, with_pairs=False)
                                 + " SELECT * FROM frequent")
FREQUENT_BUSINESS_PAIRS_SQL = f"""
SELECT a.item AS business_a, b.item AS business_b, count(*) AS n_users
FROM ({_REVIEW_MEMBERS}) a JOIN ({_REVIEW_MEMBERS}) b ON a.basket_id = b.basket_id AND a.item < b.item
GROUP BY 1, 2 HAVING count(*) >= 8
"""
TOP_CO_REVIEWED_PAIRS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n_users DESC, business_a, business_b) AS INTEGER) AS rank, *
FROM (SELECT a.item AS business_a, b.item AS business_b, count(*) AS n_users
      FROM ({_REVIEW_MEMBERS}) a JOIN ({_REVIEW_MEMBERS}) b ON a.basket_id = b.basket_id AND a.item < b.item
      GROUP BY 1, 2)
QUALIFY rank <= 100
"""
ITEMSET_REPORT_SQL = (_itemsets_sql(_USER_MEMBERS, 5, 2) + """,
cands AS (SELECT DISTINCT items, size FROM grown),
counted AS (SELECT c.items, c.size, count(*) AS support FROM cands c
            JOIN (SELECT basket_id, list(item) AS b FROM members GROUP BY 1) m ON list_has_all(m.b, c.items)
            GROUP BY 1, 2)
SELECT 'Candidates' AS section, CAST(size AS INTEGER) AS size,
       string_agg('(''' || array_to_string(items, ''', ''') || ''')', ',' ORDER BY items) AS line, count(*) AS n
FROM cands GROUP BY size
UNION ALL
SELECT 'Frequent Itemsets', CAST(size AS INTEGER),
       string_agg('(''' || array_to_string(items, ''', ''') || ''')', ',' ORDER BY items), count(*)
FROM counted WHERE support >= 5 GROUP BY size
""")
USER_BASKETS_SQL = f"""WITH {PARSED_PAIRS_SQL}
SELECT user_id, list_sort(list(DISTINCT business_id)) AS items, CAST(count(DISTINCT business_id) AS INTEGER) AS n_items
FROM pairs GROUP BY user_id"""
HEAVY_USER_BASKETS_SQL = f"SELECT * FROM ({USER_BASKETS_SQL}) WHERE n_items > 70"
BASKET_SIZE_DISTRIBUTION_SQL = f"""
SELECT n_items, count(*) AS n_baskets,
       CAST(coalesce(sum(count(*)) OVER (ORDER BY n_items DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT)
         AS n_baskets_larger
FROM ({USER_BASKETS_SQL}) GROUP BY n_items"""
BUSINESS_SUPPORT_SQL = f"""WITH {PARSED_PAIRS_SQL}
SELECT business_id, count(DISTINCT user_id) AS support FROM pairs GROUP BY business_id"""
_FREQ5 = _frequent_sql(_USER_MEMBERS, 5)
ITEMSET_SIZE_SUMMARY_SQL = _FREQ5 + """
SELECT size, count(*) AS n_itemsets, max(support) AS max_support,
       (SELECT CAST(max(size) AS INTEGER) FROM frequent) AS max_size FROM frequent GROUP BY size"""
MAXIMAL_FREQUENT_ITEMSETS_SQL = _FREQ5 + """
SELECT * FROM frequent f WHERE NOT EXISTS (
  SELECT 1 FROM frequent g WHERE g.size > f.size AND list_has_all(g.items, f.items))"""
CLOSED_FREQUENT_ITEMSETS_SQL = _FREQ5 + """
SELECT * FROM frequent f WHERE NOT EXISTS (
  SELECT 1 FROM frequent g WHERE g.size > f.size AND g.support = f.support AND list_has_all(g.items, f.items))"""
ASSOCIATION_RULES_SQL = _FREQ5 + """,
n AS (SELECT count(DISTINCT basket_id) AS n FROM members),
r AS (SELECT list_filter(z.items, lambda x: x <> y.item) AS antecedent, y.item AS consequent, z.support
      FROM frequent z, unnest(z.items) AS y(item) WHERE z.size >= 2)
SELECT r.antecedent, r.consequent, r.support, r.support / x.support AS confidence,
       (r.support / x.support) / (c.support / n.n) AS lift
FROM r JOIN frequent x ON x.items = r.antecedent JOIN frequent c ON c.items = [r.consequent], n
WHERE r.support / x.support >= 0.5"""
ITEMSET_BUSINESS_DETAILS_SQL = _FREQ5 + """
SELECT business_id, name, city, stars, categories FROM businesses
WHERE business_id IN (SELECT unnest(items) FROM frequent WHERE size >= 2)"""
FREQUENT_ITEMSETS_BY_STATE_SQL = _frequent_sql(
    "SELECT DISTINCT b.state || chr(1) || r.user_id AS basket_id, b.state || chr(1) || r.business_id AS item "
    "FROM reviews r JOIN (SELECT DISTINCT business_id, state FROM businesses WHERE state IS NOT NULL) b "
    "USING (business_id) WHERE r.user_id IS NOT NULL", 5, with_pairs=False) + """
SELECT split_part(items[1], chr(1), 1) AS state, list_transform(items, lambda x: split_part(x, chr(1), 2)) AS items,
       size, support FROM frequent"""
STATE_HEAVY_USER_ITEMSET_DETAILS_SQL = _frequent_sql(
    "SELECT DISTINCT user_id AS basket_id, business_id AS item FROM reviews WHERE user_id IS NOT NULL "
    "AND business_id IN (SELECT business_id FROM businesses WHERE state = 'NV')", 2, min_basket=70,
    with_pairs=False) + """,
best AS (SELECT m.item AS business_id, max(f.size) AS max_size FROM frequent f, unnest(f.items) AS m(item)
         WHERE f.size >= 2 GROUP BY 1)
SELECT b.business_id, b.name, b.city, b.stars, b.categories, CAST(best.max_size AS INTEGER) AS max_size
FROM businesses b JOIN best USING (business_id)"""
