"""The friendship graph: connected groups of users and an influence score.

Both are iterative DataFrame jobs: each round is a join of the edge list with
the current labels or ranks and a grouped aggregate, and each round's result
is checkpointed so the plan does not grow with the number of rounds. A user
with thousands of friends only adds rows to a partial aggregate.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revmine.operators.components import connected_components
from revmine.session import materialize
from revmine.sources import tables


def friend_edges(users: DataFrame) -> DataFrame:
    """Directed edges (src, dst): dst is in src's friends list, is a listed
    user and is not src; repeats removed."""
    listed = users.select(F.col("user_id").alias("dst")).distinct()
    raw = users.select(F.col("user_id").alias("src"), F.explode("friends").alias("dst")).where(
        F.col("dst").isNotNull() & (F.col("dst") != F.col("src")))
    return raw.join(listed, "dst", "left_semi").select("src", "dst").distinct()


def friend_graph_components(users: DataFrame) -> DataFrame:
    nodes = users.select(F.col("user_id").alias("node")).distinct()
    linked = connected_components(friend_edges(users)).withColumnRenamed("node", "_node")
    comp = nodes.join(linked, F.col("node") == F.col("_node"), "left").select("node", F.coalesce("component", "node").alias("component"))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(F.col("node").alias("user_id"), "component", "component_size")


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             max_rounds: int = 200) -> DataFrame:
    """(node, rank): the stationary PageRank with dangling mass spread evenly.

    Each round sends rank/outdegree along every edge and sums what each node
    receives; the rank of nodes without out-edges is summed to one number and
    shared by all nodes. Stops when the total change falls below ``tol``; the
    change shrinks by ``damping`` each round, so running out of rounds is an error.
    """
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    # every round sends a row along each edge: nodes are numbered to keep it narrow, and the edges stay where their source is
    ids = materialize(nodes.select("node", F.monotonically_increasing_id().alias("id")))
    from_id = materialize(edges.join(ids.select(F.col("node").alias("src"), F.col("id").alias("from")), "src").select("from", "dst"))
    out = from_id.groupBy("from").agg(F.count(F.lit(1)).alias("_deg"))
    places = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links = from_id.join(ids.select(F.col("node").alias("dst"), F.col("id").alias("to")), "dst").select("from", "to").repartition(
        places, "from").sortWithinPartitions("from").persist(StorageLevel.MEMORY_AND_DISK)
    ranks = materialize(ids.join(out, F.col("id") == F.col("from"), "left").select("id", "_deg", F.lit(1.0 / n).alias("rank")))
    unsent = F.coalesce(F.sum(F.when(F.col("_deg").isNull(), F.col("rank"))), F.lit(0.0))
    dangling = ranks.agg(unsent).first()[0]
    for _ in range(max_rounds):
        shares = ranks.where(F.col("_deg").isNotNull()).select(F.col("id").alias("from"), (F.col("rank") / F.col("_deg")).alias("_share"))
        received = links.join(shares, "from").groupBy("to").agg(F.sum("_share").alias("_in"))
        base = (1.0 - damping) / n + damping * dangling / n
        new = materialize(ranks.join(received, F.col("id") == F.col("to"), "left").select(
            "id", "_deg", (F.lit(base) + damping * F.coalesce("_in", F.lit(0.0))).alias("rank"), F.col("rank").alias("_old")))
        delta, dangling = new.agg(F.sum(F.abs(F.col("rank") - F.col("_old"))), unsent).first()
        ranks = new.drop("_old")
        if delta < tol:
            links.unpersist()
            return ids.join(ranks, "id").select("node", "rank")
    raise RuntimeError(f"PageRank still changes by {delta} after {max_rounds} rounds")


def friend_pagerank(users: DataFrame, damping: float = 0.85) -> DataFrame:
    nodes = users.select(F.col("user_id").alias("node")).distinct()
    ranks = pagerank(nodes, friend_edges(users), damping)
    return ranks.select(F.col("node").alias("user_id"), "rank")


def friend_graph_components_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return friend_graph_components(tables.users(spark, data_dir))


def friend_pagerank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return friend_pagerank(tables.users(spark, data_dir))


# --- equivalent SQL (DuckDB) ---------------------------------------------------------------

FRIEND_GRAPH_COMPONENTS_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT u.user_id AS a, f.v AS b FROM users u, unnest(u.friends) AS f(v)
  WHERE f.v IS NOT NULL AND f.v <> u.user_id AND f.v IN (SELECT user_id FROM users)),
und AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
reach(node, other) AS (
  SELECT user_id, user_id FROM users
  UNION
  SELECT r.node, und.b FROM reach r JOIN und ON und.a = r.other),
comp AS (SELECT node AS user_id, min(other) AS component FROM reach GROUP BY node)
SELECT user_id, component, count(*) OVER (PARTITION BY component) AS component_size FROM comp
"""
