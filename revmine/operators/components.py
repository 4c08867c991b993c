"""Connected components of a large undirected graph in few rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revmine.session import materialize

#: Links that are worth a task of their own: small graphs take few tasks, and few files between them.
TASK_LINKS = 250_000


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (src, dst) that has a neighbour.

    The component is the smallest node id reachable. Each round links every
    node's larger neighbours, then its smaller ones, to the smallest node it
    knows ("large star, small star"), which roughly halves the distance to
    the component's smallest node: a chain of n nodes needs about log(n)
    rounds, not n. Rounds run until no edge changes. A node with very many
    neighbours is only ever part of a partial aggregate or a join that Spark
    can split, never one group in one task. Null ids and self links are left out.
    """
    pair = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"), (F.col("src") != F.col("dst")).alias("_ok"))
    links = materialize(pair.where("_ok").select("src", "dst").distinct())
    state = _state(links)
    while True:
        tasks = state[0] // TASK_LINKS + 1
        links = materialize(_small_star(_large_star(links.coalesce(tasks), tasks), tasks))
        new = _state(links)
        if new == state:
            break
        state = new
    roots = links.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
    return links.select(F.col("src").alias("node"), F.col("dst").alias("component")).unionByName(roots)


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(src, dst))")).first())


def _distinct(links: DataFrame, tasks: int) -> DataFrame:
    return links.coalesce(tasks).distinct().coalesce(tasks)


def _large_star(links: DataFrame, tasks: int) -> DataFrame:
    """Every larger neighbour of a node now points to the smallest node next to it."""
    both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    low = both.groupBy("src").agg(F.min("dst").alias("_low")).select("src", F.least("src", "_low").alias("_low"))
    return _distinct(both.where(F.col("dst") > F.col("src")).join(low, "src").select(
        F.col("dst").alias("src"), F.col("_low").alias("dst")), tasks)


def _small_star(links: DataFrame, tasks: int) -> DataFrame:
    """A node and its smaller neighbours now point to the smallest of them."""
    low = links.groupBy("src").agg(F.min("dst").alias("_low"))
    moved = links.join(low, "src").where(F.col("dst") != F.col("_low")).select(F.col("dst").alias("src"), F.col("_low").alias("dst"))
    return _distinct(moved.unionByName(low.select("src", F.col("_low").alias("dst"))), tasks)
