"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monutally.session import materialize


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Columns ``node`` and ``component``: the smallest node reachable from each node that has an edge.

    Edges may repeat, point either way or join a node to itself; edges with a null end are ignored. An
    isolated node has no row. Each round points every node at the smallest neighbour of its neighbours
    (the large-star and small-star steps), so that the number of rounds grows with the logarithm of the
    longest path. No node's neighbours are gathered: they meet only in a minimum, which Spark combines
    before the shuffle, and in a join against a written table of one row per node, which Spark can split.
    """
    links = edges.select(F.greatest(a, b).alias("child"), F.least(a, b).alias("parent"))
    links = materialize(
        links.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("child") != F.col("parent"))).distinct(),
        "links",
    )
    state = _state(links)
    while state[0]:
        links = _large_star(links)
        links = _small_star(links)
        before, state = state, _state(links)
        if state == before:
            break
    return links.select(F.col("child").alias("node"), F.col("parent").alias("component")).union(
        links.select(F.col("parent").alias("node"), F.col("parent").alias("component")).distinct()
    )


def _state(links: DataFrame) -> tuple:
    """Number and checksum of the links: equal before and after a round only once nothing moves."""
    checksum = F.sum(F.xxhash64("child", "parent").cast("decimal(38,0)"))
    return tuple(links.agg(F.count("*"), checksum).first())


def _smallest_parent(links: DataFrame) -> DataFrame:
    return materialize(links.groupBy(F.col("child").alias("key")).agg(F.min("parent").alias("least")), "parents")


def _large_star(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the smallest node next to it."""
    least = _smallest_parent(links)
    moved = links.join(least, links["parent"] == least["key"], "left").select(
        "child", F.coalesce("least", "parent").alias("parent")
    )
    kept = least.select(F.col("key").alias("child"), F.col("least").alias("parent"))
    return materialize(moved.union(kept).distinct(), "links")


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = _smallest_parent(links)
    moved = links.join(least, links["child"] == least["key"]).select(
        F.col("parent").alias("child"), F.col("least").alias("parent")
    )
    kept = least.select(F.col("key").alias("child"), F.col("least").alias("parent"))
    return materialize(moved.where(F.col("child") != F.col("parent")).union(kept).distinct(), "links")
