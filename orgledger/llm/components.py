"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgledger.llm.scratch import Scratch


def _fingerprint(edges: DataFrame) -> tuple:
    """Number of edges and an order-free hash of them: equal for equal sets of edges."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = both.groupBy("node").agg(F.min("root").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    linked = both.join(least, "node").where(F.col("root") > F.col("node"))
    return linked.select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every smaller neighbour of a node, and the node, to the smallest of them."""
    least = edges.groupBy("node").agg(F.min("root").alias("least"))
    moved = edges.join(least, "node").where(F.col("root") != F.col("least")).select(F.col("root").alias("node"), F.col("least").alias("root"))
    return moved.union(least.select("node", F.col("least").alias("root"))).distinct()


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """The component of every node that has an edge: ``node``, ``component``.

    ``edges`` has two columns of one ordered type; direction, repeats, loops and edges with a
    null end do not matter.  ``component`` is the smallest node that can be reached.

    Alternates two star operations until the edges stay the same: then each component is a
    star around its smallest node.  Each step groups and joins on one key, so a node with
    very many neighbours is split by the adaptive join and never gathered.  Every step is
    written to ``scratch``, and the one before it removed.
    """
    a, b = edges.columns
    first = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct()
    current, step = scratch.keep(first, "edges-0"), 0
    seen = _fingerprint(current)
    while seen[0]:
        step += 1
        following = scratch.keep(_small_star(_large_star(current)), f"edges-{step}")
        scratch.drop(f"edges-{step - 1}")
        now, current = _fingerprint(following), following
        if now == seen:
            break
        seen = now
    roots = current.select(F.col("root").alias("node"), F.col("root").alias("component")).distinct()
    return current.select("node", F.col("root").alias("component")).union(roots)
