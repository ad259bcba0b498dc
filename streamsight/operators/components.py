"""Connected components of a large undirected graph given as an edge table.

Alternating Large-Star and Small-Star rounds (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) turn every component into a
star around its smallest node in O(log n) rounds, however long its paths are.
Each round is a grouped minimum per node (a partial, map-side aggregate, so a
node with a huge number of neighbours is pre-reduced before the shuffle) and a
join of the edges with those minima.  The edge table is checkpointed every
round into the session's checkpoint folder, so the plan does not grow with the
number of rounds and a lost executor recomputes one round only.

Nodes may be any orderable column type (numbers, text, structs); the label of
a component is its smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _undirected(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        edges.select(F.col("b").alias("src"), F.col("a").alias("dst")))
    return both.where(F.col("src") != F.col("dst")).distinct()


def large_star(edges: DataFrame) -> DataFrame:
    """Connect every neighbour larger than a node to the smallest node of its neighbourhood."""
    both = _undirected(edges)
    smallest = both.groupBy("src").agg(F.min("dst").alias("_m")).select(
        "src", F.least(F.col("src"), F.col("_m")).alias("m"))
    out = both.join(smallest, "src").where(F.col("dst") > F.col("src"))
    return out.select(F.col("dst").alias("a"), F.col("m").alias("b")).distinct()


def small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    oriented = edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("src"), F.least("a", "b").alias("dst")).distinct()
    smallest = oriented.groupBy("src").agg(F.min("dst").alias("m"))
    to_min = oriented.join(smallest, "src").select(F.col("dst").alias("a"), F.col("m").alias("b"))
    self_to_min = smallest.select(F.col("src").alias("a"), F.col("m").alias("b"))
    out = to_min.unionByName(self_to_min)
    return out.where(F.col("a") != F.col("b")).distinct()


def _state(edges: DataFrame) -> tuple:
    """Number of edges and the sum of their hashes, which tell one round's edges from the next's in one pass."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def component_roots(edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """``node, root`` for every node of the edge table ``a, b``; ``root`` is the
    smallest node of its component.  Rounds run until the edges stop changing
    (or ``max_rounds``, which raises if reached before convergence)."""
    current = edges.select("a", "b").where(F.col("a").isNotNull() & F.col("b").isNotNull()).distinct()
    current = current.checkpoint()
    state, rounds = _state(current), 0
    while True:
        rounds += 1
        nxt = small_star(large_star(current)).checkpoint()
        before, state = state, _state(nxt)
        current = nxt
        if state == before:
            break
        if max_rounds is not None and rounds >= max_rounds:
            raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    # Converged edges form stars: each non-root node points at its root.
    members = current.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("root"))
    return members.unionByName(roots).distinct()
