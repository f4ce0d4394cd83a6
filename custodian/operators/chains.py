"""Following successor pointers in parallel (path doubling).

Given nodes that each point to at most one successor, find every node on the
path that starts at a root.  Walking the path one step per round would need as
many rounds as the path is long.  Path doubling needs about log2 of it: after
round k the known set holds the nodes at distances 0 .. 2^k - 1 from the root,
and the jump table maps each node 2^k steps ahead.  Each doubling is two
joins; a few doublings are chained per written round, so the lineage stays
short while the number of Spark jobs stays small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodian.session import stage


def nodes_on_paths(
    edges: DataFrame,
    roots: DataFrame,
    keys: Sequence[str],
    node: str = "seq",
    successor: str = "next_seq",
    steps_per_round: int = 2,
) -> DataFrame:
    """Rows ``(keys..., node)`` of every node reachable from a root, roots included.

    ``edges`` has one row per node with its successor (null at a path end);
    ``roots`` lists the starting nodes.  Nodes are identified by ``keys`` plus
    ``node``, and successors stay within the same keys.
    """
    keys = list(keys)
    jump = edges.filter(F.col(successor).isNotNull()).select(*keys, node, F.col(successor).alias("__jump"))
    jump = stage(jump, "chain-jump")
    known = stage(roots.select(*keys, node).distinct().withColumn("__step", F.lit(0)), "chain-known")
    while True:
        # Several doublings per written round: the known distances grow from 2^k to 2^(k+steps).
        for step in range(1, steps_per_round + 1):
            reached = known.join(jump, [*keys, node]).select(*keys, F.col("__jump").alias(node), F.lit(step).alias("__step"))
            known = known.unionByName(reached)
            if step < steps_per_round:
                jump = _doubled(jump, keys, node)
        known = stage(known, "chain-known")
        # The path is covered once the last doubling of a round reaches no node.
        if known.filter(F.col("__step") == steps_per_round).isEmpty():
            return known.drop("__step")
        known = known.withColumn("__step", F.lit(0))
        jump = stage(_doubled(jump, keys, node), "chain-jump")


def _doubled(jump: DataFrame, keys: list[str], node: str) -> DataFrame:
    """The jump table composed with itself: each node maps twice as far ahead."""
    a, b = jump.alias("a"), jump.alias("b")
    twice = a.join(b, [F.col(f"a.{k}") == F.col(f"b.{k}") for k in keys] + [F.col("a.__jump") == F.col(f"b.{node}")])
    return twice.select(
        *[F.col(f"a.{k}").alias(k) for k in keys], F.col(f"a.{node}").alias(node), F.col("b.__jump").alias("__jump")
    )
