"""Connected components of an edge list, computed with DataFrame joins and aggregations."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.operators.joins import salted_join
from logweir.sources.scratch import materialize, workspace


def connected_components(
    pairs: DataFrame, materialize_result: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Map each `node` of a two-column edge list to its `root`, the smallest id in its component. Roots get no row.

    Edges point from the larger id to the smaller. In each iteration, a node reconnects its other targets to its
    smallest target (its parent), then points to its grandparent. This pointer jumping halves each path, so the number
    of iterations is logarithmic in the path length. Each iteration is checkpointed to shared storage, and joins are
    salted to handle skew from high-degree nodes.
    """
    with workspace(pairs.sparkSession) as checkpoint:
        directed = pairs.select(
            F.greatest(*pairs.columns).alias("node"),
            F.least(*pairs.columns).alias("root"),
        )
        edges = checkpoint(directed.filter(F.col("node") != F.col("root")))
        while True:
            has_multiple_targets = (F.min("root") != F.max("root")).alias("forks")
            parents = checkpoint(
                edges.groupBy("node").agg(
                    F.min("root").alias("target"), has_multiple_targets
                )
            )
            grandparents = parents.select(
                F.col("node").alias("target"), F.col("target").alias("beyond")
            )
            ancestors = salted_join(parents, grandparents, ["target"], ["node"])
            if ancestors.filter(F.col("forks") | F.col("beyond").isNotNull()).isEmpty():
                return materialize_result(
                    parents.select("node", F.col("target").alias("root"))
                )
            branching_edges = salted_join(
                edges, parents.filter("forks"), ["node"], ["root"], "inner"
            )
            rewired = (
                branching_edges.filter(F.col("root") != F.col("target"))
                .select("root", "target")
                .distinct()
            )
            edges = checkpoint(
                ancestors.select(
                    "node", F.coalesce("beyond", "target").alias("root")
                ).union(rewired)
            )


def merge_components(components: DataFrame, merges: DataFrame) -> DataFrame:
    """Update `components` with `merges`, which assigns new roots to existing roots or previously isolated nodes."""
    root_mapping = merges.select(
        F.col("node").alias("root"), F.col("root").alias("new_root")
    )
    remapped = salted_join(components, root_mapping, ["root"], ["node"])
    return remapped.select(
        "node", F.coalesce("new_root", "root").alias("root")
    ).unionByName(merges)
