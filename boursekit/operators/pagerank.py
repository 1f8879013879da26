"""Weighted PageRank on a bipartite graph, with a guaranteed relative error bound."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boursekit.session import materialize


def bipartite_pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.005
) -> DataFrame:
    """Return each `node` with its PageRank `score` and an `is_left` flag. Scores sum to 1.

    `edges` has one row per (`left`, `right`) node pair, with directed weights `rightward`
    and `leftward`; a weight of 0 means no edge. A dangling node distributes its score
    uniformly over all nodes. Put the side with fewer nodes on the left.

    Up to a common factor, the scores solve `x = 1 + damping * P'x`. Only the left side is
    iterated, two hops at a time, which removes the oscillation between the two sides. The
    constant (teleport) term is rescaled at each step to preserve the total, so the error
    shrinks at the graph's mixing rate. Each left node implies a value for that term; the
    range of those values bounds every score's relative error, which must be within `tolerance`.
    """
    transitions = materialize(_normalize_edge_weights(edges), "pagerank-edges")

    def propagate(
        scores: DataFrame, source: str, target: str, constant: float
    ) -> DataFrame:
        contribution = F.coalesce(
            F.sum(F.col("score") * F.col(f"{target}ward")), F.lit(0.0)
        )
        return (
            transitions.join(scores, source)
            .groupBy(target)
            .agg((constant + damping * contribution).alias("score"))
        )

    # The teleport term's contribution to each left node, both directly and via the right side.
    state = transitions.groupBy("left").agg(
        (1 + damping * F.sum("leftward")).alias("base")
    )
    state = materialize(state.withColumn("score", F.col("base")), "pagerank")
    teleport = 1.0
    converged = state.isEmpty()
    while not converged:
        two_hop = propagate(
            propagate(state, "left", "right", 0.0), "right", "left", 0.0
        ).withColumnRenamed("score", "returned")
        step = materialize(state.join(two_hop, "left"), "pagerank")
        lost_mass = F.col("score") - F.col("returned")
        base = F.col("base")
        teleport, lower, upper = step.agg(
            F.sum(lost_mass) / F.sum(base),
            F.min(lost_mass / base),
            F.max(lost_mass / base),
        ).first()
        state = step.select(
            "left", "base", (F.col("returned") + teleport * base).alias("score")
        )
        converged = upper <= lower * (1 + tolerance)

    left = state.select(
        F.lit(True).alias("is_left"), F.col("left").alias("node"), "score"
    )
    right = propagate(state, "left", "right", teleport).select(
        F.lit(False), "right", "score"
    )
    scores = materialize(left.union(right), "pagerank")
    return scores.withColumn(
        "score", F.col("score") / scores.agg(F.sum("score")).scalar()
    )


def _normalize_edge_weights(edges: DataFrame) -> DataFrame:
    """Divide each edge weight by the total outgoing weight of its source node."""
    weights = materialize(edges, "pagerank-weights")

    def normalize(direction: str) -> Column:
        return F.coalesce(
            F.try_divide(F.col(direction).cast("double"), F.col(f"all_{direction}")),
            F.lit(0.0),
        )

    def sum_outgoing(source: str, direction: str) -> DataFrame:
        return weights.groupBy(source).agg(
            F.sum(F.col(direction).cast("double")).alias(f"all_{direction}")
        )

    with_totals = weights.join(sum_outgoing("left", "rightward"), "left").join(
        sum_outgoing("right", "leftward"), "right"
    )
    return with_totals.select(
        "left",
        "right",
        normalize("rightward").alias("rightward"),
        normalize("leftward").alias("leftward"),
    )
