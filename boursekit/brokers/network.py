"""Graph analysis of brokers and the symbols they trade."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boursekit.operators.components import connected_components
from boursekit.operators.pagerank import bipartite_pagerank
from boursekit.operators.ranking import top_k_per_key
from boursekit.operators.similarity import count_set_overlaps
from boursekit.session import materialize


def compute_influence_scores(positions: DataFrame) -> DataFrame:
    """Compute PageRank for brokers and symbols over quantity-weighted seller-to-symbol and symbol-to-buyer edges."""
    valid = positions.dropna(subset=["broker_id", "symbol"])
    edges = valid.groupBy(
        F.col("broker_id").alias("left"), F.col("symbol").alias("right")
    ).agg(
        F.sum(F.col("sell_qty").cast("double")).alias("rightward"),
        F.sum(F.col("buy_qty").cast("double")).alias("leftward"),
    )
    node_type = F.when(F.col("is_left"), "broker").otherwise("symbol")
    return bipartite_pagerank(edges).select(
        node_type.alias("node_type"), "node", "score"
    )


def cluster_brokers(staged: DataFrame, num_neighbours: int = 5) -> DataFrame:
    """Cluster brokers that trade the same symbols using a mutual k-nearest-neighbour graph.

    Two brokers share an edge if each is among the other's `num_neighbours` most similar brokers,
    by the Jaccard similarity of their symbols. Each connected component is a cluster.
    """
    broker_symbols = (
        staged.select(F.col("broker_id").alias("owner"), F.col("symbol").alias("item"))
        .dropna()
        .distinct()
    )
    broker_symbols = materialize(broker_symbols, "dealings")
    brokers = broker_symbols.groupBy(F.col("owner").alias("broker_id")).agg(
        F.count("*").alias("symbols")
    )
    similarities = _compute_jaccard_similarities(
        count_set_overlaps(broker_symbols), brokers
    )
    neighbours = top_k_per_key(
        similarities,
        ["broker_id"],
        [F.desc("similarity"), F.asc("neighbour")],
        num_neighbours,
    )
    neighbours = materialize(neighbours, "neighbours")

    edge_key = F.least("broker_id", "neighbour").alias("one"), F.greatest(
        "broker_id", "neighbour"
    ).alias("other")
    components = connected_components(
        neighbours.groupBy(*edge_key).count().filter(F.col("count") == 2),
        "one",
        "other",
    )
    members = brokers.join(
        components, F.col("broker_id") == F.col("node"), "left"
    ).withColumn("group_id", F.coalesce("component", "broker_id"))
    cluster_sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    nearest_brokers = neighbours.filter(F.col("rank") == 1).withColumnRenamed(
        "neighbour", "nearest_broker"
    )
    return (
        members.join(cluster_sizes, "group_id")
        .join(nearest_brokers, "broker_id", "left")
        .select(
            "broker_id",
            "symbols",
            "nearest_broker",
            "similarity",
            "group_id",
            "group_size",
        )
    )


def _compute_jaccard_similarities(overlaps: DataFrame, brokers: DataFrame) -> DataFrame:
    """Compute the Jaccard similarity of each broker to each `neighbour` it shares a symbol with."""
    with_sizes = overlaps.join(brokers.toDF("one", "of_one"), "one").join(
        brokers.toDF("other", "of_other"), "other"
    )
    similarity = F.col("common") / (
        F.col("of_one") + F.col("of_other") - F.col("common")
    )
    symmetric_pairs = F.stack(F.lit(2), "one", "other", "other", "one").alias(
        "broker_id", "neighbour"
    )
    return with_sizes.select(symmetric_pairs, similarity.alias("similarity"))
