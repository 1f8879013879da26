"""Near-duplicate document detection using a chosen-path similarity join on word shingles.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018).
Each set is embedded as MinHash tokens. A bucket samples 1 / threshold token positions on average and
splits on the token at each, so a similar pair is expected to share at least one child bucket. Buckets
are split until they are small, then their members' sketches are compared by brute force. The whole
recursion is repeated enough times to reach the target recall.

Candidate pairs are not materialized, since a large group of near-duplicates has too many. Instead they merge
texts into clusters, as does any bucket that remains oversized. Pairs within a cluster are then verified exactly:
all pairs when counting links, and only enough to produce the same classes when deduplicating.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boursekit.llm.arrays import slice_by_size
from boursekit.llm.cluster_checks import ExactCheckConfig, all_links, connecting_links
from boursekit.llm.links import (
    classify,
    deduplicate_by_fingerprint,
    fingerprint,
    union_components,
)
from boursekit.llm.memory import release_freed_memory
from boursekit.llm.shingles import N_TOKENS, minhash
from boursekit.llm.storage import materialize_and_release_shuffles
from boursekit.llm.texts import get_utf8_buffers, whole_text
from boursekit.operators.components import connected_components
from boursekit.operators.ranking import first_per_key
from boursekit.operators.rows import join_summary, prefilter_by_keys

LinkFinder = Callable[[DataFrame, DataFrame, ExactCheckConfig], DataFrame]


@dataclass(frozen=True)
class ChosenPathConfig(ExactCheckConfig):
    """Settings for the chosen-path join, in addition to those for exact verification.

    A pair exactly at the threshold, in buckets that are split to the last level, is found with probability
    `recall`; other similar pairs are more likely to be found. Each entry in `levels` is the number of splits
    before the next bucket size check. A bucket is small if it has at most `small_bucket` texts.
    """

    recall: float = 0.99
    levels: tuple[int, ...] = (2, 3, 3)
    small_bucket: int = 256

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "the threshold must be above 0 and at most 1, and the recall between them"
            )

    def agreement_odds(self) -> np.ndarray:
        """Return the binomial probabilities that a pair at the threshold matches on 0, 1, 2, ... tokens."""
        p = self.threshold
        probabilities = [
            math.comb(N_TOKENS, k) * p**k * (1 - p) ** (N_TOKENS - k)
            for k in range(N_TOKENS + 1)
        ]
        return np.array(probabilities)

    def least_agreement(self) -> int:
        """Return how many tokens two sketches must match on. This cutoff uses up to 1% of the false negative budget."""
        return int(
            np.searchsorted(np.cumsum(self.agreement_odds()), (1 - self.recall) / 100)
        )

    def n_runs(self) -> int:
        """Return the number of runs needed to reach the recall. A pair's shared buckets in a run form a branching process."""
        match_rates = np.arange(self.least_agreement(), N_TOKENS + 1) / N_TOKENS
        n_children, extra_child_prob = divmod(1 / self.threshold, 1)
        extinction_prob = np.zeros(len(match_rates))
        for _ in range(sum(self.levels)):
            child_failure_prob = 1 - match_rates * (1 - extinction_prob)
            extinction_prob = child_failure_prob**n_children * (
                1 - extra_child_prob + extra_child_prob * child_failure_prob
            )
        probabilities = self.agreement_odds()[self.least_agreement() :]
        if probabilities[extinction_prob < 1].sum() <= self.recall:
            raise ValueError("the threshold is too low for this recall")
        return next(
            n
            for n in count(1)
            if probabilities @ (1 - extinction_prob**n) >= self.recall
        )


def find_similar_documents(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    settings: ChosenPathConfig = ChosenPathConfig(),
) -> DataFrame:
    """Link rows whose full texts are similar. Pairs below the threshold are never linked.

    Returns each row's `key`, `n_links` (its number of links to other rows), `class_id` (the smallest key in its
    connected component) and `kept` (whether it has that key). Words are split on ASCII whitespace, and only
    A to Z are lowercased. A text shorter than the shingle width is a single shingle, and a text that is null or
    has no words is never linked. Rows with null or duplicate keys are linked like any other, and null keys sort
    last. Other columns are ignored.
    """
    classes = _assign_duplicate_classes(docs, key, text, settings, all_links)
    return classes.select(F.col("id").alias(key), "class_id", "n_links", "kept")


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    settings: ChosenPathConfig = ChosenPathConfig(),
) -> DataFrame:
    """Keep one row, with all columns, per `find_similar_documents` class. Rows with the same key and text count as one.

    Links are not counted, so the cost of a large group of near-duplicates is linear in its size rather than quadratic.
    """
    classes = _assign_duplicate_classes(docs, key, text, settings, connecting_links)
    canonical_identities = classes.filter("kept").select(
        fingerprint("id", "fingerprint").alias("identity")
    )
    identity = fingerprint(key, fingerprint(whole_text(text))).alias("identity")
    unique_docs = first_per_key(
        docs.select(F.struct("*").alias("row"), identity),
        ["identity"],
        [F.col("identity")],
    )
    return unique_docs.join(
        canonical_identities.distinct(), "identity", "left_semi"
    ).select("row.*")


def find_candidate_clusters(
    unique_texts: DataFrame, settings: ChosenPathConfig
) -> DataFrame:
    """Return each candidate `node` with the `cluster` that contains its potential matches."""
    active_paths = unique_texts.select(
        "node", "tokens", F.explode(F.lit(list(range(settings.n_runs())))).alias("path")
    )
    small_bucket_dfs = []
    for levels in settings.levels:
        members = _split_buckets(active_paths, levels, settings.threshold)
        bucket_sizes = members.groupBy("path").agg(
            F.count("*").alias("size"), F.min("node").alias("root")
        )
        members = materialize_and_release_shuffles(
            join_summary(members, bucket_sizes.filter("size > 1"), "path"), "buckets"
        )
        small_bucket_dfs.append(members.filter(F.col("size") <= settings.small_bucket))
        large_bucket_members = members.filter(F.col("size") > settings.small_bucket)
        if large_bucket_members.isEmpty():
            break
        paths = large_bucket_members.groupBy("node").agg(
            F.collect_list("path").alias("paths")
        )
        pending_nodes = prefilter_by_keys(
            unique_texts, large_bucket_members, "node"
        ).join(paths, "node")
        active_paths = pending_nodes.select(
            "node", "tokens", F.explode("paths").alias("path")
        )

    small_bucket_members = reduce(DataFrame.union, small_bucket_dfs).join(
        unique_texts.select("node", "sketch"), "node"
    )
    buckets = (
        small_bucket_members.groupBy("path")
        .agg(F.collect_list(F.struct("node", "sketch")).alias("members"))
        .drop("path")
    )
    edges = buckets.mapInArrow(
        partial(_compare_sketches, least=settings.least_agreement()),
        "node long, root long",
    )
    components = connected_components(
        edges.union(large_bucket_members.select("node", "root")), "node", "root"
    )
    return materialize_and_release_shuffles(
        components.union(components.select("component", "component").distinct()).toDF(
            "node", "cluster"
        ),
        "clusters",
    )


def _assign_duplicate_classes(
    docs: DataFrame,
    key: str,
    text: str,
    settings: ChosenPathConfig,
    find_links: LinkFinder,
) -> DataFrame:
    texts = (
        docs.select(key, whole_text(text))
        .toDF("id", "text")
        .withColumn("fingerprint", fingerprint("text"))
    )
    with_minhash = texts.select(
        "id", "fingerprint", minhash("text", settings.width).alias("minhash")
    )
    signatures = materialize_and_release_shuffles(
        with_minhash.select("id", "fingerprint", "minhash.*"), "signatures"
    )
    unique_texts = deduplicate_by_fingerprint(
        signatures.filter("n_shingles > 0"), "n_shingles", "tokens", "sketch"
    )

    members = unique_texts.join(
        find_candidate_clusters(unique_texts, settings), "node"
    ).withColumnRenamed("first_id", "id")
    return classify(signatures, unique_texts, find_links(members, texts, settings))


def _split_buckets(paths: DataFrame, levels: int, threshold: float) -> DataFrame:
    """Split every bucket `levels` times. Sampling is seeded by `path`, so all members of a bucket use the same positions."""
    uniform_sample = F.pmod(F.xxhash64("path"), F.lit(2**30)) / 2**30
    children = F.sequence(F.lit(1), F.floor(1 / threshold + uniform_sample))
    position = F.pmod(F.xxhash64("path", "child"), F.lit(N_TOKENS)).cast("int")
    child_path = F.xxhash64("path", "child", F.substring("tokens", 4 * position + 1, 4))
    for _ in range(levels):
        paths = paths.withColumn("child", F.explode(children)).withColumn(
            "path", child_path
        )
    return paths.select("path", "node")


def _compare_sketches(
    batches: Iterator[pa.RecordBatch], least: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges connecting the members of each bucket whose sketches match in `least` or more positions."""
    for batch in batches:
        bucket_sizes = pc.list_value_length(batch["members"]).to_numpy()
        for chunk in slice_by_size(bucket_sizes, 2**15):
            members = batch["members"][chunk].flatten()
            nodes, node_indices = np.unique(
                members.field("node").to_numpy(), return_inverse=True
            )
            sketches = get_utf8_buffers(members.field("sketch"))[0].reshape(
                -1, N_TOKENS
            )
            roots = np.arange(len(nodes))
            # Pair each member with every later member of its bucket, iterating backwards from the last.
            left = np.arange(len(members))
            right = np.repeat(np.cumsum(bucket_sizes[chunk]), bucket_sizes[chunk])
            while (has_next := left < right - 1).any():
                left, right = left[has_next], right[has_next] - 1
                is_disconnected = (
                    roots[node_indices[left]] != roots[node_indices[right]]
                )
                first = left[is_disconnected]
                second = right[is_disconnected]
                n_matches = np.bitwise_count(
                    (sketches[first] == sketches[second]).view(np.uint64)
                ).sum(axis=1)
                union_components(
                    roots,
                    node_indices[first[n_matches >= least]],
                    node_indices[second[n_matches >= least]],
                )
            yield pa.record_batch({"node": nodes, "root": nodes[roots]}).filter(
                nodes != nodes[roots]
            )
    release_freed_memory()
