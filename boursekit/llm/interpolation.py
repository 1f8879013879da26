"""Document scoring using an n-gram language model with deleted interpolation.

Implements Jelinek and Mercer, "Interpolated Estimation of Markov Source Parameters from Sparse
Data" (1980). A token's probability interpolates a uniform distribution with the maximum-likelihood estimate
of each order whose context was observed. Weights are bucketed by the longest observed context and the log2
of its count. They are fitted by expectation-maximisation on leave-one-out counts, where each training
document is held out in turn and predicted from the rest of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boursekit.llm.arrays import lengths_to_offsets
from boursekit.llm.ngram_counts import DocumentBlock, count_ngrams
from boursekit.llm.storage import materialize_and_release_shuffles
from boursekit.llm.texts import whole_text

# Held-out tokens are counted in histogram cells keyed by bucket and each estimate's nearest power of two.
# The last log2 bucket represents 0. The cell count is bounded by the model order, regardless of corpus size.
N_LOG2_BUCKETS = 64
MAX_ORDER = 4
SCORES_SCHEMA = (
    "is_training boolean, n_tokens long, n_known long, base_score double, score double"
)


class TrainingStats(NamedTuple):
    """Document count, token count and vocabulary size of the training data."""

    n_documents: int
    n_tokens: int
    n_types: int


@dataclass(frozen=True)
class ScoringResult:
    """Document `scores` and mixture `weights`, indexed by highest order, log2 context count and component."""

    scores: DataFrame
    weights: np.ndarray
    training: TrainingStats


def score_documents(
    docs: DataFrame,
    is_training: Column,
    key: str = "doc_id",
    text: str = "text",
    order: int = 3,
    base_smoothing: float = 0.1,
    block_bytes: int = 2**24,
    shard_tokens: int = 2**20,
    most_fan_out: int = 2**12,
) -> ScoringResult:
    """Train a model on the rows where `is_training` is true, and score the full text of every row.

    Texts are split on ASCII whitespace, lowercased (A to Z only) and terminated with an end token.
    The scores contain `key`, `is_training`, `n_tokens`, `n_known` (tokens seen in training), `score`
    (the text's log10 probability) and `base_score` (the same under an additively smoothed unigram model).

    Null and empty texts contain only the end token, and a null `is_training` is treated as false. Rows with
    null or duplicate keys are counted and scored normally. Other columns are ignored. Out-of-vocabulary
    words share one token type, so every text scores 0 when there is no training data.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 1 to {MAX_ORDER}")
    rows = docs.select(
        key, F.coalesce(is_training, F.lit(False)), whole_text(text)
    ).toDF("id", "is_training", "text")
    corpus = count_ngrams(rows, order, block_bytes, shard_tokens, most_fan_out)
    training = TrainingStats(corpus.n_documents, corpus.n_tokens, corpus.n_types)

    cells = corpus.map_blocks(
        partial(_count_held_out_cells, training), "cell long, n long", without_own=True
    )
    cells = (
        materialize_and_release_shuffles(
            cells.groupBy("cell").agg(F.sum("n").alias("n")), "cells"
        )
        .toArrow()
        .sort_by("cell")
    )
    weights = fit_weights(
        *_decode_cells(cells["cell"].to_numpy(), order, training), cells["n"].to_numpy()
    )

    scores = corpus.map_blocks(
        partial(_score_block, training, weights, base_smoothing),
        f"id {rows.dtypes[0][1]}, {SCORES_SCHEMA}",
    )
    return ScoringResult(scores.withColumnRenamed("id", key), weights, training)


def fit_weights(
    buckets: np.ndarray,
    estimates: np.ndarray,
    counts: np.ndarray,
    tolerance: float = 1e-4,
    max_iterations: int = 300,
) -> np.ndarray:
    """Fit mixture weights that maximise held-out likelihood using expectation-maximisation.

    `estimates` has one row per component and one column per cell; `counts` holds each cell's token count.
    A pseudocount of one is split among the usable components to keep their weights nonzero. Empty
    buckets inherit the weights of the next lower-frequency bucket.
    """
    n_components = len(estimates)
    prior = np.tri(n_components) / np.arange(1, n_components + 1)[:, None]
    weights = prior = np.repeat(prior, N_LOG2_BUCKETS, axis=0).T
    for _ in range(max_iterations):
        responsibilities = weights.take(buckets, axis=1) * estimates
        responsibilities *= counts / responsibilities.sum(axis=0)
        expected_counts = prior + [
            np.bincount(buckets, row, n_components * N_LOG2_BUCKETS)
            for row in responsibilities
        ]
        weights, previous_weights = (
            expected_counts / expected_counts.sum(axis=0),
            weights,
        )
        if np.abs(weights - previous_weights).max() < tolerance:
            break
    for bucket in np.setdiff1d(np.arange(n_components * N_LOG2_BUCKETS), buckets):
        if bucket % N_LOG2_BUCKETS:
            weights[:, bucket] = weights[:, bucket - 1]
    return weights.T.reshape(n_components, N_LOG2_BUCKETS, n_components)


def _estimate_probabilities(
    counts: list[np.ndarray],
    lengths: np.ndarray,
    n_documents: int,
    n_tokens: np.ndarray,
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket and maximum-likelihood estimate per order (0 for unseen contexts).

    The context is the (n-1)-gram ending at the previous token, so its count needs no extra lookup.
    """
    starts = lengths_to_offsets(lengths)[:-1]
    context_counts = np.repeat(n_tokens, lengths)
    buckets = np.zeros(len(context_counts), np.int64)
    estimates = []
    for n, count in enumerate(counts, start=1):
        np.copyto(
            buckets,
            n * N_LOG2_BUCKETS + np.frexp(context_counts)[1] - 1,
            where=context_counts > 0,
        )
        estimates.append(count / np.maximum(context_counts, 1))
        context_counts = np.roll(count, 1)
        context_counts[starts] = n_documents
    return buckets, estimates


def _iter_document_slices(
    block: DocumentBlock, counts: list[np.ndarray]
) -> Iterator[tuple[slice, list[np.ndarray]]]:
    """Yield slices of the block's documents with their per-token n-gram counts."""
    for doc_slice, token_slice in block.slices():
        yield doc_slice, [count[token_slice].astype(np.int64) for count in counts]


def _count_held_out_cells(
    training: TrainingStats, block: DocumentBlock, deleted_counts: list[np.ndarray]
) -> pa.Table:
    cell_chunks = []
    for doc_slice, counts in _iter_document_slices(block, deleted_counts):
        is_training = np.repeat(block.is_training[doc_slice], block.lengths[doc_slice])
        lengths, counts = block.lengths[doc_slice][block.is_training[doc_slice]], [
            count[is_training] for count in counts
        ]
        cells, estimates = _estimate_probabilities(
            counts, lengths, training.n_documents - 1, training.n_tokens - lengths
        )
        for estimate in estimates:
            log2_bucket = np.rint(
                -np.log2(np.maximum(estimate, 2.0 ** (1 - N_LOG2_BUCKETS)))
            )
            cells = cells * N_LOG2_BUCKETS + log2_bucket.astype(np.int64)
        cell_chunks.append(cells)
    return pa.table(
        list(np.unique(np.concatenate(cell_chunks), return_counts=True)), ["cell", "n"]
    )


def _decode_cells(
    cells: np.ndarray, order: int, training: TrainingStats
) -> tuple[np.ndarray, np.ndarray]:
    estimates = np.full((order + 1, len(cells)), 1 / (training.n_types + 1))
    for n in range(order, 0, -1):
        cells, log2_bucket = np.divmod(cells, N_LOG2_BUCKETS)
        estimates[n] = np.where(log2_bucket == N_LOG2_BUCKETS - 1, 0, 0.5**log2_bucket)
    return cells, estimates


def _score_block(
    training: TrainingStats,
    weights: np.ndarray,
    smoothing: float,
    block: DocumentBlock,
    all_counts: list[np.ndarray],
) -> pa.Table:
    component_weights = weights.reshape(-1, len(weights)).T
    doc_totals = []
    for doc_slice, counts in _iter_document_slices(block, all_counts):
        lengths = block.lengths[doc_slice]
        buckets, estimates = _estimate_probabilities(
            counts,
            lengths,
            training.n_documents,
            np.full(len(lengths), training.n_tokens),
        )
        components = zip(component_weights, [1 / (training.n_types + 1), *estimates])
        interpolated_probs = sum(
            weight[buckets] * estimate for weight, estimate in components
        )
        unigram_probs = (counts[0] + smoothing) / (
            training.n_tokens + smoothing * (training.n_types + 1)
        )
        token_metrics = [
            counts[0] > 0,
            np.log10(unigram_probs),
            np.log10(interpolated_probs),
        ]
        doc_totals.append(
            np.add.reduceat(token_metrics, lengths_to_offsets(lengths)[:-1], axis=1)
        )
    n_known, base_scores, scores = np.concatenate(doc_totals, axis=1)
    columns = [
        block.ids,
        block.is_training,
        block.lengths,
        n_known.astype(np.int64),
        base_scores,
        scores,
    ]
    return pa.table(
        columns, ["id", "is_training", "n_tokens", "n_known", "base_score", "score"]
    )
