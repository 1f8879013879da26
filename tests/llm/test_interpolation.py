import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from boursekit.llm.interpolation import N_LOG2_BUCKETS, fit_weights, score_documents
from boursekit.llm.ngram_counts import count_ngrams
from boursekit.llm.queries import document_likelihoods
from tests.comparison import assert_same_rows, rows_of
from tests.llm.corpus import make_documents, make_df, prose, read_table_rows, words_of


def tokenize_with_end_marker(text):
    return [*words_of(text), "END"]


def extract_ngrams(text, order):
    tokens = ["START"] * order + tokenize_with_end_marker(text)
    return [
        [tuple(tokens[end - n : end]) for n in range(1, order + 1)]
        for end in range(order + 1, len(tokens) + 1)
    ]


def reference_estimates(training_texts, text, order):
    """Yield each token's highest order with a seen context, that context's log2 count bucket, and per-order estimates."""
    ngram_counts = Counter(
        ngram
        for doc in training_texts
        for ngrams in extract_ngrams(doc, order)
        for ngram in ngrams
    )
    context_counts = Counter(ngram[:-1] for ngram in ngram_counts.elements())
    for ngrams in extract_ngrams(text, order):
        seen_counts = [
            context_counts[ngram[:-1]] for ngram in ngrams if context_counts[ngram[:-1]]
        ]
        yield len(seen_counts), seen_counts[-1].bit_length() - 1, [
            ngram_counts[ngram] / (context_counts[ngram[:-1]] or 1) for ngram in ngrams
        ]


def generate_markov_text(seed, n_words):
    """Generate text from a nearly deterministic second-order Markov chain."""
    rng, word_ids = random.Random(seed), [1, 2]
    while len(word_ids) < n_words:
        word_ids.append((word_ids[-1] + 3 * word_ids[-2] + (rng.random() < 0.2)) % 11)
    return " ".join(f"w{word_id}" for word_id in word_ids)


def test_document_likelihoods_has_exact_counts_and_beats_baseline_on_held_out_text(
    spark, market_dir
):
    docs = {
        row["doc_id"]: tokenize_with_end_marker(row["text"])
        for row in read_table_rows(market_dir, "documents")
    }
    held_out_ids = {
        doc_id for doc_id in docs if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    counts = Counter(
        token
        for doc_id, tokens in docs.items()
        if doc_id not in held_out_ids
        for token in tokens
    )
    total = counts.total()
    expected = []
    for doc_id, tokens in docs.items():
        base_score = sum(
            math.log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for token in tokens
        )
        expected.append(
            (
                doc_id,
                doc_id in held_out_ids,
                len(tokens),
                sum(token in counts for token in tokens),
                total,
                base_score,
            )
        )
    rows = document_likelihoods(spark, market_dir).collect()
    assert_same_rows([row[:-1] for row in rows], expected)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


@pytest.mark.parametrize(("order", "most_fan_out"), [(1, 4096), (3, 4096), (3, 3)])
def test_scores_and_weights_match_reference_regardless_of_partitioning(
    spark, order, most_fan_out
):
    texts = [
        generate_markov_text(seed, 60) + " " + prose(seed, 9) for seed in range(30)
    ] + [None, "", "W1\tw2 É", "W1\tw2 É"]
    training_texts = texts[5:]
    partition_options = {
        "block_bytes": 900,
        "shard_tokens": 99,
        "most_fan_out": most_fan_out,
    }
    result = score_documents(
        make_documents(spark, texts),
        F.col("doc_id") >= 5,
        order=order,
        **partition_options,
    )
    uniform_prob = 1 / (
        len(
            {
                token
                for text in training_texts
                for token in tokenize_with_end_marker(text)
            }
        )
        + 1
    )

    leave_one_out = [
        token_stats
        for i, text in enumerate(training_texts)
        for token_stats in reference_estimates(
            training_texts[:i] + training_texts[i + 1 :], text, order
        )
    ]
    buckets = np.array(
        [
            highest_order * N_LOG2_BUCKETS + log2_bucket
            for highest_order, log2_bucket, _ in leave_one_out
        ]
    )
    quantized = np.array(
        [
            [uniform_prob, *(p and 2.0 ** round(math.log2(p)) for p in estimates)]
            for *_, estimates in leave_one_out
        ]
    )
    assert result.weights == pytest.approx(
        fit_weights(buckets, quantized.T, np.ones(len(leave_one_out)))
    )

    def reference_score(text):
        token_stats = reference_estimates(training_texts, text, order)
        return sum(
            math.log10(result.weights[n, log2_bucket] @ [uniform_prob, *estimates])
            for n, log2_bucket, estimates in token_stats
        )

    assert_same_rows(
        rows_of(result.scores, "doc_id", "score"),
        enumerate(map(reference_score, texts)),
    )


def test_fan_out_per_block_is_bounded_regardless_of_shard_count(spark):
    rows = [(seed, True, prose(seed, 100)) for seed in range(40)]
    docs_df = make_df(spark, rows, "id long, is_training boolean, text string")
    ngram_counts = count_ngrams(
        docs_df, order=2, block_bytes=2000, shard_tokens=100, most_fan_out=8
    )
    assert (
        max(
            count
            for *_, count in rows_of(ngram_counts.totals.groupBy("sender", "n").count())
        )
        <= 8
    )
    assert ngram_counts.n_types == len(
        {token for *_, text in rows for token in tokenize_with_end_marker(text)}
    )


def test_learns_word_order_and_gives_unseen_ngram_orders_zero_weight(spark):
    words = generate_markov_text(99, 300).split()
    texts = [" ".join(words), " ".join(random.Random(0).sample(words, 300))] + [
        generate_markov_text(s, 300) for s in range(40)
    ]
    result = score_documents(make_documents(spark, texts), F.col("doc_id") > 1)
    ordered, shuffled = result.scores.orderBy("doc_id").take(2)
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert (
        ordered.score > ordered.base_score / 3 and shuffled.score < shuffled.base_score
    )
    assert result.weights.sum(axis=2) == pytest.approx(1)
    assert not result.weights[1, :, 2:].any() and result.weights[:, :, 0].all()


def test_expectation_maximisation_recovers_known_mixture():
    estimates = np.array([[0.5, 0.5], [0.9, 0.1]])
    weights = fit_weights(
        np.full(2, N_LOG2_BUCKETS),
        estimates,
        1e9 * np.array([0.3, 0.7]) @ estimates,
        tolerance=1e-9,
    )
    assert weights[1, 0] == pytest.approx([0.3, 0.7], abs=1e-4)


def test_handles_edge_case_rows_and_missing_training_data(spark):
    rows = [
        (None, "a b", True),
        (1, "a b", True),
        (1, "a b", True),
        (2, None, None),
        (3, prose(1, 300_000), False),
    ]
    docs_df = make_df(spark, rows, "doc_id long, text string, learn boolean")
    scores = score_documents(docs_df, F.col("learn")).scores.toArrow()
    expected = [
        (1, True, 3, 3),
        (1, True, 3, 3),
        (2, False, 1, 1),
        (3, False, 300_001, 1),
        (None, True, 3, 3),
    ]
    assert rows_of(scores, "doc_id", "is_training", "n_tokens", "n_known") == expected
    assert all(-math.inf < score < 0 for score in scores["score"].to_pylist())
    assert set(
        rows_of(score_documents(docs_df, F.lit(False)).scores, "base_score", "score")
    ) == {(0, 0)}
    assert (
        score_documents(make_documents(spark, []), F.lit(True)).scores.collect() == []
    )
