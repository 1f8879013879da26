import math
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from boursekit.llm import chosen_path
from boursekit.llm.chosen_path import (
    ChosenPathConfig,
    drop_near_duplicates,
    find_similar_documents,
)
from boursekit.llm.cluster_checks import ExactCheckConfig, connecting_links
from boursekit.llm.grid_join import (
    rank_by_grid_cell,
    find_candidate_block_pairs,
    compute_principal_axes,
    find_similar_vectors,
)
from boursekit.llm.links import classify, fingerprint
from boursekit.llm.queries import document_duplicates, embedding_duplicates
from tests.comparison import sort_rows, rows_of
from tests.llm.corpus import (
    reference_components,
    make_documents,
    make_df,
    prose,
    read_table_rows,
    words_of,
)

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def reference_text_clusters(texts, threshold=0.8):
    shingle_sets = [
        (
            {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
            if words
            else set()
        )
        for words in map(words_of, texts)
    ]
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(range(len(shingle_sets)), 2)
    )
    links = {
        (a, b)
        for a, b, n_shared in overlaps
        if n_shared
        and n_shared / (len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared)
        >= threshold
    }
    return reference_components(len(texts), links)


def reference_vector_clusters(vectors, labels):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    is_linked = np.triu(
        (unit_vectors @ unit_vectors.T >= 0.93) & np.equal.outer(labels, labels), 1
    )
    return reference_components(
        len(vectors), set(map(tuple, np.argwhere(is_linked).tolist()))
    )


def apply_random_edits(text, seed, n_edits):
    words, rng = text.split(), random.Random(seed)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def make_ring_vectors(n_vectors):
    """Generate 12-dimensional vectors that lie close to one great circle."""
    rng = np.random.default_rng(1)
    angles = rng.uniform(0, 2 * math.pi, n_vectors)
    basis = np.linalg.qr(rng.normal(size=(12, 2))).Q
    return np.column_stack([np.cos(angles), np.sin(angles)]) @ basis.T + rng.normal(
        0, 0.1, (n_vectors, 12)
    )


def test_document_duplicates_matches_brute_force(spark, market_dir):
    texts = [
        row["text"]
        for row in sorted(
            read_table_rows(market_dir, "documents"), key=lambda row: row["doc_id"]
        )
    ]
    assert rows_of(
        document_duplicates(spark, market_dir), "doc_id", "n_links", "class_id"
    ) == reference_text_clusters(texts)


def test_splitting_large_groups_and_shared_passages_preserves_all_links(spark):
    original, passage = prose(1, 200), prose(2, 80)
    texts = [apply_random_edits(original, seed, seed % 7) for seed in range(150)]
    texts += [f"{passage} {prose(seed, seed)}" for seed in range(3, 90)]
    texts += [
        " ".join(prose(3, 400).split()[start : start + 100])
        for start in range(0, 300, 8)
    ]
    result_df = find_similar_documents(
        make_documents(spark, texts),
        settings=ChosenPathConfig(small_bucket=8, tile_texts=40),
    )
    assert rows_of(
        result_df, "doc_id", "n_links", "class_id"
    ) == reference_text_clusters(texts)


def test_connecting_links_reach_peripheral_cluster_members(spark):
    words = prose(1, 400).split()
    texts = [f"{' '.join(words[:100])} end{i}" for i in range(120)]
    texts += [" ".join(words[start : start + 100]) for start in range(8, 300, 8)]
    texts += [
        prose(seed, n_words) for seed in range(2, 22) for n_words in (100, 99)
    ] + [prose(30, 100)]
    docs_df = make_df(spark, list(enumerate(texts)), "id long, text string")
    docs_df = docs_df.select("id", "text", fingerprint("text").alias("fingerprint"))
    single_cluster_cols = {
        "node": F.col("id"),
        "copies": F.lit(1),
        "n_shingles": F.lit(97),
        "cluster": F.lit(0),
    }
    link_counts_df = connecting_links(
        docs_df.withColumns(single_cluster_cols),
        docs_df,
        ExactCheckConfig(tile_texts=8),
    )
    components = reference_components(
        len(texts), set(rows_of(link_counts_df, "node", "root"))
    )
    assert [root for *_, root in components] == [
        root for *_, root in reference_text_clusters(texts)
    ]


def test_deduplicating_skewed_group_bounds_tiles_per_text(spark, monkeypatch):
    tiles_per_text = []

    def classify_spy(rows_df, contents_df, link_counts_df):
        tiles_per_text.extend(
            n_tiles for _, n_tiles in rows_of(link_counts_df.groupBy("node").count())
        )
        return classify(rows_df, contents_df, link_counts_df)

    monkeypatch.setattr(chosen_path, "classify", classify_spy)
    docs_df = make_documents(
        spark, [*(f"{prose(1, 100)} end{i}" for i in range(600)), prose(2, 100)]
    )
    assert rows_of(
        drop_near_duplicates(docs_df, settings=ChosenPathConfig(tile_texts=20)),
        "doc_id",
    ) == [(0,), (600,)]
    assert len(tiles_per_text) == 600 and max(tiles_per_text) <= 4


def test_matches_pairs_at_threshold_but_not_below(spark):
    def make_text(pair_id, n_words):
        return " ".join(f"f{pair_id}w{i}" for i in range(n_words))

    texts = [
        make_text(pair_id, n_words)
        for pair_id in range(400)
        for n_words in (104, 84 - pair_id % 2)
    ]
    link_counts = [
        n_links
        for _, n_links in rows_of(
            find_similar_documents(make_documents(spark, texts)), "doc_id", "n_links"
        )
    ]
    assert sum(link_counts[::4]) >= 0.99 * 200 and not any(link_counts[2::4])


def test_run_count_increases_with_recall_and_depth():
    assert (
        ChosenPathConfig(recall=0.9).n_runs()
        < ChosenPathConfig().n_runs()
        < ChosenPathConfig(levels=(9, 9)).n_runs()
    )
    assert ChosenPathConfig(threshold=1).n_runs() == 1


def test_clusters_and_deduplicates_edge_case_documents(spark):
    long_text = prose(1, 150_000)
    rows = [
        (1, None),
        (2, None),
        (3, " "),
        (4, "Two words"),
        (4, "Two words"),
        (None, "two\nWORDS"),
        (5, "two"),
    ]
    docs_df = make_df(
        spark,
        [
            *rows,
            (7, long_text),
            (6, apply_random_edits(long_text, 1, 500)),
            (5, "other"),
        ],
        "doc_id long, text string",
    )
    singletons = [(doc_id, doc_id, 0, True) for doc_id in (1, 2, 3, 5, 5)]
    linked = [
        (4, 4, 2, True),
        (4, 4, 2, True),
        (None, 4, 2, False),
        (6, 6, 1, True),
        (7, 6, 1, False),
    ]
    assert rows_of(find_similar_documents(docs_df)) == sort_rows(singletons + linked)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and rows_of(
        deduplicated_df, "doc_id"
    ) == [(1,), (2,), (3,), (4,), (5,), (5,), (6,)]


def test_embedding_duplicates_matches_brute_force(spark, market_dir):
    rows = sorted(
        read_table_rows(market_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    expected = reference_vector_clusters(
        np.array([row["embedding"] for row in rows]), [row["label"] for row in rows]
    )
    assert rows_of(embedding_duplicates(spark, market_dir)) == [
        (*row, row[0] == row[2]) for row in expected
    ]


@pytest.mark.parametrize("block_rows", [40, 700])
def test_grid_join_finds_all_links(spark, block_rows):
    vectors = make_ring_vectors(1500)
    vectors[:300] = vectors[0]
    labels = [i % 9 // 7 for i in range(1500)]
    embeddings_df = make_df(
        spark, list(zip(range(1500), vectors.tolist(), labels)), VECTORS_SCHEMA
    )
    result_df = find_similar_vectors(embeddings_df, block_rows=block_rows)
    assert rows_of(
        result_df, "vec_id", "n_links", "class_id"
    ) == reference_vector_clusters(vectors, labels)


def test_prunes_distant_block_pairs(spark):
    rows = [
        (node, 1, "all", vector)
        for node, vector in enumerate(make_ring_vectors(2000).tolist())
    ]
    vectors_df = make_df(
        spark, rows, "node long, copies long, group string, vector array<double>"
    )
    ranked_df = rank_by_grid_cell(
        vectors_df, compute_principal_axes(vectors_df, 2), 0.375
    )
    pairs_df = find_candidate_block_pairs(
        ranked_df.withColumn("block", F.expr("(rank - 1) DIV 20")), 2, 0.375
    )
    assert 100 < pairs_df.count() < 0.5 * (100 * 101 / 2)


def test_clusters_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows = [(20 + i, vector, 1) for i, vector in enumerate(invalid_vectors)] + [
        (18, [1.0], None),
        (19, [1.0], None),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (1, [1.0, 0, 0, 0, 0], 1),
        (2, [93.0, 35, 10, 5, 1], 1),
        (3, [93.0, -35, 10, 5, 1.001], 1),
    ]
    expected += [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]
    rows += [
        (4, [1e300, 0.0], 1),
        (4, [1e300, 0.0], 1),
        (None, [1e-300, 0.0], 1),
        (5, [1.0, 0.0], 2),
    ]
    expected += [(4, 2, 4, True), (4, 2, 4, True), (None, 2, 4, False), (5, 0, 5, True)]
    assert rows_of(
        find_similar_vectors(make_df(spark, rows, VECTORS_SCHEMA))
    ) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert find_similar_vectors(make_df(spark, [], VECTORS_SCHEMA)).collect() == []
    assert find_similar_documents(make_documents(spark, [])).collect() == []
