import hashlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from boursekit.llm.decontamination import PatternIndex, find_overlaps
from boursekit.llm.queries import benchmark_overlap
from tests.comparison import rows_of
from tests.llm.corpus import make_documents, make_df, prose, read_table_rows, words_of

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ITEMS = "item_id long, text string"


def reference_search(texts, items, window_size):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = words_of(text, WORD)
        for start in range(max(len(words) - window_size + 1, 1) if words else 0):
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + window_size]), set()
            ).add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    for text in texts:
        words, matched_positions, matched_ids = words_of(text, WORD), set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if (ngram := tuple(words[start : start + length])) in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram]
        boundaries = sorted(
            matched_positions ^ {position + 1 for position in matched_positions}
        )
        spans = [
            {"start": start, "end": end}
            for start, end in zip(boundaries[::2], boundaries[1::2])
        ]
        yield {
            "n_words": len(words),
            "spans": spans,
            "item_ids": sorted(map(str, matched_ids - {None})),
        }


def test_benchmark_overlap_matches_reference_search(spark, market_dir):
    docs = read_table_rows(market_dir, "documents")
    items = [
        (row["item_id"], row["text"])
        for row in read_table_rows(market_dir, "benchmark")
    ]
    expected = []
    for doc, overlap in zip(
        docs, reference_search([doc["text"] for doc in docs], items, 10)
    ):
        n_hit = sum(span["end"] - span["start"] for span in overlap["spans"])
        digest = hashlib.sha256(",".join(overlap["item_ids"]).encode()).hexdigest()
        expected.append(
            (
                doc["doc_id"],
                overlap["n_words"],
                n_hit,
                len(overlap["item_ids"]),
                digest,
                n_hit > 0,
            )
        )
    assert rows_of(benchmark_overlap(spark, market_dir)) == sorted(expected)
    assert any(row[-1] for row in expected)


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.text("aAb .", max_size=30), max_size=6),
    st.integers(0, 999),
    st.integers(1, 6),
)
def test_search_shifts_never_skip_a_match(item_texts, seed, window_size):
    texts = [
        prose(seed, 400, 4).translate(str.maketrans("kte", "ab,")),
        *item_texts,
        " ".join(item_texts * 20),
    ]
    items = pa.table({"item_id": range(8, 8 + len(item_texts)), "text": item_texts})
    items = items.cast(pa.schema({"item_id": pa.string(), "text": pa.string()}))
    actual = PatternIndex.of(items, window_size).search(pa.array(texts)).to_pylist()
    assert actual == list(
        reference_search(texts, list(enumerate(item_texts, 8)), window_size)
    )


@pytest.mark.parametrize("shard_bytes", [2**23, 120])
def test_edge_case_rows_match_reference_regardless_of_shard_count(spark, shard_bytes):
    passage = prose(1, 30).split()
    excerpts = [" ".join(passage[:18]), " ".join(passage[12:])]
    items = [
        (10, excerpts[0]),
        (9, excerpts[1]),
        (9, excerpts[1]),
        (None, "No id!"),
        (3, None),
        (4, "?"),
        (5, "Café"),
    ]
    texts = [
        None,
        "",
        " ".join(passage).upper(),
        "no",
        "id",
        "no, id",
        "CAFÉ café",
        f"{prose(2, 400_000)} {excerpts[1]}",
    ]
    rows = [*enumerate(texts), (2, texts[2]), (None, texts[5])]
    docs_df = make_df(spark, rows, "doc_id long, text string")
    result_df = find_overlaps(
        docs_df, make_df(spark, items, ITEMS), shard_bytes=shard_bytes
    )
    assert result_df.columns == docs_df.columns
    actual = result_df.toArrow()
    assert len(actual) == len(rows)
    assert actual["overlap"].to_pylist() == list(
        reference_search(actual["text"].to_pylist(), items, 10)
    )


def test_handles_empty_benchmark_or_corpus(spark):
    assert tuple(
        find_overlaps(make_documents(spark, ["a b"]), make_df(spark, [], ITEMS))
        .first()
        .overlap
    ) == (2, [], [])
    assert (
        find_overlaps(
            make_documents(spark, []), make_df(spark, [(1, "a")], ITEMS)
        ).collect()
        == []
    )
