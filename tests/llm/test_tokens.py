import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from boursekit.llm.packing import (
    assemble_sequences,
    chunk_documents,
    assign_chunks_to_sequences,
    plan_packs,
)
from boursekit.llm.queries import packed_documents
from boursekit.llm.token_counts import count_tokens, list_token_files
from boursekit.llm.tokens import Encoder, read_tokenizer
from tests.comparison import sort_rows, rows_of
from tests.llm.corpus import make_documents, make_df, prose, read_table_rows

FRAGMENTS = [
    *"  \n\t\r\x1c\x85\xa0  　aé語あ😀1.'",
    "'s",
    "the",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(read_tokenizer())


@pytest.fixture(scope="module")
def encoder():
    return Encoder(read_tokenizer(), 0)


def assert_gapless(chunks, capacity):
    """Assert that chunks are packed contiguously within capacity, and return the number of sequences."""
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return len(sequence_lengths)


@settings(deadline=None, max_examples=1000)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_encoding_distinct_words_matches_full_text_encoding(tokenizer, encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    actual = [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]
    assert actual == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 0] for text in texts
    ]


def test_other_tokenizers_encode_full_text_and_input_cannot_inject_eos():
    tokenizer_json = read_tokenizer(
        str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    )
    expected = (
        Tokenizer.from_str(tokenizer_json)
        .encode("Two  Words", add_special_tokens=False)
        .ids
    )
    assert Encoder(tokenizer_json, 49407).encode(pa.array(["Two  Words"]))[
        0
    ].tolist() == [*expected, 49407]
    assert (
        Encoder(read_tokenizer(), 50256)
        .encode(pa.array(["a <|endoftext|> b"]))[0]
        .tolist()
        .count(50256)
        == 1
    )


def test_packs_every_token_once_with_little_padding(spark, market_dir, tokenizer):
    chunks = packed_documents(spark, market_dir).collect()
    chunks_by_doc = defaultdict(list)
    for chunk in chunks:
        chunks_by_doc[chunk.doc_id].append(chunk)
    for doc in read_table_rows(market_dir, "documents"):
        ids = np.array(
            [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 0], "<u4"
        )
        offset = 0
        for chunk in sorted(chunks_by_doc[doc["doc_id"]]):
            checksum = zlib.crc32(ids[offset : offset + chunk.length])
            assert (chunk.start, chunk.ids_crc32, chunk.doc_tokens) == (
                offset,
                checksum,
                len(ids),
            )
            offset += chunk.length
        assert offset == len(ids)
    assert sum(chunk.length for chunk in chunks) > 0.99 * 1024 * assert_gapless(
        chunks, 1024
    )


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 9) | st.integers(1, 10**12)))
def test_packing_plan_covers_all_chunks_with_bounded_size(histogram):
    plan = plan_packs(histogram, 32)
    packed_counts = Counter()
    for pattern, count in plan.items():
        assert sum(length * repeats for length, repeats in pattern) <= 32
        packed_counts.update({length: repeats * count for length, repeats in pattern})
    assert packed_counts == histogram and len(plan) <= 3 * len(histogram)


def test_packing_plan_fills_shortest_pack_first():
    assert plan_packs({7: 1, 6: 2, 2: 1}, 10) == {
        ((7, 1),): 1,
        ((6, 1),): 1,
        ((6, 1), (2, 1)): 1,
    }
    assert plan_packs({2: 10**9}, 10) == {((2, 5),): 2 * 10**8}


def test_packs_and_assembles_edge_case_documents(spark, tokenizer):
    rows = [
        (1, None),
        (2, ""),
        (3, "a" + " a" * 14),
        (4, "same"),
        (4, "same"),
        (None, "no id"),
        (5, prose(1, 9000)),
    ]
    assigned_df = assign_chunks_to_sequences(
        chunk_documents(make_df(spark, rows, "doc_id long, text string"), capacity=16),
        capacity=16,
    )
    chunks = assigned_df.collect()
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(assigned_df, capacity=16, pad_id=7).collect()
    }
    assert assert_gapless(chunks, 16) == len(sequences)
    assert sum(chunk.length for chunk in chunks) == sum(
        len(tokenizer.encode(text or "")) + 1 for _, text in rows
    )
    for chunk in chunks:
        ids = np.frombuffer(sequences[chunk.sequence_id].ids, "<u4")
        lengths = sequences[chunk.sequence_id].lengths
        assert ids[chunk.offset : chunk.offset + chunk.length].tobytes() == chunk.ids
        assert ids[sum(lengths) :].tolist() == [7] * (16 - sum(lengths))


def test_chunk_assignment_preserves_other_columns_and_rejects_invalid_lengths(spark):
    schema = "doc_id long, start long, length long"
    assigned_df = assign_chunks_to_sequences(
        make_df(spark, [(1, 0, 3), (2, 0, 5)], schema), capacity=8
    )
    assert rows_of(assigned_df, "doc_id", "sequence_id", "offset", "rank") == [
        (1, 0, 5, "other"),
        (2, 0, 0, "other"),
    ]
    assert (
        assign_chunks_to_sequences(chunk_documents(make_documents(spark, []))).collect()
        == []
    )
    with pytest.raises(ValueError, match="2 pieces"):
        assign_chunks_to_sequences(
            make_df(spark, [(1, 0, 9), (2, 0, None)], schema), capacity=8
        )


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 1), ("<u2", 7), (">u4", 10_000)]
)
def test_counts_document_tokens_across_block_boundaries(
    spark, tmp_path, dtype, block_tokens
):
    eos_id = 0x0100
    doc_lengths_by_file = {
        "a": [0, 0, 3, 6, 7, 200, 0, 1],
        "b c%": [40],
        "open": [2, 30],
        "endless": [25],
        "empty": [],
    }
    expected = []
    for name, doc_lengths in doc_lengths_by_file.items():
        ids = []
        for ordinal, n_tokens in enumerate(doc_lengths):
            is_terminated = (
                name not in ("open", "endless") or ordinal < len(doc_lengths) - 1
            )
            expected.append(
                (f"file:{tmp_path / name}", ordinal, len(ids), n_tokens, is_terminated)
            )
            # A read misaligned by one byte would mistake two adjacent ids for the EOS id.
            ids += [0x0001] * n_tokens + [eos_id] * is_terminated
        (tmp_path / name).write_bytes(
            np.array(ids, dtype).tobytes() + b"\x01" * (name == "open")
        )
    files_df = list_token_files(spark, str(tmp_path))
    files_df = files_df.union(files_df).unionByName(
        make_df(spark, [(None, 5)], "path string, length long"), True
    )
    assert rows_of(count_tokens(files_df, eos_id, dtype, block_tokens)) == sort_rows(
        expected
    )


def test_empty_file_list_returns_no_documents(spark):
    assert (
        count_tokens(make_df(spark, [], "path string, length long"), 0).collect() == []
    )
