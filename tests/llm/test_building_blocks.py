import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from boursekit.llm.arrays import slice_by_size, sort_hashes
from boursekit.llm.links import union_components
from boursekit.llm.texts import PUNCTUATION_TABLE, WHITESPACE_TABLE, Words
from tests.llm.corpus import reference_components, words_of


@settings(deadline=None)
@given(
    st.lists(st.text("aB1_ \t\x00\x1cÉ\xa0😀", max_size=30), max_size=6), st.booleans()
)
def test_words_and_hashes_match_regex_tokenization(texts, split_on_punctuation):
    pattern = (
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
        if split_on_punctuation
        else r"[^\x20\x09-\x0D]+"
    )
    words = Words.of(
        pa.array(["cut off", *texts])[1:],
        PUNCTUATION_TABLE if split_on_punctuation else WHITESPACE_TABLE,
    )
    decoded = [word.decode() for word in words.strings().to_pylist()]
    assert [
        decoded[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ] == [words_of(t, pattern) for t in texts]
    assert (
        len(set(zip(decoded, words.hashes(), strict=True)))
        == len(set(decoded))
        == len(set(words.hashes()))
    )


def test_long_word_hash_depends_on_chunk_order():
    words = Words.of(
        pa.array(["aaaaaaaabbbbbbbb bbbbbbbbaaaaaaaa aaaaaaaabbbbbbbb\x00"]),
        WHITESPACE_TABLE,
    )
    assert len(set(words.hashes())) == 3


@settings(deadline=None)
@given(st.lists(st.integers(0, 20) | st.integers(0, 2**64 - 1)))
def test_sort_hashes_is_stable(values):
    hashes = np.array(values, np.uint64)
    sorted_hashes, indices = sort_hashes(hashes)
    assert (
        sorted_hashes.tolist() == sorted(values)
        and indices.tolist() == np.argsort(hashes, kind="stable").tolist()
    )


def test_slice_by_size_respects_limit_and_keeps_oversized_items():
    assert list(slice_by_size(np.array([2, 3, 9, 1, 0, 4]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 6),
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), min_size=1),
        max_size=4,
    )
)
def test_batched_union_finds_connected_components(batches):
    roots = np.arange(30)
    for edges in batches:
        union_components(roots, *np.array(edges).T)
    assert roots.tolist() == [
        root
        for _, _, root in reference_components(
            30, {edge for edges in batches for edge in edges}
        )
    ]
