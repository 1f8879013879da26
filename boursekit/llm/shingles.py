"""Word shingling, MinHash signatures and exact Jaccard similarity."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from boursekit.llm.arrays import (
    extend_hash,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    sort_hashes,
)
from boursekit.llm.texts import (
    WHITESPACE_TABLE,
    Words,
    to_binary_array,
    map_texts,
    iter_text_slices,
)

N_TOKENS = 128
SLICE_BYTES = 2**19
# Shingles that occur in more texts than this are counted by matrix multiplication; the rest are counted pairwise.
MAX_PAIRWISE_TEXTS = 32
PRODUCT_COLUMNS = 2048


def hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit shingle hashes and the shingle count per text.

    A text with fewer than `shingle_size` words yields one shingle, or none if it has no words.
    """
    words = Words.of(texts, WHITESPACE_TABLE)
    n_words = np.diff(words.offsets)
    padded_lengths = np.where(n_words > 0, np.maximum(n_words, shingle_size), 0)
    offsets = lengths_to_offsets(padded_lengths)
    padded_hashes = np.zeros(offsets[-1] + shingle_size, np.uint64)
    padded_hashes[concat_ranges(offsets[:-1], n_words)] = words.hashes()
    hashes = padded_hashes[: offsets[-1]]
    for shift in range(1, shingle_size):
        hashes = extend_hash(hashes, padded_hashes[shift : shift + offsets[-1]])
    counts = np.maximum(padded_lengths - shingle_size + 1, 0)
    return hashes[concat_ranges(offsets[:-1], counts)], counts


def minhash(text: Column | str, shingle_size: int) -> Column:
    """Return a struct of each text's shingle count, 32-bit MinHash values (`tokens`) and their low bytes (`sketch`)."""
    multipliers = (
        mix64(np.arange(1, N_TOKENS + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )

    def compute_signatures(texts: pa.Array) -> pa.Array:
        hashes, counts = hash_shingles(texts, shingle_size)
        hashes, starts = (
            hashes.astype(np.uint32),
            lengths_to_offsets(counts)[:-1][counts > 0],
        )
        signatures = np.zeros((len(texts), N_TOKENS), np.uint32)
        signatures[counts > 0] = np.column_stack(
            [np.minimum.reduceat(hashes * m, starts) for m in multipliers]
        )
        offsets = np.arange(len(texts) + 1) * N_TOKENS
        columns = [
            counts,
            to_binary_array(signatures, 4 * offsets),
            to_binary_array(signatures.astype(np.uint8), offsets),
        ]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "tokens", "sketch"])

    return map_texts(
        text,
        lambda: compute_signatures,
        "n_shingles long, tokens binary, sketch binary",
        SLICE_BYTES,
    )


def jaccard_matrix(
    texts: pa.Array, shingle_size: int, left: slice, right: slice
) -> np.ndarray:
    """Compute the Jaccard similarity of each text in `left` with each later text in `right`.

    Every text must contain at least one word.
    """
    hashed_slices = [
        hash_shingles(texts[text_slice], shingle_size)
        for text_slice in iter_text_slices(texts, SLICE_BYTES)
    ]
    hashes, counts = map(np.concatenate, zip(*hashed_slices))
    hashes, order = sort_hashes(hashes)
    text_ids = np.repeat(np.arange(len(texts)), counts)[order]
    distinct_idx, _ = find_runs(hashes, text_ids)
    text_ids, (starts, doc_freqs) = text_ids[distinct_idx], find_runs(
        hashes[distinct_idx]
    )
    set_sizes = np.bincount(text_ids)

    intersections = np.zeros((len(texts), len(texts)), np.int64)
    is_common = doc_freqs > MAX_PAIRWISE_TEXTS
    n_earlier = doc_freqs[~is_common] - 1
    lo = concat_ranges(starts[~is_common], n_earlier)
    hi = np.repeat(starts[~is_common] + n_earlier, n_earlier)
    while len(lo):
        np.add.at(intersections.ravel(), text_ids[lo] * len(texts) + text_ids[hi], 1)
        hi -= 1
        lo, hi = lo[lo < hi], hi[lo < hi]

    starts = starts[is_common]
    doc_freqs = doc_freqs[is_common]
    for col_start in range(0, len(starts), PRODUCT_COLUMNS):
        block_freqs = doc_freqs[col_start : col_start + PRODUCT_COLUMNS]
        incidence = np.zeros((len(texts), len(block_freqs)), np.float32)
        rows = text_ids[
            concat_ranges(starts[col_start : col_start + PRODUCT_COLUMNS], block_freqs)
        ]
        incidence[rows, np.repeat(np.arange(len(block_freqs)), block_freqs)] = 1
        intersections[left, right] += (incidence[left] @ incidence[right].T).astype(
            np.int64
        )
    return intersections[left, right] / (
        set_sizes[left, None] + set_sizes[right] - intersections[left, right]
    )
