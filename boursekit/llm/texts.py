"""Utilities for text columns, size-bounded Arrow batches and word splitting."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from boursekit.llm.arrays import slice_by_size, mix64, lengths_to_offsets, concat_ranges
from boursekit.llm.memory import release_freed_memory

SPACE = ord(" ")


def whole_text(text: Column | str) -> Column:
    """Convert `text` to valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def iter_text_slices(texts: pa.Array, slice_bytes: int) -> Iterator[slice]:
    """Split a batch into slices of about `slice_bytes`. Individual texts are never split."""
    return slice_by_size(pc.binary_length(texts).to_numpy() + 1, slice_bytes)


def map_texts(
    text: Column | str,
    make_mapper: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
    slice_bytes: int = 2**20,
) -> Column:
    """Map a text column to `return_type` with an Arrow UDF, treating null as an empty string.

    Each task calls `make_mapper` once and applies the returned function to each slice of texts.
    Working memory therefore depends on `slice_bytes` and the longest text, not on Spark's batch size,
    and is released when the task ends.
    """

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        mapper = None
        for texts in batches:
            mapper = mapper or make_mapper()
            for text_slice in iter_text_slices(texts, slice_bytes):
                yield mapper(texts[text_slice])
        release_freed_memory()

    return F.arrow_udf(map_batches, return_type)(whole_text(text))


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of `texts`, and each text's offset followed by the total length."""
    offset_dtype = (
        np.int64 if texts.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(
        offset_buffer,
        offset_dtype,
        len(texts) + 1,
        texts.offset * offset_dtype().nbytes,
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting `data` at the byte `offsets`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def pad_with_spaces(texts: pa.Array) -> pa.Array:
    """Add a leading and a trailing space to each text."""
    space = pa.scalar(" ", texts.type)
    separator = pa.scalar("", texts.type)
    return pc.binary_join_element_wise(space, texts, space, separator)


def build_translation_table(separator_pattern: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z, then maps bytes matching `separator_pattern` to spaces."""
    return re.sub(separator_pattern, b" ", bytes(range(256)).lower())


WHITESPACE_TABLE = build_translation_table(rb"[\x09-\x0D]")
PUNCTUATION_TABLE = build_translation_table(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")


@dataclass(frozen=True)
class Words:
    """The words of a batch as byte ranges of `data`. Text `i` has words `offsets[i]` to `offsets[i + 1]` (exclusive)."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> Words:
        """Split `texts` into words using a table from `build_translation_table`."""
        raw_bytes, text_offsets = get_utf8_buffers(pad_with_spaces(texts))
        data = np.frombuffer(
            raw_bytes.tobytes().translate(translation_table) + b" " * 8, np.uint8
        )
        word_boundaries = np.flatnonzero(np.diff(data != SPACE)) + 1
        starts = word_boundaries[::2].copy()
        return cls(
            data,
            starts,
            word_boundaries[1::2] - starts,
            np.searchsorted(starts, text_offsets),
        )

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        return to_binary_array(
            self.data[self.data != SPACE], lengths_to_offsets(self.lengths)
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, processing it in 8-byte chunks."""
        uint64_windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        n_chunks = (self.lengths + 7) // 8
        chunk_offsets = 8 * concat_ranges(np.zeros_like(n_chunks), n_chunks)
        remaining_bytes = (np.repeat(self.lengths, n_chunks) - chunk_offsets).view(
            np.uint64
        )
        chunks = uint64_windows[np.repeat(self.starts, n_chunks) + chunk_offsets] << (
            64 - 8 * np.minimum(remaining_bytes, 8)
        )
        prefix_sums = np.cumsum(mix64(mix64(chunks) + remaining_bytes))[
            lengths_to_offsets(n_chunks)[1:] - 1
        ]
        return np.diff(prefix_sums, prepend=np.uint64(0))
