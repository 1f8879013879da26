"""Multi-pattern search for benchmark contamination in documents.

Implements Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching" (1994), with words as the
alphabet. The suffix block of the current window determines how far the cursor can shift without
missing a match. When the shift is zero, the block hash selects a bucket of candidate patterns, the
prefix hash filters them, and the remaining candidates are verified word by word.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boursekit.llm.arrays import (
    extend_hash,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)
from boursekit.llm.texts import PUNCTUATION_TABLE, Words, map_texts, whole_text
from boursekit.session import materialize

SPANS_SCHEMA = "array<struct<start: long, end: long>>"
OVERLAP_SCHEMA = f"n_words long, spans {SPANS_SCHEMA}, item_ids array<string>"
BLOCK_WORDS = 3
# The scan is vectorised over lanes of this many words, with one cursor per lane.
LANE_WORDS = 128


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    output: str = "overlap",
    window: int = 10,
    shard_bytes: int = 2**23,
) -> DataFrame:
    """Return `docs` with a struct column `output` describing each full text's overlap with `benchmark`.

    The benchmark has the columns `item_id` and `text`. Each n-gram of `window` words in an item is a
    pattern; shorter items are matched in full. Matching ignores ASCII case and ASCII punctuation.
    The struct contains the text's `n_words`, the matched word `spans` (merged, zero-based, end
    exclusive) and the sorted `item_ids` of the matched items, cast to strings.

    Null and empty texts have no words in either input. Items with a null id contribute only spans.
    Duplicate items count once, and duplicate documents are preserved. An existing `output` column is
    replaced; other columns are unchanged.

    The benchmark's size is computed, and it is broadcast in shards of about `shard_bytes` of text. Each
    shard requires one document scan. A single shard needs no shuffle; matches from other shards are joined in.
    """
    items = benchmark.select(
        F.col("item_id").cast("string"), whole_text("text").alias("text")
    ).distinct()
    n_shards = math.ceil(
        (items.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1) / shard_bytes
    )

    def search_shard(shard: int) -> Column:
        shard_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard
        ).toArrow()
        index = PatternIndex.of(shard_items, window)
        return map_texts(text, lambda: index.search, OVERLAP_SCHEMA, slice_bytes=2**21)

    if n_shards == 1:
        return docs.withColumn(output, search_shard(0))

    digest = F.sha2(whole_text(text), 256).alias("digest")
    shard_results = (
        docs.select(digest, search_shard(shard).alias("found"))
        for shard in range(1, n_shards)
    )
    matches = reduce(
        DataFrame.union,
        (
            materialize(df.filter(F.size("found.spans") > 0), "hits")
            for df in shard_results
        ),
    )
    matches_by_digest = matches.groupBy("digest").agg(
        F.collect_set("found").alias("others")
    )
    joined = docs.select(
        F.struct("*").alias("row"), digest, search_shard(0).alias("found")
    ).join(matches_by_digest, "digest", "left")
    merged = _merge_overlaps(
        F.array_prepend(F.coalesce("others", F.array()), F.col("found"))
    )
    return joined.select(F.col("row").withField(output, merged).alias("row")).select(
        "row.*"
    )


def count_covered_words(spans: Column) -> Column:
    """Count the words covered by `spans`, which must already be merged."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def _merge_overlaps(overlaps: Column) -> Column:
    """Merge a text's per-shard overlaps into a single overlap struct."""

    def merge_span(merged: Column, span: Column) -> Column:
        last = F.try_element_at(merged, F.lit(-1))
        extended_span = last.withField("end", F.greatest(last["end"], span["end"]))
        updated_spans = F.array_append(
            F.slice(merged, 1, F.size(merged) - 1), extended_span
        )
        return F.when(span["start"] <= last["end"], updated_spans).otherwise(
            F.array_append(merged, span)
        )

    return F.struct(
        overlaps[0]["n_words"].alias("n_words"),
        F.aggregate(
            F.sort_array(F.flatten(overlaps["spans"])),
            F.array().cast(SPANS_SCHEMA),
            merge_span,
        ).alias("spans"),
        F.sort_array(F.array_distinct(F.flatten(overlaps["item_ids"]))).alias(
            "item_ids"
        ),
    )


def _hash_ngrams(
    words: np.ndarray, starts: np.ndarray, length: int, bits: int
) -> np.ndarray:
    """Return a `bits`-bit hash of the `length`-word n-gram at each start offset."""
    hashes = np.zeros(len(starts), np.uint64)
    for step in range(length):
        hashes = extend_hash(hashes, words[starts + step])
    return (hashes >> (64 - bits)).view(np.int64)


class ShiftTable:
    """Shift table and hash buckets for the patterns of a given `length` at offsets `starts` in `words`.

    Each length has its own table, since one short pattern would otherwise limit every shift.
    Patterns shared by multiple items are deduplicated, and `owners` lists the items containing each one.
    """

    def __init__(
        self,
        words: np.ndarray,
        starts: np.ndarray,
        item_indices: np.ndarray,
        length: int,
    ) -> None:
        self.words, self.length = words, length
        self.block = min(BLOCK_WORDS, (length + 1) // 2)
        self.lead = length - self.block
        self.bits = min(len(starts).bit_length() + 8, 25)

        self.shifts = np.full(2**self.bits, self.lead + 1, np.min_scalar_type(length))
        for position in range(self.lead + 1):
            self.shifts[
                _hash_ngrams(words, starts + position, self.block, self.bits)
            ] = (self.lead - position)

        keys = self._keys(words, starts)
        columns = [words[starts + step] for step in range(length)]
        order = np.lexsort([*columns, keys])
        self.first_owner, self.n_owners = find_runs(
            *(column[order] for column in columns)
        )
        self.owners = item_indices[order]
        self.keys, self.starts = (
            keys[order[self.first_owner]],
            starts[order[self.first_owner]],
        )

    def search(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern index of every match in `text`."""
        cursors = np.arange(0, len(text) - self.length + 1, LANE_WORDS)
        lane_ends = np.minimum(cursors + LANE_WORDS, len(text) - self.length + 1)
        candidate_starts = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[
                _hash_ngrams(text, cursors + self.lead, self.block, self.bits)
            ]
            candidate_starts.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            in_lane = cursors < lane_ends
            cursors = cursors[in_lane]
            lane_ends = lane_ends[in_lane]

        starts = np.concatenate(candidate_starts)
        keys = self._keys(text, starts)
        first_candidate = np.searchsorted(self.keys, keys)
        n_candidates = np.searchsorted(self.keys, keys, "right") - first_candidate
        starts = np.repeat(starts, n_candidates)
        patterns = concat_ranges(first_candidate, n_candidates)
        for step in range(self.length):
            is_equal = text[starts + step] == self.words[self.starts[patterns] + step]
            starts = starts[is_equal]
            patterns = patterns[is_equal]
        return starts, patterns

    def _keys(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Build lookup keys with the suffix block hash (the bucket) in the high bits and the prefix hash in the low 32."""
        return _hash_ngrams(
            words, starts + self.lead, self.block, self.bits
        ) << 32 | _hash_ngrams(words, starts, self.lead, 32)


@dataclass(frozen=True)
class PatternIndex:
    """Search index for a set of benchmark items. Word ids start at 1, and 0 means out of vocabulary."""

    vocabulary: pa.Array
    item_ids: pa.Array
    tables: list[ShiftTable]

    @classmethod
    def of(cls, items: pa.Table, window: int) -> PatternIndex:
        words = Words.of(items["text"].combine_chunks(), PUNCTUATION_TABLE)
        encoded = words.strings().dictionary_encode()
        word_ids = encoded.indices.to_numpy().astype(np.uint32) + 1
        item_ids = items["item_id"].unique().drop_null().sort()
        item_indices = pc.index_in(items["item_id"], item_ids).fill_null(-1).to_numpy()
        n_words = np.diff(words.offsets)
        lengths = np.minimum(n_words, window)
        tables = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            n_windows = np.where(lengths == length, n_words - length + 1, 0)
            starts = concat_ranges(words.offsets[:-1], n_windows)
            tables.append(
                ShiftTable(word_ids, starts, np.repeat(item_indices, n_windows), length)
            )
        return cls(encoded.dictionary, item_ids, tables)

    def search(self, texts: pa.Array) -> pa.Array:
        """Return each text's overlap with the indexed items."""
        words = Words.of(texts, PUNCTUATION_TABLE)
        word_ids = (
            pc.index_in(words.strings(), self.vocabulary).fill_null(-1).to_numpy() + 1
        )
        # Append an out-of-vocabulary sentinel to each text so matches cannot cross text boundaries.
        stream = np.insert(word_ids.astype(np.uint32), words.offsets[1:], 0)
        offsets = words.offsets + np.arange(len(texts) + 1)

        is_match = np.zeros(len(stream), bool)
        row_item_pairs = [np.zeros(0, np.int64)]
        for table in self.tables:
            starts, patterns = table.search(stream)
            for step in range(table.length):
                is_match[starts + step] = True
            row_pattern_pairs = np.unique(
                (np.searchsorted(offsets, starts, "right") - 1) << 32 | patterns
            )
            rows, patterns = np.divmod(row_pattern_pairs, 2**32)
            item_indices = table.owners[
                concat_ranges(table.first_owner[patterns], table.n_owners[patterns])
            ]
            row_item_pairs.append(
                (np.repeat(rows, table.n_owners[patterns]) << 32 | item_indices)[
                    item_indices >= 0
                ]
            )
        rows, item_indices = np.divmod(np.unique(np.concatenate(row_item_pairs)), 2**32)
        item_ids = _to_list_array(self.item_ids.take(item_indices), rows, len(texts))

        boundaries = np.flatnonzero(np.diff(is_match, prepend=False))
        rows = np.searchsorted(offsets, boundaries[::2], "right") - 1
        spans = pa.StructArray.from_arrays(
            [boundaries[::2] - offsets[rows], boundaries[1::2] - offsets[rows]],
            ["start", "end"],
        )
        columns = [
            np.diff(words.offsets),
            _to_list_array(spans, rows, len(texts)),
            item_ids,
        ]
        return pa.StructArray.from_arrays(columns, ["n_words", "spans", "item_ids"])


def _to_list_array(values: pa.Array, rows: np.ndarray, n_rows: int) -> pa.Array:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(rows, minlength=n_rows)), values
    )
