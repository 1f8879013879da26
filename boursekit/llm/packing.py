"""Packing of documents into training sequences using shortest-pack-first histogram packing.

Based on Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021).
The plan is built from a histogram of chunk lengths, whose size is bounded by the sequence capacity
regardless of corpus size. Each chunk is then assigned a slot by its rank among chunks of the same length.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boursekit.llm.arrays import lengths_to_offsets, concat_ranges
from boursekit.llm.storage import materialize_and_release_shuffles
from boursekit.llm.texts import to_binary_array, map_texts
from boursekit.llm.tokens import SLICE_BYTES, Encoder, broadcast_encoder
from boursekit.operators.ranking import number_rows

CAPACITY = 1024
# The (chunk length, chunk count) pairs in one sequence, longest first.
Pattern = tuple[tuple[int, int], ...]
SLOT_COLUMNS = (
    "length",
    "first_rank",
    "last_rank",
    "first_sequence",
    "first_offset",
    "per_sequence",
)


def chunk_documents(
    docs: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = CAPACITY,
    tokenizer_path: str | None = None,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each full document, append `eos_id`, and split it at fixed intervals of `capacity` tokens.

    Returns one row per chunk with `key_col`, `start`, `length`, the document's `doc_tokens`, and `ids` as
    little-endian 32-bit integers. Null or empty text produces only the EOS token. Rows with null or
    duplicate keys are chunked normally, and other columns are ignored.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path, eos_id)
    return_type = (
        "array<struct<start: long, length: long, doc_tokens: long, ids: binary>>"
    )
    chunks = map_texts(
        text_col,
        lambda: partial(_tokenize_and_chunk, encoder(), capacity),
        return_type,
        SLICE_BYTES,
    )
    return docs.select(key_col, F.inline(chunks))


def assign_chunks_to_sequences(
    chunks: DataFrame,
    capacity: int = CAPACITY,
    tie_breakers: Sequence[str] = ("doc_id", "start"),
) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` in that sequence, both zero-based and without gaps.

    Every `length` must be between 1 and `capacity`. Chunks of equal length are ranked by the `tie_breakers`
    columns in a distributed sort, which tolerates skewed lengths. Duplicate rows each get their own slot.
    Existing `sequence_id` and `offset` columns are overwritten, and all other columns are preserved.
    """
    materialized = materialize_and_release_shuffles(
        chunks.select(F.struct("*").alias("piece"), F.col("length").cast("long")),
        "pieces",
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    slot_rows = np.array(
        list(_generate_slots(plan_packs(histogram, capacity))), np.int64
    ).reshape(-1, len(SLOT_COLUMNS))
    slots = chunks.sparkSession.createDataFrame(
        pa.table(dict(zip(SLOT_COLUMNS, slot_rows.T)))
    )

    ranked = number_rows(
        materialized,
        [F.col("length"), *(F.col("piece")[name] for name in tie_breakers)],
        "rank",
    )
    # Safe to broadcast: each length adds at most three patterns, so the capacity bounds the slot table's size.
    assigned = ranked.join(F.broadcast(slots), "length").filter(
        "rank BETWEEN first_rank AND last_rank"
    )
    sequence_id = F.expr("first_sequence + (rank - first_rank) DIV per_sequence")
    offset = F.expr("first_offset + (rank - first_rank) % per_sequence * length")
    chunk = (
        F.col("piece").withField("sequence_id", sequence_id).withField("offset", offset)
    )
    return assigned.select(chunk.alias("piece")).select("piece.*")


def assemble_sequences(
    assigned_chunks: DataFrame, capacity: int = CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Concatenate chunk `ids` per `sequence_id`, pad to `capacity`, and include `lengths` for an attention mask."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    concatenated = F.aggregate(
        chunks["ids"], F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    padded_ids = F.rpad(concatenated, 4 * capacity, F.lit(pad_id.to_bytes(4, "little")))
    return assigned_chunks.groupBy("sequence_id").agg(
        padded_ids.alias("ids"), chunks["length"].alias("lengths")
    )


def plan_packs(histogram: Mapping[int, int], capacity: int) -> Counter[Pattern]:
    """Return the number of sequences per packing pattern, given a histogram of chunk lengths.

    Chunks are assigned longest first to the shortest packs. When no pack has room, only as many
    new packs are opened as the remaining chunks of that length require.
    """
    packs: list[tuple[int, Pattern, int]] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if packs and packs[0][0] + length <= capacity:
                pack_length, pattern, count = heapq.heappop(packs)
            else:
                pack_length = 0
                pattern = ()
                count = -(-remaining // (capacity // length))
            if count > remaining:
                heapq.heappush(packs, (pack_length, pattern, count - remaining))
                count = remaining
            new_pattern = dict(pattern)
            new_pattern[length] = new_pattern.get(length, 0) + 1
            heapq.heappush(
                packs, (pack_length + length, tuple(new_pattern.items()), count)
            )
            remaining -= count
    plan: Counter[Pattern] = Counter()
    for _, pattern, count in packs:
        plan[pattern] += count
    return plan


def _generate_slots(plan: Counter[Pattern]) -> Iterator[tuple[int, ...]]:
    """Yield one `SLOT_COLUMNS` row per pattern and length. Ranks are one-based across all chunks, shortest first."""
    allocations, sequence_id = [], 0
    for pattern, count in sorted(plan.items(), reverse=True):
        offset = 0
        for length, per_sequence in pattern:
            allocations.append((length, sequence_id, offset, per_sequence, count))
            offset += length * per_sequence
        sequence_id += count
    rank = 0
    for length, sequence_id, offset, per_sequence, count in sorted(allocations):
        yield length, rank + 1, rank + count * per_sequence, sequence_id, offset, per_sequence
        rank += count * per_sequence


def _tokenize_and_chunk(encoder: Encoder, capacity: int, texts: pa.Array) -> pa.Array:
    ids, offsets = encoder.encode(texts)
    n_chunks = -(-np.diff(offsets) // capacity)
    starts = capacity * concat_ranges(np.zeros_like(n_chunks), n_chunks)
    doc_tokens = np.repeat(np.diff(offsets), n_chunks)
    lengths = np.minimum(doc_tokens - starts, capacity)
    columns = [
        starts,
        lengths,
        doc_tokens,
        to_binary_array(ids.astype("<u4", copy=False), 4 * lengths_to_offsets(lengths)),
    ]
    chunks = pa.StructArray.from_arrays(
        columns, ["start", "length", "doc_tokens", "ids"]
    )
    return pa.ListArray.from_arrays(lengths_to_offsets(n_chunks), chunks)
