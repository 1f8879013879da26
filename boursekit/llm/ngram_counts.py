"""Exact corpus-wide counts for every n-gram in every document, without exploding to one row per token.

The corpus is stored as blocks of tokens. Each block sends its distinct n-grams, as 64-bit hashes with
local counts, to shards partitioned by hash range. Each shard sums the counts and returns the totals
in request order, so responses need no keys. A frequent n-gram is sent only once per block, which
avoids skew. Nothing is pruned, and no single process holds the whole model.

If every block wrote to every shard, the message count would grow quadratically with corpus size, so
each sender's fan-out is bounded. A hash range too large for one task is handled by several relays,
each of which aggregates requests from a subset of senders and forwards them to its subranges.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boursekit.llm.arrays import (
    slice_by_size,
    extend_hash,
    lengths_to_offsets,
    find_runs,
    sort_hashes,
)
from boursekit.llm.storage import materialize_and_release_shuffles
from boursekit.llm.texts import WHITESPACE_TABLE, Words, iter_text_slices

# Arbitrary sentinel hashes for the start-of-document context and the end-of-document token.
START = 0x243F6A8885A308D3
END = 0x13198A2E03707344
SLICE_TOKENS = 2**16
REQUEST_SCHEMA = (
    "sender long, n long, shard long, size long, gaps binary, counts binary"
)
RESPONSE_SCHEMA = (
    "sender long, n long, shard long, size long, totals binary, n_types long"
)


class DocumentBlock:
    """A block of complete documents with their IDs, training flags and tokens."""

    def __init__(self, row: pa.RecordBatch | pa.Table) -> None:
        self.row = row
        self.ids = row["ids"][0].values
        self.is_training = row["is_training"][0].values.to_numpy(zero_copy_only=False)
        self.lengths = row["lengths"][0].values.to_numpy()
        self.offsets = lengths_to_offsets(self.lengths)

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted n-gram hashes and the position of each n-gram's last token."""
        vocab_hashes = np.frombuffer(self.row["words"][0].as_buffer(), np.uint64)
        token_ids = _unpack(self.row["tokens"][0], self.offsets[-1])
        hashes = np.empty(len(token_ids), np.uint64)
        for doc_slice, token_slice in self.slices():
            ngram_hashes = token_hashes = vocab_hashes[token_ids[token_slice]]
            for _ in range(1, n):
                context_hashes = np.roll(ngram_hashes, 1)
                context_hashes[self.offsets[doc_slice] - token_slice.start] = START
                ngram_hashes = extend_hash(context_hashes, token_hashes)
            hashes[token_slice] = ngram_hashes
        return sort_hashes(hashes)

    def spread(self, n: int, totals: np.ndarray, without_own: bool) -> np.ndarray:
        """Expand `totals` per distinct n-gram into the count of the n-gram ending at each token."""
        hashes, positions = self.ngrams(n)
        doc_indices = np.repeat(
            np.arange(len(self.lengths), dtype=np.int32), self.lengths
        )
        counts = np.empty(len(hashes), totals.dtype)
        offset = 0
        split_points = np.unique(np.searchsorted(hashes, hashes[::SLICE_TOKENS]))[1:]
        for chunk_hashes, chunk_positions in zip(
            np.split(hashes, split_points), np.split(positions, split_points)
        ):
            _, run_lengths = find_runs(chunk_hashes)
            chunk_counts = np.repeat(
                totals[offset : offset + len(run_lengths)].astype(np.int64), run_lengths
            )
            if without_own:
                _, in_doc_counts = find_runs(chunk_hashes, doc_indices[chunk_positions])
                chunk_counts -= np.repeat(in_doc_counts, in_doc_counts)
            counts[chunk_positions], offset = chunk_counts, offset + len(run_lengths)
        return counts

    def slices(self) -> Iterator[tuple[slice, slice]]:
        """Yield (document slice, token slice) pairs, a few documents at a time, to keep temporary arrays small."""
        for doc_slice in slice_by_size(self.lengths, SLICE_TOKENS):
            yield doc_slice, slice(
                self.offsets[doc_slice.start], self.offsets[doc_slice.stop]
            )


@dataclass(frozen=True)
class CountedCorpus:
    """Materialized document blocks, the training counts of their n-grams, and training set statistics."""

    blocks: DataFrame
    totals: DataFrame
    order: int
    n_documents: int
    n_tokens: int
    n_types: int

    def map_blocks(
        self,
        func: Callable[[DocumentBlock, list[np.ndarray]], pa.Table],
        schema: str,
        without_own: bool = False,
    ) -> DataFrame:
        """Call `func` with each block and, for each n, the count of the n-gram ending at each token.

        `without_own` subtracts each document's own occurrences (leave-one-out), which is only valid
        for training documents.
        """
        order = self.order

        def process_block(row: pa.Table, responses: pa.Table) -> pa.Table:
            block, counts = DocumentBlock(row), []
            for n in range(1, order + 1):
                counts.append(
                    block.spread(
                        n,
                        _unpack_totals(responses.filter(pc.equal(responses["n"], n))),
                        without_own,
                    )
                )
            return func(block, counts)

        return (
            self.blocks.groupBy("block")
            .cogroup(self.totals.groupBy("sender"))
            .applyInArrow(process_block, schema)
        )


def count_ngrams(
    docs: DataFrame, order: int, block_bytes: int, shard_tokens: int, most_fan_out: int
) -> CountedCorpus:
    """Count n-grams up to `order` in the training rows of `docs`, which has columns `id`, `is_training` and `text`.

    Each shard or relay receives about `shard_tokens` n-grams. Each sender writes to at most `most_fan_out` hash ranges.
    """
    schema = (
        f"ids array<{docs.schema['id'].dataType.simpleString()}>, is_training array<boolean>, lengths array<long>, "
        "words binary, tokens binary, size long, n_documents long, n_tokens long"
    )
    blocks = docs.mapInArrow(partial(_to_blocks, block_bytes=block_bytes), schema)
    blocks = materialize_and_release_shuffles(
        blocks.withColumn("block", F.monotonically_increasing_id()), "blocks"
    )
    total_tokens, n_documents, n_tokens = _sum_columns(
        blocks, "size", "n_documents", "n_tokens"
    )

    n_shards = max(
        math.ceil(total_tokens / shard_tokens),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    n_hops = max(math.ceil(math.log(n_shards, most_fan_out)), 1)
    fan_out = min(math.ceil(n_shards ** (1 / n_hops)), most_fan_out)
    requests = blocks.mapInArrow(
        partial(_generate_requests, order=order, n_shards=fan_out), REQUEST_SCHEMA
    )
    totals = _process_requests(requests, fan_out, fan_out, fan_out ** (n_hops - 1))
    return CountedCorpus(
        blocks,
        totals,
        order,
        n_documents,
        n_tokens,
        *_sum_columns(totals.filter("n = 1"), "n_types"),
    )


def _sum_columns(df: DataFrame, *columns: str) -> list[int]:
    return [total or 0 for total in df.agg(*map(F.sum, columns)).first()]


def _to_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_slice in iter_text_slices(batch["text"], block_bytes):
            docs = batch[block_slice]
            tokenized = (
                _tokenize(docs["text"][text_slice])
                for text_slice in iter_text_slices(docs["text"], 2**19)
            )
            tokens, lengths = map(np.concatenate, zip(*tokenized))
            encoded = pa.array(tokens).dictionary_encode()
            is_training = docs["is_training"].to_numpy(zero_copy_only=False)
            doc_columns = {
                "ids": docs["id"],
                "is_training": docs["is_training"],
                "lengths": pa.array(lengths),
            }
            yield pa.record_batch(
                {
                    name: pa.ListArray.from_arrays([0, len(docs)], values)
                    for name, values in doc_columns.items()
                }
                | {
                    "words": [encoded.dictionary.to_numpy().tobytes()],
                    "tokens": [_pack(encoded.indices.to_numpy())],
                }
                | {
                    "size": [len(tokens)],
                    "n_documents": [is_training.sum()],
                    "n_tokens": [lengths[is_training].sum()],
                }
            )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(texts, WHITESPACE_TABLE)
    return np.insert(words.hashes(), words.offsets[1:], END), np.diff(words.offsets) + 1


def _process_requests(
    requests: DataFrame, n_shards: int, fan_out: int, n_relays: int
) -> DataFrame:
    """Return materialized responses to `requests` sent to `n_shards` shards, each handled by `n_relays` relays."""
    if n_relays == 1:
        return materialize_and_release_shuffles(
            requests.groupBy("n", "shard").applyInArrow(
                _build_shard_responses, RESPONSE_SCHEMA
            ),
            "totals",
        )
    requests_by_relay = requests.withColumn(
        "relay", F.pmod(F.xxhash64("sender"), F.lit(n_relays))
    ).groupBy("n", "shard", "relay")
    forwarded = requests_by_relay.applyInArrow(
        lambda group: _relay_requests(group, n_shards * fan_out, fan_out),
        REQUEST_SCHEMA,
    )
    responses = _process_requests(
        forwarded, n_shards * fan_out, fan_out, n_relays // fan_out
    )
    responses_by_relay = responses.withColumn(
        "whole", F.expr(f"shard DIV {fan_out}")
    ).groupBy("n", "whole", "sender")
    return materialize_and_release_shuffles(
        requests_by_relay.cogroup(responses_by_relay).applyInArrow(
            _relay_responses, RESPONSE_SCHEMA
        ),
        "totals",
    )


def _generate_requests(
    batches: Iterator[pa.RecordBatch], order: int, n_shards: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, n in product(range(len(batch)), range(1, order + 1)):
            yield _build_block_requests(
                DocumentBlock(batch[row : row + 1]), n, n_shards
            )


def _build_block_requests(
    block: DocumentBlock, n: int, n_shards: int
) -> pa.RecordBatch:
    hashes, positions = block.ngrams(n)
    is_training = np.repeat(block.is_training, block.lengths)[positions]
    return _route_to_shards(
        {"sender": block.row["block"][0].as_py(), "n": n},
        hashes,
        is_training,
        range(n_shards),
        n_shards,
    )


def _route_to_shards(
    header: dict, hashes: np.ndarray, counts: np.ndarray, shards: range, n_shards: int
) -> pa.RecordBatch:
    """Range-partition sorted `hashes` across `shards` (out of `n_shards`), with one request per non-empty shard."""
    lower_bounds = np.array([shard * 2**64 // n_shards for shard in shards], np.uint64)
    offsets = np.append(np.searchsorted(hashes, lower_bounds), len(hashes))
    rows = []
    for i in np.flatnonzero(np.diff(offsets)):
        shard_slice = slice(offsets[i], offsets[i + 1])
        starts, _ = find_runs(hashes[shard_slice])
        packed_deltas = _pack(
            np.diff(hashes[shard_slice][starts], prepend=np.uint64(0))
        )
        packed_counts = _pack(_sum_runs(counts[shard_slice], starts))
        rows.append(
            header
            | {
                "shard": shards[i],
                "size": len(starts),
                "gaps": packed_deltas,
                "counts": packed_counts,
            }
        )
    return pa.RecordBatch.from_pylist(rows)


class _MergedRequests:
    """Requests aggregated into sorted, distinct `hashes` and the `sums` of their counts."""

    def __init__(self, requests: pa.Table) -> None:
        self.requests = requests
        hashes, self.order = sort_hashes(
            np.concatenate(
                [deltas.cumsum() for deltas in _unpack_all(requests, "gaps")]
            )
        )
        starts, self.lengths = find_runs(hashes)
        self.hashes = hashes[starts]
        self.sums = _sum_runs(
            np.concatenate(_unpack_all(requests, "counts"))[self.order], starts
        )

    def replies(self, totals: np.ndarray, n_types: int) -> pa.Table:
        """Build one response per request with the `totals` for its hashes. Only the first reports `n_types`."""
        request_totals = np.empty(len(self.order), np.int64)
        request_totals[self.order] = np.repeat(totals, self.lengths)
        packed = [
            _pack(request_totals[start:stop])
            for start, stop in pairwise(
                lengths_to_offsets(self.requests["size"].to_numpy())
            )
        ]
        responses = self.requests.select(
            ["sender", "n", "shard", "size"]
        ).append_column("totals", pa.array(packed))
        return responses.append_column(
            "n_types", pa.array([n_types] + [0] * (len(packed) - 1), pa.int64())
        )


def _build_shard_responses(requests: pa.Table) -> pa.Table:
    """Build a shard's responses, including its number of distinct training n-grams."""
    merged = _MergedRequests(requests)
    return merged.replies(merged.sums, np.count_nonzero(merged.sums))


def _relay_requests(requests: pa.Table, n_shards: int, fan_out: int) -> pa.Table:
    """Merge a relay's incoming requests and route them to its `fan_out` child shards."""
    merged = _MergedRequests(requests)
    n, shard, relay = (requests[name][0].as_py() for name in ("n", "shard", "relay"))
    child_shards = range(shard * fan_out, (shard + 1) * fan_out)
    return pa.table(
        _route_to_shards(
            {"sender": relay, "n": n},
            merged.hashes,
            merged.sums,
            child_shards,
            n_shards,
        )
    )


def _relay_responses(requests: pa.Table, answers: pa.Table) -> pa.Table:
    """Build a relay's responses from the `answers` returned by its child shards."""
    return _MergedRequests(requests).replies(
        _unpack_totals(answers), pc.sum(answers["n_types"]).as_py()
    )


def _unpack_totals(responses: pa.Table) -> np.ndarray:
    """Return the totals for one sender's distinct n-grams in hash order."""
    return np.concatenate(_unpack_all(responses.sort_by("shard"), "totals"))


def _sum_runs(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    prefix_sums = lengths_to_offsets(values)
    return np.diff(prefix_sums[starts], append=prefix_sums[-1])


def _pack(values: np.ndarray) -> bytes:
    """Encode non-negative integers as a byte-width header followed by zstd-compressed byte planes."""
    byte_width = max((int(values.max()).bit_length() + 7) // 8, 1)
    planes = values.view(np.uint8).reshape(len(values), -1).T[:byte_width].copy()
    return b"".join(
        [
            bytes([byte_width]),
            *(pa.compress(plane, "zstd", asbytes=True) for plane in planes),
        ]
    )


def _unpack(packed: pa.Scalar, size: int) -> np.ndarray:
    """Decode the output of `_pack` into the narrowest unsigned dtype that fits the values."""
    data = packed.as_buffer()
    values = np.zeros(size, np.min_scalar_type(256 ** data[0] - 1))
    planes = np.frombuffer(
        pa.decompress(data[1:], size * data[0], "zstd", asbytes=True), np.uint8
    )
    for byte_index, plane in enumerate(planes.reshape(-1, size)):
        values.view(np.uint8)[byte_index :: values.itemsize] = plane
    return values


def _unpack_all(messages: pa.Table, column: str) -> list[np.ndarray]:
    return list(map(_unpack, messages[column], messages["size"].to_pylist()))
