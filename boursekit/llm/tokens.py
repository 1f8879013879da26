"""Text encoding to token ids, using a tokenizer file from the `tokenizers` library."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from boursekit.llm.arrays import lengths_to_offsets
from boursekit.llm.texts import SPACE, to_binary_array, get_utf8_buffers

SLICE_BYTES = 2**23
CALL_BYTES = 2**14
# Capacity of each encoder's LRU cache of token ids per word, measured in bytes of word text.
CACHE_BYTES = 2**23


def read_tokenizer(path: str | None = None) -> str:
    """Read the tokenizer definition from `path`, which defaults to `$TOKENIZER_DIR/byte_bpe_50k.json`."""
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ).read_text(encoding="utf-8")


def broadcast_encoder(
    spark: SparkSession, path: str | None, end_id: int
) -> Callable[[], Encoder]:
    """Broadcast the tokenizer at `path` and return a function that tasks call to get its `Encoder`.

    Executors do not need access to the file. Python workers reuse broadcast values across tasks, so the
    encoder and its word cache are reused too.
    """
    broadcast = spark.sparkContext.broadcast({"definition": read_tokenizer(path)})

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(broadcast.value["definition"], end_id)
        return broadcast.value["encoder"]

    return get_encoder


class Encoder:
    """Encodes each text without adding special tokens, then appends `end_id`.

    If `end_id` is a special token, special token strings in the input are encoded as ordinary
    text, so they cannot terminate a document early.
    """

    def __init__(self, definition: str, end_id: int) -> None:
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.end_id = end_id
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = (
            end_id in self.tokenizer.get_added_tokens_decoder()
        )
        self.token_bytes = _get_token_byte_lengths(json.loads(definition))
        self.known_words = pa.array([], pa.large_binary())
        self.known_ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated uint32 token ids of `texts`, and each text's offset followed by the total length."""
        ids, offsets = (
            self._encode_each(*get_utf8_buffers(texts))
            if self.token_bytes is None
            else self._encode_words(texts)
        )
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    def _encode_each(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        parts = [np.zeros(0, np.uint32)]
        for start, stop in pairwise(offsets.tolist()):
            text = data[start:stop].tobytes().decode()
            parts.append(
                np.array(
                    self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                        0
                    ].ids,
                    np.uint32,
                )
            )
        return np.concatenate(parts), np.cumsum([len(part) for part in parts])

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode `texts`, tokenizing each distinct word only once.

        A byte-level tokenizer always splits between a non-whitespace character and a following space, and
        encodes both sides independently. Splitting texts or concatenating words there preserves the ids.
        """
        data, text_offsets = get_utf8_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        space_positions = np.flatnonzero(data == SPACE)
        is_boundary[space_positions] = _is_safe_split_point(data, space_positions)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids_per_word = self._ids_of(words.dictionary).take(words.indices)
        return (
            ids_per_word.flatten().to_numpy(),
            ids_per_word.offsets.to_numpy()[
                np.searchsorted(word_offsets, text_offsets)
            ],
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids of the distinct `words` and move them to the front of the LRU cache."""
        match_idx = pc.index_in(self.known_words, words)
        is_hit = match_idx.is_valid()
        hit_idx = match_idx.drop_null().to_numpy()
        miss_idx = np.delete(np.arange(len(words)), hit_idx)
        unordered_ids = pa.concat_arrays(
            [self.known_ids.filter(is_hit), self._encode_new(words.take(miss_idx))]
        )
        ids = unordered_ids.take(
            pc.inverse_permutation(np.concatenate([hit_idx, miss_idx]))
        )

        retained_idx = pc.indices_nonzero(match_idx.is_null())
        word_sizes = pc.binary_length(self.known_words).take(retained_idx).to_numpy()
        retained_idx = retained_idx[
            : np.searchsorted(
                np.cumsum(word_sizes), CACHE_BYTES - len(get_utf8_buffers(words)[0])
            )
        ]
        self.known_words = pa.concat_arrays(
            [words, self.known_words.take(retained_idx)]
        )
        self.known_ids = pa.concat_arrays([ids, self.known_ids.take(retained_idx)])
        return ids

    def _encode_new(self, words: pa.Array) -> pa.Array:
        data, offsets = get_utf8_buffers(words)
        is_call_boundary = np.ones(len(offsets), bool)
        is_call_boundary[1:-1] = ~_is_safe_split_point(data, offsets[1:-1]) | (
            np.diff(offsets[:-1] // CALL_BYTES) > 0
        )
        ids, _ = self._encode_each(data, offsets[is_call_boundary])
        return pa.LargeListArray.from_arrays(
            np.searchsorted(lengths_to_offsets(self.token_bytes[ids]), offsets), ids
        )


def _get_token_byte_lengths(definition: dict) -> np.ndarray | None:
    """Return the byte length of each token by id, or None unless this is a plain byte-level tokenizer."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    consumes_spaces = any(
        token["lstrip"] or token["rstrip"] or " " in token["content"]
        for token in added_tokens
    )
    if (
        not is_byte_level
        or pre_tokenizer["add_prefix_space"]
        or definition["normalizer"]
        or consumes_spaces
    ):
        return None
    byte_lengths = {
        token_id: len(token) for token, token_id in definition["model"]["vocab"].items()
    }
    byte_lengths |= {
        token["id"]: len(token["content"].encode()) for token in added_tokens
    }
    return np.bincount(list(byte_lengths), list(byte_lengths.values())).astype(np.int64)


def _is_safe_split_point(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return whether each position is a space preceded by a character that cannot be whitespace."""
    prev1, prev2, prev3 = (data[np.maximum(positions - lag, 0)] for lag in (1, 2, 3))
    # In UTF-8, non-ASCII whitespace is either two bytes starting with C2 or three starting with E1, E2 or E3.
    may_be_whitespace = (prev1 <= SPACE) | (
        (prev1 >= 0x80) & ((prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3)))
    )
    return (data[positions] == SPACE) & ~may_be_whitespace
