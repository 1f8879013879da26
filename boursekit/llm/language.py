"""Language identification using rank-order n-gram profiles.

Implements Cavnar and Trenkle, "N-Gram-Based Text Categorization" (1994). A profile lists character
n-grams by descending frequency. Each text is assigned the language whose profile has the smallest
out-of-place distance from its own. N-grams are extracted from lowercased runs of letters padded with
a space on each side. They are stored as 32-bit hashes, which also break frequency ties.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boursekit.llm.arrays import lengths_to_offsets, concat_ranges, find_runs
from boursekit.llm.memory import release_freed_memory
from boursekit.llm.texts import (
    map_texts,
    pad_with_spaces,
    iter_text_slices,
    get_utf8_buffers,
    whole_text,
)

UNDETERMINED = "und"
# Limit the number of languages because every task holds all profiles in memory.
MAX_LANGUAGES = 1000
# Each language's n-grams are ranked in this many partitions, so the final task only merges the top k of each.
RANKING_PARTITIONS = 256
SLICE_BYTES = 2**18


@dataclass(frozen=True)
class LanguageProfiles:
    """The top `size` n-grams of up to `longest` characters for each of the sorted `languages`."""

    languages: list[str]
    grams: list[np.ndarray]
    size: int
    longest: int


def learn_profiles(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    size: int = 3000,
    longest: int = 4,
) -> LanguageProfiles:
    """Build a profile of the `size` most frequent n-grams for each language in `docs`.

    Rows with a null language or no letters are ignored, and duplicate rows are counted each time.
    Counts are pre-aggregated per batch before the shuffle to handle language skew.
    """
    labelled = docs.select(
        F.col(lang).cast("string").alias("lang"), whole_text(text).alias("text")
    ).dropna()
    counts = labelled.mapInArrow(
        partial(_count_ngrams, longest=longest), "lang string, gram long, n long"
    )
    totals = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    entries = F.collect_list(F.struct(-F.col("n"), "gram"))
    partial_top_k = totals.groupBy("lang", F.col("gram") % RANKING_PARTITIONS).agg(
        _top_k(entries, size).alias("best")
    )
    top_ngrams = partial_top_k.groupBy("lang").agg(
        _top_k(F.flatten(F.collect_list("best")), size)["gram"]
    )
    rows = top_ngrams.orderBy("lang").limit(MAX_LANGUAGES + 1).collect()
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(f"the column {lang} names more than {MAX_LANGUAGES} languages")
    return LanguageProfiles(
        [row[0] for row in rows],
        [np.array(row[1], np.uint32) for row in rows],
        size,
        longest,
    )


def identify_language(
    text: Column | str, profiles: LanguageProfiles, most_frequent: int = 300
) -> Column:
    """Return a struct with each full text's closest language (`lang`), `score` and `has_letters`.

    Compares the text's top `most_frequent` n-grams. The score is 1 if all have the same rank in the
    language profile, and 0 if none appear in it. Ties are broken by language sort order. Returns `und`
    with a score of 0 if the text is null or has no letters, or if there are no profiles.
    """
    classify = partial(
        _classify, profiles=profiles, most_frequent=min(most_frequent, profiles.size)
    )
    return map_texts(
        text,
        lambda: classify,
        "lang string, score double, has_letters boolean",
        SLICE_BYTES,
    )


def _top_k(entries: Column, size: int) -> Column:
    return F.slice(F.sort_array(entries), 1, size)


def _hash_ngrams(texts: pa.Array, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hashes at each character (0 if crossing a word boundary) and each text's offset."""
    texts = pad_with_spaces(texts)
    code_points = np.frombuffer(
        get_utf8_buffers(texts)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    alphabet = np.flatnonzero(np.bincount(code_points))
    lowercase_table = np.zeros(alphabet[-1] + 1, np.uint32)
    lowercase_table[alphabet] = [
        ord(char.lower()[0]) if char.isalpha() else 0
        for char in map(chr, alphabet.tolist())
    ]
    symbols = np.concatenate(
        [lowercase_table.take(code_points), np.zeros(longest, np.uint32)]
    )
    is_letter = [
        symbols[step : step + len(code_points)] != 0 for step in range(longest)
    ]

    ngrams = np.empty((len(code_points), longest), np.uint32)
    hashes = np.ones(len(code_points), np.uint32)
    within_word = np.ones(len(code_points), bool)
    for last in range(longest):
        hashes = (
            hashes * 0x9E3779B1 + symbols[last : last + len(code_points)]
        ) * 0x85EBCA6B
        hashes ^= hashes >> 15
        if last > 1:
            within_word &= is_letter[last - 1]
        ngrams[:, last] = hashes * (
            within_word if last > 1 else is_letter[0] | is_letter[last]
        )
    return ngrams.ravel(), longest * lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], longest: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            partial_counts = []
            for text_slice in iter_text_slices(texts, SLICE_BYTES):
                ngrams, counts = np.unique(
                    _hash_ngrams(texts[text_slice], longest)[0], return_counts=True
                )
                partial_counts.append(
                    pa.table({"gram": ngrams[1:].astype(np.int64), "n": counts[1:]})
                )
            totals = (
                pa.concat_tables(partial_counts)
                .group_by("gram", use_threads=False)
                .aggregate([("n", "sum")])
            )
            columns = {
                "lang": pa.repeat(lang, len(totals)),
                "gram": totals["gram"],
                "n": totals["n_sum"],
            }
            yield from pa.table(columns).to_batches()
    release_freed_memory()


def _build_text_profiles(
    texts: pa.Array, longest: int, most_frequent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated profiles of `texts` and the length of each profile."""
    ngrams, offsets = _hash_ngrams(texts, longest)
    _sort_segments(ngrams, offsets)
    starts, counts = find_runs(ngrams)
    is_valid = ngrams[starts] != 0
    starts = starts[is_valid]
    counts = counts[is_valid]
    sort_keys = (-counts << 32) | ngrams[starts]
    offsets = np.searchsorted(starts, offsets)
    _sort_segments(sort_keys, offsets)
    lengths = np.minimum(np.diff(offsets), most_frequent)
    return sort_keys[concat_ranges(offsets[:-1], lengths)].astype(np.uint32), lengths


def _sort_segments(values: np.ndarray, offsets: np.ndarray) -> None:
    for start, stop in pairwise(offsets.tolist()):
        values[start:stop].sort()


def _classify(
    texts: pa.Array, profiles: LanguageProfiles, most_frequent: int
) -> pa.Array:
    ngrams, lengths = _build_text_profiles(texts, profiles.longest, most_frequent)
    text_indices = np.repeat(np.arange(len(texts)), lengths)
    text_ranks = concat_ranges(np.zeros_like(lengths), lengths)
    encoded = pa.array(ngrams).dictionary_encode()
    nearest_lang = np.zeros(len(texts), int)
    min_distance = np.full(len(texts), np.inf)
    for lang_index, profile in enumerate(profiles.grams, start=1):
        lang_ranks = (
            pc.index_in(encoded.dictionary, pa.array(profile))
            .fill_null(-1)
            .take(encoded.indices)
            .to_numpy()
        )
        out_of_place = np.where(
            lang_ranks < 0, profiles.size, np.abs(lang_ranks - text_ranks)
        )
        distance = np.bincount(text_indices, out_of_place, len(texts))
        is_nearer = (distance < min_distance) & (lengths > 0)
        nearest_lang[is_nearer], min_distance[is_nearer] = (
            lang_index,
            distance[is_nearer],
        )
    scores = np.maximum(1 - min_distance / (np.maximum(lengths, 1) * profiles.size), 0)
    languages = pa.array([UNDETERMINED, *profiles.languages]).take(nearest_lang)
    return pa.StructArray.from_arrays(
        [languages, scores, lengths > 0], ["lang", "score", "has_letters"]
    )
