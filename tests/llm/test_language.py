import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from boursekit.llm.language import identify_language, learn_profiles
from boursekit.llm.queries import document_languages
from tests.llm.corpus import make_documents, make_df, read_table_rows

LABELLED_SCHEMA = "text string, lang string"
SAMPLES = [
    ("The weather is fine, and the other thing is that they think of nothing.", "en"),
    ("Die Straßen sind schön, und ich möchte nicht über die Brücke gehen.", "de"),
    ("Words that have no label teach nothing.", None),
    (None, "xx"),
    ("1234 !!", "yy"),
]


def predict_languages(spark, texts, profiles, **options):
    docs_df = make_documents(spark, texts)
    return [
        row[0]
        for row in docs_df.select(
            identify_language("text", profiles, **options)
        ).collect()
    ]


def gram_hash(ngram):
    value = 1
    for char in ngram:
        value = (value * 0x9E3779B1 + ord(char)) * 0x85EBCA6B % 2**32
        value ^= value >> 15
    return value


def reference_profile(text, size):
    words = [f"\0{word}\0" for word in re.findall(r"[^\W\d_]+", text.lower())]
    ngrams = (
        word[start : start + n]
        for word in words
        for n in range(1, 5)
        for start in range(len(word) - n + 1)
    )
    counts = Counter(gram_hash(ngram) for ngram in ngrams if ngram != "\0")
    return sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:size]


def test_identifies_language_of_held_out_documents(spark, market_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(market_dir, "documents")
    }
    rows = document_languages(spark, market_dir).collect()
    held_out_correct = [
        row.lang_pred == labels[row.doc_id] for row in rows if row.held_out
    ]
    assert len(rows) == len(labels) and 0.25 < len(held_out_correct) / len(rows) < 0.4
    assert sum(held_out_correct) / len(held_out_correct) > 0.98
    assert all(0 <= row.score <= 1 for row in rows)


def test_score_is_derived_from_out_of_place_distance(spark):
    profiles = learn_profiles(make_df(spark, SAMPLES, LABELLED_SCHEMA), size=60)
    assert profiles.languages == ["de", "en"]
    english_profile = reference_profile(SAMPLES[0][0], 60)
    assert profiles.grams[1].tolist() == english_profile

    text = "THINK of the other weather"
    ranked_ngrams = enumerate(reference_profile(text, 25))
    distance = sum(
        abs(english_profile.index(ngram) - rank) if ngram in english_profile else 60
        for rank, ngram in ranked_ngrams
    )
    (prediction,) = predict_languages(spark, [text], profiles, most_frequent=25)
    assert (prediction.lang, prediction.score) == (
        "en",
        pytest.approx(1 - distance / (25 * 60)),
    )


def test_handles_edge_case_texts(spark):
    profiles = learn_profiles(make_df(spark, SAMPLES + SAMPLES, LABELLED_SCHEMA))
    german_with_english_prefix = "the thing " * 50 + "die schöne Brücke " * 30_000
    predictions = predict_languages(
        spark, [None, "", "12 + 3 = ½", "привет", german_with_english_prefix], profiles
    )
    assert [tuple(prediction) for prediction in predictions[:4]] == [
        ("und", 0, False)
    ] * 3 + [("de", 0, True)]
    assert predictions[4].lang == "de"


def test_language_is_undetermined_without_training_data(spark):
    profiles = learn_profiles(make_df(spark, [], LABELLED_SCHEMA))
    assert tuple(predict_languages(spark, ["some words"], profiles)[0]) == (
        "und",
        0,
        True,
    )
    assert predict_languages(spark, [], profiles) == []


def test_invalid_utf8_does_not_fail_job(spark):
    # Synthetic, deliberately corrupted UTF-8.
    corrupt_df = spark.range(1).select(
        F.lit(b"the \xff\xfe thing").cast("string").alias("text")
    )
    profiles = learn_profiles(make_df(spark, SAMPLES, LABELLED_SCHEMA))
    assert (
        corrupt_df.select(identify_language("text", profiles)).first()[0].lang == "en"
    )
