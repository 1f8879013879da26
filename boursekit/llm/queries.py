"""Query entry points. Each applies one operator to a full table in the corpus directory `data_dir`.

The directory contains the Parquet tables `documents`, `pages`, `embeddings` and `benchmark`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boursekit.llm.chosen_path import find_similar_documents
from boursekit.llm.decontamination import find_overlaps, count_covered_words
from boursekit.llm.grid_join import find_similar_vectors
from boursekit.llm.interpolation import score_documents
from boursekit.llm.language import identify_language, learn_profiles
from boursekit.llm.main_text import main_text
from boursekit.llm.personal_data import PII_KINDS, find_personal_data
from boursekit.llm.stages import pack_sequences
from boursekit.llm.warc import (
    get_header_value,
    build_warc_records,
    read_records,
    write_archives,
)
from boursekit.llm.warc_normaliser import normalise_archives, read_index
from boursekit.session import new_checkpoint_path
from boursekit.sources.feeds import read_feed_as_stored


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, recompress to one gzip member per record, and summarise the indexed records.

    The size and digest of a response are computed from the payload read back. A revisit record has no
    payload, so its headers supply the values of the original response.
    """
    warc_dir = new_checkpoint_path(spark, "warc")
    archives = write_archives(
        build_warc_records(read_feed_as_stored(spark, data_dir, "pages")),
        f"{warc_dir}/streams",
    )
    if (
        corrupt_archive := normalise_archives(archives, f"{warc_dir}/indexed")
        .filter("problem IS NOT NULL")
        .first()
    ):
        raise OSError(f"{corrupt_archive.source}: {corrupt_archive.problem}")
    record_type = get_header_value("warc_head", "WARC-Type")
    size = F.when(
        record_type == "revisit",
        get_header_value("http_head", "Content-Length").cast("long"),
    )
    digest = F.when(
        record_type == "revisit",
        F.substring_index(
            get_header_value("warc_head", "WARC-Payload-Digest"), ":", -1
        ),
    )
    return read_records(read_index(spark, f"{warc_dir}/indexed")).select(
        get_header_value("warc_head", "Page-ID").cast("long").alias("page_id"),
        size.otherwise(F.length("payload")).alias("payload_bytes"),
        digest.otherwise(F.sha1("payload")).alias("payload_digest"),
        record_type.alias("record_type"),
        get_header_value("warc_head", "Refers-To-Page-ID")
        .cast("long")
        .alias("refers_to"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in packed training sequences of 1,024 tokens."""
    return pack_sequences(
        spark, read_feed_as_stored(spark, data_dir, "documents"), data_dir
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a trigram model, holding out a tenth of them from training."""
    result = score_documents(
        read_feed_as_stored(spark, data_dir, "documents"),
        _assign_fold("doc_id", 10) != 0,
    )
    return result.scores.select(
        "doc_id",
        (~F.col("is_training")).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(result.training.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label and mark the one to keep per cluster."""
    clusters = find_similar_vectors(read_feed_as_stored(spark, data_dir, "embeddings"))
    return clusters.withColumnRenamed("class_id", "component_id")


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and its number of similarity links."""
    return find_similar_documents(read_feed_as_stored(spark, data_dir, "documents"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    pages = read_feed_as_stored(spark, data_dir, "pages")
    texts = pages.select("page_id", "url", main_text("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of them from the profiles to measure accuracy."""
    docs = read_feed_as_stored(spark, data_dir, "documents")
    is_held_out = _assign_fold("doc_id", 3) == 1
    prediction = identify_language("text", learn_profiles(docs.filter(~is_held_out)))
    classified_docs = docs.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("guess")
    )
    return classified_docs.select(
        "doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), "guess.score"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: overlapping word count, and count and digest of matched items."""
    docs, benchmark = (
        read_feed_as_stored(spark, data_dir, name)
        for name in ("documents", "benchmark")
    )
    overlaps = find_overlaps(docs.select("doc_id", "text"), benchmark).select(
        "doc_id", "overlap.*"
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        count_covered_words(F.col("spans")).alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the plain (unobfuscated) spans, and a list of all spans."""

    def serialise_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_spans(spans: Column, kind: str) -> Column:
        return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")

    docs = read_feed_as_stored(spark, data_dir, "documents")
    plain_spans = F.filter("found", lambda span: span["is_plain"])
    return docs.select("doc_id", find_personal_data("text").alias("found")).select(
        "doc_id",
        *(count_spans(plain_spans, kind).alias(f"n_{kind}") for kind in PII_KINDS),
        F.sha2(serialise_spans(plain_spans), 256).alias("base_sha256"),
        serialise_spans(F.col("found")).alias("spans"),
    )


def _assign_fold(key: str, n_folds: int) -> Column:
    """Assign each row to a fold, deterministically across runs and engines. Null keys go to fold 0."""
    return F.coalesce(F.crc32(F.col(key).cast("string")), F.lit(0)) % n_folds
