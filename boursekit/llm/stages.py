"""Pipeline stages that transform a table of documents into training sequences.

Each stage takes a session, the output of the previous stage and the corpus directory. All but the last
preserve the input columns regardless of their names, and empty input produces empty output.
Each stage also limits the session's Arrow batch size in bytes; see `limit_arrow_batch_size`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boursekit.llm.chosen_path import drop_near_duplicates
from boursekit.llm.decontamination import find_overlaps
from boursekit.llm.language import identify_language, learn_profiles
from boursekit.llm.memory import limit_arrow_batch_size
from boursekit.llm.packing import chunk_documents, assign_chunks_to_sequences
from boursekit.llm.personal_data import masked_text
from boursekit.sources.feeds import read_feed_as_stored

# Below this score, about 80% of a text's n-grams are missing from even the closest language profile.
MIN_LANGUAGE_SCORE = 0.2


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches none of the corpus languages.

    Language profiles are learned from rows with a `lang` label and applied to all rows. If no row is labelled,
    only texts without letters are dropped. Remaining rows are unchanged, and duplicates are preserved.
    """
    limit_arrow_batch_size(spark)
    profiles = learn_profiles(docs)
    prediction = identify_language("text", profiles)
    return docs.filter(
        prediction["score"] >= MIN_LANGUAGE_SCORE
        if profiles.languages
        else prediction["has_letters"]
    )


def keep_one_per_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of exact and near duplicates.

    Duplicate rows collapse to one. Texts that are null or have no words never match other texts and are kept.
    """
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents containing a passage of the benchmark in `data_dir`. Null texts and clean duplicates are kept."""
    limit_arrow_batch_size(spark)
    rows = docs.select(F.struct("*").alias("row"))
    overlaps = find_overlaps(
        rows, read_feed_as_stored(spark, data_dir, "benchmark"), "row.text"
    )
    return overlaps.filter(F.size("overlap.spans") == 0).select("row.*")


def mask_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars` for modified texts. No rows are dropped."""
    limit_arrow_batch_size(spark)
    rows = docs.select(F.struct("*").alias("row"), masked_text("text").alias("masked"))
    masked_row = F.col("row").withField("text", F.coalesce("masked", "row.text"))
    if "n_chars" in docs.columns:
        masked_row = masked_row.withField(
            "n_chars", F.coalesce(F.length("masked"), "row.n_chars")
        )
    return rows.select(masked_row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack document chunks into 1,024-token sequences, returning each chunk's position and token id checksum.

    A null or empty text yields one chunk containing only the end-of-document id. Duplicate rows are each packed.
    """
    limit_arrow_batch_size(spark)
    checksum = F.crc32("ids").alias("ids_crc32")
    return assign_chunks_to_sequences(
        chunk_documents(docs).select(
            "doc_id", "start", "length", checksum, "doc_tokens"
        )
    )
