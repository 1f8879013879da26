"""Build training sequences from raw documents: filter by language, deduplicate, decontaminate, mask PII and pack."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boursekit.llm import stages
from boursekit.llm.memory import limited_batches
from boursekit.llm.storage import materialize_and_release_shuffles
from boursekit.sources.feeds import read_feed_as_stored

STAGES = [
    ("language_id", stages.keep_known_languages),
    ("near_duplicates", stages.keep_one_per_group),
    ("decontamination", stages.drop_contaminated),
    ("personal_data", stages.mask_personal_data),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the `documents` feed in `sf_dir`, materializing each stage to Parquet for the next."""
    docs = read_feed_as_stored(spark, sf_dir, "documents")
    with limited_batches(spark):
        for name, stage in STAGES:
            docs = materialize_and_release_shuffles(stage(spark, docs, sf_dir), name)
    return docs
