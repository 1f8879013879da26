"""Per-document token counts for flat token files, which contain only token ids and have no index.

Files are split into blocks that are scanned independently for the end-of-document id. A prefix scan over
one summary row per block then gives each block the number of preceding documents and the position where
the last one ended, even if that was many blocks earlier.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boursekit.llm.storage import materialize_and_release_shuffles
from boursekit.sources.task_files import open_file

BLOCKS_PER_TASK = 64


def list_token_files(spark: SparkSession, path: str) -> DataFrame:
    """List the `path` and byte `length` of the files in a directory or glob without opening them."""
    return spark.read.format("binaryFile").load(path).select("path", "length")


def count_tokens(
    files: DataFrame, end_id: int, dtype: str = "<u2", tokens_per_block: int = 2**21
) -> DataFrame:
    """Count the tokens per document in `files`, which lists the `path` and `length` of files with ids of `dtype`.

    Returns one row per document with its `path`, zero-based `ordinal` and `start` in the file, and `n_tokens`
    excluding the end id. Two consecutive end ids delimit an empty document. Ids after a file's last end id
    form a document with `is_terminated` set to false. Trailing bytes shorter than one id, empty files, extra
    columns and rows with a null are ignored. A file that is listed twice is scanned once.
    """
    itemsize = np.dtype(dtype).itemsize

    def find_document_ends(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in enumerate(batch.to_pylist()):
                n_tokens = min(tokens_per_block, block["total"] - block["first"])
                with open_file(block["path"]) as file:
                    ids = np.frombuffer(
                        file.read_at(n_tokens * itemsize, block["first"] * itemsize),
                        dtype,
                        n_tokens,
                    )
                ends = block["first"] + np.flatnonzero(ids == end_id)
                if block["first"] + n_tokens == block["total"] and ids[-1] != end_id:
                    ends = np.append(ends, block["total"])
                yield batch[row : row + 1].append_column(
                    "ends", pa.ListArray.from_arrays([0, len(ends)], ends)
                )

    file_sizes = (
        files.select("path", F.expr(f"length DIV {itemsize}").alias("total"))
        .dropna()
        .filter("total > 0")
        .distinct()
    )
    block_starts = F.sequence(F.lit(0), F.col("total") - 1, F.lit(tokens_per_block))
    blocks = materialize_and_release_shuffles(
        file_sizes.withColumn("first", F.explode(block_starts)), "blocks"
    )
    n_tasks = max(
        math.ceil(blocks.count() / BLOCKS_PER_TASK),
        files.sparkSession.sparkContext.defaultParallelism,
    )
    doc_ends = blocks.repartition(n_tasks).mapInArrow(
        find_document_ends, "path string, total long, first long, ends array<long>"
    )
    summary_cols = {
        "n_ends": F.size("ends"),
        "last_end": F.try_element_at("ends", F.lit(-1)),
    }
    doc_ends = materialize_and_release_shuffles(
        doc_ends.withColumns(summary_cols).filter("n_ends > 0"), "separators"
    )

    preceding_window = (
        Window.partitionBy("path")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_stats = doc_ends.select(
        "path",
        "first",
        F.coalesce(F.sum("n_ends").over(preceding_window), F.lit(0)).alias("n_before"),
        F.coalesce(F.max("last_end").over(preceding_window), F.lit(-1)).alias(
            "end_before"
        ),
    )
    previous_ends = F.slice(
        F.array_prepend("ends", F.col("end_before")), 1, "n_ends"
    ).alias("previous")
    documents = doc_ends.join(prefix_stats, ["path", "first"]).select(
        "path",
        "total",
        "n_before",
        F.posexplode(F.arrays_zip(previous_ends, "ends")).alias("number", "between"),
    )
    start = F.col("between.previous") + 1
    end = F.col("between.ends")
    return documents.select(
        "path",
        (F.col("n_before") + F.col("number")).alias("ordinal"),
        start.alias("start"),
        (end - start).alias("n_tokens"),
        (end < F.col("total")).alias("is_terminated"),
    )
