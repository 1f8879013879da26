"""Compaction of the small files that repeated loads leave in a table."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boursekit.operators.ranking import number_rows
from boursekit.sources.tables import NULL_PARTITION, Table

MAX_ROWS_PER_FILE = 1_000_000


def count_files_per_partition(table: Table) -> Counter[str]:
    """Count the active data files in each partition. An unpartitioned table uses the single key ''."""
    return Counter(
        table.partition_of(file.rpartition("/")[0])
        for file in table.read().inputFiles()
    )


def compact_files(table: Table, most_rows: int = MAX_ROWS_PER_FILE) -> list[str]:
    """Compact partitions with more files than needed at `most_rows` rows per file, and return their values.

    Row data and other partitions are unchanged. A partition that fits in one file is shuffled and
    written once. A larger one is distributed round-robin across its files so that many tasks write it.
    """
    partition_col = (
        F.col(table.partition_by).cast("string") if table.partition_by else F.lit("")
    )
    partition_key = F.coalesce(partition_col, F.lit(NULL_PARTITION))
    row_counts = table.read().groupBy(partition_key).count().collect()
    file_counts = count_files_per_partition(table)
    target_counts = {
        value: count
        for value, n_rows in row_counts
        if file_counts[value] > (count := math.ceil(n_rows / most_rows))
    }
    if target_counts:
        multi_file_counts = {
            value: count for value, count in target_counts.items() if count > 1
        }
        df = table.read_partitions(
            target_counts.keys() - multi_file_counts.keys()
        ).withColumn("_file", F.lit(0))
        if multi_file_counts:
            df = df.unionByName(
                _assign_files_round_robin(
                    table.read_partitions(multi_file_counts),
                    partition_key,
                    multi_file_counts,
                )
            )
        table.rearrange(df.repartition(partition_key, "_file").drop("_file"), most_rows)
    return sorted(target_counts)


def _assign_files_round_robin(
    df: DataFrame, partition_key: Column, files: dict[str, int]
) -> DataFrame:
    """Number rows in parallel and add a round-robin `_file` index, using the per-partition counts in `files`."""
    numbered_df = number_rows(df, [partition_key, F.xxhash64(*df.columns)], "_file")
    n_files = F.map_from_arrays(F.lit(list(files)), F.lit(list(files.values())))[
        partition_key
    ]
    return numbered_df.withColumn("_file", F.col("_file") % n_files)
