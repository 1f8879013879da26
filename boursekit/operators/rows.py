"""DataFrame helpers for filtering, joining and repartitioning."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

# Size of the Bloom filter that `split_by_bloom_filter` broadcasts, in 64-bit words.
BLOOM_FILTER_WORDS = 2**20

# Row bounds for `estimate_num_partitions`: few enough narrow rows to sort in memory, yet enough to justify a task.
MOST_TASK_ROWS = 300_000
MIN_ROWS_PER_TASK = 20_000
# Factor by which a `spread` task may exceed that size, since it sorts its rows only once.
MAX_SKEW_FACTOR = 8


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .limit(0)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of `df` to match `schema`, filling missing columns with nulls."""
    columns = {name: F.col(name) for name in df.columns}
    return df.select(
        [
            columns.get(field.name, F.lit(None)).cast(field.dataType).alias(field.name)
            for field in schema
        ]
    )


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter `df` without predicate pushdown, for conditions on columns that are expensive to compute.

    Spark pushes a filter below the projection that feeds it, and then evaluates the
    projection's expressions twice. Generators are not pushed down, so rows are dropped
    by exploding an array that has one element for matching rows and is null otherwise.
    """
    return df.withColumn(
        "_kept", F.explode(F.when(condition, F.array(F.lit(True))))
    ).drop("_kept")


def get_max_literal(df: DataFrame, value: Column) -> Column | None:
    """Return the maximum `value` in `df` as a literal, or None if there is no non-null value.

    A literal enables file and partition pruning, and is not recomputed by each action
    that uses it. It is collected as a string so that Python's time zone cannot shift it.
    """
    max_df = df.agg(F.max(value).alias("value"))
    data_type = max_df.schema["value"].dataType
    with_offset = F.date_format("value", "yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX")
    text = max_df.select(
        with_offset if data_type == TimestampType() else F.col("value").cast("string")
    ).first()[0]
    return None if text is None else F.lit(text).cast(data_type)


def filter_to_latest(df: DataFrame, column: str) -> DataFrame:
    """Return all rows with the maximum value of `column`, or no rows if every value is null."""
    return df.filter(F.col(column) == df.agg(F.max(column)).scalar())


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on `keys`, treating nulls as equal. Supports inner, left, semi and anti joins."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_summary(
    df: DataFrame, summary: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join `df` to a `summary` aggregated by `key`, allowing skew join optimization.

    Spark splits a skewed join only if both sides come directly from a shuffle. A plain join would
    reuse the aggregate's partitioning; a null-safe join reshuffles the small summary.
    """
    return join_null_safe(df, summary, [key], how)


def estimate_num_partitions(df: DataFrame) -> int:
    """Return a partition count that keeps the rows per task bounded as `df` grows. Triggers a count.

    Adaptive query execution sizes partitions by compressed bytes. Narrow rows take many times
    that in memory, and as much again for each sort or aggregation in a stage.
    """
    row_count = df.count()
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        math.ceil(row_count / MOST_TASK_ROWS),
        min(row_count // MIN_ROWS_PER_TASK, cores),
        1,
    )


def spread(df: DataFrame, num_partitions: int, *keys: Column | str) -> DataFrame:
    """Repartition freshly scanned rows by `keys` into `num_partitions`, or fewer to allow a bypass-merge shuffle.

    Spark streams shuffle output to disk only up to the bypass-merge threshold. Above it, each map task
    first buffers all its rows in memory, where a Parquet split takes many times its on-disk size.
    """
    bypass_threshold = int(
        df.sparkSession.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    return df.repartition(
        max(
            min(num_partitions, bypass_threshold),
            math.ceil(num_partitions / MAX_SKEW_FACTOR),
        ),
        *keys,
    )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of `df` whose `key` is in `keys_df`, plus false positives; see `split_by_bloom_filter`."""
    return split_by_bloom_filter(df, keys_df, key)[0]


def split_duplicate_candidates(
    df: DataFrame, *key: Column | str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `key` may be duplicated and rows whose key is definitely unique.

    All rows with the same key end up together, so only the first result needs deduplicating. Only key
    hashes are shuffled. `df` is scanned for the hashes and for each result, so it should be stored or cached.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*key))
    candidates, unique = split_by_bloom_filter(
        hashed, hashed.groupBy("_hash").count().filter("count > 1"), "_hash"
    )
    return candidates.drop("_hash"), unique.drop("_hash")


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows whose `key` may be in `keys_df` and rows whose key definitely is not.

    This keeps wide rows out of a join in which they cannot match. The keys are broadcast as a fixed-size
    Bloom filter, whose false positive rate rises as it fills, but which never gives false negatives.
    """
    key_hash = F.xxhash64(key)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(BLOOM_FILTER_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bloom_filter = F.broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bit_mask).alias("_bits")
        )
    )
    is_set = (word_index == F.col("_word")) & (F.col("_bits").bitwiseAND(bit_mask) != 0)
    return df.join(bloom_filter, is_set, "left_semi"), df.join(
        bloom_filter, is_set, "left_anti"
    )
