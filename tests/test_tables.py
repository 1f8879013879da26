from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from boursekit.sources import files
from boursekit.sources.compaction import compact_files, count_files_per_partition
from boursekit.sources.incremental import (
    append_latest_slice,
    append_newer,
    sync_incrementally,
    upsert_by_key,
)
from boursekit.sources.tables import STATE_FILE, AtomicTable, KeyedTable, PlainTable
from tests.comparison import rows_of


def create_batch(spark, **days):
    """Create a DataFrame of `day` and `value`; `d2="ab"` produces rows "a" and "b" dated 2024-01-02."""
    rows = [
        (value, date(2024, 1, int(day[1:])))
        for day, values in days.items()
        for value in values
    ]
    return spark.createDataFrame(rows, "value string, day date").select("day", "value")


def format_rows(df):
    return " ".join(f"{day.day}{value}" for day, value in rows_of(df))


def get_parquet_file_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")}


def inject_failure_on_value(df, value):
    return df.withColumn(
        "value",
        F.when(F.col("value") == value, F.raise_error("stopped")).otherwise(
            F.col("value")
        ),
    )


@pytest.fixture(params=[PlainTable, AtomicTable])
def table(request, spark, tmp_path):
    return request.param(spark, str(tmp_path / "a table"), "day")


@pytest.fixture
def atomic(spark, tmp_path):
    return AtomicTable(spark, str(tmp_path / "table"), "day")


def test_replace_append_and_replace_partitions(spark, table):
    table.replace(create_batch(spark, d9="z"))
    assert format_rows(table.replace(create_batch(spark, d1="a", d2="b"))) == "1a 2b"
    day1_mtimes = {
        path: mtime
        for path, mtime in get_parquet_file_mtimes(table.path).items()
        if "day=2024-01-01" in str(path)
    }

    table.append(create_batch(spark, d2="b", d3="c"))
    assert format_rows(table.read()) == "1a 2b 2b 3c"
    table.replace_partitions(create_batch(spark, d2="x", d4="y"))
    assert format_rows(table.read()) == "1a 2x 3c 4y"
    assert (
        day1_mtimes
        and day1_mtimes.items() <= get_parquet_file_mtimes(table.path).items()
    )


def test_empty_input_writes_no_data(spark, table):
    table.replace(create_batch(spark, d1="a"))
    mtimes_before = get_parquet_file_mtimes(table.path)
    table.append(create_batch(spark))
    table.replace_partitions(create_batch(spark))
    assert get_parquet_file_mtimes(table.path) == mtimes_before
    assert format_rows(table.read()) == "1a"


def test_missing_and_empty_tables(spark, table):
    empty_df = create_batch(spark)
    assert not table.exists()
    assert table.read(empty_df.schema).count() == 0
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(empty_df)
    assert table.exists()
    assert table.read().dtypes == empty_df.dtypes


def test_null_partition_value_is_preserved(spark, table):
    table.replace(
        create_batch(spark, d1="a").withColumn("day", F.lit(None).cast("date"))
    )
    assert rows_of(table.read()) == [(None, "a")]


def test_failed_write_leaves_atomic_table_unchanged(spark, atomic):
    atomic.replace(create_batch(spark, d1="a"))
    with pytest.raises(PySparkException, match="stopped"):
        atomic.replace(inject_failure_on_value(create_batch(spark, d1="bc"), "c"))
    assert format_rows(atomic.read()) == "1a"


def test_append_interrupted_during_commit_is_retried_in_full(spark, atomic):
    append_newer(atomic, create_batch(spark, d1="a"), "day")
    create_batch(spark, d2="b").drop("day").write.parquet(
        f"{atomic.path}/write=000000002-append/day=2024-01-02"
    )
    assert format_rows(atomic.read()) == "1a"
    assert (
        format_rows(append_newer(atomic, create_batch(spark, d2="bc"), "day"))
        == "1a 2b 2c"
    )


def test_only_rows_above_high_water_mark_are_appended(spark, atomic):
    atomic.replace(create_batch(spark))
    assert format_rows(append_newer(atomic, create_batch(spark, d2="a"), "day")) == "2a"
    assert (
        format_rows(
            append_newer(atomic, create_batch(spark, d1="b", d2="c", d3="d"), "day")
        )
        == "2a 3d"
    )
    assert (
        format_rows(append_newer(atomic, create_batch(spark, d3="d"), "day")) == "2a 3d"
    )


def test_initial_load_appends_all_dates_and_later_loads_only_latest(spark, table):
    for _ in range(2):
        append_latest_slice(table, create_batch(spark, d1="a", d2="b"), "day")
    assert format_rows(table.read()) == "1a 2b 2b"


def test_replacing_partition_supersedes_only_its_folder(spark, atomic):
    atomic.replace_partitions(create_batch(spark, d1="a", d2="b"))
    assert (
        format_rows(atomic.replace_partitions(create_batch(spark, d2="bc"))) == "2b 2c"
    )
    assert format_rows(atomic.read()) == "1a 2b 2c"
    assert atomic.superseded_folders() == [
        f"{atomic.path}/write=000000001-partitions/day=2024-01-02"
    ]


def test_upsert_writes_only_affected_keys_and_compacts_partition_at_write_limit(
    spark, tmp_path
):
    table = KeyedTable(
        spark, str(tmp_path / "keyed"), "day", key=["day", "value"], most_writes=3
    )

    def upsert_counts(**days):
        increments = create_batch(spark, **days).withColumn("n", F.lit(1).cast("long"))
        return upsert_by_key(
            table,
            increments,
            lambda df: df.groupBy("day", "value").agg(F.sum("n").alias("n")),
        )

    upsert_counts(d1="a", d2="bc")
    for expected_count, num_folders in [(2, 3), (3, 4), (4, 2)]:
        assert rows_of(upsert_counts(d2="b"), "value", "n") == [("b", expected_count)]
        assert rows_of(table.read(), "value", "n") == [
            ("a", 1),
            ("b", expected_count),
            ("c", 1),
        ]
        assert len(table.state().folders) == num_folders


def test_path_lookups_per_read_do_not_grow_with_write_count(spark, atomic, monkeypatch):
    def count_path_lookups():
        paths, original_locate = [], files._locate
        with monkeypatch.context() as patch:
            patch.setattr(
                files,
                "_locate",
                lambda *args: paths.append(args[1]) or original_locate(*args),
            )
            assert format_rows(atomic.read()) == "1a"
        assert not any("write=*" in path for path in paths)
        return len(paths)

    atomic.replace(create_batch(spark, d1="a"))
    empty_df = create_batch(spark).limit(0)
    atomic.append(empty_df, mark=1)
    initial_lookups = count_path_lookups()
    for mark in range(2, 40):
        atomic.append(empty_df, mark)
    assert count_path_lookups() == initial_lookups


def test_state_is_recovered_when_state_file_is_truncated(spark, atomic):
    atomic.append(create_batch(spark, d1="a", d2="b"))
    atomic.replace_partitions(create_batch(spark, d2="c"), mark=7)
    expected_state = atomic.state()
    Path(atomic.path, STATE_FILE).write_text('{"before": {"la')
    assert atomic.state() == expected_state and expected_state.mark == 7


def test_compaction_supersedes_all_earlier_writes(spark, atomic):
    for _ in range(2):
        atomic.append(create_batch(spark, d1="a"))
    assert atomic.superseded_folders() == []
    atomic.compact()
    assert format_rows(atomic.read()) == "1a 1a"
    assert atomic.superseded_folders() == [
        f"{atomic.path}/write=00000000{write_id}-append" for write_id in (1, 2)
    ]


def test_read_latest_ignores_null_partition(spark, table):
    df = create_batch(spark, d1="a", d10="b", d2="c")
    table.replace(df.union(df.withColumn("day", F.lit(None))))
    assert format_rows(table.read_latest()) == "10b"


def test_incremental_sync_reads_only_appended_rows(spark, atomic, tmp_path):
    source = AtomicTable(spark, str(tmp_path / "source"))
    batches_read = []

    def uppercase_values(df):
        batches_read.append(format_rows(df))
        return df.withColumn("value", F.upper("value"))

    def write_and_sync(write, **days):
        write(create_batch(spark, **days))
        for _ in range(2):
            sync_incrementally(atomic, source, uppercase_values)
        return format_rows(atomic.read())

    assert write_and_sync(source.append, d1="a") == "1A"
    assert write_and_sync(source.append, d1="b", d2="c") == "1A 1B 2C"
    assert write_and_sync(atomic.append, d9="z") == "1A 1B 2C"
    assert write_and_sync(source.replace, d3="d") == "3D"
    assert batches_read == ["1a", "1b 2c", "1a 1b 2c", "3d"]


def test_incremental_sync_advances_when_transform_returns_no_rows(
    spark, atomic, tmp_path
):
    source = AtomicTable(spark, str(tmp_path / "source"))
    batches_read = []
    for value in "abc":
        source.append(create_batch(spark, d1=value))
        sync_incrementally(
            atomic,
            source,
            lambda df: batches_read.append(format_rows(df)) or df.limit(0),
        )
    assert batches_read == ["1a", "1b", "1c"]


def test_compaction_rewrites_only_partitions_with_excess_files(spark, table):
    table.replace(create_batch(spark, d3="ab"))
    for _ in range(4):
        table.append(
            create_batch(spark, d1="aa", d2="b").withColumn(
                "day", F.nullif("day", F.lit(date(2024, 1, 2)))
            )
        )
    rows = rows_of(table.read())
    day3_mtimes = {
        k: v
        for k, v in get_parquet_file_mtimes(table.path).items()
        if "01-03" in str(k)
    }

    assert len(compact_files(table, most_rows=3)) == 2
    assert rows_of(table.read()) == rows and sorted(
        count_files_per_partition(table).values()
    ) == [1, 2, 3]
    compacted_mtimes = get_parquet_file_mtimes(table.path)
    assert (
        len(compacted_mtimes) == 6 and day3_mtimes.items() <= compacted_mtimes.items()
    )
    assert (
        max(
            count
            for _, count in rows_of(table.read().groupBy(F.input_file_name()).count())
        )
        == 3
    )
    assert (
        compact_files(table, most_rows=3) == []
        and get_parquet_file_mtimes(table.path) == compacted_mtimes
    )
    table.append(create_batch(spark, d1="z"))
    assert table.read().count() == len(rows) + 1


def test_compaction_leaves_folders_from_other_runs_for_retention_cleanup(
    spark, tmp_path
):
    for _ in range(2):
        AtomicTable(spark, str(tmp_path)).append(create_batch(spark, d1="a"))
    table = AtomicTable(spark, str(tmp_path))
    mtimes_before = get_parquet_file_mtimes(tmp_path)
    compact_files(table)
    assert format_rows(table.read()) == "1a 1a" and len(table.read().inputFiles()) == 1
    assert (
        mtimes_before.items() <= get_parquet_file_mtimes(tmp_path).items()
        and len(table.superseded_folders()) == 2
    )
