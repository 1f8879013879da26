"""Parquet tables with three write modes: overwrite, append and dynamic partition overwrite."""

from __future__ import annotations

import dataclasses
import json
from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce
from typing import Self

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from boursekit.operators.ranking import first_per_key
from boursekit.operators.rows import create_empty_df, split_duplicate_candidates
from boursekit.sources.files import (
    exists,
    glob_paths,
    read_text,
    remove_folder,
    write_text,
)

SUCCESS_MARKER = "_SUCCESS"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Parquet files do not store a partition column's type or position, and an empty table has no files.
SCHEMA_FILE = "_schema.json"
STATE_FILE = "_state.json"
# Enough salt buckets to divide a full input split of narrow rows into chunks that fit a write task.
PARTS_PER_VALUE = 8


def partitioned_writer(
    df: DataFrame, column: str, split_by: str | None = None
) -> DataFrameWriter:
    """Return a writer that produces a few evenly sized files per value of `column`.

    Rebalancing colocates each value's rows and splits skewed values across tasks. It cannot split
    a single map task's shuffle block, which for narrow rows may be too large to sort in memory.
    Pass a high-cardinality column as `split_by` to salt each value into several smaller blocks.
    """
    if not split_by:
        return df.hint("rebalance", column).write.partitionBy(column)
    salted_df = df.withColumn(
        "_part", F.pmod(F.xxhash64(split_by), F.lit(PARTS_PER_VALUE))
    )
    return (
        salted_df.hint("rebalance", column, "_part")
        .drop("_part")
        .write.partitionBy(column)
    )


@dataclass(frozen=True)
class Table(ABC):
    """A Parquet table stored at `path`, optionally partitioned by one column."""

    spark: SparkSession
    path: str
    partition_by: str | None = None
    gathers: bool = field(default=True, kw_only=True)
    split_by: str | None = field(default=None, kw_only=True)

    @abstractmethod
    def exists(self) -> bool:
        """Return whether the table has at least one completed write."""

    @abstractmethod
    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return it, read back from storage."""

    @abstractmethod
    def append(self, df: DataFrame) -> DataFrame | None:
        """Append `df` without modifying existing data files. An empty `df` writes nothing."""

    @abstractmethod
    def replace_partitions(self, df: DataFrame) -> DataFrame | None:
        """Overwrite only the partitions present in `df`. An empty `df` writes no data files."""

    @abstractmethod
    def rearrange(self, df: DataFrame, most_rows: int) -> None:
        """Overwrite the partitions present in `df` without a shuffle, with up to `most_rows` rows per file."""

    def for_one_partition(self) -> Self:
        """Return a handle to this table that skips rebalancing, for writes to a single partition.

        Rebalancing would cost a shuffle, and duplicates compress so well that they would end up in too few tasks.
        """
        return self.ungathered()

    def ungathered(self) -> Self:
        """Return a handle to this table that skips the write shuffle: each task writes a file per partition value."""
        return dataclasses.replace(self, gathers=False)

    def schema(self) -> StructType:
        """Return the schema of the latest write."""
        schema_json = read_text(self.spark, f"{self.path}/{SCHEMA_FILE}")
        if not schema_json:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return StructType.fromJson(json.loads(schema_json))

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the table. If `schema` is given, apply it and treat a missing table as empty."""
        return self._scan(self._data_folders(), schema or self.schema())

    def read_partitions(
        self, values: Collection[str], schema: StructType | None = None
    ) -> DataFrame:
        """Like `read`, but only list and read the files of the given partitions."""
        return self._scan(self._folders_of(values), schema or self.schema())

    def read_latest(self) -> DataFrame:
        """Read the latest date partition, identified from folder names without a scan."""
        dates = set(map(self.partition_of, self._data_folders())) - {NULL_PARTITION}
        return self.read_partitions(sorted(dates)[-1:])

    def partition_of(self, folder: str) -> str:
        """Return the partition value of a data folder, or an empty string if the table is unpartitioned."""
        return folder.rpartition("=")[2] if self.partition_by else ""

    @abstractmethod
    def _data_folders(self) -> list[str]:
        """List the folders containing the table's current data."""

    def _folders_of(self, values: Collection[str]) -> list[str]:
        return [
            folder
            for folder in self._data_folders()
            if self.partition_of(folder) in values
        ]

    def _scan(self, folders: list[str], schema: StructType) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*folders)
            .select(schema.names)
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        if not self.partition_by:
            return df.write
        if not self.gathers:
            return df.write.partitionBy(self.partition_by)
        return partitioned_writer(df, self.partition_by, self.split_by)

    def _writer_by_task(self, df: DataFrame, most_rows: int) -> DataFrameWriter:
        writer = df.write.option("maxRecordsPerFile", most_rows)
        return writer.partitionBy(self.partition_by) if self.partition_by else writer

    def _require_partitions(self) -> None:
        if not self.partition_by:
            raise ValueError(f"{self.path} has no partition column")

    def _note_schema(self, schema: StructType) -> None:
        schema_path = f"{self.path}/{SCHEMA_FILE}"
        schema_json = schema.toNullable().json()
        if read_text(self.spark, schema_path) != schema_json:
            write_text(self.spark, schema_path, schema_json)


class PlainTable(Table):
    """A standard Parquet folder that any engine can read.

    Writes are not atomic and must be rerun if interrupted, so use this for tables that
    can be rebuilt from upstream data.
    """

    def exists(self) -> bool:
        return bool(glob_paths(self.spark, self.path, SCHEMA_FILE))

    def replace(self, df: DataFrame) -> DataFrame:
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).parquet(self.path)
        self._note_schema(df.schema)
        return self._scan([self.path], df.schema)

    def append(self, df: DataFrame) -> None:
        if not df.isEmpty():
            self._writer(df).mode("append").parquet(self.path)
            self._note_schema(df.schema)

    def replace_partitions(self, df: DataFrame) -> None:
        self._require_partitions()
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.path)
        self._note_schema(df.schema)

    def rearrange(self, df: DataFrame, most_rows: int) -> None:
        writer = self._writer_by_task(df, most_rows)
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.path
        )
        self._note_schema(df.schema)

    def empty_partitions(self, values: Collection[str]) -> None:
        """Truncate the existing partitions listed in `values`."""
        for folder in self._folders_of(values):
            create_empty_df(self.spark, self.schema()).drop(
                self.partition_by
            ).write.mode("overwrite").parquet(folder)

    def _data_folders(self) -> list[str]:
        if self.partition_by:
            return [
                f"{self.path}/{name}"
                for name in glob_paths(self.spark, self.path, f"{self.partition_by}=*")
            ]
        return [self.path] if self.exists() else []


@dataclass(frozen=True)
class Commit:
    """A single write to an `AtomicTable`. `mark` is an optional caller-supplied marker, 0 if unset."""

    number: int
    mode: str
    mark: int = 0

    @classmethod
    def named(cls, folder: str) -> Commit:
        """Parse the commit from a path relative to the table root."""
        number, mode, *mark = folder.partition("/")[0].removeprefix("write=").split("-")
        return cls(int(number), mode, *map(int, mark))

    @property
    def folder(self) -> str:
        return f"write={self.number:09d}-{self.mode}" + (
            f"-{self.mark}" if self.mark else ""
        )


@dataclass(frozen=True)
class TableState:
    """The state of an `AtomicTable` as of commit `last` and its `mark`; both are 0 before the first commit.

    `folders` lists the active data folders, and `rewritten` is the number of the latest overwrite commit.
    """

    last: int = 0
    mark: int = 0
    rewritten: int = 0
    folders: Sequence[str] = ()


@dataclass(frozen=True)
class AtomicTable(Table):
    """A table with atomic writes, for state that persists across runs.

    Each write goes to a new numbered folder, commits when Spark adds its success marker, and
    returns the written rows, read back from storage. Data files are immutable, so a write can
    read the table it overwrites, and an interrupted write leaves the table unchanged.
    Concurrent writers are not supported. `own_writes` tracks the folders created by this run.
    """

    own_writes: set[str] = field(default_factory=set, compare=False, repr=False)

    def exists(self) -> bool:
        return self.state().last > 0

    def replace(self, df: DataFrame, mark: int = 0) -> DataFrame:
        return self._write(df, "replace", mark)

    def append(self, df: DataFrame, mark: int = 0) -> DataFrame:
        """Append `df`. A nonzero `mark` is committed even if `df` is empty."""
        if not df.isEmpty():
            return self._write(df, "append", mark)
        if mark:
            write_text(
                self.spark,
                f"{self._begin(df.schema, 'mark', mark)}/{SUCCESS_MARKER}",
                "",
            )
        return create_empty_df(self.spark, df.schema)

    def replace_partitions(self, df: DataFrame, mark: int = 0) -> DataFrame:
        self._require_partitions()
        return self._write(df, "partitions", mark)

    def rearrange(self, df: DataFrame, most_rows: int) -> None:
        """Rewrite the partitions in `df`, then delete superseded folders, but only those created by this run."""
        self._finish(
            self._writer_by_task(df, most_rows),
            self._begin(df.schema, "partitions", self.state().mark),
        )
        for folder in self.superseded_folders():
            if not self.own_writes.isdisjoint((folder, folder.rpartition("/")[0])):
                remove_folder(self.spark, folder)

    def state(self) -> TableState:
        """Return the current state. Each write first saves the prior state, so only the latest is replayed."""
        try:
            checkpoint = json.loads(read_text(self.spark, f"{self.path}/{STATE_FILE}"))
        except (json.JSONDecodeError, Py4JJavaError):
            # The state file is missing or partially written. Fall back to a slower replay of all commit folders.
            return reduce(
                self._after, glob_paths(self.spark, self.path, "write=*"), TableState()
            )
        return self._after(TableState(**checkpoint["before"]), checkpoint["write"])

    def read_since(self, write: int) -> DataFrame | None:
        """Return rows appended after commit number `write`, or None if it is 0 or the table was rewritten since."""
        state = self.state()
        if not max(state.rewritten, 1) <= write <= state.last:
            return None
        new_folders = [
            f"{self.path}/{folder}"
            for folder in state.folders
            if Commit.named(folder).number > write
        ]
        return self._scan(new_folders, self.schema())

    def compact(self) -> None:
        """Rewrite the table as a single commit, superseding the many small commits from streaming."""
        self.replace(self.read(), self.state().mark)

    def superseded_folders(self) -> list[str]:
        """List the folders superseded by later commits, for a retention job to delete."""
        state = self.state()
        active_folders = set(state.folders)
        active_commits = {Commit.named(folder).folder for folder in state.folders}
        superseded = []
        for commit_folder in glob_paths(self.spark, self.path, "write=*"):
            if commit_folder in active_commits:
                superseded += [
                    folder
                    for folder in self._folders_in(commit_folder)
                    if folder not in active_folders
                ]
            elif Commit.named(commit_folder).number < state.last:
                superseded.append(commit_folder)
        return [f"{self.path}/{folder}" for folder in superseded]

    def _write(self, df: DataFrame, mode: str, mark: int = 0) -> DataFrame:
        folder = self._begin(df.schema, mode, mark)
        self._finish(self._writer(df), folder)
        return self._scan([folder], df.schema)

    def _begin(self, schema: StructType, mode: str, mark: int) -> str:
        """Record a pending commit and return its output folder."""
        previous_state = self.state()
        commit = Commit(previous_state.last + 1, mode, mark)
        while exists(self.spark, f"{self.path}/{commit.folder}"):
            commit = Commit(commit.number + 1, mode, mark)
        self._note_schema(schema)
        state_json = json.dumps(
            {"before": asdict(previous_state), "write": commit.folder}
        )
        write_text(self.spark, f"{self.path}/{STATE_FILE}", state_json)
        self.own_writes.add(f"{self.path}/{commit.folder}")
        return f"{self.path}/{commit.folder}"

    def _finish(self, writer: DataFrameWriter, folder: str) -> None:
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(folder)

    def _after(self, state: TableState, folder: str) -> TableState:
        """Apply the commit in `folder` to `state`. An incomplete write leaves the state unchanged."""
        if not exists(self.spark, f"{self.path}/{folder}/{SUCCESS_MARKER}"):
            return state
        commit = Commit.named(folder)
        added = [] if commit.mode == "mark" else self._folders_in(folder)
        if commit.mode in ("append", "mark"):
            return TableState(
                commit.number, commit.mark, state.rewritten, [*state.folders, *added]
            )
        replaced_partitions = set(
            map(
                self.partition_of,
                added if commit.mode == "partitions" else state.folders,
            )
        )
        retained = [
            folder
            for folder in state.folders
            if self.partition_of(folder) not in replaced_partitions
        ]
        return TableState(commit.number, commit.mark, commit.number, retained + added)

    def _folders_in(self, write: str) -> list[str]:
        return (
            glob_paths(self.spark, self.path, f"{write}/{self.partition_by}=*")
            if self.partition_by
            else [write]
        )

    def _data_folders(self) -> list[str]:
        return [f"{self.path}/{folder}" for folder in self.state().folders]


@dataclass(frozen=True)
class KeyedTable(AtomicTable):
    """A merge-on-read `AtomicTable`: changes are appended, and reads return the latest row per `key`.

    A key must not move between partitions. A partition is compacted only once it exceeds `most_writes` commits.
    """

    key: Sequence[str] = ()
    most_writes: int = 32

    def upsert(self, df: DataFrame) -> DataFrame:
        """Upsert `df`, which must have one row per key, and return its rows, read back from storage."""
        written_df = self._write(df, "append")
        commit_counts = Counter(map(self.partition_of, self._data_folders()))
        if to_compact := [
            partition
            for partition, count in commit_counts.items()
            if count > self.most_writes
        ]:
            self._write(self.read_partitions(to_compact), "partitions")
        return written_df

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the latest row per key, shuffling only the rows that may have multiple versions."""
        return self._scan(self._data_folders(), schema or self.schema(), sifts=True)

    def _scan(
        self, folders: list[str], schema: StructType, sifts: bool = False
    ) -> DataFrame:
        if len(set(map(self.partition_of, folders))) == len(folders):
            return super()._scan(folders, schema)
        versions = super()._scan(
            folders, StructType(list(schema)).add("write", "string")
        )
        if not sifts:
            return self._latest(versions)
        candidates_df, unique_df = split_duplicate_candidates(versions, *self.key)
        return self._latest(candidates_df).unionByName(unique_df.drop("write"))

    def _latest(self, versions: DataFrame) -> DataFrame:
        return first_per_key(versions, self.key, [F.desc("write")]).drop("write")
