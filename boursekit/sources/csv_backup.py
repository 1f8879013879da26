"""Date-partitioned CSV backups that round-trip values losslessly."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from boursekit.operators.rows import create_empty_df
from boursekit.sources.tables import partitioned_writer

UNDATED = "undated"

# Use RFC 4180 quoting and disable Spark's default trimming and rounding.
LOSSLESS_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class CsvBackup:
    """A directory of CSV files with headers, partitioned as `date=<yyyy-MM-dd>`.

    Nulls are written as empty fields and empty strings as `""`, as in PostgreSQL's CSV format.
    """

    spark: SparkSession
    path: str

    def write(
        self, df: DataFrame, date_col: Column, split_by: str | None = None
    ) -> list[str]:
        """Write `df` partitioned by `date_col`, overwriting only the dates it contains, and return those dates.

        `df` is evaluated twice, so it should be materialized or cached. Nothing is written if it is empty.
        Large partitions are split by the `split_by` column, if given; see `partitioned_writer`.
        """
        dated_df = df.withColumn(
            "date", F.coalesce(date_col.cast("string"), F.lit(UNDATED))
        )
        dates = sorted(row.date for row in dated_df.select("date").distinct().collect())
        if dates:
            writer = partitioned_writer(dated_df, "date", split_by).options(
                **LOSSLESS_CSV_OPTIONS, partitionOverwriteMode="dynamic"
            )
            writer.mode("overwrite").csv(self.path)
        return dates

    def read(self, dates: list[str], schema: StructType) -> DataFrame:
        """Read the partitions for `dates`, failing on a malformed record or a header mismatch."""
        if not dates:
            return create_empty_df(self.spark, schema)
        # The reader substitutes `nullValue` for empty fields, then converts all matching values to null.
        # A sentinel that appears in no file preserves `""` as an empty string.
        options = {
            "nullValue": uuid.uuid4().hex,
            "multiLine": "true",
            "mode": "FAILFAST",
            "enforceSchema": "false",
        }
        reader = self.spark.read.schema(schema).options(
            **LOSSLESS_CSV_OPTIONS, **options
        )
        return reader.csv([f"{self.path}/date={date}" for date in dates])
