"""Hashed surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The separator and null placeholder must match those used for the keys in existing warehouses.
KEY_SEPARATOR = "-"
NULL_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*columns: Column) -> Column:
    """Return the MD5 hex digest of the concatenated string `columns`. Never null."""
    return F.md5(
        F.concat_ws(
            KEY_SEPARATOR,
            *[F.coalesce(column, F.lit(NULL_PLACEHOLDER)) for column in columns],
        )
    )
