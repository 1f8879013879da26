"""Parsing and flattening of JSON responses from the quote and company feeds.

A response is a row of `payload_id`, `fetched_at` and `body`. Parsing adds `items`, the
objects in the body, and `problem`, the rejection reason, which is null for valid bodies.
"""

from __future__ import annotations

import operator
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from boursekit.schemas import RAW_COMPANIES, RAW_QUOTES, STRING, LONG, make_schema

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
# A random field name that a response body cannot predict or spoof.
SENTINEL = f"seal_{uuid.uuid4().hex}"


def to_camel_case(column: str) -> str:
    """Convert a raw column name to the feed's field name, e.g. `as_of_date` to `asOfDate`."""
    first, *rest = column.split("_")
    return first + "".join(word.capitalize() for word in rest)


QUOTE_JSON_FIELDS = {
    column: to_camel_case(column)
    for column in RAW_QUOTES.names
    if column != "loaded_at"
}

# Parse string columns as variants. If parsed as strings, numbers would lose precision by
# passing through a double, and nested values would be indistinguishable from strings.
QUOTE_JSON_SCHEMA = make_schema(
    **dict.fromkeys(QUOTE_JSON_FIELDS.values(), VariantType())
)
COMPANY_JSON_SCHEMA = make_schema(
    **{
        to_camel_case(field.name): LONG if field.dataType == LONG else VariantType()
        for field in RAW_COMPANIES
    }
)


def read_response_files(
    reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    """Read each file under `path` as a response, with its path hash as ID and its modification time as fetch time."""
    return reader.text(path, wholetext=True).select(
        F.xxhash64("_metadata.file_path").alias("payload_id"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.col("value").alias("body"),
    )


def parse_quote_responses(responses: DataFrame) -> DataFrame:
    """Parse bodies of the form `{"result": {"stocks": [...]}}`."""
    return _parse_responses(
        responses,
        make_schema(stocks=ArrayType(QUOTE_JSON_SCHEMA)),
        ["result", "stocks"],
        QUOTE_JSON_SCHEMA,
    )


def parse_company_responses(responses: DataFrame) -> DataFrame:
    """Parse bodies of the form `{"result": [...]}`."""
    return _parse_responses(
        responses, ArrayType(COMPANY_JSON_SCHEMA), ["result"], COMPANY_JSON_SCHEMA
    )


def get_rejected_responses(parsed_df: DataFrame) -> DataFrame:
    """Return the responses that failed parsing, with their original columns and `problem`."""
    return parsed_df.filter(F.col("problem").isNotNull()).drop("items")


def extract_quote_rows(parsed_df: DataFrame) -> DataFrame:
    """Return one raw quote per accepted object, with its source `payload_id` and `position`."""
    quotes_df = parsed_df.select(
        "payload_id",
        "fetched_at",
        F.posexplode(_if_accepted(F.col("items"))).alias("index", "quote"),
    )
    return quotes_df.select(
        *[
            F.col(f"quote.{field}").cast(STRING).alias(column)
            for column, field in QUOTE_JSON_FIELDS.items()
        ],
        F.col("fetched_at").alias("loaded_at"),
        "payload_id",
        (F.col("index") + 1).alias("position"),
    )


def extract_company_rows(parsed_df: DataFrame) -> DataFrame:
    """Return one raw company row per accepted object."""
    companies_df = parsed_df.select(F.inline(_if_accepted(F.col("items"))))
    return companies_df.select(
        [
            F.col(to_camel_case(f.name)).cast(f.dataType).alias(f.name)
            for f in RAW_COMPANIES
        ]
    )


def extract_quote_field_names(parsed_df: DataFrame) -> DataFrame:
    """Return one row per accepted quote object, with its `fetched_at` and all of its `field_names`."""
    map_schema = make_schema(
        result=make_schema(stocks=ArrayType(MapType(STRING, STRING)))
    )
    stocks = _if_accepted(F.from_json("body", map_schema)["result"]["stocks"])
    quotes_df = parsed_df.select("fetched_at", F.explode(stocks).alias("quote"))
    return quotes_df.select(
        "fetched_at", F.array_distinct(F.map_keys("quote")).alias("field_names")
    )


def _parse_responses(
    responses: DataFrame,
    result_type: DataType,
    items_path: list[str],
    item_schema: StructType,
) -> DataFrame:
    # Spark's parser stops after the first JSON value. Wrap the body in an array that must end
    # with the sentinel, so that trailing content shows up as a syntax error or an extra entry.
    wrapped_json = F.concat(
        F.lit(f'{{"{SENTINEL}":['), F.col("body"), F.lit(f',{{"{SENTINEL}":1}}]}}')
    )
    wrapper_schema = make_schema(
        **{SENTINEL: ArrayType(make_schema(result=result_type, **{SENTINEL: LONG}))},
        corrupt=STRING,
    )
    parsed_df = responses.withColumn(
        "json", F.from_json(wrapped_json, wrapper_schema, STRICT_JSON_OPTIONS)
    )

    entries = F.col("json")[SENTINEL]
    body = F.get(entries, 0)
    items = reduce(operator.getitem, items_path, body)
    is_well_formed = (
        F.col("json.corrupt").isNull()
        & (F.size(entries) == 2)
        & (F.get(entries, 1)[SENTINEL] == 1)
    )
    rejection_reason = (
        F.when(F.col("body").isNull(), "no body")
        .when(
            ~F.coalesce(is_well_formed & body.isNotNull(), F.lit(False)),
            "not a JSON object of the expected shape",
        )
        .when(
            F.exists(items, lambda item: _has_invalid_structure(item, item_schema)),
            "an entry is not a flat object",
        )
    )
    return parsed_df.select(
        *responses.columns, items.alias("items"), rejection_reason.alias("problem")
    )


def _if_accepted(value: Column) -> Column:
    return F.when(F.col("problem").isNull(), value)


def _has_invalid_structure(item: Column, item_schema: StructType) -> Column:
    variant_types = [
        F.schema_of_variant(item[field.name])
        for field in item_schema
        if isinstance(field.dataType, VariantType)
    ]
    return item.isNull() | F.concat_ws(" ", *variant_types).rlike("OBJECT|ARRAY")
