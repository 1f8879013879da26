"""Test that wide quote rows are shuffled only when they need to be co-located."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from boursekit.catalog import QUERIES
from boursekit.marts.refresh import refresh_marts
from boursekit.plans import runs
from boursekit.quotes import bars, history
from boursekit.quotes.storage import upsert_quote_history
from boursekit.sources import compaction, tables
from tests import samples
from tests.comparison import rows_of
from tests.samples import quote, make_typed_quotes

UNIQUE_QUOTES = [quote(f"S{i}") for i in range(20)]
RELOADED_QUOTES = [
    quote(loaded="2024-01-05T23:00:00", closing_price=1),
    *[
        quote(loaded="2024-01-06T23:00:00", closing_price=price)
        for price in (None, 10, 9)
    ],
]


@pytest.fixture
def rows_given_to(monkeypatch):
    """Spy on a module's function and record the input DataFrame's row count for each call."""

    def spy_on(module, name):
        row_counts, original = [], getattr(module, name)
        monkeypatch.setattr(
            module,
            name,
            lambda df, *args: row_counts.append(df.count()) or original(df, *args),
        )
        return row_counts

    return spy_on


def test_merge_loads_uses_one_shuffle_and_matches_backfill_tie_breaking(spark, capsys):
    loads = make_typed_quotes(
        spark, *UNIQUE_QUOTES, *RELOADED_QUOTES, quote(as_of_date=None)
    )
    merged = history.merge_loads(
        loads.withColumn("first_loaded_at", F.col("loaded_at"))
    )
    merged.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert rows_of(merged.drop("first_loaded_at")) == rows_of(
        history.build_history(loads)
    )
    assert rows_of(
        merged.filter("first_loaded_at < loaded_at"), "stock_symbol", "closing_price"
    ) == [("AAA", 9)]


def test_upserted_rows_are_reshuffled_only_for_updated_keys(
    spark, warehouse, rows_given_to
):
    writer_counts = rows_given_to(tables, "partitioned_writer")
    dedup_counts = rows_given_to(tables, "first_per_key")
    upsert_quote_history(
        warehouse, make_typed_quotes(spark, *UNIQUE_QUOTES, RELOADED_QUOTES[0])
    )
    upsert_quote_history(warehouse, make_typed_quotes(spark, *RELOADED_QUOTES[1:]))
    assert rows_of(warehouse.read("merged_quote_history"), "closing_price") == [
        (9,),
        *[(100,)] * 20,
    ]
    assert writer_counts == [] and dedup_counts == [2]


def test_stored_history_and_bars_rank_only_duplicate_keys(
    spark, warehouse, tmp_path, rows_given_to
):
    quotes = [
        *UNIQUE_QUOTES,
        *RELOADED_QUOTES,
        quote("S0", at="12:00:00"),
        quote("B", as_of_date=None),
        quote("C", volume="x"),
    ]
    quotes += [quote(None), quote("D", trade_date=None)]
    expected_history = history.build_history(make_typed_quotes(spark, *quotes))
    expected = rows_of(expected_history), rows_of(
        bars.build_daily_bars(expected_history)
    )

    load_counts = rows_given_to(history, "first_per_key")
    snapshot_counts = rows_given_to(bars, "first_per_key")
    data_dir = samples.write_feeds(tmp_path / "feeds", raw_quotes=quotes)
    stored_history = QUERIES["quote_history_backfill"](spark, data_dir, warehouse.root)
    refresh_marts(warehouse, "stock_bars")
    assert (rows_of(stored_history), rows_of(warehouse.read("stock_bars"))) == expected
    assert load_counts == [len(RELOADED_QUOTES)] and snapshot_counts == [2]


def test_compaction_numbers_rows_only_in_partitions_needing_multiple_files(
    spark, warehouse, rows_given_to
):
    table = warehouse.table("quote_loads")
    numbered_counts = rows_given_to(compaction, "number_rows")
    for _ in range(3):
        table.append(
            make_typed_quotes(spark, *UNIQUE_QUOTES[:2], quote(day="2024-01-08"))
        )
    expected = rows_of(table.read())
    compaction.compact_files(table, most_rows=3)
    assert compaction.count_files_per_partition(table) == {
        "2024-01-05": 2,
        "2024-01-08": 1,
    }
    assert rows_of(table.read()) == expected and numbered_counts == [6]


def test_nightly_catch_up_repartitions_each_batch_to_default_parallelism(
    spark, tmp_path, monkeypatch
):
    calls = []
    original_load = runs.load_quote_responses

    def record_load(warehouse, responses):
        calls.append(
            (rows_of(responses, "payload_id"), responses.rdd.getNumPartitions())
        )
        return original_load(warehouse, responses)

    monkeypatch.setattr(runs, "load_quote_responses", record_load)
    days = enumerate(samples.make_date_range("2024-01-08", 2))
    payloads = [
        samples.make_quote_response(i, quote(day=day), fetched=f"{day}T00:00:00")
        for i, day in days
    ]
    audit = QUERIES["nightly_catch_up"](
        spark, samples.write_feeds(tmp_path, quote_payloads=payloads)
    )
    assert rows_of(audit, "raw_rows") == [(1,), (2,)]
    assert calls == [([(i,)], spark.sparkContext.defaultParallelism) for i in range(2)]
