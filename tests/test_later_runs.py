"""Tests for jobs and queries on an already populated warehouse. The malformed input is synthetic."""

from __future__ import annotations

from datetime import date
from functools import partial
from pathlib import Path

import pytest

from boursekit.catalog import QUERIES
from boursekit.marts import all_time
from boursekit.marts.refresh import MARTS
from boursekit.plans import ingest, runs
from boursekit.plans.build import Build
from boursekit.quality.assertions import check_tables
from boursekit.quotes import storage
from boursekit.session import run_concurrently
from boursekit.sources.json_responses import parse_quote_responses
from boursekit.sources.tables import AtomicTable
from boursekit.sources.warehouse import BUILT_LAYERS
from tests.comparison import rows_of
from tests.samples import (
    as_json_object,
    make_company,
    feed,
    make_holding,
    make_page,
    quote,
    make_quote_response,
    response,
    utc,
    write_feeds,
)
from tests.test_jobs import SimulatedFailure, stop


def make_company_response(payload_id, day, *companies):
    return response(
        payload_id,
        {"result": [as_json_object(company) for company in companies]},
        f"{day}T23:00:00",
    )


def get_file_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


@pytest.fixture
def outage_dir(tmp_path):
    """Write feeds with one loaded trading session and a three-night backlog that renames a company twice."""
    return write_feeds(
        tmp_path / "feeds",
        raw_quotes=[
            quote(day="2024-01-01", percent_change=1),
            quote("OLD", "2024-01-01", volume=7),
        ],
        raw_companies=[make_company(1, "AAA", "First")],
        company_lists=[make_company(1, "AAA", "First", loaded_at=utc("2023-12-01"))],
        broker_holdings=[
            make_holding(at="2023-12-22T18:00:00", side="Sell"),
            make_holding(at="2023-12-29T18:00:00"),
        ],
        company_payloads=[
            make_company_response(
                1,
                "2024-01-02",
                make_company(1, "AAA", "Second"),
                make_company(2, "BBB"),
            ),
            response(2, "<html>", "2024-01-03T23:00:00"),
            make_company_response(3, "2024-01-04", make_company(1, "AAA", "Third")),
        ],
        quote_payloads=[
            make_quote_response(
                9,
                quote(day="2024-01-02"),
                quote("BBB", "2024-01-02"),
                fetched="2024-01-02T23:59:59",
            ),
            make_quote_response(
                8,
                quote(day="2024-01-04", closing_price=110, percent_change=3),
                fetched="2024-01-04",
            ),
        ],
        broker_pages=[make_page(1)],
    )


def test_nightly_catch_up_is_idempotent_and_company_versions_persist(
    spark, outage_dir, warehouse, monkeypatch
):
    def run_query(name):
        return QUERIES[name](spark, outage_dir, warehouse.root)

    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(runs, "night_row", stop)
        run_query("nightly_catch_up")
    jan_2, jan_3, jan_4 = (date(2024, 1, day) for day in (2, 3, 4))
    expected = [
        (jan_2, 4, 2, jan_2, 2, 4, 2, 3, 2, 3),
        (jan_3, 4, 2, jan_2, 2, 4, 2, 3, 2, 3),
        (jan_4, 5, 1, jan_4, 1, 5, 3, 4, 1, 4),
    ]
    assert rows_of(run_query("nightly_catch_up")) == expected
    mtimes_before = get_file_mtimes(warehouse.root)
    assert (
        rows_of(run_query("nightly_catch_up")) == expected
        and get_file_mtimes(warehouse.root) == mtimes_before
    )

    snapshot_mtimes = get_file_mtimes(warehouse.table("company_snapshot_merge").path)
    for name in (
        "dim_company",
        "company_snapshot_merge",
        "company_history_backfill",
        "warehouse_build",
    ):
        run_query(name)
        assert (
            get_file_mtimes(warehouse.table("company_snapshot_merge").path)
            == snapshot_mtimes
        )
    assert rows_of(warehouse.read("dim_company"), "company_name") == [
        ("First",),
        ("Name",),
        ("Second",),
        ("Third",),
    ]


def test_nightly_run_is_incremental_and_matches_full_rebuild(
    spark, warehouse, monkeypatch
):
    input_counts = {}

    def record_input_count(name, transform, df):
        input_counts[name] = df.count()
        return transform(df)

    for module, name in [
        (ingest, "parse_quote_responses"),
        (ingest, "parse_company_responses"),
    ] + [
        (storage, "stage_quotes"),
        (all_time, "company_totals"),
    ]:
        monkeypatch.setattr(
            module, name, partial(record_input_count, name, getattr(module, name))
        )

    company_payloads_df = feed(
        spark,
        "company_payloads",
        [make_company_response(1, "2024-01-01", make_company(1, "AAA"))],
    )
    quote_payloads = [response(50, "<html>"), make_quote_response(51)]
    batches = [
        (60, "2024-01-01", "12:00:00", 1.5),
        (61, "2024-01-01", "15:00:00", -4),
        (3, "2024-01-02", "15:00:00", 9),
    ]
    for payload_id, day, quote_time, change in batches:
        quotes = quote("A", day, quote_time, percent_change=change, volume=5), quote(
            "B", day, quote_time, company_name=None, amount=1
        )
        quote_payloads.append(
            make_quote_response(payload_id, *quotes, fetched=f"{day}T{quote_time}")
        )
        runs.run_nightly(
            Build(warehouse),
            company_payloads_df,
            feed(spark, "quote_payloads", quote_payloads),
        )
    assert input_counts == {
        "parse_quote_responses": 1,
        "parse_company_responses": 0,
        "stage_quotes": 4,
        "company_totals": 2,
    }

    history_df = warehouse.read("quote_history_backfill")
    assert history_df.count() == 6
    rebuilt_tables = {
        name: MARTS[name][0](all_time.company_totals(history_df))
        for name in BUILT_LAYERS["historical_fct"]
    }
    rebuilt_tables["history_checks"] = check_tables(
        {"quote_history_backfill": history_df}
    )
    for name, expected_df in rebuilt_tables.items():
        actual, expected = run_concurrently(
            spark, partial(rows_of, warehouse.read(name)), partial(rows_of, expected_df)
        )
        assert actual and actual == expected


def test_failure_between_append_and_ledger_write_creates_no_duplicates(
    spark, warehouse, monkeypatch
):
    def fail_on_ledger_write(table, *args, original_write=AtomicTable._write):
        return stop() if "seen_" in table.path else original_write(table, *args)

    def load_payloads(*payload_ids):
        ingest.load_quote_responses(
            warehouse,
            feed(
                spark,
                "quote_payloads",
                [make_quote_response(n, quote()) for n in payload_ids],
            ),
        )

    load_payloads(5)
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(AtomicTable, "_write", fail_on_ledger_write)
        load_payloads(6)
    load_payloads(7)
    load_payloads(4, 5, 6, 7)
    assert rows_of(warehouse.read("raw_quotes"), "payload_id") == [
        (4,),
        (5,),
        (6,),
        (7,),
    ]


def test_broker_page_load_preserves_csv_files_and_raises_on_empty_scrape(
    spark, warehouse
):
    for pages in ([make_page(1)], [make_page(1), make_page(2)]):
        ingest.load_broker_pages(warehouse, feed(spark, "broker_pages", pages))
    assert (
        sum(
            len(path.read_text().splitlines()) - 1
            for path in Path(warehouse.root).rglob("*.csv")
        )
        == 4
    )
    with pytest.raises(ingest.EmptyScrapeError):
        ingest.load_broker_pages(
            warehouse, feed(spark, "broker_pages", [*pages, make_page(3, sell=None)])
        )


def test_late_and_overwritten_files_republish_affected_partitions(
    warehouse, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "a+b c"
    landing_dir.mkdir()

    def write_csv(name, day, quantity):
        (landing_dir / name).write_text(
            f"Broker,Quantity,Type,Symbol,Scraped At\n7,{quantity},Buy,A,2024-01-{day}:00:00"
        )

    def run_ingest():
        rows = rows_of(
            runs.run_folder_ingest(Build(warehouse), str(landing_dir)),
            "scraped_date",
            "total_buy_qty",
            "raw_rows",
        )
        return [(day.day, *rest) for day, *rest in rows]

    assert run_ingest() == []
    write_csv("one.csv", "12T18", 10)
    write_csv("two.csv", "12T18", 10)
    assert run_ingest() == [(12, 10, 2)]
    partition_mtimes = get_file_mtimes(
        f"{warehouse.table('weekly_broker_summary').path}/scraped_date=2024-01-12"
    )

    write_csv("one.csv", "05T18", 30)
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(runs, "publish_summary", stop)
        run_ingest()
    assert run_ingest() == [(5, 30, 1), (12, 10, 2)]
    mtimes_before = get_file_mtimes(warehouse.root)
    assert partition_mtimes and partition_mtimes.items() <= mtimes_before.items()
    assert (
        run_ingest() == [(5, 30, 1), (12, 10, 2)]
        and get_file_mtimes(warehouse.root) == mtimes_before
    )


def test_response_parser_rejects_json_injection(spark):
    valid_body = '{"result":{"stocks":[{"stockSymbol":"A"}]}}'
    suffixes = [
        "",
        '],"x":[1',
        f'],"bodies":[{valid_body}',
        '],"end":1}',
        ",{}]}",
        f",{valid_body}",
    ]
    responses_df = feed(
        spark,
        "quote_payloads",
        [
            response(payload_id, valid_body + suffix)
            for payload_id, suffix in enumerate(suffixes)
        ],
    )
    assert rows_of(
        parse_quote_responses(responses_df)
        .filter("problem IS NULL")
        .select("payload_id")
    ) == [(0,)]
