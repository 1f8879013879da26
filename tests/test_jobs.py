"""End-to-end tests for job results, persisted tables and recovery after a failure."""

from __future__ import annotations

import pytest

from boursekit import __main__ as command_line
from boursekit.brokers.queries import broker_weekly_summary
from boursekit.catalog import QUERIES
from boursekit.definitions import statement
from boursekit.plans import runs
from boursekit.plans.build import Build, count_table_rows
from boursekit.plans.ingest import import_feed
from boursekit.plans.queries import daily_market_run, warehouse_build, weekly_broker_run
from boursekit.quality.assertions import DataQualityError
from tests import brute_force
from tests.brute_force import read_feed_rows
from tests.comparison import assert_same_rows, rows_of, run_sql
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


class SimulatedFailure(Exception):
    pass


def stop(*_):
    raise SimulatedFailure


def seed_raw_layer(warehouse, *quotes):
    rows_by_feed = {
        "raw_quotes": quotes,
        "raw_companies": [make_company(1, "AAA")],
        "broker_holdings": [make_holding()],
    }
    for name, rows in rows_by_feed.items():
        import_feed(warehouse, name, feed(warehouse.spark, name, rows))


def test_weekly_run_adds_only_latest_date_and_recovers_from_failure(
    spark, market_dir, warehouse, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(runs, "publish_summary", stop)
        weekly_broker_run(spark, market_dir, warehouse.root)
    published_df = weekly_broker_run(spark, market_dir, warehouse.root)

    scraped_rows = [
        row
        for page in read_feed_rows(market_dir, "broker_pages")
        for row in brute_force.parse_page_holdings(page)
    ]
    latest_summary = run_sql(
        statement("broker_weekly_summary"),
        write_feeds(tmp_path / "scraped", broker_holdings=scraped_rows),
    )
    backfill_summary = run_sql(statement("broker_summary_backfill"), market_dir)
    expected = rows_of(backfill_summary, *published_df.columns) + rows_of(
        latest_summary, *published_df.columns
    )
    assert_same_rows(rows_of(published_df), expected)
    assert_same_rows(
        rows_of(warehouse.read("broker_summary_backfill"), *published_df.columns),
        expected,
    )
    assert warehouse.read("broker_holdings").count() == len(
        read_feed_rows(market_dir, "broker_holdings")
    ) + len(scraped_rows)
    assert warehouse.read("warehouse_checks").count() == 7


def test_nightly_and_weekly_runs_accumulate_in_shared_warehouse(spark, warehouse):
    def run_nightly_job(run_number, day, company_name):
        company_response = response(
            run_number,
            {"result": [as_json_object(make_company(1, "AAA", company_name))]},
            day,
        )
        quote_response = make_quote_response(
            run_number,
            quote(day=day, volume=run_number),
            quote("BAD", day, volume="n/a"),
            fetched=day,
        )
        payload_dfs = feed(spark, "company_payloads", [company_response]), feed(
            spark, "quote_payloads", [quote_response]
        )
        return runs.run_nightly(Build(warehouse, utc(day), strict=True), *payload_dfs)

    run_nightly_job(1, "2024-01-04", "Old")
    runs.run_weekly(
        Build(warehouse, strict=True), feed(spark, "broker_pages", [make_page(1)])
    )
    assert rows_of(run_nightly_job(2, "2024-01-05", "New"), "volume") == [(1,), (2,)]

    assert rows_of(
        warehouse.read("history_market_summary"), "no_of_day", "total_volume"
    ) == [(2, 3)]
    assert rows_of(warehouse.read("dim_company")) == [("AAA", "New"), ("AAA", "Old")]
    expected_counts = {
        "malformed_quotes": 2,
        "quotes_staged": 2,
        "broker_staged": 2,
        "broker_summary_backfill": 1,
    }
    assert {
        name: warehouse.read(name).count() for name in expected_counts
    } == expected_counts


def test_strict_build_aborts_before_downstream_tables_on_failed_check(spark, warehouse):
    seed_raw_layer(warehouse, quote(company_name=None))
    with pytest.raises(DataQualityError, match="company_name"):
        Build(warehouse, strict=True).incrementally()
    assert warehouse.read("warehouse_checks").filter("NOT passed").count() == 1
    assert not warehouse.table("quote_history_backfill").exists()

    seed_raw_layer(warehouse, quote())
    Build(warehouse, utc("2024-01-06"), strict=True).incrementally()
    assert count_table_rows(warehouse).count() == 26
    assert rows_of(warehouse.read("quote_history_backfill"), "loaded_at") == [
        (utc("2024-01-06"),)
    ]


def test_missing_raw_column_is_recorded_and_fails_only_strict_build(
    spark, warehouse, caplog
):
    seed_raw_layer(warehouse, quote())
    warehouse.replace("raw_quotes", warehouse.read("raw_quotes").drop("ltv"))
    with pytest.raises(DataQualityError, match="ltv"):
        Build(warehouse, strict=True).incrementally()
    Build(warehouse).incrementally()
    assert "ltv" in caplog.text
    assert rows_of(warehouse.read("live_quotes"), "ltv") == [(None,)]
    assert rows_of(warehouse.read("source_schema_check")) == [
        ("raw_quotes", None, "ltv")
    ]


@pytest.fixture
def main(spark, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda master: spark)
    return command_line.main


def test_cli_follow_command(spark, warehouse, tmp_path, main):
    feed(spark, "raw_quotes", [quote()]).write.parquet(str(tmp_path / "landing"))
    main(
        [
            "follow",
            "latest_quotes",
            "--landing",
            str(tmp_path / "landing"),
            "--root",
            warehouse.root,
        ]
    )
    assert rows_of(warehouse.read("latest_quotes"), "stock_symbol") == [("AAA",)]


def test_cli_list_run_and_sql_commands(
    spark, tiny_dir, warehouse, tmp_path, capsys, main
):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES)
    main(
        [
            "run",
            "top_movers",
            "--data",
            tiny_dir,
            "--root",
            warehouse.root,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert rows_of(spark.read.parquet(str(tmp_path / "result"))) == rows_of(
        warehouse.read("top_movers")
    )
    main(["sql", "SELECT min(side) FROM top_movers", "--root", warehouse.root])
    assert "gainer" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="--strict"):
        main(["run", "daily_bars", "--data", tiny_dir, "--strict"])
