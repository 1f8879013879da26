from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow.parquet as pq

from boursekit.quality.assertions import (
    check_tables,
    select_violation_identifiers,
    reconcile_latest_counts,
    find_violations,
)
from boursekit.quality.audit import get_last_finished_runs
from boursekit.quality.feed_reports import detect_schema_drift
from boursekit.quality.queries import (
    check_violations,
    feed_schema_drift,
    landing_health,
    load_audit,
    quote_rejects,
    source_schema_check,
    warehouse_checks,
)
from boursekit.quotes.queries import read_typed
from boursekit.schemas import BROKER_HOLDINGS
from boursekit.sources.json_responses import QUOTE_JSON_FIELDS, parse_quote_responses
from tests import brute_force
from tests.comparison import assert_same_rows, rows_of
from tests.samples import (
    feed,
    make_feed_table,
    make_page,
    quote,
    response,
    make_typed_quotes,
    utc,
    write_feeds,
)


def test_checks_count_null_rows_and_duplicate_values(spark):
    live_df = make_typed_quotes(
        spark,
        quote("A"),
        quote("A"),
        quote("A"),
        quote("B", company_name=None),
        quote("C", company_name=""),
    )
    failed_df = check_tables({"live_quotes": live_df}).filter("NOT passed")
    assert rows_of(failed_df, "column_name", "check_name", "failures") == [
        ("company_name", "not_null", 1),
        ("stock_date_key", "unique", 1),
    ]


def test_count_reconciliation_uses_latest_date_of_each_table(spark):
    live_df = make_typed_quotes(spark, quote("A"), quote("B"))
    assert (
        rows_of(
            reconcile_latest_counts(
                live_df,
                make_typed_quotes(
                    spark, quote(day="2020-01-01"), quote(day="2020-01-01")
                ),
            )
        )
        == []
    )
    assert rows_of(reconcile_latest_counts(live_df, live_df.union(live_df))) == [(2, 4)]
    assert rows_of(
        reconcile_latest_counts(
            live_df, make_typed_quotes(spark, quote(trade_date=None))
        )
    ) == [(2, 0)]


def test_schema_check_reports_missing_columns_and_ignores_extra_columns(
    spark, tmp_path
):
    contents = [
        '"Broker", QUANTITY ,Extra,Symbol,Period Range,Scraped_At\r\nType',
        None,
    ]
    files = [
        {"file_id": file_id, "file_name": "f.csv", "content": text}
        for file_id, text in enumerate(contents)
    ]
    data_dir = write_feeds(tmp_path, broker_csv_files=files)
    pq.write_table(
        make_feed_table("raw_quotes", []).rename_columns({"ltv": "extra"}),
        tmp_path / "raw_quotes.parquet",
    )
    expected = [("raw_quotes", None, "ltv"), ("broker_csv_files", 0, "type")]
    expected += [("broker_csv_files", 1, name) for name in BROKER_HOLDINGS.names]
    assert_same_rows(rows_of(source_schema_check(spark, data_dir)), expected)


def test_csv_header_check_matches_python_reference(spark, market_dir):
    expected = [
        ("broker_csv_files", file["file_id"], name)
        for file in brute_force.read_feed_rows(market_dir, "broker_csv_files")
        for name in set(BROKER_HOLDINGS.names)
        - set(brute_force.parse_csv(file["content"])[0])
    ]
    assert_same_rows(rows_of(source_schema_check(spark, market_dir)), expected)


def test_schema_drift_counts_null_fields_as_present_and_skips_malformed_responses(
    spark,
):
    stocks = [{"ltv": None, "volume": 1, "Amount": {"inner": 1}}, {"ltv": 2}]
    responses = [
        response(1, {"result": {"stocks": stocks}}),
        response(2, {"result": {"stocks": [{"amount": 1}, 5]}}),
    ]
    drift_df = detect_schema_drift(
        parse_quote_responses(feed(spark, "quote_payloads", responses))
    )
    assert drift_df.count() == 18
    assert rows_of(
        drift_df.filter("status != 'missing'"),
        "field_name",
        "quotes",
        "present",
        "status",
    ) == [
        ("Amount", 2, 1, "extra"),
        ("ltv", 2, 2, "ok"),
        ("volume", 2, 1, "partial"),
    ]


def test_schema_drift_counts_match_python_reference(spark, market_dir):
    quote_counts = Counter()
    field_counts = defaultdict(Counter)
    for payload, _, stock in brute_force.iter_quote_objects(market_dir):
        quote_counts[payload["fetched_at"].date()] += 1
        field_counts[payload["fetched_at"].date()].update(stock.keys())
    expected = [
        (day, name, quote_counts[day], field_counts[day][name])
        for day in quote_counts
        for name in {*field_counts[day], *QUOTE_JSON_FIELDS.values()}
    ]
    assert_same_rows(
        rows_of(feed_schema_drift(spark, market_dir).drop("status")), expected
    )


def test_landing_health_counts_inputs_by_outcome(spark, tmp_path):
    responses = [
        response(1, {"result": None}),
        response(2, {"result": None}),
        response(3, None),
    ]
    data_dir = write_feeds(
        tmp_path,
        quote_payloads=responses,
        broker_pages=[make_page(1), make_page(2, period=None)],
    )
    assert rows_of(landing_health(spark, data_dir)) == [
        ("broker_pages", "accepted", 1),
        ("broker_pages", "no period", 1),
        ("quote_payloads", "accepted", 2),
        ("quote_payloads", "no body", 1),
    ]


def test_typed_and_quarantined_counts_sum_to_raw_count(spark, awkward_dir, warehouse):
    quote_rejects(spark, awkward_dir, warehouse.root)
    valid_count = read_typed(spark, awkward_dir).count()
    rejected_count = warehouse.read("malformed_quotes").count()
    assert rejected_count > 0
    assert valid_count + rejected_count == len(
        brute_force.read_feed_rows(awkward_dir, "raw_quotes")
    )


def test_last_finished_run_lookback_is_limited_to_ten_runs(spark):
    finished_run = {
        "dag_run_id": "done",
        "end_date": utc("2024-01-01"),
        "state": "failed",
    }
    runs = [
        run | {"workflow": f"{queued_count} waiting"}
        for queued_count in (9, 10)
        for run in [
            finished_run,
            *(
                {"dag_run_id": str(run_id), "state": "queued"}
                for run_id in range(queued_count)
            ),
        ]
    ]
    result_df = get_last_finished_runs(feed(spark, "workflow_runs", runs))
    assert rows_of(result_df, "workflow", "run_id", "status") == [
        ("10 waiting", None, "UNKNOWN"),
        ("9 waiting", "done", "failed"),
    ]


def test_load_audit_appends_one_row_per_run(spark, tiny_dir, warehouse):
    assert [load_audit(spark, tiny_dir, warehouse.root).count() for _ in range(2)] == [
        1,
        2,
    ]


def test_violations_include_each_failing_row_once_per_check(spark):
    live_df = make_typed_quotes(
        spark,
        quote("A"),
        quote("A", volume=7),
        quote("B", company_name=None, trade_date=""),
        quote(""),
    )
    violations_df = find_violations({"live_quotes": live_df})
    assert rows_of(
        select_violation_identifiers(violations_df),
        "symbol",
        "column_name",
        "check_name",
    ) == [
        ("A", "stock_date_key", "unique"),
        ("A", "stock_date_key", "unique"),
        ("B", "company_name", "not_null"),
        ("B", "trade_date", "not_null"),
    ]
    assert set(rows_of(violations_df.select("live_quotes.*"))) == set(
        rows_of(live_df.filter("stock_symbol != ''"))
    )


def test_violations_reconcile_with_checks_and_are_overwritten_on_rerun(
    spark, awkward_dir, empty_dir, warehouse
):
    violations_by_check = check_violations(spark, awkward_dir, warehouse.root).groupBy(
        "table_name", "column_name", "check_name"
    )
    assert rows_of(violations_by_check.count()) == rows_of(
        warehouse_checks(spark, awkward_dir).filter("NOT passed").drop("passed")
    )
    assert check_violations(spark, empty_dir, warehouse.root).isEmpty()
