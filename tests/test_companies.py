from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from boursekit.companies.cleaning import (
    clean_companies,
    deduplicate_equities,
    find_unquoted_companies,
)
from boursekit.companies.lineage import link_symbols
from boursekit.companies.storage import merge_company_history
from boursekit.companies.versions import backfill_versions, build_change_events
from boursekit.functions.dates import timestamp_literal
from boursekit.marts.dimensions import company_names
from tests.comparison import rows_of
from tests.samples import (
    make_edge_case_feeds,
    make_company,
    feed,
    quote,
    make_typed_quotes,
    utc,
)


def make_clean_companies(spark, *companies):
    return clean_companies(feed(spark, "raw_companies", companies))


def merge(warehouse, day, *companies):
    snapshot_df = deduplicate_equities(
        feed(warehouse.spark, "raw_companies", companies)
    )
    return merge_company_history(warehouse, snapshot_df, utc(f"2024-01-0{day}"))


def validity_periods(versions_df):
    rows = rows_of(versions_df, "stock_symbol", "valid_from", "valid_to")
    return [(symbol, start.day, end and end.day) for symbol, start, end in rows]


def test_funds_bonds_and_blank_sectors_are_dropped(spark):
    sectors = [" Mutual Fund ", "CORPORATE DEBENTURE", "  ", None, " Banks "]
    companies_df = make_clean_companies(
        spark,
        *[make_company(i, "A", sector=sector) for i, sector in enumerate(sectors)],
    )
    assert rows_of(companies_df, "company_id", "sector_name") == [(1, " Banks ")]


def test_deduplication_prefers_null_name_and_numbers_null_id_last(spark):
    rows = [make_company(9, "A", name) for name in ("A", "B", None)] + [
        make_company(None, "N", name) for name in "ab"
    ]
    companies_df = make_clean_companies(spark, *rows, make_company(-1, "M"))
    assert rows_of(companies_df, "company_id", "source_company_id", "company_name") == [
        (1, -1, "Name"),
        (2, 9, None),
        (3, None, "b"),
    ]


@pytest.mark.parametrize(
    ("traded", "untraded"), [(["A"], ["B"]), (["A", None], []), ([], ["A", "B", None])]
)
def test_unquoted_companies_follow_not_in_null_semantics(spark, traded, untraded):
    companies_df = feed(
        spark,
        "raw_companies",
        [make_company(1, "A"), make_company(2, "B"), make_company(3, None)],
    )
    unquoted_df = find_unquoted_companies(
        companies_df, make_typed_quotes(spark, *map(quote, traded))
    )
    assert [symbol for (symbol,) in rows_of(unquoted_df, "stock_symbol")] == untraded


def test_scd2_merge_handles_new_changed_delisted_and_relisted_companies(warehouse):
    merge(warehouse, 1, make_company(1, "A"), make_company(2, "B", None))
    merge(warehouse, 2, make_company(1, "A", "Renamed"), make_company(3, "C"))
    versions_df = merge(
        warehouse,
        3,
        make_company(8, "A", "Renamed"),
        make_company(2, "B", None),
        make_company(3, "C"),
    )
    assert validity_periods(versions_df) == [
        ("A", 1, 2),
        ("A", 2, None),
        ("B", 1, 2),
        ("B", 3, None),
        ("C", 2, None),
    ]
    assert (8,) not in rows_of(versions_df, "source_company_id")
    assert company_names(versions_df).count() == 4


def test_change_events_are_derived_from_versions(spark):
    states = [
        ("A", "One", "Banks"),
        ("A", "Two", "Power"),
        ("B", None, "Banks"),
        ("A", "Three", "Power"),
    ]
    snapshots = [
        make_company(1, *state, loaded_at=utc(f"2024-01-0{day}"))
        for day, state in enumerate(states, 1)
    ]
    events_df = build_change_events(
        backfill_versions(feed(spark, "company_lists", snapshots))
    ).filter("stock_symbol = 'A'")
    assert [(event_time.day, *rest) for _, event_time, *rest in rows_of(events_df)] == [
        (1, "listed", None, "One"),
        (2, "reclassified", "Banks", "Power"),
        (2, "renamed", "One", "Two"),
        (3, "delisted", "Two", None),
        (4, "relisted", "Two", "Three"),
    ]


def test_duplicate_symbol_is_quarantined_and_current_version_is_unchanged(warehouse):
    merge(warehouse, 1, make_company(1, "A"))
    versions_df = merge(
        warehouse,
        2,
        make_company(1, "A", "One"),
        make_company(2, "A", "Other"),
        make_company(3, None),
    )
    assert validity_periods(versions_df) == [("A", 1, None)]
    assert rows_of(warehouse.read("unkeyed_companies"), "source_company_id") == [
        (1,),
        (2,),
        (3,),
    ]


def test_stale_snapshot_does_not_modify_history(warehouse):
    merge(warehouse, 5, make_company(1, "A"))
    assert validity_periods(merge(warehouse, 4, make_company(2, "B"))) == [
        ("A", 5, None)
    ]


def test_backfill_matches_incremental_merges(spark, warehouse):
    rows = make_edge_case_feeds(seed=2)["company_lists"]
    rows.append(make_company(1, "A", sector="Mutual Fund", loaded_at=utc("2021-03-05")))
    snapshots_df = feed(spark, "company_lists", rows)
    for loaded_at in sorted({row["loaded_at"] for row in rows}):
        merged_df = merge_company_history(
            warehouse,
            deduplicate_equities(
                snapshots_df.filter(F.col("loaded_at") == timestamp_literal(loaded_at))
            ),
            loaded_at,
        )
    assert rows_of(backfill_versions(snapshots_df)) == rows_of(merged_df)


def test_lineage_links_symbols_transitively_through_shared_ids(spark):
    edges = [
        (1, "D"),
        (1, "C"),
        (2, "C"),
        (2, "B"),
        (None, "B"),
        (None, "X"),
        (2, ""),
        (3, ""),
        (3, "Y"),
        (3, None),
    ]
    lineage_df = link_symbols(
        feed(spark, "raw_companies", [make_company(*edge) for edge in edges])
    )
    assert rows_of(lineage_df) == [
        ("B", "B", 3, 2),
        ("C", "B", 3, 2),
        ("D", "B", 3, 2),
        ("X", "X", 1, 0),
        ("Y", "Y", 1, 1),
    ]
