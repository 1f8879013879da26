"""Test the physical plan properties needed to handle large and skewed input."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from boursekit.brokers.positions import (
    compute_net_positions,
    stage_holdings,
    stage_latest_holdings,
)
from boursekit.brokers.storage import append_staged_holdings
from boursekit.brokers.summary import summarize_positions
from boursekit.catalog import QUERIES
from boursekit.companies.cleaning import find_unquoted_companies
from boursekit.companies.queries import read_companies
from boursekit.functions.parsing import matches_dates
from boursekit.marts import all_time, latest
from boursekit.operators.rows import join_summary
from boursekit.quotes.bars import build_daily_bars
from boursekit.quotes.cleaning import stage_quotes, type_quotes
from boursekit.quotes.history import build_history
from boursekit.quotes.storage import store_staged_quotes
from boursekit.session import materialize, new_checkpoint_path
from boursekit.sources.feeds import read_feed
from boursekit.sources.tables import PlainTable
from tests.comparison import rows_of
from tests.samples import make_date_range

PYTHON_QUERIES = {"page_table_cells", "page_symbols", "price_trend_averages"}
UNMATERIALIZED_QUERIES = [
    *sorted(PYTHON_QUERIES),
    "approx_market_quantiles",
    "broker_league_table",
    "broker_volume_coverage",
    "daily_leaders_backfill",
    "feed_schema_drift",
    "history_count_check",
    "kpi_period_movers",
    "price_band_monthly",
    "quote_continuity_check",
    "sector_daily_summary",
    "sentiment_forward_return",
    "source_schema_check",
    "stock_risk_profile",
]


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def raw_quotes(spark, tiny_dir):
    return read_feed(spark, tiny_dir, "raw_quotes")


@pytest.mark.parametrize("name", UNMATERIALIZED_QUERIES)
def test_plans_use_equi_joins_and_no_unexpected_python_udfs(
    spark, tiny_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, tiny_dir))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert ("Arrow" in plan) == (name in PYTHON_QUERIES)


def test_daily_bars_apply_window_group_limit_before_each_shuffle(raw_quotes, plan_of):
    plan = plan_of(build_daily_bars(build_history(type_quotes(raw_quotes))))
    assert (
        plan.count("Exchange")
        == len(re.findall(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan))
        == 2
    )


def test_numeric_columns_are_parsed_once(raw_quotes, plan_of):
    assert (
        plan_of(type_quotes(raw_quotes), "formatted").count("try_cast(closing_price")
        == 1
    )


def test_history_summary_scans_quotes_once_without_expand_or_subquery(
    raw_quotes, plan_of
):
    plan = plan_of(
        all_time.market_totals(all_time.company_totals(type_quotes(raw_quotes)))
    )
    assert (
        plan.count("FileScan") == 1 and "Expand" not in plan and "Subquery" not in plan
    )


def test_broker_summary_uses_two_shuffles(spark, tiny_dir, plan_of):
    staged = stage_holdings(read_feed(spark, tiny_dir, "broker_holdings"))
    assert (
        plan_of(summarize_positions(compute_net_positions(staged))).count("Exchange")
        == 2
    )


def test_latest_scrape_date_filter_is_pushed_down(spark, tiny_dir, plan_of):
    plan = plan_of(
        stage_latest_holdings(read_feed(spark, tiny_dir, "broker_holdings")),
        "formatted",
    )
    assert re.search(r"PushedFilters: .*StringContains\(scraped_at,\d{4}-", plan)


def test_date_filter_is_pushed_down_for_short_and_long_date_lists(raw_quotes, plan_of):
    one_week = make_date_range("2020-10-04", 7)
    three_years = make_date_range("2017-10-11", 1096)
    week_df, years_df = (
        raw_quotes.filter(matches_dates("as_of_date", days))
        for days in (one_week, three_years)
    )
    for df in (week_df, years_df):
        assert re.search(
            r"PushedFilters: .*LessThanOrEqual\(as_of_date,2020-10-10",
            plan_of(df, "formatted"),
        )
    assert 0 < week_df.count() == years_df.count()


def test_top_ten_avoids_global_sort(raw_quotes, plan_of):
    plan = plan_of(latest.most_traded(type_quotes(raw_quotes), "amount"))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_company_keys_are_generated_in_parallel(spark, market_dir, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert len(read_companies(spark, market_dir).inputFiles()) == 8


def test_unquoted_companies_join_does_not_force_broadcast(
    spark, tiny_dir, raw_quotes, plan_of, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert "Broadcast" not in plan_of(
        find_unquoted_companies(read_feed(spark, tiny_dir, "raw_companies"), raw_quotes)
    )


def test_writes_one_file_per_partition_unless_advisory_size_is_exceeded(
    spark, tmp_path, configure
):
    day = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 50)
    df = spark.range(0, 200_000, numPartitions=8).withColumn("day", day)
    table = PlainTable(spark, str(tmp_path / "table"), "day")
    assert len(table.replace(df).inputFiles()) == 50

    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    assert sum("/day=0/" in file for file in table.replace(df).inputFiles()) >= 4


def count_rows_per_file(df):
    return [
        count
        for _, count in rows_of(
            df.select(F.input_file_name().alias("file")).groupBy("file").count()
        )
    ]


def test_duplicate_quotes_are_staged_evenly_across_tasks(
    spark, warehouse, raw_quotes, configure
):
    configure("spark.sql.files.minPartitionNum", 8)
    staged = stage_quotes(raw_quotes)
    literals = [
        F.lit(value).cast(field.dataType).alias(field.name)
        for value, field in zip(staged.first(), staged.schema)
    ]
    duplicates = spark.range(0, 8000, numPartitions=8).select(literals)
    assert count_rows_per_file(store_staged_quotes(warehouse, duplicates)) == [1000] * 8


def test_duplicate_holdings_are_appended_evenly_across_tasks(spark, warehouse):
    duplicates = spark.range(0, 8000, numPartitions=8).selectExpr(
        "'A' AS symbol", "DATE '2021-01-03' AS scraped_date"
    )
    append_staged_holdings(warehouse, duplicates.limit(0))
    append_staged_holdings(warehouse, duplicates)
    assert count_rows_per_file(warehouse.read("broker_staged")) == [1000] * 8


def test_join_summary_uses_aqe_skew_join_for_hot_key(spark, plan_of, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    for setting in (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    ):
        configure(f"spark.sql.adaptive.{setting}", "16k")
    skewed = spark.range(0, 50_000, numPartitions=8).withColumn(
        "key", F.expr("if(id % 10 = 0, id, 1)")
    )
    joined = join_summary(skewed, skewed.groupBy("key").count(), "key")
    assert len(joined.collect()) == 50_000 and "skew=true" in plan_of(joined)


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(0, 1, numPartitions=1), "one-row").inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in file


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_checkpoint_path(SimpleNamespace(conf={}, sparkContext=context), "anything")
