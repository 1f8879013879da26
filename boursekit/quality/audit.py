"""Load audit: the last finished run and post-load metrics for the quote layers."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boursekit.functions.parsing import parse
from boursekit.operators.ranking import top_k_per_key
from boursekit.operators.rows import filter_to_latest
from boursekit.schemas import DATE, STRING, LONG, make_schema
from boursekit.session import run_concurrently
from boursekit.sources.warehouse import Warehouse

# The nightly job's name in the scheduler log, terminal run states, and the fallback status if no run finished.
DAILY_WORKFLOW = "master_workflow"
FINISHED_STATES = ("success", "failed")
UNKNOWN_RUN = "UNKNOWN"

NIGHTLY_AUDIT_SCHEMA = make_schema(
    night=DATE,
    raw_rows=LONG,
    staged_symbols=LONG,
    live_date=DATE,
    live_rows=LONG,
    history_rows=LONG,
    published_rows=LONG,
    versions=LONG,
    open_versions=LONG,
    dimension_rows=LONG,
)


def get_last_finished_runs(runs: DataFrame, lookback: int = 10) -> DataFrame:
    """Return each workflow's latest finished run among its `lookback` most recent runs.

    Runs without an end date rank as the most recent.
    """
    recent_runs = top_k_per_key(
        runs,
        ["workflow"],
        [F.desc_nulls_first("end_date"), F.asc("dag_run_id")],
        lookback,
    )
    finished_rank = F.when(F.col("state").isin(*FINISHED_STATES), F.col("rank"))
    last_finished = recent_runs.groupBy("workflow").agg(
        F.min_by(
            F.struct("dag_run_id", "start_date", "end_date", "state"), finished_rank
        ).alias("run")
    )
    return last_finished.select(
        "workflow",
        F.col("run.dag_run_id").alias("run_id"),
        F.col("run.start_date").alias("start_at"),
        F.col("run.end_date").alias("end_at"),
        F.coalesce("run.state", F.lit(UNKNOWN_RUN)).alias("status"),
    )


def build_audit_row(
    runs: DataFrame, staged: DataFrame, live: DataFrame, workflow: str = DAILY_WORKFLOW
) -> DataFrame:
    """Return one row with the last finished run of `workflow` and each quote layer's latest date and row count.

    The staging count is the number of distinct symbols on its latest date, including null.
    """
    last_run = get_last_finished_runs(runs.filter(F.col("workflow") == workflow))
    staged_symbols = staged.select(
        "stock_symbol", parse("trade_date", DATE).alias("staged_date")
    )
    inputs = [
        last_run,
        filter_to_latest(staged_symbols, "staged_date")
        .distinct()
        .select("staged_date"),
        live.select(
            F.col("trade_date").alias("live_date"), F.lit(True).alias("is_live")
        ),
    ]
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), inputs
    )
    return combined.agg(
        F.max("run_id").alias("run_id"),
        F.max("start_at").alias("started_at"),
        F.max("end_at").alias("end_at"),
        F.count("staged_date").alias("latest_staging_liveshare_row_count"),
        F.count("is_live").alias("latest_intermediate_liveshare_row_count"),
        F.max("staged_date").alias("current_staging_trade_date"),
        F.max("live_date").alias("current_intermediate_trade_date"),
        F.coalesce(F.max("status"), F.lit(UNKNOWN_RUN)).alias("status"),
    )


def night_row(warehouse: Warehouse, run_date: date) -> DataFrame:
    """Return one `NIGHTLY_AUDIT_SCHEMA` row of table metrics after the nightly run for `run_date`."""
    row_count = F.count("*")
    quote_schema = make_schema(trade_date=DATE, stock_date_key=STRING)
    metrics = [
        warehouse.read("raw_quotes").agg(row_count),
        warehouse.table("quotes_staged")
        .read_latest()
        .select("stock_symbol")
        .distinct()
        .agg(row_count),
        warehouse.read("live_quotes").agg(F.max("trade_date"), row_count),
        *[
            warehouse.table(name).read(quote_schema).agg(row_count)
            for name in ("quote_history_backfill", "live_share")
        ],
        warehouse.read("company_snapshot_merge").agg(
            row_count, F.count_if(F.isnull("valid_to"))
        ),
        warehouse.read("dim_company").agg(row_count),
    ]
    results = run_concurrently(warehouse.spark, *[metric.first for metric in metrics])
    values = zip(
        [run_date, *(value for result in results for value in result)],
        NIGHTLY_AUDIT_SCHEMA,
    )
    one_row = warehouse.spark.range(0, 1, numPartitions=1)
    return one_row.select(
        [F.lit(value).cast(field.dataType).alias(field.name) for value, field in values]
    )
