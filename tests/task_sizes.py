"""Helpers for asserting that broker jobs size their partitions by row count."""

from __future__ import annotations

import re
import uuid

import pytest

from boursekit.brokers import positions
from boursekit.operators import rows
from tests.samples import make_holding, make_page, quote, write_feeds

SYMBOLS, BROKERS = "ABCDEFGHIJKL", range(23)
NUM_TASKS = len(BROKERS)


def write_large_feeds(folder, monkeypatch) -> str:
    """Write synthetic feeds and lower the per-task row limit so the holdings fill exactly `NUM_TASKS` tasks."""
    monkeypatch.setattr(rows, "MOST_TASK_ROWS", len(SYMBOLS))
    holdings = [
        make_holding(str(broker), symbol=symbol)
        for symbol in SYMBOLS
        for broker in BROKERS
    ]
    return write_feeds(
        folder,
        broker_holdings=holdings,
        raw_quotes=map(quote, SYMBOLS),
        broker_pages=[make_page(1)],
    )


def assert_tasks_scale_with_rows(query, spark, folder, monkeypatch) -> None:
    """Assert that `query` has a stage with `NUM_TASKS` tasks, even though the data would fit in one by byte size."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        assert query(spark, write_large_feeds(folder, monkeypatch)).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = [
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    ]
    assert NUM_TASKS in {
        stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage
    }


class PositionsPlanned(Exception):
    """Raised to abort a job once the query plan for its positions has been captured."""


def assert_readers_use_bypass_shuffle(
    query, spark, folder, monkeypatch, capsys
) -> None:
    """Assert that the scan in `query` writes 200 partitions (the bypass shuffle limit), though positions need 276."""

    def explain_and_abort(scrapes_df):
        scrapes_df.explain()
        raise PositionsPlanned

    data_dir = write_large_feeds(folder, monkeypatch)
    monkeypatch.setattr(rows, "MOST_TASK_ROWS", 1)
    monkeypatch.setattr(positions, "quantities_by_side", explain_and_abort)
    with pytest.raises(PositionsPlanned):
        query(spark, data_dir)
    assert re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\)", capsys.readouterr().out
    ) == ["276", "200"]
