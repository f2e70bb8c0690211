"""Physical-plan properties: no Python in the hot path, pruning and pushdown reach scans."""

from __future__ import annotations

import pytest
from lake_fixture import small_lake

from orderlake.operators import history, layers
from orderlake.plans import analytics, dashboard, quality
from orderlake.sources.raw import RawLake


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_is_jvm_only_and_prunes_columns(spark, sf001):
    plan = _plan(analytics.monthly_by_source(spark, sf001))
    assert "Python" not in plan
    scan = [line for line in plan.splitlines() if "sheet_rows.parquet" in line]
    assert scan and all("note" not in line and "sku" not in line for line in scan)
    assert "BroadcastHashJoin" in plan


def _above(plan: str, found: str) -> list[list[str]]:
    """For each scan that has `found` among its columns, the operators between it and the result."""
    path, all_paths = [], []
    for line in plan.splitlines():
        if "- " not in line[:200]:
            continue
        depth = line.index("- ")
        path = [step for step in path if step[0] < depth] + [(depth, line)]
        if "Scan" in line and found in line:
            all_paths.append([text for _, text in path[:-1]])
    return all_paths


def test_sheet_rows_are_shuffled_once_and_dates_read_once(spark, sf001):
    lake = RawLake.read(spark, sf001)
    lake.row_partitions = 300  # as for a large table
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(layers.orders(lake))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    (steps,) = _above(plan, "order_ref")
    assert sum("Exchange" in step for step in steps) == 1
    assert plan.count("timestampadd(MILLISECOND") == 1


def test_rows_of_versions_are_read_once(spark, sf001):
    assert len(_above(_plan(history.status_progression(RawLake.read(spark, sf001))), "order_ref")) == 1


def test_overlaps_come_from_stored_counts(spark):
    assert "order_ref" not in _plan(history.overlapping_workbooks(small_lake(spark)))


def test_late_orders_are_counted_before_their_arrival_is_joined(spark, sf001):
    (steps,) = _above(_plan(quality.late_orders_report(spark, sf001)), "order_ref")
    joins = [k for k, step in enumerate(steps) if "Join" in step]
    assert any("Aggregate" in step and "count(1)" in step for step in steps[joins[0] : joins[-1]])


def _written_plans(monkeypatch, module, *writers: str) -> list[str]:
    """The plans of all tables that `module` will write with these functions."""
    plans = []
    for name in writers:
        write = getattr(module, name)
        monkeypatch.setattr(module, name, lambda df, *args, write=write, **named: plans.append(_plan(df)) or write(df, *args, **named))
    return plans


@pytest.mark.parametrize("view", [dashboard.overview_dashboard, dashboard.dashboard_json_export])
def test_dashboard_reads_the_workbooks_once(spark, sf001, monkeypatch, view):
    plans = _written_plans(monkeypatch, dashboard, "stored")
    view(spark, sf001)
    assert sum("date_serial" in plan for plan in plans) == 1
