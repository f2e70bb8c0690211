"""Bronze, silver and gold rows and the monthly metrics on a small made-up lake."""

from __future__ import annotations

import datetime as dt
import re

from lake_fixture import small_lake

from orderlake.operators import layers, metrics
from orderlake.sources import raw
from orderlake.sources.scan import folder_source_scan, tolerant_scan
from orderlake.sources.workbooks import layered_files, sheet_rows_of


def _key(t):
    return tuple((x is None, str(x)) for x in t)


def _rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=_key)


def test_bronze_reads_current_first_sheets_with_profiles(spark):
    lake = small_lake(spark)
    bronze = layers.bronze_rows(lake, keep_undated=True)
    got = _rows(bronze, "Source", "Order_ID", "Date")
    assert got == sorted([
        ("marketplace", "A1", dt.datetime(2024, 1, 15)),
        ("marketplace", " TEST9", dt.datetime(2024, 1, 15)),
        ("marketplace", None, dt.datetime(2024, 1, 15)),
        ("marketplace", "test3", dt.datetime(2024, 1, 15)),
        ("marketplace", "A5", None),
        ("marketplace", None, None),
        ("webstore", "W1", dt.datetime(2024, 2, 10, 6)),
        ("webstore", "W2", dt.datetime(2024, 2, 10, 6)),
        ("partner", "P1", dt.datetime(2024, 1, 31)),
        ("partner", "P2", None),
        ("partner", "P3", None),
    ], key=_key)
    assert bronze.where("Date is not null").count() == 7
    assert layers.bronze_rows(lake).count() == 7


def test_silver_trims_maps_and_drops(spark):
    lake = small_lake(spark)
    silver = layers.orders(lake)
    got = _rows(silver, "Source", "Order_ID", "Status", "Status_Normalized", "Reason_cancelled")
    assert got == sorted([
        ("marketplace", "A1", "Completed", "Delivered", None),
        ("marketplace", "test3", "Cancel", "Cancelled", "Too slow"),
        ("partner", "P1", "Returned", "Returned", None),
        ("webstore", "W1", "Cancelled", "Cancelled", ""),
        ("webstore", "W2", "Pending", "Pending", None),
    ], key=_key)


def test_silver_can_map_before_trimming(spark):
    lake = small_lake(spark)
    silver = layers.silver_rows(lake, layers.bronze_rows(lake), trim_first=False)
    a1 = silver.where("Order_ID = 'A1'").first()
    assert (a1.Status, a1.Status_Normalized) == ("Completed", "Completed")


def test_metrics_and_all_rows_reconcile(spark):
    lake = small_lake(spark)
    gold = layers.orders(lake)
    by_source = {(r.Source, r.Year, r.Month): r for r in metrics.monthly_by_source(gold).collect()}
    assert by_source[("marketplace", 2024, 1)].total_orders == 2
    assert by_source[("marketplace", 2024, 1)].delivered == 1
    assert by_source[("marketplace", 2024, 1)].delivery_rate == 50.0
    assert by_source[("webstore", 2024, 2)].cancel_rate == 50.0
    with_all = metrics.metrics_with_all(gold).collect()
    jan_all = [r for r in with_all if r.Source == "All" and r.Month == 1][0]
    assert jan_all.total_orders == 3 and jan_all.returned == 1 and jan_all.delivery_rate == 33.3
    reasons = _rows(metrics.cancellation_reasons(gold), "Year", "Month", "Reason_cancelled", "count")
    assert reasons == [(2024, 1, "Too slow", 1), (2024, 2, "", 1)]


def test_folder_scan_and_tolerant_manifest(spark):
    lake = small_lake(spark)
    routed = _rows(folder_source_scan(lake), "path", "Source")
    assert ("raw/.hidden/x.xlsx", ".hidden") not in routed
    assert ("raw/partner/broken.xlsx", "partner") in routed
    manifest = {r.path: (r.error, r.rows) for r in tolerant_scan(lake, [
        "raw/partner/text.xlsx", "raw/partner/broken.xlsx", "raw/partner/empty.xlsx", "raw/partner/gone.xlsx",
    ]).collect()}
    assert manifest == {
        "raw/partner/text.xlsx": (None, 3),
        "raw/partner/broken.xlsx": ("Invalid Excel format", 0),
        "raw/partner/empty.xlsx": ("File is empty", 0),
        "raw/partner/gone.xlsx": ("File not found", 0),
    }


def test_results_do_not_depend_on_partitioning(spark):
    lake = small_lake(spark)
    base = sorted(metrics.monthly_by_source(layers.orders(lake)).collect())
    lake.sheet_rows = lake.sheet_rows.repartition(7)
    assert sorted(metrics.monthly_by_source(layers.orders(lake)).collect()) == base


def test_sheet_rows_are_shuffled_by_their_file_only(spark):
    lake = small_lake(spark)
    rows = sheet_rows_of(lake, layered_files(lake), cells=("date_text", "order_ref"), text_formats=True)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    keys = [line.split("hashpartitioning(")[1] for line in plan.splitlines() if "hashpartitioning(" in line]
    assert keys and not any("order_ref" in key for key in keys)


def test_partitions_follow_the_number_of_sheet_rows(spark, monkeypatch, capsys):
    monkeypatch.setattr(raw, "ROWS_PER_TASK", 3)
    lake = small_lake(spark)
    sheet_rows_of(lake, layered_files(lake)).explain()
    assert re.search(r"hashpartitioning\(file_id#\d+L, 6\)", capsys.readouterr().out)
