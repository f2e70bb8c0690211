"""Each ingest step and stored view against values worked out by hand for the small made-up lake."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from lake_fixture import CANON, WEB, small_lake

from orderlake.plans import analytics, dashboard, ingest, quality, writes

JAN, FEB, TEXT = "raw/marketplace/jan.xlsx", "raw/webstore/feb.xlsx", "raw/partner/text.xlsx"
HIDDEN, ROOT_FILE = "raw/.hidden/x.xlsx", "raw/Partner Jan.xlsx"
DAY = "2024-01-15 00:00:00"
SCANNED = {
    (JAN, 1, DAY, "A1", " Completed ", None, 10.0), (JAN, 2, DAY, " TEST9", "Cancelled", "Changed mind", 5.0),
    (JAN, 3, DAY, None, "Done", None, None), (JAN, 4, DAY, "test3", "Cancel", " Too slow ", -5.0),
    (JAN, 5, None, "A5", "Delivered", None, 1.0), (JAN, 6, None, None, None, None, None),
    (FEB, 1, None, None, None, None, None), (FEB, 2, None, None, None, None, None),
    (TEXT, 1, "01/31/24", "P1", "Returned", None, 3.0), (TEXT, 2, "31/01/24", "P2", "Failed", None, 2.0),
    (TEXT, 3, "n/a", "P3", "Delivered", None, 4.0),
    (HIDDEN, 1, DAY, "H1", "Delivered", None, 1.0), (ROOT_FILE, 1, DAY, "R1", "Delivered", None, 1.0),
}
ROUTED = {JAN: "marketplace", FEB: "webstore", TEXT: "partner"}
IDS = {JAN: (2, "Orders"), FEB: (3, "Sheet1"), TEXT: (4, "Orders"), HIDDEN: (6, "Orders"), ROOT_FILE: (7, "Orders")}


@pytest.fixture(scope="module")
def raw_dir(spark, tmp_path_factory) -> str:
    """The small lake as stored tables, with a folder whose only workbook can't be read."""
    folder, lake = str(tmp_path_factory.mktemp("lake")), small_lake(spark)
    locked = [(30, "raw/locked/a.xlsx", 9, dt.datetime(2024, 6, 1), "d0cf11e0", None, None)]
    lake.workbooks.union(spark.createDataFrame(locked, lake.workbooks.schema)).write.parquet(f"{folder}/workbooks.parquet")
    lake.sheet_rows.write.parquet(f"{folder}/sheet_rows.parquet")
    lake.channels_frame.write.parquet(f"{folder}/channels.parquet")
    spark.createDataFrame([], "request_id bigint, mode string").write.parquet(f"{folder}/refresh_requests.parquet")
    return folder


def listed(frame):
    """The rows, each of which must occur once."""
    rows = [tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in frame.collect()]
    assert len(set(rows)) == len(rows)
    return set(rows)


def test_scanned_rows_survive_a_flat_write(spark, raw_dir):
    assert listed(ingest.excel_scan(spark, raw_dir)) == SCANNED
    assert listed(writes.flat_write(spark, raw_dir)) == SCANNED


def test_lineage_source_and_blank_rows(spark, raw_dir):
    of_rows = {(*IDS[path], n): path.rsplit("/", 1)[1] for path, n, *_ in SCANNED}
    of_rows |= {(1, "Orders", 1): "jan.xlsx", (2, "Summary", 1): "jan.xlsx"}  # a replaced version and a second sheet
    assert listed(ingest.file_lineage(spark, raw_dir)) == {(*key, name) for key, name in of_rows.items()}
    assert listed(ingest.stamp_source(spark, raw_dir)) == {(r[0], r[1], ROUTED[r[0]]) for r in SCANNED if r[0] in ROUTED}
    assert listed(ingest.drop_empty_rows(spark, raw_dir)) == {(*IDS[r[0]], r[1]) for r in SCANNED} - {(2, "Orders", 6)}


def test_headers_and_columns_of_each_workbook(spark, raw_dir):
    canonical, empty = tuple(CANON), "raw/partner/empty.xlsx"
    assert listed(ingest.rename_columns(spark, raw_dir)) == {(JAN, canonical), (TEXT, canonical), (empty, canonical), (FEB, canonical[:4])}
    standard = ("Date", "Source", "Order ID", "Status", "Status_Normalized", "Reason cancelled", "Year", "Month")
    assert listed(ingest.standard_columns(spark, raw_dir)) == {(path, (*standard, "Amount")) for path in (JAN, TEXT, empty)} | {(FEB, standard)}
    assert listed(ingest.required_columns(spark, raw_dir)) == {
        ("marketplace", ()), ("partner", ()), ("webstore", ()), ("locked", ("Order ID", "Status", "Status_Normalized")),
    }


def test_union_has_a_column_for_every_header_name(spark, raw_dir):
    rows = {(r._source_path, r._row_no): r.asDict() for r in ingest.union_sources(spark, raw_dir).collect()}
    assert rows.keys() == {r[:2] for r in SCANNED}
    for path, n, date, order, status, reason, amount in SCANNED:
        assert [rows[path, n][name] for name in CANON] == [date, order, status, reason, amount]
    assert [rows[FEB, 1][name] for name in WEB] == ["2024-02-10 06:00:00", "W1", "Cancelled", ""]
    assert {rows[JAN, 1][name] for name in (*WEB, "Province", "Note", "Tracking")} == {None}


def test_metric_views(spark, raw_dir):
    total = (2024, 2, 2, 0, 1, 0, 0, 0.0, 50.0)
    assert listed(analytics.source_period_slice(spark, raw_dir)) == {("All", *total)}
    assert listed(analytics.source_period_slice(spark, raw_dir, "partner")) == {("partner", 2024, 1, 1, 0, 0, 1, 0, 0.0, 0.0)}
    assert analytics.source_period_slice(spark, raw_dir, "partner", (2024, 2)).isEmpty()
    assert [r.Source for r in analytics.source_list(spark, raw_dir).collect()] == ["marketplace", "partner", "webstore"]
    assert listed(analytics.period_calendar(spark, raw_dir)) == {(2024, (1, 2), 1, 2)}
    assert listed(analytics.period_calendar(spark, raw_dir, "webstore")) == {(2024, (2,), 2, 2)}
    assert listed(analytics.source_scorecard(spark, raw_dir)) == {
        ("marketplace", None, None, None), ("partner", None, None, None), ("webstore", 2, 0.0, 50.0),
    }


def test_rows_kept_by_each_layer(spark, raw_dir):
    found = listed(quality.layer_row_counts(spark, raw_dir))
    assert found == {
        ("bronze", "marketplace", 6), ("bronze", "partner", 3), ("bronze", "webstore", 2), ("bronze", "locked", 0),
        ("silver", "marketplace", 2), ("silver", "partner", 1), ("silver", "webstore", 2), ("silver", "locked", 0), ("gold", "All", 5),
    }


def test_sorted_orders_and_the_dashboard_document(spark, raw_dir):
    orders = writes.sort_by_date(spark, raw_dir).collect()
    assert [r.Date for r in orders] == sorted(r.Date for r in orders)
    assert {r.Order_ID for r in orders} == {"A1", "test3", "P1", "W1", "W2"} and len(orders) == 5
    (text,), = dashboard.dashboard_json_export(spark, raw_dir).collect()
    document = json.loads(text)
    assert document["sources"] == ["marketplace", "partner", "webstore"]
    assert [(m["Year"], m["Month"], m["total_orders"], m["cancelled"]) for m in document["monthly"]] == [(2024, 1, 3, 1), (2024, 2, 2, 1)]
    assert [(r["Month"], r["Reason_cancelled"], r["count"]) for r in document["reasons"]] == [(1, "Too slow", 1), (2, "", 1)]
    rates = {(m["Source"], m["Month"]): (m["delivery_rate"], m["cancel_rate"]) for m in document["metrics"]}
    assert rates["All", 1] == (33.3, 33.3) and rates["marketplace", 1] == (50.0, 50.0) and len(rates) == 5
