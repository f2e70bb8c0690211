"""Rules of single sources, adoption of an old lake and combined request runs on a small made-up lake."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
from lake_fixture import small_lake

from orderlake.operators import layers
from orderlake.plans import migration, requests


def rows_of(frame):
    return Counter(map(tuple, frame.select(*layers.SILVER_COLUMNS).collect()))


def test_an_old_tree_becomes_silver_and_gold(spark, scratch):
    day = dt.datetime(2024, 1, 15, 6)
    base = {"Date": [day, day], "Order ID": ["A", "A"], "Status": [" odd ", None], "Status_Normalized": ["Delivered", None]}
    files = {
        "Flash Sale+1/2024/01": pa.table(base | {"Source": ["Flash Sale+1"] * 2, "Year": [2024, 2024], "Month": [1, 1], "Amount": [1.5, 1.5]}),
        "shop/2023/12": pa.table(base | {"Source": ["Shop", None], "Year": pa.array([2023, None], pa.int32()), "Reason cancelled": ["late", ""]}),
    }
    for place, table in files.items():
        folder = scratch + "/old/" + place
        pa.fs.LocalFileSystem().create_dir(folder)
        pq.write_table(table, f"{folder}/orders.parquet")
    expected = Counter({
        ("Flash Sale+1", 2024, 1, "Delivered", None, 1.5): 1, ("Flash Sale+1", 2024, 1, None, None, 1.5): 1,
        ("Shop", 2023, 12, "Delivered", "late", None): 1, ("shop", 2023, 12, None, "", None): 1,
    })
    for _ in range(2):
        gold = migration.migrate(spark, f"{scratch}/old", f"{scratch}/lake").collect()
        assert Counter((r.Source, r.Year, r.Month, r.Status_Normalized, r.Reason_cancelled, r.Amount) for r in gold) == expected
        assert {(r.Date, r.Order_ID) for r in gold} == {(day, "A")} and " odd " in {r.Status for r in gold}
    metrics = {(r.Source, r.Year, r.Month): r.total_orders for r in spark.read.parquet(f"{scratch}/lake/gold/monthly_metrics").collect()}
    assert metrics["All", 2023, 12] == 2 and metrics["Flash Sale+1", 2024, 1] == 2


def test_requests_run_together_and_keep_earlier_sources(spark, scratch):
    jan, text = "raw/marketplace/jan.xlsx", "raw/partner/text.xlsx"
    asked = [
        (1, "simple", ["partner", "gone", None, "partner"], None, "csv", 1),
        (2, "simple", None, [jan, jan, "raw/none.xlsx"], "parquet", 2),
        (3, "simple", ["partner"], [text], "parquet", 3),
        (4, "simple", None, [], "parquet", 4),
        (5, "layers", None, None, "parquet", 5),
        (6, "simple", ["Partner"], None, "parquet", 6),  # names are spelled exactly
    ]
    lake = small_lake(spark)
    lake.refresh_requests = spark.createDataFrame(
        [(*row[:5], dt.datetime(2024, 7, row[5])) for row in asked],
        "request_id bigint, mode string, sources array<string>, file_paths array<string>, output_format string, requested_at timestamp_ntz",
    )
    for _ in range(2):
        found = {(r.request_id, r.Source): tuple(r)[2:] for r in requests.run_requests(lake, scratch).collect()}
        assert found == {
            (1, "partner"): ("csv", "warning", 3, 1, 2, 1, 3, 1, 2),
            (1, "gone"): ("csv", "error", 0, 0, 0, 0, 0, 0, 0),
            (2, None): ("parquet", "warning", 2, 1, 1, 0, 6, 4, 2),
            (3, "partner"): ("parquet", "done", 1, 1, 0, 1, 3, 1, 2),
            (4, "marketplace"): ("parquet", "done", 1, 1, 0, 0, 6, 4, 2),
            (4, "partner"): ("parquet", "warning", 3, 1, 2, 1, 3, 1, 2),
            (4, "webstore"): ("parquet", "done", 1, 1, 0, 0, 2, 0, 2),  # its date header has another name
            (6, "Partner"): ("parquet", "error", 0, 0, 0, 0, 0, 0, 0),
        }
        every = Counter(r.Source for r in spark.read.parquet(f"{scratch}/all_sources").collect())
        assert every == {None: 4, "marketplace": 4, "partner": 1}
    problems = {(r.request_id, r.path): r.message for r in spark.read.parquet(f"{scratch}/problems").collect()}
    assert problems[2, "raw/none.xlsx"] == "File not found" and problems[3, text].startswith("More than half")
    assert [r.Order_ID for r in spark.read.option("header", True).csv(f"{scratch}/orders/csv/request_id=1").collect()] == ["P1"]
    assert {r.request_id for r in spark.read.parquet(f"{scratch}/orders/parquet").collect()} == {2, 3, 4}
