"""Source routing by globs, unclaimed folders and root-file prefixes (made-up listing)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from orderlake.sources.raw import RawLake
from orderlake.sources.scan import folder_source_scan, glob_regex, routed_source_scan

T = dt.datetime(2024, 1, 1)
CHANNELS = [
    (1, "marketplace", "marketplace", "Marketplace*.xlsx", "Marketplace", T, True),
    (2, "outlet", "generic", "outlet/*.xlsx", "Outlet", T, True),
    (3, "social_shop", "generic", None, None, T, True),
    (4, "b2b_portal", "generic", None, "B2B Portal", T, False),
]
PATHS = [
    "raw/Marketplace 2020.xlsx",
    "raw/marketplace/a.xlsx",
    "raw/outlet/o.xlsx",
    "raw/social_shop/s.xlsx",
    "raw/social_shop/readme.txt",
    "raw/.archive/h.xlsx",
    "raw/Wholesale Apr.xlsx",
    "raw/Outlet Jul.xlsx",
    "raw/Social_Shop Mar.xlsx",
    "raw/b2b_portal/x.xls",
    "raw/misc.txt",
]


def _lake(spark) -> RawLake:
    workbooks = spark.createDataFrame(
        [(i, p, 1, T, "504b0304", ["Orders"], ["Date"]) for i, p in enumerate(PATHS)],
        "file_id bigint, path string, size_bytes bigint, modified_at timestamp_ntz, magic string, "
        "sheet_names array<string>, header array<string>",
    )
    channels = spark.createDataFrame(
        CHANNELS,
        "channel_id bigint, folder string, profile string, file_glob string, display_name string, "
        "declared_at timestamp_ntz, active boolean",
    )
    rows = spark.createDataFrame([], "file_id bigint, sheet string, row_no int").withColumn("x", F.lit(None))
    return RawLake(spark=spark, workbooks=workbooks, sheet_rows=rows, channels_frame=channels)


def test_glob_does_not_cross_folders():
    import re

    rx = glob_regex("Marketplace*.xlsx")
    assert re.match(rx, "Marketplace 2020.xlsx") and not re.match(rx, "Marketplace/x.xlsx")


def test_routing_tiers(spark):
    got = sorted(map(tuple, routed_source_scan(_lake(spark)).collect()))
    assert got == sorted([
        ("raw/Marketplace 2020.xlsx", "Marketplace"),
        ("raw/outlet/o.xlsx", "Outlet"),
        ("raw/social_shop/s.xlsx", "Social_Shop"),
        ("raw/.archive/h.xlsx", ".Archive"),
        ("raw/Wholesale Apr.xlsx", "Wholesale"),
        ("raw/b2b_portal/x.xls", "B2B_Portal"),
    ])


def test_folder_scan_legacy_names(spark):
    got = sorted(map(tuple, folder_source_scan(_lake(spark), legacy=True).collect()))
    assert got == [
        ("raw/marketplace/a.xlsx", "Marketplace"),
        ("raw/outlet/o.xlsx", "Outlet"),
        ("raw/social_shop/s.xlsx", "Social_Shop"),
    ]
