"""Simple mode, skipped workbooks, rejects and status spellings on a small made-up lake."""

from __future__ import annotations

import datetime as dt

import pytest
from lake_fixture import small_lake

from orderlake.plans import quality


@pytest.fixture()
def raw_dir(spark, scratch) -> str:
    """The small lake as stored tables, with a folder that has no workbook and one simple request."""
    lake = small_lake(spark)
    readme = [(20, "raw/docs/readme.txt", 5, dt.datetime(2024, 6, 1), "41424344", None, None)]
    lake.workbooks.union(spark.createDataFrame(readme, lake.workbooks.schema)).write.parquet(f"{scratch}/workbooks.parquet")
    lake.sheet_rows.write.parquet(f"{scratch}/sheet_rows.parquet")
    lake.channels_frame.write.parquet(f"{scratch}/channels.parquet")
    spark.createDataFrame(
        [(1, "simple", ["partner", "gone"], None, dt.datetime(2024, 7, 1))],
        "request_id bigint, mode string, sources array<string>, file_paths array<string>, requested_at timestamp_ntz",
    ).write.parquet(f"{scratch}/refresh_requests.parquet")
    return scratch


def test_rejects_are_stored_and_complete(spark, raw_dir, scratch):
    rejects = quality.silver_rejects(spark, raw_dir, root=f"{scratch}/lake")
    found = {(r.file_id, r.row_no): r.reason for r in rejects.collect()}
    assert found == {
        (2, 2): "test_order", (2, 3): "test_order", (2, 5): "no_date", (2, 6): "no_date", (4, 2): "no_date", (4, 3): "no_date",
    }
    assert spark.read.parquet(f"{scratch}/lake/silver_rejects").count() == 6
