"""Incremental ingest over several micro-batches and a restart, on the made-up lake."""

from __future__ import annotations

from lake_fixture import small_lake
from pyspark.sql import functions as F

from orderlake.operators import layers, metrics
from orderlake.streaming.ingest import run_ingest, streaming_monthly_metrics, workbook_stream


def _sorted(df):
    return sorted(map(tuple, df.select("Source", "Order_ID", "Status_Normalized", "Year", "Month").collect()),
                  key=lambda t: tuple(str(x) for x in t))


def test_versions_arriving_in_batches_match_the_batch_layers(spark, scratch):
    lake = small_lake(spark)
    listing = f"{scratch}/listing"
    # The newer export of the marketplace workbook (file 2) arrives after the older one.
    lake.workbooks.where(F.col("file_id") != 2).write.parquet(f"{listing}/part-1")
    root = f"{scratch}/ingest"
    stream = workbook_stream(spark, f"{listing}/*", max_files_per_trigger=1)
    sink = run_ingest(lake, stream, root)
    first = {r.Order_ID for r in sink.current_rows(spark).collect()}
    assert "OLD1" in first and "A1" not in first

    lake.workbooks.where(F.col("file_id") == 2).write.parquet(f"{listing}/part-2")
    sink = run_ingest(lake, workbook_stream(spark, f"{listing}/*", max_files_per_trigger=1), root)
    expected = layers.orders(lake)
    assert _sorted(sink.current_rows(spark)) == _sorted(expected)

    # A restart over the same checkpoint replays nothing and changes nothing.
    again = run_ingest(lake, workbook_stream(spark, f"{listing}/*", max_files_per_trigger=1), root)
    assert _sorted(again.current_rows(spark)) == _sorted(expected)

    live = sorted(map(tuple, sink.current_metrics(spark).select("Source", "Year", "Month", "total_orders").collect()))
    batch = sorted(map(tuple, metrics.monthly_by_source(expected).select("Source", "Year", "Month", "total_orders").collect()))
    assert live == batch


def test_a_listing_of_several_files_is_streamed_whole(spark, scratch):
    lake = small_lake(spark)
    requests = spark.createDataFrame([], "request_id bigint")
    tables = {"workbooks": lake.workbooks.repartition(3), "sheet_rows": lake.sheet_rows, "channels": lake.channels_frame, "refresh_requests": requests}
    for name, table in tables.items():
        table.write.parquet(f"{scratch}/{name}.parquet")
    found = {(r.Source, r.Year, r.Month): r.total_orders for r in streaming_monthly_metrics(spark, scratch).collect()}
    expected = {(r.Source, r.Year, r.Month): r.total_orders for r in metrics.monthly_by_source(layers.orders(lake)).collect()}
    assert found == expected and found
