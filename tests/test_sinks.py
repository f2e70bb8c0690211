"""Round trips of the sinks and the stored layers, on the small made-up lake."""

from __future__ import annotations

import datetime as dt
from pyspark import TaskContext
from pyspark.sql import functions as F

from orderlake.operators import layers
from orderlake.sinks.writers import partitioned_csv_write, partitioned_parquet_write, per_source_write


def test_partitioned_parquet_replaces_only_present_partitions(spark, scratch):
    rows = spark.createDataFrame(
        [(2024, 1, "a"), (2024, 2, "b"), (None, 3, "undated")], "Year int, Month int, v string"
    )
    out = f"{scratch}/p"
    assert partitioned_parquet_write(rows, out) == 2
    assert partitioned_parquet_write(spark.createDataFrame([(2024, 2, "b2")], "Year int, Month int, v string"), out) == 1
    got = sorted((r.Year, r.Month, r.v) for r in spark.read.parquet(out).collect())
    assert got == [(2024, 1, "a"), (2024, 2, "b2")]
    partitioned_parquet_write(spark.createDataFrame([(2024, 2, "b2")], "Year int, Month int, v string"), out)
    assert spark.read.parquet(out).count() == 2


def test_csv_keeps_outer_spaces_and_formats_timestamps(spark, scratch):
    rows = spark.createDataFrame(
        [(dt.datetime(2024, 1, 2, 3, 4, 5, 500000), " padded ", 2024, 1), (dt.datetime(2024, 1, 3), "x", 2024, 1)],
        "Date timestamp_ntz, v string, Year int, Month int",
    )
    out = f"{scratch}/c"
    assert partitioned_csv_write(rows, out) == 2
    back = spark.read.option("header", True).option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False).schema("Date string, v string, Year int, Month int").csv(out)
    assert sorted((r.Date, r.v) for r in back.collect()) == [
        ("2024-01-02 03:04:05.5", " padded "), ("2024-01-03 00:00:00", "x")]


def test_per_source_write_publishes_slugs_and_all(spark, scratch):
    rows = spark.createDataFrame([("Web Shop", 2024, 1), ("web shop", 2024, 1), ("b", 2024, 2)], "Source string, Year int, Month int")
    per_source_write(rows, f"{scratch}/s")
    back = spark.read.parquet(f"{scratch}/s")
    counts = {r.dataset: r["count"] for r in back.groupBy("dataset").count().collect()}
    assert counts == {"web_shop": 2, "b": 1, "all_sources": 3}


def test_publishing_per_source_computes_the_rows_once(spark, scratch):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    rows = spark.createDataFrame([("web shop", 2024, 1), ("outlet", 2024, 2)], "Source string, Year int, Month int").coalesce(1)
    per_source_write(rows.mapInArrow(count, rows.schema), f"{scratch}/once")
    assert seen.value == 2
    assert sorted(r.dataset for r in spark.read.parquet(f"{scratch}/once").collect()) == ["all_sources", "all_sources", "outlet", "web_shop"]


def test_clustered_rows_are_written_without_a_sort(spark, scratch):
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)

    def open_files(batches):
        for batch in batches:
            yield batch.assign(v=TaskContext.get().getLocalProperty(setting))

    # More months than a task may keep open, and each comes back after the others.
    rows = spark.range(0, 400, 1, 1).selectExpr("cast(id % 100 as int) as Year", "1 as Month", "'' as v")
    rows = rows.mapInPandas(open_files, rows.schema)
    assert partitioned_parquet_write(rows, f"{scratch}/together", together=True) == 400
    found = spark.read.parquet(f"{scratch}/together")
    assert [r.v for r in found.select(F.col("v").cast("int")).distinct().collect()] == [64]
    assert found.groupBy("Year").count().where("count = 4").count() == 100
    assert spark.conf.get(setting) == before
