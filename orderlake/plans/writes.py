"""Sink jobs over the silver rows of a raw lake: each writes to a fresh folder below
the checkpoint root and returns what it wrote, read back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import layers
from orderlake.operators.layers import SILVER_COLUMNS
from orderlake.settings import DATE, MONTH, YEAR
from orderlake.sinks import writers
from orderlake.sources.raw import RawLake
from orderlake.sources.scan import SCAN_COLUMNS, excel_scan
from orderlake.storage import run_folder


def _silver(spark: SparkSession, raw_dir: str) -> DataFrame:
    return layers.orders(RawLake.read(spark, raw_dir)).select(*SILVER_COLUMNS)


def partitioned_parquet_write(
    spark: SparkSession, raw_dir: str, keys: Sequence[str] = (YEAR, MONTH)
) -> DataFrame:
    """Write the silver rows as Parquet partitioned by month (or `keys`) and read the
    dataset back; the key columns keep their types."""
    out = run_folder(spark, "parquet-write")
    writers.partitioned_parquet_write(_silver(spark, raw_dir), out, keys)
    stored = spark.read.schema(_silver(spark, raw_dir).schema).parquet(out)
    return stored.select(*SILVER_COLUMNS)


def partitioned_csv_write(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the silver rows as monthly CSV with a header and read them back as text
    (Year and Month from the folder names)."""
    out = run_folder(spark, "csv-write")
    writers.partitioned_csv_write(_silver(spark, raw_dir), out)
    text = ", ".join(f"`{c}` string" for c in SILVER_COLUMNS if c not in (YEAR, MONTH))
    stored = (
        spark.read.options(**writers.CSV_OPTIONS)
        .schema(f"{text}, Year int, Month int")
        .csv(out)
    )
    return stored.select(*SILVER_COLUMNS)


def flat_write(spark: SparkSession, raw_dir: str, fmt: str = "parquet") -> DataFrame:
    """Write the scanned workbook rows (undated ones included) as one flat table,
    replacing any earlier table, and read it back."""
    lake = RawLake.read(spark, raw_dir)
    out = run_folder(spark, "flat-write")
    rows = excel_scan(lake)
    writers.flat_write(rows, out, fmt)
    if fmt == "csv":
        return spark.read.options(**writers.CSV_OPTIONS).schema(rows.schema).csv(out).select(*SCAN_COLUMNS)
    return spark.read.parquet(out).select(*SCAN_COLUMNS)


def per_source_write(spark: SparkSession, raw_dir: str, partition_by_date: bool = True) -> DataFrame:
    """Publish one dataset per source slug plus all_sources, read back with `dataset`."""
    out = run_folder(spark, "per-source")
    writers.per_source_write(_silver(spark, raw_dir), out, partition_by_date)
    stored = spark.read.parquet(out)
    return stored.select("dataset", *SILVER_COLUMNS)


def sort_by_date(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The gold rows in chronological order (Year, Month, then Date)."""
    return _silver(spark, raw_dir).orderBy(YEAR, MONTH, DATE)
