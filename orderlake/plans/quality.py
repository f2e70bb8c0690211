"""Data-quality reports of the layered runs: what each layer kept, what it dropped and
how late orders arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import layers
from orderlake.plans.medallion import LakePaths
from orderlake.settings import ALL_SOURCES, MONTH, SOURCE, YEAR
from orderlake.sinks.writers import flat_write
from orderlake.sources.raw import RawLake
from orderlake.sources.workbooks import current_versions, layered_files
from orderlake.storage import run_folder

LATE_AFTER_DAYS = 30


def layer_row_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows per source in bronze (before undated rows are dropped) and silver, and the
    gold total, from one pass over the bronze rows."""
    lake = RawLake.read(spark, raw_dir)
    bronze = layers.bronze_rows(lake, keep_undated=True, extras=())
    kept = layers.reject_reason(lake).isNull()
    per_source = bronze.groupBy(SOURCE).agg(
        F.count(F.lit(1)).alias("bronze"), F.count_if(kept).alias("silver")
    )
    sources = layered_files(lake, readable_only=False).select(SOURCE).distinct()
    counts = sources.join(per_source, SOURCE, "left").select(
        SOURCE,
        F.coalesce("bronze", F.lit(0)).alias("bronze"),
        F.coalesce("silver", F.lit(0)).alias("silver"),
    )
    long = counts.select(
        SOURCE,
        F.inline(F.array(
            F.struct(F.lit("bronze").alias("layer"), F.col("bronze").alias("rows")),
            F.struct(F.lit("silver").alias("layer"), F.col("silver").alias("rows")),
        )),
    )
    gold = counts.agg(F.coalesce(F.sum("silver"), F.lit(0)).alias("rows")).select(
        F.lit("gold").alias("layer"), F.lit(ALL_SOURCES).alias(SOURCE), "rows"
    )
    return long.select("layer", SOURCE, "rows").unionByName(gold).orderBy("layer", SOURCE)


def silver_rejects(spark: SparkSession, raw_dir: str, root: str | None = None) -> DataFrame:
    """Every decoded row of the source folders that bronze or silver drops, and why.

    The table is written beside the silver layer of the lake at `root` and replaces the earlier
    one, so that no row stays which the layers would keep now."""
    lake = RawLake.read(spark, raw_dir)
    bronze = layers.bronze_rows(lake, keep_undated=True, extras=())
    reason = layers.reject_reason(lake)
    rejects = bronze.where(reason.isNotNull()).select(
        F.col("_file_id").alias("file_id"), F.col("_sheet").alias("sheet"),
        F.col("_row_no").alias("row_no"), SOURCE, reason.alias("reason"),
    )
    path = LakePaths(root or run_folder(spark, "rejects")).silver_rejects
    flat_write(rejects, path)
    return spark.read.schema(rejects.schema).parquet(path)


def late_orders_report(spark: SparkSession, raw_dir: str, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per source-month: rows, rows whose workbook arrived more than `late_after_days`
    after the month closed, and the largest delay in whole days (0 if none was late).
    Arrival is the modification time of the row's current workbook version."""
    lake = RawLake.read(spark, raw_dir)
    # A workbook's orders of one month are equally late, so they are counted before the join.
    counts = layers.orders(lake, keep_lineage=True).groupBy("_source_path", SOURCE, YEAR, MONTH).agg(F.count(F.lit(1)).alias("orders"))
    arrivals = current_versions(lake.workbooks).select(
        F.col("path").alias("_source_path"), F.col("modified_at").alias("_arrival")
    )
    rows = counts.join(arrivals, "_source_path")
    month_end = F.make_timestamp_ntz(YEAR, MONTH, F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    month_end = F.timestamp_add("MONTH", F.lit(1), month_end)
    delay = F.col("_arrival") - month_end  # of zoneless times, so no clock change counts
    return (
        rows.groupBy(SOURCE, YEAR, MONTH)
        .agg(
            F.sum("orders").alias("rows"),
            F.sum(F.when(delay > F.make_dt_interval(F.lit(late_after_days)), F.col("orders")).otherwise(0)).alias("late_rows"),
            F.greatest(F.extract(F.lit("DAY"), F.max(delay)), F.lit(0)).cast("long").alias("max_delay_days"),
        )
        .orderBy(SOURCE, YEAR, MONTH)
    )
