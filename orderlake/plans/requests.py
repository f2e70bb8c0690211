"""Simple-mode requests run together: one pass over the workbooks that they name.

A request decides which files are read for which sources, and in which format their orders are
written. What a file holds doesn't depend on the request, so each file is read once, however many
requests name it.

Layout below the root of the runs:

- `orders/<format>/request_id=…/Source=…/Year=…/Month=…`, what each request asked for;
- `all_sources/Source=…/Year=…/Month=…`, the orders of all requests together, where each source-month
  comes from the latest request that has it;
- `report`, a row per request and source, and `problems`, the files that failed or were warned about.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.plans.simple import SIMPLE_COLUMNS, manifest, simple_rows, source_folders, workbook_name
from orderlake.settings import MONTH, SOURCE, YEAR
from orderlake.sinks.writers import flat_write, partitioned_csv_write, partitioned_parquet_write
from orderlake.sources.raw import RawLake
from orderlake.sources.workbooks import catalog
from orderlake.storage import run_folder, stored

WRITERS = {"parquet": partitioned_parquet_write, "csv": partitioned_csv_write}
REQUEST = ("request_id", "requested_at", "output_format")


def requested_files(lake: RawLake) -> DataFrame:
    """One row per simple request, source and file (path null for a source without files).

    A request names its sources exactly; without names it means every visible folder or, if it
    lists files, one source without a name. Listed files take the place of each source's folder."""
    paths = F.when(F.size("file_paths") > 0, F.array_distinct("file_paths")).alias("paths")
    requests = lake.refresh_requests.where(F.col("mode") == "simple").select(*REQUEST, "sources", paths)
    names = F.array_distinct(F.filter("sources", lambda name: name.isNotNull()))
    named = requests.where("sources is not null").select(*REQUEST, "paths", F.explode(names).alias(SOURCE))
    unnamed = requests.where("sources is null and paths is not null").select(*REQUEST, "paths", F.lit(None).cast("string").alias(SOURCE))
    folders = source_folders(lake).withColumn("everything", F.lit(True))
    whole = requests.select(*REQUEST, "paths", F.expr("sources is null and paths is null").alias("everything")).join(folders, "everything")
    runs = named.unionByName(unnamed).unionByName(whole.drop("everything"))

    inside = catalog(lake).where(F.col("folder").isNotNull() & workbook_name()).select(F.col("folder").alias(SOURCE), "path")
    listed = runs.where("paths is not null").select(*REQUEST, SOURCE, F.explode("paths").alias("path"))
    return listed.unionByName(runs.where("paths is null").drop("paths").join(inside, SOURCE, "left").select(*REQUEST, SOURCE, "path"))


def run_report(files: DataFrame) -> DataFrame:
    """Grade and counts of each request and source, from its files and what loading them gave."""
    loads = F.col("path").isNotNull() & F.col("error").isNull()
    total = lambda value: F.coalesce(F.sum(value), F.lit(0))
    counts = files.groupBy("request_id", SOURCE, "output_format").agg(
        F.count("path").alias("input_files"),
        F.count_if(loads).alias("files_loaded"),
        F.count("error").alias("errors"),
        F.count_if("warning").alias("warnings"),
        total("rows").alias("total_rows"),
        total(F.col("rows") - F.col("null_dates")).alias("saved_rows"),
        total("null_dates").alias("null_dates"),
    )
    status = F.when(F.col("files_loaded") == 0, "error").when(F.col("errors") > 0, "warning").otherwise("done")
    return counts.select("request_id", SOURCE, "output_format", status.alias("status"), *counts.columns[3:])


def run_requests(lake: RawLake, root: str) -> DataFrame:
    """Run every simple request and return the report; see the module for what is stored.

    A source that fails doesn't stop the others. Running the requests again gives the same tables."""
    requested = stored(requested_files(lake), "requested-files")
    paths = requested.where("path is not null").select(F.lit(None).cast("string").alias(SOURCE), "path").distinct()
    read = stored(manifest(lake, paths).drop(SOURCE), "read-files")
    files = requested.join(read, "path", "left")

    loaded = files.where("file_id is not null and error is null").select(*REQUEST, F.coalesce(SOURCE, F.lit("")).alias(SOURCE), "file_id")
    rows = simple_rows(lake, loaded).where("Date is not null")
    orders = stored(loaded.join(rows, "file_id").select(*REQUEST, SOURCE, *SIMPLE_COLUMNS), "requested-orders")
    keys = [SOURCE, YEAR, MONTH]
    for name, write in WRITERS.items():
        write(orders.where(F.col("output_format") == name).drop("requested_at", "output_format"), f"{root}/orders/{name}", ["request_id", *keys])
    latest = orders.groupBy(*keys).agg(F.max(F.struct("requested_at", "request_id"))["request_id"].alias("request_id"))
    newest = orders.join(latest, [*keys, "request_id"]).select(SOURCE, *SIMPLE_COLUMNS)
    partitioned_parquet_write(newest, f"{root}/all_sources", keys)

    message = F.coalesce("error", F.when(F.col("warning"), "More than half of the dates are missing or unreadable"))
    flat_write(files.select("request_id", SOURCE, "path", message.alias("message")).where("message is not null"), f"{root}/problems")
    report = run_report(files)
    flat_write(report, f"{root}/report")
    return lake.spark.read.schema(report.schema).parquet(f"{root}/report")


def simple_request_runs(spark: SparkSession, raw_dir: str, root: str | None = None) -> DataFrame:
    """Run all simple-mode requests of a raw lake and return their run report."""
    return run_requests(RawLake.read(spark, raw_dir), root or run_folder(spark, "simple-requests"))
