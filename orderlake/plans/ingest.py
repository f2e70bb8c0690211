"""Ingest-level jobs over the raw lake: file catalog, scans and per-row cleaning steps.

Each function takes a SparkSession and the raw lake folder and returns a lazy
DataFrame. Per-file work (routing, header checks, date-format choice) runs on the
one-row-per-file catalog; per-row work joins the decoded rows to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.dates import format_name, parse_with_format, serial_to_timestamp
from orderlake.functions.status import normalize_status as status_category
from orderlake.functions.text import base_name, unicode_trim
from orderlake.operators import cleaning
from orderlake.operators.relational import join_tables as join_frames
from orderlake.settings import (
    CANONICAL_HEADERS,
    DATA_CELLS,
    ORDER_ID,
    ROLE_COLUMNS,
    ROW_NO,
    SOURCE,
    SOURCE_PATH,
    WEBSITE_ALIASES,
)
from orderlake.sources import scan
from orderlake.sources.raw import RawLake, is_website
from orderlake.sources.workbooks import (
    canonical_fields,
    catalog,
    current_versions,
    date_as_text,
    date_timestamp,
    layered_files,
    sheet_rows_of,
)

KEY = ("file_id", "sheet", "row_no")


def _lake(spark: SparkSession, raw_dir: str) -> RawLake:
    return RawLake.read(spark, raw_dir)


def _readable(lake: RawLake) -> DataFrame:
    return catalog(lake).where("readable")


def current_workbook_versions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The version of each path that the raw folder holds now, with its version count."""
    lake = _lake(spark, raw_dir)
    return current_versions(lake.workbooks).select(
        "path", "file_id", "modified_at", "size_bytes", "versions", "first_seen"
    )


def excel_scan(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows of every current readable '.xlsx' workbook, columns merged by header."""
    return scan.excel_scan(_lake(spark, raw_dir))


def folder_source_scan(spark: SparkSession, raw_dir: str, legacy: bool = False) -> DataFrame:
    """Workbooks of each non-hidden source folder."""
    return scan.folder_source_scan(_lake(spark, raw_dir), legacy)


def routed_source_scan(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Files assigned to sources by channel globs, folders and root-file prefixes."""
    return scan.routed_source_scan(_lake(spark, raw_dir))


def tolerant_excel_scan(spark: SparkSession, raw_dir: str, paths=None) -> DataFrame:
    """Manifest of a tolerant read of every current file (or the given paths): each
    path's error class and loaded row count. Fails, naming the files, when none loads."""
    lake = _lake(spark, raw_dir)
    manifest = scan.tolerant_scan(lake, paths)
    scan.require_some_loaded(manifest)
    return manifest.select("path", "error", "rows")


def parse_dates_per_file(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Text dates of every current readable file, each file read with its own format."""
    lake = _lake(spark, raw_dir)
    files = _readable(lake)
    rows = sheet_rows_of(lake, files, cells=("date_text",), text_formats=True).where(F.col("date_text").isNotNull())
    return rows.select(
        *KEY,
        format_name("_fmt").alias("format"),
        parse_with_format("date_text", "_fmt").alias("Date"),
    )


def normalize_date(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Native date cells as zoneless timestamps (layers) and calendar dates (simple mode)."""
    lake = _lake(spark, raw_dir)
    rows = sheet_rows_of(lake, _readable(lake), cells=("date_serial",)).where(
        F.col("date_serial").isNotNull()
    )
    ts = serial_to_timestamp("date_serial")
    return rows.select(*KEY, ts.alias("Date"), ts.cast("date").alias("Day"))


def _dated_rows(lake: RawLake) -> DataFrame:
    """Rows of current readable '.xlsx' files with Date as the bronze layer reads it."""
    files = _readable(lake).where(F.col("path").endswith(".xlsx"))
    rows = sheet_rows_of(lake, files, cells=("date_text", "date_serial"), text_formats=True)
    date = canonical_fields(rename=True, date=date_timestamp())["Date"]
    return cleaning.add_year_month(rows.select(*KEY, date.alias("Date")))


def add_year_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Integer Year and Month of each row's order date (null when undated)."""
    return _dated_rows(_lake(spark, raw_dir)).select(*KEY, "Year", "Month")


def valid_date_filter(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The dated rows only (Date and Year present)."""
    rows = cleaning.valid_date_filter(_dated_rows(_lake(spark, raw_dir)))
    return rows.select(*KEY, "Year", "Month")


def clean_strings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Order id, status and reason cells with outer Unicode white space stripped."""
    lake = _lake(spark, raw_dir)
    rows = sheet_rows_of(lake, _readable(lake), cells=("order_ref", "status", "reason"))
    return cleaning.clean_strings(
        rows.select(*KEY, "order_ref", "status", "reason"), ["order_ref", "status", "reason"]
    )


def normalize_status(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each distinct raw status with its category under the three trimming orders."""
    lake = _lake(spark, raw_dir)
    statuses = lake.sheet_rows.select("status").where(F.col("status").isNotNull()).distinct()
    return statuses.select(
        "status",
        status_category("status", "trim_first").alias("trim_first"),
        status_category("status", "map_first").alias("map_first"),
        status_category("status", "no_trim").alias("no_trim"),
    ).orderBy("status")


def drop_empty_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows with at least one data cell ('' counts), by identity."""
    lake = _lake(spark, raw_dir)
    rows = sheet_rows_of(lake, _readable(lake), cells=DATA_CELLS)
    return cleaning.drop_empty_rows(rows, DATA_CELLS).select(*KEY)


def drop_test_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Marketplace rows that are not test orders, with the order id as written."""
    lake = _lake(spark, raw_dir)
    files = layered_files(lake).where(F.col("profile") == "marketplace")
    rows = sheet_rows_of(lake, files, cells=("order_ref",))
    rows = rows.select(
        *KEY, F.when(F.array_contains("header", "Order ID"), F.col("order_ref")).alias(ORDER_ID),
        F.col("profile"),
    )
    return cleaning.drop_test_orders(rows, F.col("profile")).select(*KEY, ORDER_ID)


def file_lineage(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every decoded row tagged with its workbook's base name."""
    lake = _lake(spark, raw_dir)
    names = lake.workbooks.select("file_id", base_name("path").alias("_source_file"))
    rows = lake.sheet_rows.select(*KEY).distinct()
    return rows.join(names, "file_id", "left").select(*KEY, "_source_file")


def stamp_source(spark: SparkSession, raw_dir: str, overwrite: bool = True) -> DataFrame:
    """Scanned rows of the source-folder workbooks with their routed Source."""
    lake = _lake(spark, raw_dir)
    routes = scan.folder_source_scan(lake).withColumnRenamed(SOURCE, "_routed")
    rows = scan.excel_scan(lake).join(
        routes.withColumnRenamed("path", SOURCE_PATH), SOURCE_PATH
    )
    return cleaning.stamp_source(rows, F.col("_routed"), overwrite).select(SOURCE_PATH, ROW_NO, SOURCE)


def _renamed(files: DataFrame) -> DataFrame:
    return files.withColumn(
        "renamed", cleaning.renamed_header(F.col("header"), is_website(F.col("profile")))
    )


def rename_columns(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each source-folder workbook's header after its channel's renames."""
    lake = _lake(spark, raw_dir)
    return _renamed(layered_files(lake)).select("path", F.col("renamed").alias("header"))


def standard_columns(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each workbook's stored column list in standard order, internal names removed."""
    lake = _lake(spark, raw_dir)
    files = _renamed(layered_files(lake))
    bronze = F.concat(
        F.col("renamed"),
        F.array(F.lit("Source"), F.lit("_source_file"), F.lit("Year"), F.lit("Month")),
        F.when(F.array_contains("renamed", "Status"), F.array(F.lit("Status_Normalized")))
        .otherwise(F.array().cast("array<string>")),
    )
    return files.select("path", cleaning.standard_column_list(bronze).alias("columns"))


def required_columns(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per source, the required columns its table lacks and gets as nulls. A source whose workbooks
    are all unreadable has an empty table of dates, Source and period."""
    lake = _lake(spark, raw_dir)
    files = _renamed(layered_files(lake))
    optional = ["Order ID", "Status", "Reason cancelled"]
    names = (
        files.select(SOURCE, F.explode("renamed").alias("name"))
        .where(F.col("name").isin(optional))
        .distinct()
        .groupBy(SOURCE)
        .agg(F.collect_set("name").alias("present"))
    )
    sources = layered_files(lake, readable_only=False).select(SOURCE).distinct().join(names, SOURCE, "left")
    present = F.coalesce(F.col("present"), F.array().cast("array<string>"))
    have = F.concat(
        F.array(*[F.lit(c) for c in ("Date", "Source", "Year", "Month")]),
        present,
        F.when(F.array_contains(present, "Status"), F.array(F.lit("Status_Normalized")))
        .otherwise(F.array().cast("array<string>")),
    )
    required = F.array(*[F.lit(c) for c in ("Date", "Source", "Order ID", "Status", "Status_Normalized", "Year", "Month")])
    return sources.select(SOURCE, F.array_sort(F.array_except(required, have)).alias("added")).orderBy(SOURCE)


def source_rules(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows kept by each source's rule profile (website renames, marketplace test-order
    filter), with the order id as written under the (renamed) header."""
    lake = _lake(spark, raw_dir)
    files = layered_files(lake)
    rows = sheet_rows_of(lake, files, cells=("order_ref",))
    order_id = canonical_fields(rename=True, date=None)[ORDER_ID]
    rows = rows.select(
        F.col("path").alias(SOURCE_PATH), F.col("row_no").alias(ROW_NO), SOURCE,
        order_id.alias(ORDER_ID), "profile",
    )
    return cleaning.drop_test_orders(rows, F.col("profile")).drop("profile")


def header_names(lake: RawLake) -> list[str]:
    """Distinct header names of the current readable workbooks that carry a known role, in any padding."""
    known = unicode_trim(F.col("h")).isin([*ROLE_COLUMNS, *WEBSITE_ALIASES])
    names = catalog(lake).where("readable").select(F.explode("header").alias("h")).where(known).distinct()
    return sorted(r.h for r in names.collect())


def _role_of(name: str) -> str | None:
    stripped = name.strip()
    canonical = WEBSITE_ALIASES.get(stripped, stripped)
    return ROLE_COLUMNS.get(canonical)


def union_sources(spark: SparkSession, raw_dir: str) -> DataFrame:
    """All workbooks' rows stacked by header name: each file contributes the columns its
    header names and is null in the others (union all by name, no de-duplication).

    Equivalent to `relational.union_sources` over one table per file, but planned as a
    single scan: the header names are file metadata, so each column is the cell of its
    role where the file's header carries that exact name."""
    lake = _lake(spark, raw_dir)
    names = [n for n in header_names(lake) if _role_of(n)]
    roles = {_role_of(n) for n in names}
    cells = sorted({
        c for r in roles for c in (("date_text", "date_serial") if r == "date" else (r,))
    })
    rows = sheet_rows_of(lake, _readable(lake), cells=cells)
    cols = {
        n: F.when(
            F.array_contains("header", F.lit(n)),
            date_as_text() if _role_of(n) == "date" else F.col(_role_of(n)),
        )
        for n in names
    }
    first = ["Province", "Note", "Tracking"]
    for f in first:
        cols.setdefault(f, F.lit(None).cast("string"))
    rest = [n for n in names if n not in first]
    return rows.select(
        F.col("path").alias(SOURCE_PATH), F.col("row_no").alias(ROW_NO),
        *[cols[n].alias(n) for n in first + rest],
    )


def join_tables(spark: SparkSession, raw_dir: str, how: str = "left") -> DataFrame:
    """Current workbooks joined to their decoded row counts on file_id."""
    lake = _lake(spark, raw_dir)
    left = current_versions(lake.workbooks).select("file_id", "path")
    right = (
        lake.sheet_rows.select("file_id", "sheet", "row_no").distinct()
        .groupBy("file_id").agg(F.count(F.lit(1)).alias("rows"))
    )
    return join_frames(left, right, ["file_id"], how)


def header_drift_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per source, each header name its workbooks use and in how many files."""
    lake = _lake(spark, raw_dir)
    files = layered_files(lake)
    per_file = files.select(
        SOURCE, "path", "profile", F.explode(F.array_distinct("header")).alias("header")
    )
    website = is_website(F.col("profile"))
    renamed = F.coalesce(
        F.when(website, F.try_element_at(
            F.create_map(*[F.lit(x) for kv in WEBSITE_ALIASES.items() for x in kv]), F.col("header")
        )),
        F.col("header"),
    )
    counts = per_file.groupBy(SOURCE, "header").agg(
        F.count(F.lit(1)).alias("files"),
        F.bool_or(renamed.isin(list(CANONICAL_HEADERS))).alias("canonical"),
    )
    totals = files.groupBy(SOURCE).agg(F.count(F.lit(1)).alias("source_files"))
    return counts.join(totals, SOURCE).select(
        SOURCE, "header", "files", "source_files", "canonical"
    ).orderBy(SOURCE, "header")
