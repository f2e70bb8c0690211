"""Workbook catalog and row scans over the raw lake.

The catalog is the listing reduced to the version of each path the raw folder holds now,
described with where it sits (source folder, root, hidden folder), whether it can be
read, and which of the canonical headers it carries. Row scans join the decoded rows of
the chosen sheet to that catalog; the catalog is one row per file, and
adaptive execution broadcasts it where its size in bytes allows.
Repeated deliveries of a decoded row (identical copies) are removed by key.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import (
    chosen_format,
    format_fits,
    parse_with_format,
    serial_to_text,
    serial_to_timestamp,
)
from orderlake.functions.text import base_name
from orderlake.settings import (
    DATA_CELLS,
    DATE_FORMATS,
    EXTRA_HEADERS,
    ORDER_ID,
    REASON,
    ROLE_COLUMNS,
    STATUS,
    WEBSITE_ALIASES,
    ZIP_MAGIC,
)
from orderlake.sources.raw import RawLake, is_website

VERSION_COLUMNS = ("file_id", "modified_at", "size_bytes", "magic", "sheet_names", "header")
ROW_KEY = ("file_id", "sheet", "row_no")


def current_versions(workbooks: DataFrame) -> DataFrame:
    """One row per distinct path: the version with the greatest modified_at (ties: larger
    file_id), how many versions the path has had and when it was first seen.

    A partial/final hash aggregate on path: re-exports of the same path combine map-side,
    and applying the rule to any split of the versions gives the same result.
    """
    latest = F.max_by(F.struct(*VERSION_COLUMNS), F.struct("modified_at", "file_id"))
    return workbooks.groupBy("path").agg(
        latest.alias("v"),
        F.count(F.lit(1)).alias("versions"),
        F.min("modified_at").alias("first_seen"),
    ).select("path", "v.*", "versions", "first_seen")


def describe(lake: RawLake, files: DataFrame) -> DataFrame:
    """Add placement and readability to a one-row-per-file table.

    - `rel`: path below `raw/`; `folder`: the sub-folder of `raw/` for a direct child, else
      null; `name`: the base name;
    - `layered`: a workbook of a source folder (`raw/F/NAME`, F not hidden, NAME ending
      '.xlsx'), whose Source is F as written;
    - `readable`: a zip container with bytes and a decoded header;
    - `first_sheet` and the rule `profile` of its folder.
    """
    rel = F.regexp_replace("path", r"^raw/", "")
    parts = F.split(rel, "/")
    folder = F.when(F.size(parts) == 2, F.get(parts, 0))
    name = base_name("path")
    return (
        files.withColumn("rel", rel)
        .withColumn("folder", folder)
        .withColumn("name", name)
        .withColumn(
            "layered",
            F.coalesce(
                F.col("folder").isNotNull()
                & ~F.col("folder").startswith(".")
                & F.col("name").endswith(".xlsx"),
                F.lit(False),
            ),
        )
        .withColumn(
            "readable",
            F.coalesce(
                (F.col("magic") == ZIP_MAGIC)
                & (F.col("size_bytes") > 0)
                & F.col("header").isNotNull(),
                F.lit(False),
            ),
        )
        .withColumn("first_sheet", F.get("sheet_names", 0))
        .withColumn("profile", lake.profile_of(F.col("folder")))
    )


def catalog(lake: RawLake) -> DataFrame:
    """Current files of the lake, described (see `describe`)."""
    return describe(lake, current_versions(lake.workbooks))


def layered_files(lake: RawLake, readable_only: bool = True) -> DataFrame:
    """Current workbooks of the source folders with their Source (the folder name)."""
    files = catalog(lake).where("layered")
    if readable_only:
        files = files.where("readable")
    return files.withColumn("Source", F.col("folder"))


def layered_versions(lake: RawLake) -> DataFrame:
    """Every readable version of the source folders' workbooks, replaced ones included."""
    files = describe(lake, lake.workbooks).where("layered and readable")
    return files.withColumn("Source", F.col("folder"))


def has_header(name: str, website: Column | None = None) -> Column:
    """Does the file's header carry `name` (exactly), or its website alias when the
    file's profile renames headers?"""
    cond = F.array_contains("header", F.lit(name))
    if website is not None:
        aliases = [a for a, canonical in WEBSITE_ALIASES.items() if canonical == name]
        for alias in aliases:
            cond = cond | (website & F.array_contains("header", F.lit(alias)))
    return F.coalesce(cond, F.lit(False))


def sheet_rows_of(
    lake: RawLake,
    files: DataFrame,
    cells: Iterable[str] = DATA_CELLS,
    sheet: str | None = None,
    text_formats: bool = False,
) -> DataFrame:
    """Decoded rows of each file's first sheet (or of the named sheet), one per distinct
    (file_id, sheet, row_no), with the file's columns attached; with `text_formats` also the file's
    date format as `_fmt`.

    Rows and files are dealt by file_id into the same partitions, so that rows are shuffled once,
    also when there are too many files to broadcast."""
    if sheet:
        files = files.where(F.array_contains("sheet_names", F.lit(sheet)))
    side = files.join(date_formats(lake, files), "file_id", "left") if text_formats else files
    side = side.withColumn("_chosen", F.lit(sheet) if sheet else F.col("first_sheet")).repartition(lake.row_partitions, "file_id")
    # Repeated deliveries are identical in every column, so a hash `distinct` on the
    # selected cells removes them (no first()).
    rows = lake.sheet_rows.select(*ROW_KEY, *cells).repartition(lake.row_partitions, "file_id").distinct()
    # `coalesce` keeps the sheet out of the join's keys.
    return rows.join(side, "file_id").where(F.coalesce(F.col("sheet") == F.col("_chosen"), F.lit(False))).drop("_chosen")


def date_formats(lake: RawLake, files: DataFrame) -> DataFrame:
    """Per file: the index of the first text date format that fits any of its first-sheet
    text dates (-1 = ISO fallback). Files without text dates have no row.

    Fit flags are combined per sheet before anything is shuffled or joined, so that only one row per
    sheet moves, however many rows a workbook holds."""
    fits = [F.bool_or(fit).alias(f"_fit{i}") for i, fit in enumerate(format_fits("date_text"))]
    sheets = lake.sheet_rows.where(F.col("date_text").isNotNull()).groupBy("file_id", "sheet").agg(*fits)
    first = files.select("file_id", F.col("first_sheet").alias("sheet")).distinct()
    fmt = chosen_format([F.col(f"_fit{i}") for i in range(len(DATE_FORMATS))])
    return sheets.join(first, ["file_id", "sheet"]).select("file_id", fmt.alias("_fmt"))


def date_timestamp() -> Column:
    """A row's date cell as a zoneless timestamp: the native serial, else its text read
    with the file's format (`_fmt` must be attached, see `sheet_rows_of`)."""
    return F.when(
        F.col("date_serial").isNotNull(), serial_to_timestamp("date_serial")
    ).otherwise(parse_with_format("date_text", "_fmt"))


def date_as_text() -> Column:
    """A row's date cell as text: a native cell formatted to the second, text as written."""
    return F.when(
        F.col("date_serial").isNotNull(), serial_to_text("date_serial")
    ).otherwise(F.col("date_text"))


def canonical_fields(rename: bool, date: Column | None) -> dict[str, Column]:
    """Order_ID, Status, Reason_cancelled (and Date when given) from the cells whose header
    is spelled canonically, or with the website spellings when `rename` is on and the
    file's profile is website. A field whose header is absent is null."""
    website = is_website(F.col("profile")) if rename else None
    out: dict[str, Column] = {}
    if date is not None:
        out["Date"] = F.when(has_header("Date", website), date)
    for header, field in (("Order ID", ORDER_ID), ("Status", STATUS), ("Reason cancelled", REASON)):
        out[field] = F.when(has_header(header, website), F.col(ROLE_COLUMNS[header]))
    return out


def extra_fields(headers: Iterable[str] = EXTRA_HEADERS) -> dict[str, Column]:
    """Extra columns named by their header (Amount, Buyer, ...), null where absent."""
    return {h: F.when(has_header(h), F.col(ROLE_COLUMNS[h])) for h in headers}
