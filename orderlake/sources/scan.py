"""Workbook scans: plain, tolerant, by folder and by routing rules.

- `excel_scan` reads many workbooks into one table with columns merged by header name;
- `tolerant_scan` also classifies every requested file (missing, protected, invalid,
  empty) so a bad file is reported and skipped rather than failing the run;
- `folder_source_scan` and `routed_source_scan` decide which source a file belongs to.
"""

from __future__ import annotations

from collections.abc import Sequence

import regex

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.text import first_word, title_case
from orderlake.settings import (
    ERR_EMPTY,
    ERR_INVALID,
    ERR_NOT_FOUND,
    ERR_PASSWORD,
    OLE_MAGIC,
    ORDER_ID,
    REASON,
    ROW_NO,
    SOURCE_PATH,
    STATUS,
)
from orderlake.storage import run_folder
from orderlake.sources.raw import RawLake
from orderlake.sources.workbooks import (
    catalog,
    date_as_text,
    has_header,
    sheet_rows_of,
)

SCAN_COLUMNS = (SOURCE_PATH, ROW_NO, "Date", ORDER_ID, STATUS, REASON, "Amount")


def _paths_frame(lake: RawLake, paths: Sequence[str]) -> DataFrame:
    return lake.spark.createDataFrame([(p,) for p in dict.fromkeys(paths)], "path string")


def excel_scan(
    lake: RawLake,
    paths: Sequence[str] | None = None,
    sheet: str | None = None,
) -> DataFrame:
    """Rows of many workbooks as one table, columns merged by exact header name.

    Reads the current version of each path (default: every readable path ending '.xlsx'),
    the first sheet or the named one. Date is text (a native cell as
    'yyyy-MM-dd HH:mm:ss'); Order_ID, Status, Reason_cancelled and Amount are the cells
    under those exact headers, null where a file lacks the header. Values are not trimmed
    and website spellings are not renamed here.
    """
    files = catalog(lake).where("readable")
    if paths is None:
        files = files.where(F.col("path").endswith(".xlsx"))
    else:
        files = files.join(_paths_frame(lake, paths), "path", "left_semi")
    rows = sheet_rows_of(
        lake, files, cells=("date_text", "date_serial", "order_ref", "status", "reason", "amount"),
        sheet=sheet,
    )
    return rows.select(
        F.col("path").alias(SOURCE_PATH),
        F.col("row_no").alias(ROW_NO),
        F.when(has_header("Date"), date_as_text()).alias("Date"),
        F.when(has_header("Order ID"), F.col("order_ref")).alias(ORDER_ID),
        F.when(has_header("Status"), F.col("status")).alias(STATUS),
        F.when(has_header("Reason cancelled"), F.col("reason")).alias(REASON),
        F.when(has_header("Amount"), F.col("amount")).alias("Amount"),
    )


def error_class(listed_missing: Column) -> Column:
    """Error of one listed file, or null when it loads (rows must be attached)."""
    readable = F.coalesce(F.col("readable"), F.lit(False))
    return (
        F.when(listed_missing, F.lit(ERR_NOT_FOUND))
        .when(
            (F.col("magic") == OLE_MAGIC) & F.col("path").endswith(".xlsx"), F.lit(ERR_PASSWORD)
        )
        .when(~readable, F.lit(ERR_INVALID))
        .when(F.coalesce(F.col("rows"), F.lit(0)) == 0, F.lit(ERR_EMPTY))
    )


def first_sheet_counts(lake: RawLake, files: DataFrame) -> DataFrame:
    """Distinct first-sheet data rows per file."""
    rows = sheet_rows_of(lake, files.where("readable"), cells=())
    return rows.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows"))


def tolerant_scan(lake: RawLake, paths: Sequence[str] | DataFrame | None = None) -> DataFrame:
    """Manifest of a tolerant read: one row per listed path with its error class (null
    when the file loads) and its first-sheet data row count (0 unless it loads).

    The default list is every current path. The manifest is kept apart from the rows, so
    a caller loads exactly the files whose `error` is null.
    """
    files = catalog(lake)
    if paths is None:
        listed = files.select("path")
    elif isinstance(paths, DataFrame):
        listed = paths.select("path").distinct()
    else:
        listed = _paths_frame(lake, paths)
    counts = first_sheet_counts(lake, files.join(listed, "path", "left_semi"))
    joined = listed.join(files, "path", "left").join(counts, "file_id", "left")
    missing = F.col("file_id").isNull()
    err = error_class(missing)
    return joined.select(
        "path",
        err.alias("error"),
        F.when(err.isNull(), F.col("rows")).otherwise(F.lit(0)).cast("long").alias("rows"),
        "file_id",
    )


def require_some_loaded(manifest: DataFrame) -> None:
    """Fail when no listed file loads; the error names the stored table of all paths and errors."""
    if manifest.where(F.col("error").isNull()).isEmpty():
        path = run_folder(manifest.sparkSession, "unreadable-workbooks")
        manifest.select("path", "error").write.parquet(path)
        raise ValueError(f"no workbook could be loaded; each file and its error is listed in {path}")


def folder_source_scan(lake: RawLake, legacy: bool = False) -> DataFrame:
    """Sources are the non-hidden sub-folders of `raw/`; each lists its current workbooks
    (names ending '.xlsx', lock files included) non-recursively. The Source is the folder
    as written, or title-cased in legacy mode."""
    files = catalog(lake).where("layered")
    source = title_case("folder") if legacy else F.col("folder")
    return files.select("path", source.alias("Source"))


def glob_regex(glob: str) -> str:
    """Java regex for a file glob relative to `raw/`: '*' and '?' do not cross '/'."""
    out = []
    for ch in glob:
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        elif ch.isalnum() or ch == "_":
            out.append(ch)
        else:
            out.append("\\" + ch)
    return "^" + "".join(out) + r"$(?!\n)"


def title_words(text: str) -> str:
    """Python-side title casing of a configured name (same rule as `title_case`)."""
    return regex.sub(r"\p{L}+", lambda m: m.group(0)[:1].upper() + m.group(0)[1:].lower(), text)


def routed_source_scan(lake: RawLake) -> DataFrame:
    """Assign current files to sources in three tiers of precedence.

    1. Each active channel's glob (default `<folder>*.xlsx`, case-sensitive, relative to
       `raw/`) selects files for its display name (default: the folder title-cased). A
       channel that selects a file claims its folder's lower-case name; a glob with '/'
       always claims its first segment.
    2. Each sub-folder (hidden ones too) whose lower-case name is unclaimed: its '.xlsx'
       and '.xls' files, under the folder name title-cased.
    3. Root '.xlsx' / '.xls' files, grouped by the first word of the name, unless that
       word is already a Source or its lower case is claimed.
    """
    files = catalog(lake).select("path", "rel", "folder", "name")
    active = [ch for ch in lake.channels if ch.active]
    picks = []
    slash_claims = set()
    for ch in active:
        glob = ch.file_glob or f"{ch.folder}*.xlsx"
        if "/" in glob:
            slash_claims.add(glob.split("/")[0].lower())
        source = ch.display_name or title_words(ch.folder)
        picks.append(
            F.when(
                F.col("rel").rlike(glob_regex(glob)),
                F.struct(F.lit(source).alias("Source"), F.lit(ch.folder.lower()).alias("claim")),
            )
        )
    if picks:
        tier1 = files.select(
            "path", F.explode(F.filter(F.array(*picks), lambda x: x.isNotNull())).alias("m")
        ).select("path", "m.Source", "m.claim")
    else:
        tier1 = files.select("path", F.lit(None).cast("string").alias("Source"),
                             F.lit(None).cast("string").alias("claim")).where(F.lit(False))
    claims = tier1.select("claim")
    if slash_claims:
        claims = claims.unionByName(
            lake.spark.createDataFrame([(c,) for c in sorted(slash_claims)], "claim string")
        )
    claims = claims.distinct()

    workbook_name = F.col("name").endswith(".xlsx") | F.col("name").endswith(".xls")
    tier2 = (
        files.where(F.col("folder").isNotNull() & workbook_name)
        .join(claims, F.lower(F.col("folder")) == F.col("claim"), "left_anti")
        .select("path", title_case("folder").alias("Source"))
    )
    named = tier1.select("Source").unionByName(tier2.select("Source")).distinct()
    root = files.where(~F.col("rel").contains("/") & workbook_name).withColumn(
        "word", first_word("name")
    )
    tier3 = (
        root.join(named, root["word"] == named["Source"], "left_anti")
        .join(claims, F.lower(F.col("word")) == F.col("claim"), "left_anti")
        .select("path", F.col("word").alias("Source"))
    )
    return tier1.select("path", "Source").distinct().unionByName(tier2).unionByName(tier3)
