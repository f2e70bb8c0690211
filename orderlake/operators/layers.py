"""The refinement steps of the order lake as DataFrame transforms.

raw workbooks --bronze_rows--> bronze --silver_rows--> silver --gold_rows--> gold

Each step is lazy and narrow except the de-duplication of repeated row deliveries inside
the scan, so the whole chain from raw tables to a metric is one Spark plan with one
row shuffle plus the metric's own aggregate. The stored-layer jobs in
`orderlake.plans.medallion` write the same frames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.operators.cleaning import (
    add_year_month,
    clean_strings,
    drop_test_orders,
    is_test_order,
    required_columns,
    standard_columns,
    transform_sources,
    valid_date_filter,
    validate_sources,
)
from orderlake.functions.status import normalize_status
from orderlake.settings import (
    DATE,
    EXTRA_HEADERS,
    ORDER_ID,
    REASON,
    ROLE_COLUMNS,
    ROW_NO,
    SOURCE,
    SOURCE_FILE,
    SOURCE_PATH,
    STATUS,
    STATUS_NORMALIZED,
)
from orderlake.sources.raw import RawLake
from orderlake.sources.scan import error_class
from orderlake.sources.workbooks import (
    canonical_fields,
    date_timestamp,
    extra_fields,
    layered_files,
    sheet_rows_of,
)
from orderlake.storage import run_folder

BRONZE_COLUMNS = (SOURCE, DATE, ORDER_ID, STATUS, REASON, SOURCE_FILE, "Year", "Month")
SILVER_COLUMNS = (DATE, SOURCE, ORDER_ID, STATUS, STATUS_NORMALIZED, REASON, "Year", "Month")
# Exact origin of a bronze row: workbook path, row number, file version and sheet.
LINEAGE = (SOURCE_PATH, ROW_NO, "_file_id", "_sheet")


def select_sources(files: DataFrame, sources: Sequence[str] | None) -> DataFrame:
    """Keep the files of the named source folders (names match ignoring case)."""
    if sources is None:
        return files
    return files.where(F.lower(F.col(SOURCE)).isin([s.lower() for s in sources]))


def unknown_sources(lake: RawLake, sources: Sequence[str]) -> list[str]:
    """Requested source names that match no source folder, ignoring case."""
    files = select_sources(layered_files(lake, readable_only=False), sources)
    known = {r[0] for r in files.select(F.lower(SOURCE)).distinct().collect()}
    return [s for s in sources if s.lower() not in known]


def unreadable_files(lake: RawLake, sources: Sequence[str] | None = None) -> DataFrame:
    """Current source-folder workbooks that cannot be read: Source, path and error."""
    files = select_sources(layered_files(lake, readable_only=False), sources)
    bad = files.where(~F.col("readable")).withColumn("rows", F.lit(0))
    return bad.select(SOURCE, "path", error_class(F.lit(False)).alias("error"))


def require_readable(lake: RawLake, sources: Sequence[str] | None = None) -> None:
    """Fail when a current workbook of the sources cannot be read. The error names one and the
    stored table that lists them all."""
    bad = unreadable_files(lake, sources)
    first = bad.agg(F.min("path")).first()[0]
    if first is not None:
        listed = run_folder(lake.spark, "unreadable-workbooks")
        bad.write.parquet(listed)
        raise ValueError(f"unreadable workbook {first}; all are listed in {listed}")


def bronze_rows(
    lake: RawLake,
    sources: Sequence[str] | None = None,
    keep_undated: bool = False,
    extras: Sequence[str] = EXTRA_HEADERS,
    files: DataFrame | None = None,
) -> DataFrame:
    """Bronze rows of the current workbooks of every source folder (or the named ones), or of
    other `files`, such as `layered_versions`.

    Website-profile channels' headers are renamed before fields are read; Date is the
    native serial or the text read with the file's own format; Year and Month follow
    from Date; `_source_file` is the base name and `_source_path`, `_row_no` the exact
    lineage. Undated rows never reach storage unless `keep_undated`. Unreadable
    workbooks give no rows (see `unreadable_files`). `extras` names the extra header
    columns to carry; only their cells are read, since de-duplicating repeated
    deliveries hashes every cell that is carried.
    """
    files = select_sources(layered_files(lake) if files is None else files, sources)
    cells = ["date_text", "date_serial", "order_ref", "status", "reason"]
    cells += [ROLE_COLUMNS[h] for h in extras]
    rows = sheet_rows_of(lake, files, cells=cells, text_formats=True)
    fields = canonical_fields(rename=True, date=date_timestamp())
    extra = extra_fields(extras)
    # Filters move through a projection and would read the date again for each condition, but they stay above `explode`.
    dated = rows.select("*", F.explode(F.array(fields[DATE])).alias(DATE))
    out = dated.select(
        F.col(SOURCE),
        F.col(DATE),
        fields[ORDER_ID].alias(ORDER_ID),
        fields[STATUS].alias(STATUS),
        fields[REASON].alias(REASON),
        F.col("name").alias(SOURCE_FILE),
        *[extra[h].alias(h) for h in extras],
        F.col("path").alias(SOURCE_PATH),
        F.col("row_no").alias(ROW_NO),
        F.col("file_id").alias("_file_id"),
        F.col("sheet").alias("_sheet"),
    )
    out = add_year_month(transform_sources(out, lake.rules))
    if not keep_undated:
        out = out.where(F.col(DATE).isNotNull())
    return out.select(*BRONZE_COLUMNS, *extras, *LINEAGE)


def silver_rows(
    lake: RawLake,
    bronze: DataFrame,
    trim_first: bool = True,
    keep_lineage: bool = False,
) -> DataFrame:
    """Clean bronze rows into silver.

    Text is trimmed of Unicode white space, Status_Normalized is the dictionary lookup
    (of the trimmed status by default; `trim_first=False` maps the raw value and trims
    after), undated rows and marketplace test orders are dropped, and the standard
    columns come first. Repeated orders stay: one silver row per bronze row.
    """
    df = bronze
    if not trim_first and STATUS in df.columns:
        df = df.withColumn(STATUS_NORMALIZED, normalize_status(F.col(STATUS), "map_first", lake.statuses))
    text = [
        f.name for f in df.schema.fields
        if f.dataType.typeName() == "string" and not f.name.startswith("_")
    ]
    df = clean_strings(df, text)
    if trim_first and STATUS in df.columns:
        df = df.withColumn(STATUS_NORMALIZED, normalize_status(F.col(STATUS), "no_trim", lake.statuses))
    df = valid_date_filter(df)
    df = drop_test_orders(df, lake.profile_of(F.col(SOURCE)))
    df = validate_sources(df, lake.rules)
    std = standard_columns(df)
    lineage = [c for c in LINEAGE if keep_lineage and c in df.columns]
    return df.select(*std.columns, *lineage) if lineage else std


def gold_rows(silver: DataFrame) -> DataFrame:
    """All sources' silver rows with the required columns present, standard order."""
    return standard_columns(required_columns(silver))


def orders(
    lake: RawLake,
    sources: Sequence[str] | None = None,
    keep_lineage: bool = False,
    extras: Sequence[str] = (),
) -> DataFrame:
    """The gold orders computed straight from the raw tables as one lazy plan, with the
    named extra columns (none by default)."""
    silver = silver_rows(lake, bronze_rows(lake, sources, extras=extras), keep_lineage=keep_lineage)
    return gold_rows(silver) if not keep_lineage else silver


def reject_reason(lake: RawLake) -> Column:
    """Why the layers drop a bronze row: 'no_date' (no usable date, blank rows
    included), else 'test_order' (marketplace rule); null when the row is kept."""
    marketplace = F.coalesce(lake.profile_of(F.col(SOURCE)) == "marketplace", F.lit(False))
    return F.when(F.col(DATE).isNull() | F.col("Year").isNull(), F.lit("no_date")).when(
        marketplace & is_test_order(F.col(ORDER_ID)), F.lit("test_order")
    )
