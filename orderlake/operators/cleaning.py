"""Row-level cleaning operators: DataFrame -> DataFrame, all narrow (no shuffle)."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from orderlake.functions.status import normalize_status
from orderlake.functions.text import unicode_trim
from orderlake.settings import (
    DATE,
    FIELD_NAMES,
    MONTH,
    ORDER_ID,
    PROFILE_MARKETPLACE,
    REQUIRED_COLUMNS,
    SOURCE,
    STANDARD_ORDER,
    STATUS,
    STATUS_NORMALIZED,
    WEBSITE_ALIASES,
    YEAR,
)
from orderlake.sources.raw import SourceRule

# Field name in DataFrames for each standard header spelling.
_FIELD = {h: FIELD_NAMES.get(h, h) for h in STANDARD_ORDER}
_TYPES = {
    DATE: "timestamp_ntz", SOURCE: "string", ORDER_ID: "string", STATUS: "string",
    STATUS_NORMALIZED: "string", YEAR: "int", MONTH: "int",
}


def clean_strings(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Strip leading and trailing Unicode white space from every string column (or the
    given ones); inner spacing, case and '' are left alone."""
    names = (
        list(columns)
        if columns is not None
        else [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    )
    return df.withColumns({c: unicode_trim(F.col(c)) for c in names}) if names else df


def with_status_normalized(
    df: DataFrame,
    order: str = "trim_first",
    dictionary: Mapping[str, str] | None = None,
    status: str = STATUS,
) -> DataFrame:
    """Add Status_Normalized from Status by dictionary lookup (see `normalize_status`)."""
    if status not in df.columns:
        return df
    return df.withColumn(STATUS_NORMALIZED, normalize_status(F.col(status), order, dictionary))


def add_year_month(df: DataFrame, date: str = DATE) -> DataFrame:
    """Integer Year and Month of the order date; null for a null date."""
    return df.withColumns({
        YEAR: F.year(date).cast("int"),
        MONTH: F.month(date).cast("int"),
    })


def valid_date_filter(df: DataFrame) -> DataFrame:
    """Keep rows whose Date and Year are both present."""
    return df.where(F.col(DATE).isNotNull() & F.col(YEAR).isNotNull())


def is_test_order(order_id: Column) -> Column:
    """A marketplace test order: trimmed id null or starting with 'TEST' (case-sensitive)."""
    trimmed = unicode_trim(order_id.cast("string"))
    return F.coalesce(trimmed.startswith("TEST"), F.lit(True))


def drop_test_orders(df: DataFrame, profile: Column, order_id: str = ORDER_ID) -> DataFrame:
    """Drop test orders of marketplace-profile rows; other profiles keep every row."""
    marketplace = F.coalesce(profile == F.lit(PROFILE_MARKETPLACE), F.lit(False))
    return df.where(~(marketplace & is_test_order(F.col(order_id))))


def transform_sources(df: DataFrame, rules: Mapping[str, SourceRule]) -> DataFrame:
    """Give the columns of each source with a rule their new values; columns that `df` lacks are left
    out, and rows of other sources stay as they are."""
    changed: dict[str, Column] = {}
    for source, rule in rules.items():
        for name, value in rule.transform.items():
            if name in df.columns:
                new = F.expr(value).cast(df.schema[name].dataType)
                changed[name] = F.when(F.lower(SOURCE) == source.lower(), new).otherwise(changed.get(name, F.col(name)))
    return df.withColumns(changed) if changed else df


def validate_sources(df: DataFrame, rules: Mapping[str, SourceRule]) -> DataFrame:
    """Drop rows that don't meet the condition of their own source."""
    for source, rule in rules.items():
        if rule.keep:
            other = F.coalesce(F.lower(SOURCE) != source.lower(), F.lit(True))
            df = df.where(other | F.coalesce(F.expr(rule.keep), F.lit(False)))
    return df


def drop_empty_rows(df: DataFrame, cells: Iterable[str]) -> DataFrame:
    """Drop rows whose data cells are all null ('' counts as a value). Judged on the
    data cells only, before any source or lineage column could make a row look full."""
    any_value = F.lit(False)
    for c in cells:
        any_value = any_value | F.col(c).isNotNull()
    return df.where(any_value)


def stamp_source(df: DataFrame, source: Column, overwrite: bool = True) -> DataFrame:
    """Set Source to the routed name; with overwrite off a file's own Source wins."""
    if overwrite or SOURCE not in df.columns:
        return df.withColumn(SOURCE, source)
    return df.withColumn(SOURCE, F.coalesce(F.col(SOURCE), source))


def renamed_header(header: Column, website: Column) -> Column:
    """A file's header after the website renames: aliases become canonical names at their
    position, and an alias whose canonical name is already present is dropped."""
    def rename(h: Column) -> Column:
        out = h
        for alias, canonical in WEBSITE_ALIASES.items():
            out = F.when(h == alias, F.lit(canonical)).otherwise(out)
        return out

    def dropped(h: Column) -> Column:
        cond = F.lit(False)
        for alias, canonical in WEBSITE_ALIASES.items():
            cond = cond | ((h == alias) & F.array_contains(header, F.lit(canonical)))
        return cond

    renamed = F.transform(F.filter(header, lambda h: ~dropped(h)), rename)
    return F.when(website, renamed).otherwise(header)


def standard_column_list(columns: Column) -> Column:
    """Column names with the standard ones first in canonical order, then the rest in
    their order, and '_'-prefixed names removed."""
    std = F.array(*[F.lit(c) for c in STANDARD_ORDER])
    first = F.filter(std, lambda c: F.array_contains(columns, c))
    rest = F.filter(
        columns, lambda c: ~F.array_contains(std, c) & ~c.startswith("_")
    )
    return F.concat(first, rest)


def standard_columns(df: DataFrame) -> DataFrame:
    """Reorder a table: standard columns first in canonical order, then extras in their
    order; internal '_'-prefixed columns are dropped."""
    std = [_FIELD[h] for h in STANDARD_ORDER if _FIELD[h] in df.columns]
    rest = [c for c in df.columns if c not in std and not c.startswith("_")]
    return df.select(*std, *rest)


def missing_required(columns: Iterable[str]) -> list[str]:
    """Required columns (header spelling, sorted) that a table with these fields lacks."""
    have = set(columns)
    return sorted(h for h in REQUIRED_COLUMNS if _FIELD.get(h, h) not in have)


def required_columns(df: DataFrame) -> DataFrame:
    """Add any of the seven required columns that the table lacks, as typed nulls."""
    missing = {
        _FIELD[h]: F.lit(None).cast(_TYPES[_FIELD[h]])
        for h in REQUIRED_COLUMNS
        if _FIELD[h] not in df.columns
    }
    return df.withColumns(missing) if missing else df
