"""Date column expressions: spreadsheet serials and per-file text date formats.

A workbook's text dates are read with one format for the whole file: the first format in
`DATE_FORMATS` that fits any of its rows. Rows that do not fit that format become null,
so a file whose first fitting format is the wrong one loses dates instead of mixing
day-first and month-first readings. The file-level choice is an aggregate computed once
per file (`format_fits` then `chosen_format`), and each row is then parsed by
`parse_with_format`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.settings import (
    DATE_FORMATS,
    FALLBACK_FORMAT,
    ISO_TIMESTAMP,
    SERIAL_EPOCH,
    TWO_DIGIT_YEAR_PIVOT,
)

FORMAT_NAMES = [name for name, *_ in DATE_FORMATS]
#: Fits '<number of a format>:<text in that format>'.
_ANY_FORMAT = "|".join(f"^{i}:{pattern.removeprefix('^')}" for i, (_, pattern, *_) in enumerate(DATE_FORMATS))


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def serial_to_timestamp(serial: Column | str) -> Column:
    """Spreadsheet serial (days after 1899-12-30, fraction = time of day) as a zoneless
    timestamp rounded to the nearest millisecond."""
    millis = F.round(_c(serial) * F.lit(86_400_000.0)).cast("long")
    return F.timestamp_add("MILLISECOND", millis, F.lit(SERIAL_EPOCH).cast("timestamp_ntz"))


def serial_to_text(serial: Column | str) -> Column:
    """Spreadsheet serial as 'yyyy-MM-dd HH:mm:ss', rounded to the nearest second."""
    secs = F.round(_c(serial) * F.lit(86_400.0)).cast("long")
    ts = F.timestamp_add("SECOND", secs, F.lit(SERIAL_EPOCH).cast("timestamp_ntz"))
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")


def _read_date(text: Column, index: Column) -> Column:
    """`text` read with format number `index`, null when it doesn't fit.

    The number is put before the text, so that one pattern holds all formats and the generated code stays
    small enough to be compiled."""
    # Each format has three groups, and those with a two-digit year end with it.
    orders = F.array(*[F.lit("-".join(f"${3 * i + group}" for group in groups)) for i, (_, _, groups, _) in enumerate(DATE_FORMATS)])
    short_year = index.isin([i for i, (*_, two_digit) in enumerate(DATE_FORMATS) if two_digit])
    recent = F.substring(text, -2, 2) <= f"{TWO_DIGIT_YEAR_PIVOT:02}"
    century = F.when(~short_year, "").when(recent, "20").otherwise("19")
    numbered = F.concat(index.cast("string"), F.lit(":"), text)
    return F.regexp_replace(numbered, F.lit(_ANY_FORMAT), F.concat(century, F.get(orders, index))).try_cast("date")


def format_fits(text: Column | str) -> list[Column]:
    """One boolean per candidate format: does this text fit it entirely (valid month and
    day included)? Aggregate these per file with `bool_or` to choose the file's format."""
    t = _c(text)
    return [t.rlike(pattern) & _read_date(t, F.lit(i)).isNotNull() for i, (_, pattern, *_) in enumerate(DATE_FORMATS)]


def chosen_format(any_fits: list[Column]) -> Column:
    """Index of the first candidate that some row of the file fits; -1 means the ISO
    fallback. `any_fits` are the per-file `bool_or` aggregates of `format_fits`."""
    out = F.lit(-1)
    for i in reversed(range(len(any_fits))):
        out = F.when(any_fits[i], F.lit(i)).otherwise(out)
    return out


def format_name(index: Column | str) -> Column:
    """Display name of a chosen format index."""
    names = F.array(*[F.lit(n) for n in FORMAT_NAMES])
    i = _c(index)
    return F.when(i < 0, F.lit(FALLBACK_FORMAT)).otherwise(F.get(names, i))


def iso_fallback(text: Column | str) -> Column:
    """Timestamp of ISO-shaped text 'yyyy-MM-dd[(T| )HH:mm[:ss[.fraction]]]', else null."""
    t = _c(text)
    minute = F.substring(t, 1, 16).try_cast("timestamp_ntz")
    seconds = F.when(F.length(t) > 16, F.substring(t, 18, 2**31 - 1)).otherwise("0").try_cast("decimal(16,6)")
    micros = (seconds * 1_000_000).cast("long")
    return F.when(t.rlike(ISO_TIMESTAMP) & (seconds <= 60), F.timestamp_add("MICROSECOND", micros, minute))


def parse_with_format(text: Column | str, index: Column | str) -> Column:
    """Parse a text date with its file's chosen format index (see `chosen_format`)."""
    t, i = _c(text), _c(index)
    return F.when(i < 0, iso_fallback(t)).otherwise(_read_date(t, i).cast("timestamp_ntz"))
