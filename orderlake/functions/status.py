"""Status normalisation and rate expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.functions.text import unicode_trim
from orderlake.settings import STATUS_DICTIONARY


def map_status(col: Column | str, dictionary: Mapping[str, str] | None = None) -> Column:
    """Exact, case-sensitive dictionary lookup: '' gives null, a known spelling gives its
    category, anything else passes through unchanged.

    The dictionary is a literal map, so the lookup is a hash probe inside generated code
    rather than a Python call per row.
    """
    c = F.col(col) if isinstance(col, str) else col
    mapping = dictionary if dictionary is not None else STATUS_DICTIONARY
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.when(c != "", F.coalesce(F.try_element_at(lookup, c), c))


def normalize_status(
    col: Column | str, order: str = "trim_first", dictionary: Mapping[str, str] | None = None
) -> Column:
    """Status category under one of the three trimming orders of the run modes.

    - ``trim_first``: map(trim(v)), the layered default;
    - ``map_first``: trim(map(v)), where a blank-only value becomes '';
    - ``no_trim``: map(v), the simple mode.
    """
    c = F.col(col) if isinstance(col, str) else col
    if order == "trim_first":
        return map_status(unicode_trim(c), dictionary)
    if order == "map_first":
        return unicode_trim(map_status(c, dictionary))
    if order == "no_trim":
        return map_status(c, dictionary)
    raise ValueError(f"unknown trimming order {order!r}")


def rate(count: Column | str, total: Column | str) -> Column:
    """count / total * 100 rounded half away from zero to one decimal, in that operation
    order (1 of 16 gives 6.3); null when total is 0 or null."""
    n = F.col(count) if isinstance(count, str) else count
    d = F.col(total) if isinstance(total, str) else total
    return F.round(F.try_divide(n.cast("double"), F.nullif(d, F.lit(0)).cast("double")) * 100.0, 1)


def pct_change(current: Column, base: Column) -> Column:
    """(current - base) / base * 100; null when the base is missing or 0."""
    b = base.cast("double")
    return F.when(b != 0, (current.cast("double") - b) / b * 100.0)
