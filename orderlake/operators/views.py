"""Dashboard views over the monthly metric tables.

Inputs are the `metrics_with_all` rows (one per source-month plus the 'All' rows) or the
cancellation-reason counts; both are small (sources x months), so these operators are
cheap windows, pivots and scalar subqueries. Periods are compared numerically through
`month_idx = Year * 12 + Month - 1`, so January follows December and 2024-9 sorts
before 2024-12. A month without a row is a gap: comparisons across it are null (or 0
where a view says so), never the previous row that happens to exist.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.status import pct_change
from orderlake.settings import ALL_SOURCES, MONTH, REASON, SOURCE, YEAR

Period = tuple[int, int]
DEFAULT_PIVOT_SOURCES = ("marketplace", "webstore", "partner")
COUNT_METRICS = (
    ("Total", "total_orders"),
    ("Delivered", "delivered"),
    ("Cancelled", "cancelled"),
    ("Returned", "returned"),
)
MONTH_ABBR = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def month_idx(year: Column | str = YEAR, month: Column | str = MONTH) -> Column:
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    return y * 12 + m - 1


def _idx(p: Period) -> int:
    return p[0] * 12 + p[1] - 1


def _range_bounds(df: DataFrame, start: Period | None, end: Period | None) -> tuple[int | None, int | None]:
    """Inclusive month_idx bounds; a missing bound defaults to the data's first or last
    month. Raises ValueError when start is after end."""
    lo = _idx(start) if start else None
    hi = _idx(end) if end else None
    if (lo is None) != (hi is None):
        row = df.agg(F.min(month_idx()).alias("lo"), F.max(month_idx()).alias("hi")).first()
        lo = row.lo if lo is None else lo
        hi = row.hi if hi is None else hi
    if lo is not None and hi is not None and lo > hi:
        raise ValueError(f"range start {start} is after its end {end}")
    return lo, hi


def period_range_filter(
    metrics: DataFrame, start: Period | None = None, end: Period | None = None
) -> DataFrame:
    """Rows whose (Year, Month) lies in the inclusive range; default the whole span."""
    lo, hi = _range_bounds(metrics, start, end)
    if lo is None:
        return metrics
    return metrics.where(month_idx().between(lo, hi))


def _latest(df: DataFrame) -> Column:
    """Scalar subquery: the largest month_idx of `df`."""
    return df.select(F.max(month_idx())).scalar()


def source_period_slice(
    metrics: DataFrame, source: str = ALL_SOURCES, month: Period | None = None
) -> DataFrame:
    """One source's metric row for one month (default: its latest month with data)."""
    rows = metrics.where(F.col(SOURCE) == source)
    target = F.lit(_idx(month)) if month else _latest(rows)
    return rows.where(month_idx() == target)


def range_summary(
    metrics: DataFrame, start: Period | None = None, end: Period | None = None
) -> DataFrame:
    """The five counts summed over the range of the 'All' rows, and the four status
    rates from those sums, unrounded (0 when there are no orders)."""
    rows = period_range_filter(metrics.where(F.col(SOURCE) == ALL_SOURCES), start, end)
    sums = rows.agg(*[
        F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
        for c in ("total_orders", "delivered", "cancelled", "returned", "failed")
    ])

    def share(c: str) -> Column:
        return F.coalesce(F.try_divide(F.col(c).cast("double"), F.nullif(F.col("total_orders"), F.lit(0))) * 100.0, F.lit(0.0))

    return sums.select(
        "*",
        share("delivered").alias("delivery_rate"),
        share("cancelled").alias("cancel_rate"),
        share("returned").alias("return_rate"),
        share("failed").alias("failed_rate"),
    )


def status_distribution(summary: DataFrame) -> DataFrame:
    """Four rows (Delivered, Cancelled, Returned, Failed) with orders and their share of
    the categorised orders; all shares 0 when none is categorised."""
    cats = ("delivered", "cancelled", "returned", "failed")
    denom = sum((F.col(c) for c in cats[1:]), F.col(cats[0]))
    long = summary.select(
        F.inline(F.array(*[
            F.struct(F.lit(c.capitalize()).alias("status"), F.col(c).alias("orders"))
            for c in cats
        ])),
        denom.alias("_d"),
    )
    share = F.coalesce(F.try_divide(F.col("orders").cast("double"), F.nullif("_d", F.lit(0))) * 100.0, F.lit(0.0))
    return long.select("status", F.col("orders").cast("long").alias("orders"), share.alias("share"))


def _compare(metrics: DataFrame, lag: int) -> DataFrame:
    """Each row beside the same source's row `lag` calendar months earlier (a RANGE frame
    on month_idx, so a missing month gives nulls rather than an older row)."""
    w = Window.partitionBy(SOURCE).orderBy(month_idx()).rangeBetween(-lag, -lag)
    base = {
        c: F.max(c).over(w)
        for c in ("total_orders", "delivered", "cancelled", "delivery_rate", "cancel_rate")
    }
    present = F.count(F.lit(1)).over(w) > 0
    return metrics.select(
        SOURCE, YEAR, MONTH,
        pct_change(F.col("total_orders"), base["total_orders"]).alias("total_pct"),
        pct_change(F.col("delivered"), base["delivered"]).alias("delivered_pct"),
        pct_change(F.col("cancelled"), base["cancelled"]).alias("cancelled_pct"),
        F.when(present, F.col("delivery_rate") - base["delivery_rate"]).alias("delivery_pts"),
        F.when(present, F.col("cancel_rate") - base["cancel_rate"]).alias("cancel_pts"),
    )


def month_over_month(metrics: DataFrame) -> DataFrame:
    """Change against the previous calendar month: percent for counts, points for rates."""
    return _compare(metrics, 1)


def year_over_year(metrics: DataFrame) -> DataFrame:
    """Change against the same month one year earlier."""
    return _compare(metrics, 12)


def _target_rows(metrics: DataFrame, source: str, month: Period | None) -> tuple[DataFrame, Column]:
    rows = metrics.where(F.col(SOURCE) == source)
    target = F.lit(_idx(month)) if month else _latest(rows)
    return rows, target


def period_count_comparison(
    metrics: DataFrame, source: str = ALL_SOURCES, month: Period | None = None
) -> DataFrame:
    """Four count rows for one source and month beside the previous month and the same
    month a year earlier; a missing comparison month gives 0, a missing current month
    gives no rows."""
    rows, target = _target_rows(metrics, source, month)
    near = rows.where(
        (month_idx() == target) | (month_idx() == target - 1) | (month_idx() == target - 12)
    )
    long = near.select(
        month_idx().alias("_m"),
        F.inline(F.array(*[
            F.struct(F.lit(label).alias("metric"), F.lit(i).alias("_o"), F.col(c).alias("v"))
            for i, (label, c) in enumerate(COUNT_METRICS)
        ])),
    )
    out = long.groupBy("metric", "_o").agg(
        F.max(F.when(F.col("_m") == target, F.col("v"))).alias("current"),
        F.coalesce(F.max(F.when(F.col("_m") == target - 1, F.col("v"))), F.lit(0)).alias("last_month"),
        F.coalesce(F.max(F.when(F.col("_m") == target - 12, F.col("v"))), F.lit(0)).alias("last_year"),
    )
    return (
        out.where(F.col("current").isNotNull())
        .orderBy("_o")
        .select("metric", *[F.col(c).cast("long").alias(c) for c in ("current", "last_month", "last_year")])
    )


def period_detail_comparison(
    metrics: DataFrame, source: str = ALL_SOURCES, month: Period | None = None
) -> DataFrame:
    """Five rows (three counts, two rates) for one source and month: current, previous
    month, last year and the changes (percent for counts, points for rates); anything
    missing is null."""
    rows, target = _target_rows(metrics, source, month)
    items = (
        ("Total Orders", "count", "total_orders"),
        ("Delivered", "count", "delivered"),
        ("Cancelled", "count", "cancelled"),
        ("Delivery Rate", "rate", "delivery_rate"),
        ("Cancel Rate", "rate", "cancel_rate"),
    )
    skeleton = metrics.sparkSession.createDataFrame(
        [(label, unit, i) for i, (label, unit, _) in enumerate(items)],
        "metric string, unit string, _o int",
    )
    long = rows.where(
        (month_idx() == target) | (month_idx() == target - 1) | (month_idx() == target - 12)
    ).select(
        month_idx().alias("_m"),
        F.inline(F.array(*[
            F.struct(F.lit(label).alias("metric"), F.col(c).cast("double").alias("v"))
            for label, _, c in items
        ])),
    )
    vals = long.groupBy("metric").agg(
        F.max(F.when(F.col("_m") == target, F.col("v"))).alias("current"),
        F.max(F.when(F.col("_m") == target - 1, F.col("v"))).alias("previous"),
        F.max(F.when(F.col("_m") == target - 12, F.col("v"))).alias("last_year"),
    )
    joined = skeleton.join(vals, "metric", "left")
    is_count = F.col("unit") == "count"

    def change(base: str) -> Column:
        return F.when(is_count, pct_change(F.col("current"), F.col(base))).otherwise(
            F.col("current") - F.col(base)
        )

    return joined.orderBy("_o").select(
        "metric", "unit", "current", "previous", change("previous").alias("mom"),
        "last_year", change("last_year").alias("yoy"),
    )


def _latest_any_source(metrics: DataFrame) -> Column:
    return _latest(metrics.where(F.col(SOURCE) != ALL_SOURCES))


def source_scorecard(
    metrics: DataFrame, sources: Sequence[str] | None = None, month: Period | None = None
) -> DataFrame:
    """Orders and both rates of each selected source in one month (default: the latest
    month in which any source has data); a source without data keeps a null row."""
    target = F.lit(_idx(month)) if month else _latest_any_source(metrics)
    if sources is None:
        selected = metrics.where(F.col(SOURCE) != ALL_SOURCES).select(SOURCE).distinct()
    else:
        selected = metrics.sparkSession.createDataFrame([(s,) for s in sources], f"{SOURCE} string")
    month_rows = metrics.where(month_idx() == target).select(
        SOURCE, "total_orders", "delivery_rate", "cancel_rate"
    )
    return selected.join(month_rows, SOURCE, "left").orderBy(SOURCE)


def source_trend_pivot(
    metrics: DataFrame, sources: Sequence[str] = DEFAULT_PIVOT_SOURCES, periods: int = 12
) -> DataFrame:
    """Order totals, one column per selected source, over the last `periods` months in
    which any source has data, ascending; a source without a row there shows 0."""
    rows = metrics.where(F.col(SOURCE) != ALL_SOURCES).withColumn("_m", month_idx())
    last = rows.select("_m", YEAR, MONTH).distinct().orderBy(F.desc("_m")).limit(periods)
    values = rows.where(F.col(SOURCE).isin(list(sources))).select("_m", SOURCE, "total_orders")
    pivoted = (
        last.join(values, "_m", "left")
        .groupBy("_m", YEAR, MONTH)
        .pivot(SOURCE, list(sources))
        .agg(F.sum("total_orders"))
    )
    return pivoted.fillna(0, subset=list(sources)).orderBy("_m").select(
        YEAR, MONTH, *[F.col(f"`{s}`").cast("long").alias(s) for s in sources]
    )


def status_by_source_pivot(
    metrics: DataFrame, sources: Sequence[str] = DEFAULT_PIVOT_SOURCES, month: Period | None = None
) -> DataFrame:
    """Four count rows for one month with one column per selected source; a source
    without data that month stays null."""
    target = F.lit(_idx(month)) if month else _latest_any_source(metrics)
    skeleton = metrics.sparkSession.createDataFrame(
        [(label, i) for i, (label, _) in enumerate(COUNT_METRICS)], "metric string, _o int"
    )
    long = metrics.where((month_idx() == target) & F.col(SOURCE).isin(list(sources))).select(
        SOURCE,
        F.inline(F.array(*[
            F.struct(F.lit(label).alias("metric"), F.col(c).alias("v")) for label, c in COUNT_METRICS
        ])),
    )
    pivoted = long.groupBy("metric").pivot(SOURCE, list(sources)).agg(F.sum("v"))
    return skeleton.join(pivoted, "metric", "left").orderBy("_o").select(
        "metric", *[F.col(f"`{s}`").cast("long").alias(s) for s in sources]
    )


def top_cancellation_reasons(
    reasons: DataFrame, start: Period | None = None, end: Period | None = None, k: int = 8
) -> DataFrame:
    """The k reasons with the most cancellations over the range; ties by reason."""
    rows = period_range_filter(reasons, start, end)
    return (
        rows.groupBy(REASON)
        .agg(F.sum("count").cast("long").alias("count"))
        .orderBy(F.desc("count"), REASON)
        .limit(k)
    )


def monthly_volume_series(
    metrics: DataFrame, start: Period | None = None, end: Period | None = None
) -> DataFrame:
    """Chronological order totals of the 'All' rows in the range, labelled 'Jan 2025';
    months without data are absent."""
    rows = period_range_filter(metrics.where(F.col(SOURCE) == ALL_SOURCES), start, end)
    abbr = F.array(*[F.lit(m) for m in MONTH_ABBR])
    label = F.concat(F.get(abbr, F.col(MONTH) - 1), F.lit(" "), F.lpad(F.col(YEAR).cast("string"), 4, "0"))
    return rows.orderBy(YEAR, MONTH).select(YEAR, MONTH, label.alias("label"), "total_orders")


def trailing_trend(metrics: DataFrame, source: str = ALL_SOURCES, periods: int = 12) -> DataFrame:
    """A source's last `periods` months that have data, ascending."""
    rows = metrics.where(F.col(SOURCE) == source)
    last = rows.orderBy(F.desc(month_idx())).limit(periods)
    return last.orderBy(YEAR, MONTH).select(YEAR, MONTH, "total_orders", "delivered")


def series_gaps(metrics: DataFrame) -> DataFrame:
    """Calendar months strictly inside each source's span that have no row."""
    spans = metrics.groupBy(SOURCE).agg(F.min(month_idx()).alias("lo"), F.max(month_idx()).alias("hi"))
    months = spans.where(F.col("hi") - F.col("lo") > 1).select(
        SOURCE, F.explode(F.sequence(F.col("lo") + 1, F.col("hi") - 1)).alias("_m")
    )
    present = metrics.select(SOURCE, month_idx().alias("_m"))
    gaps = months.join(present, [SOURCE, "_m"], "left_anti")
    return gaps.select(
        SOURCE,
        F.floor(F.col("_m") / 12).cast("int").alias(YEAR),
        (F.col("_m") % 12 + 1).cast("int").alias(MONTH),
    ).orderBy(SOURCE, YEAR, MONTH)
