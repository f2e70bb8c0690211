"""The three dashboard views and the dashboard JSON export.

Each view is one DataFrame in long form: `section` names the panel, `item` orders the
rows inside it and `value` carries the panel row as JSON. All panels are derived from
the monthly metric and cancellation-reason tables (sources x months), so the views are
small whatever the order volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.operators import metrics, views
from orderlake.operators.views import month_idx
from orderlake.plans.analytics import gold_orders
from orderlake.settings import ALL_SOURCES, MONTH, REASON, SOURCE, STATUS_NORMALIZED, YEAR
from orderlake.storage import run_folder, stored

Period = tuple[int, int]


def _panel(df: DataFrame, section: str, order: Column | None = None) -> DataFrame:
    item = order if order is not None else F.monotonically_increasing_id()
    return df.select(
        F.lit(section).alias("section"),
        item.cast("long").alias("item"),
        F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("value"),
    )


def _metrics(orders: DataFrame) -> DataFrame:
    """The monthly metrics, stored so that the panels don't each compute them from the orders."""
    return stored(metrics.metrics_with_all(orders), "dashboard-metrics")


def _tables(spark: SparkSession, raw_dir: str) -> tuple[DataFrame, DataFrame]:
    """The monthly metrics and the cancellation reasons. The columns that both count are stored first, so that
    the workbooks are read once."""
    counted = gold_orders(spark, raw_dir).select(SOURCE, YEAR, MONTH, STATUS_NORMALIZED, REASON)
    orders = stored(counted, "dashboard-orders")
    return _metrics(orders), stored(metrics.cancellation_reasons(orders), "dashboard-reasons")


def overview_dashboard(
    spark: SparkSession, raw_dir: str, start: Period | None = None, end: Period | None = None
) -> DataFrame:
    """KPI totals and rates, status shares, the volume series and the top reasons for a
    month range."""
    m, reasons = _tables(spark, raw_dir)
    summary = views.range_summary(m, start, end)
    shares = views.status_distribution(summary)
    volume = views.monthly_volume_series(m, start, end)
    top = views.top_cancellation_reasons(reasons, start, end)
    return (
        _panel(summary, "kpis", F.lit(0))
        .unionByName(_panel(shares, "status_shares", F.when(F.col("status") == "Delivered", 0)
                            .when(F.col("status") == "Cancelled", 1)
                            .when(F.col("status") == "Returned", 2).otherwise(3)))
        .unionByName(_panel(volume, "volume", month_idx()))
        .unionByName(_panel(top, "top_reasons", F.row_number().over(
            Window.orderBy(F.desc("count"), "Reason_cancelled")
        )))
    )


def compare_dashboard(
    spark: SparkSession, raw_dir: str, source: str = ALL_SOURCES, month: Period | None = None
) -> DataFrame:
    """Detail and count comparisons for one source and month, and its trailing trend."""
    m = _metrics(gold_orders(spark, raw_dir))
    detail = views.period_detail_comparison(m, source, month)
    counts = views.period_count_comparison(m, source, month)
    trend = views.trailing_trend(m, source)
    order = {"Total Orders": 0, "Delivered": 1, "Cancelled": 2, "Delivery Rate": 3, "Cancel Rate": 4}
    rank = F.create_map(*[F.lit(x) for kv in order.items() for x in kv])
    count_rank = F.create_map(*[F.lit(x) for kv in {"Total": 0, "Delivered": 1, "Cancelled": 2, "Returned": 3}.items() for x in kv])
    return (
        _panel(detail, "detail", rank[F.col("metric")])
        .unionByName(_panel(counts, "counts", count_rank[F.col("metric")]))
        .unionByName(_panel(trend, "trend", month_idx()))
    )


def sources_dashboard(
    spark: SparkSession,
    raw_dir: str,
    sources: Sequence[str] = views.DEFAULT_PIVOT_SOURCES,
    month: Period | None = None,
) -> DataFrame:
    """Scorecards, the twelve-period trend pivot and the status pivot of the selected
    sources."""
    m = _metrics(gold_orders(spark, raw_dir))
    cards = views.source_scorecard(m, sources, month)
    trend = views.source_trend_pivot(m, sources)
    status = views.status_by_source_pivot(m, sources, month)
    status_rank = F.create_map(*[F.lit(x) for kv in {"Total": 0, "Delivered": 1, "Cancelled": 2, "Returned": 3}.items() for x in kv])
    return (
        _panel(cards, "scorecards", F.lit(0))
        .unionByName(_panel(trend, "trend", month_idx()))
        .unionByName(_panel(status, "status", status_rank[F.col("metric")]))
    )


def dashboard_document(m: DataFrame, reasons: DataFrame) -> DataFrame:
    """One-row DataFrame holding the dashboard JSON document: `monthly` (the 'All' rows
    without rates), `metrics` (every metric row), `reasons` and `sources`."""
    count_cols = ["total_orders", "delivered", "cancelled", "returned", "failed"]
    monthly = m.where(F.col(SOURCE) == ALL_SOURCES).select(
        F.lit("monthly").alias("s"), month_idx().alias("o"), F.lit("").alias("k"),
        F.to_json(F.struct(YEAR, MONTH, *count_cols)).alias("j"),
    )
    rows = m.select(
        F.lit("metrics").alias("s"), month_idx().alias("o"), F.col(SOURCE).alias("k"),
        F.to_json(F.struct(*m.columns), {"ignoreNullFields": "false"}).alias("j"),
    )
    rs = reasons.select(
        F.lit("reasons").alias("s"), month_idx().alias("o"),
        F.format_string("%012d|%s", F.lit(10**11) - F.col("count"), F.col("Reason_cancelled")).alias("k"),
        F.to_json(F.struct(*reasons.columns), {"ignoreNullFields": "false"}).alias("j"),
    )
    src = metrics.source_list(m).select(
        F.lit("sources").alias("s"), F.lit(0).alias("o"), F.col(SOURCE).alias("k"),
        F.to_json(F.array(SOURCE)).substr(F.lit(2), F.length(F.to_json(F.array(SOURCE))) - 2).alias("j"),
    )
    parts = monthly.unionByName(rows).unionByName(rs).unionByName(src)

    def section(name: str) -> Column:
        entries = F.array_sort(F.collect_list(F.when(F.col("s") == name, F.struct("o", "k", "j"))))
        return F.concat(F.lit(f'"{name}":['), F.array_join(F.transform(entries, lambda e: e["j"]), ","), F.lit("]"))

    return parts.agg(
        F.concat(
            F.lit("{"), section("monthly"), F.lit(","), section("metrics"), F.lit(","),
            section("reasons"), F.lit(","), section("sources"), F.lit("}"),
        ).alias("document")
    )


def dashboard_json_export(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build the dashboard document from the gold metrics, write it as a JSON file and
    return it."""
    m, reasons = _tables(spark, raw_dir)
    doc = dashboard_document(m, reasons)
    out = run_folder(spark, "dashboard")
    doc.coalesce(1).write.mode("overwrite").text(out)
    return spark.read.text(out).withColumnRenamed("value", "document")
