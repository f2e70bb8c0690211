"""Analytics over the gold orders, each runnable from a raw lake folder.

Every function here takes a SparkSession and the folder holding the raw tables and
returns a lazy DataFrame: the gold orders are derived from the raw tables inside the
same plan (see `orderlake.operators.layers.orders`), so Catalyst prunes every column
the metric does not need down to the Parquet scan. To run the same analytics over a
stored gold layer, call the operators in `orderlake.operators.metrics` / `views` on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import history, layers, metrics, views
from orderlake.operators.metrics import METRIC_COLUMNS
from orderlake.settings import MONTH, SOURCE, YEAR
from orderlake.sources.raw import RawLake
from orderlake.sources.scan import excel_scan, folder_source_scan


def gold_orders(spark: SparkSession, raw_dir: str, extras: tuple[str, ...] = ()) -> DataFrame:
    """The gold orders of a raw lake, computed lazily, with the named extra columns."""
    return layers.orders(RawLake.read(spark, raw_dir), extras=extras)


def metric_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per-source and 'All' monthly metric rows of a raw lake."""
    return metrics.metrics_with_all(gold_orders(spark, raw_dir))


def monthly_by_source(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each source's monthly orders, category counts and delivery / cancel rates."""
    return metrics.monthly_by_source(gold_orders(spark, raw_dir))


def monthly_totals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly counts and rates across all sources."""
    return metrics.monthly_totals(gold_orders(spark, raw_dir))


def metrics_with_all(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per-source monthly metrics plus the summed 'All' rows."""
    return metric_rows(spark, raw_dir).orderBy(SOURCE, YEAR, MONTH)


def status_rates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Delivery and cancel rates of every source-month."""
    return monthly_by_source(spark, raw_dir).select(
        SOURCE, YEAR, MONTH, "delivery_rate", "cancel_rate"
    )


def cancellation_reasons(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cancelled orders per month and stated reason."""
    return metrics.cancellation_reasons(gold_orders(spark, raw_dir))


def source_list(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sorted distinct sources."""
    return metrics.source_list(metric_rows(spark, raw_dir))


def period_calendar(spark: SparkSession, raw_dir: str, source: str | None = None) -> DataFrame:
    """Months with data per year, over all sources or one."""
    return metrics.period_calendar(metrics.monthly_by_source(gold_orders(spark, raw_dir)), source)


def order_value_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Gross, delivered and refunded order value per source-month."""
    return metrics.order_value_by_month(gold_orders(spark, raw_dir, ("Amount",)))


def revenue_by_province(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Order value and delivery rate per delivery province."""
    return metrics.revenue_by_province(gold_orders(spark, raw_dir, ("Amount", "Province")))


def sku_mix_by_month(spark: SparkSession, raw_dir: str, k: int = 8) -> DataFrame:
    """The best-selling SKUs of each source-month with their share of its orders."""
    return metrics.sku_mix_by_month(gold_orders(spark, raw_dir, ("SKU",)), k)


def buyer_repeat_rate(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of each source-month's orders that come from buyers seen in earlier months."""
    return metrics.buyer_repeat_rate(gold_orders(spark, raw_dir, ("Buyer",)))


def approx_distinct_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Estimated distinct order ids beside the row count per source-month."""
    return metrics.approx_distinct_orders(gold_orders(spark, raw_dir))


def amount_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of order value per source."""
    return metrics.amount_quantiles(gold_orders(spark, raw_dir, ("Amount",)))


def duplicate_order_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Order ids repeated within a source, with counts and date spans."""
    return metrics.duplicate_order_report(gold_orders(spark, raw_dir))


def aggregate(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Amount statistics per source of the source-folder workbooks (generic group-by):
    sum, mean, min, max, row count, and the first and last Amount in file/row order."""
    lake = RawLake.read(spark, raw_dir)
    rows = excel_scan(lake).join(
        folder_source_scan(lake).withColumnRenamed("path", "_source_path"), "_source_path"
    )
    out = metrics.aggregate(
        rows,
        [SOURCE],
        {"Amount": ["sum", "mean", "min", "max", "count", "first", "last"]},
        order_by=["_source_path", "_row_no"],
    )
    return out.orderBy(SOURCE)


def period_range_filter(spark: SparkSession, raw_dir: str, start=None, end=None) -> DataFrame:
    """Metric rows inside an inclusive month range (default: all)."""
    rows = views.period_range_filter(metric_rows(spark, raw_dir), start, end)
    return rows.select(SOURCE, YEAR, MONTH, "total_orders").orderBy(SOURCE, YEAR, MONTH)


def source_period_slice(spark: SparkSession, raw_dir: str, source: str = "All", month=None) -> DataFrame:
    """One source's metric row for one month (default: its latest)."""
    return views.source_period_slice(metric_rows(spark, raw_dir), source, month).select(
        SOURCE, YEAR, MONTH, *METRIC_COLUMNS
    )


def range_summary(spark: SparkSession, raw_dir: str, start=None, end=None) -> DataFrame:
    """Summed counts and status rates over a month range."""
    return views.range_summary(metric_rows(spark, raw_dir), start, end)


def status_distribution(spark: SparkSession, raw_dir: str, start=None, end=None) -> DataFrame:
    """Orders and share of each status category over a month range."""
    return views.status_distribution(views.range_summary(metric_rows(spark, raw_dir), start, end))


def month_over_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Changes against the previous calendar month."""
    return views.month_over_month(metric_rows(spark, raw_dir)).orderBy(SOURCE, YEAR, MONTH)


def year_over_year(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Changes against the same month a year earlier."""
    return views.year_over_year(metric_rows(spark, raw_dir)).orderBy(SOURCE, YEAR, MONTH)


def period_count_comparison(spark: SparkSession, raw_dir: str, source: str = "All", month=None) -> DataFrame:
    """Four counts of one month beside last month and last year (missing as 0)."""
    return views.period_count_comparison(metric_rows(spark, raw_dir), source, month)


def period_detail_comparison(spark: SparkSession, raw_dir: str, source: str = "All", month=None) -> DataFrame:
    """Counts and rates of one month with percent / point changes (missing as null)."""
    return views.period_detail_comparison(metric_rows(spark, raw_dir), source, month)


def source_scorecard(spark: SparkSession, raw_dir: str, sources=None, month=None) -> DataFrame:
    """Orders and rates of each selected source in one month."""
    return views.source_scorecard(metric_rows(spark, raw_dir), sources, month)


def source_trend_pivot(spark: SparkSession, raw_dir: str, sources=views.DEFAULT_PIVOT_SOURCES) -> DataFrame:
    """Order totals per selected source over the last twelve periods with data."""
    return views.source_trend_pivot(metric_rows(spark, raw_dir), sources)


def status_by_source_pivot(spark: SparkSession, raw_dir: str, sources=views.DEFAULT_PIVOT_SOURCES, month=None) -> DataFrame:
    """Count rows of one month with one column per selected source."""
    return views.status_by_source_pivot(metric_rows(spark, raw_dir), sources, month)


def top_cancellation_reasons(spark: SparkSession, raw_dir: str, start=None, end=None, k: int = 8) -> DataFrame:
    """The most frequent cancellation reasons over a month range."""
    return views.top_cancellation_reasons(
        metrics.cancellation_reasons(gold_orders(spark, raw_dir)), start, end, k
    )


def monthly_volume_series(spark: SparkSession, raw_dir: str, start=None, end=None) -> DataFrame:
    """Labelled chronological monthly totals over a range."""
    return views.monthly_volume_series(metric_rows(spark, raw_dir), start, end)


def trailing_trend(spark: SparkSession, raw_dir: str, source: str = "All") -> DataFrame:
    """A source's last twelve months with data."""
    return views.trailing_trend(metric_rows(spark, raw_dir), source)


def series_gaps(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Months without orders inside each source's span."""
    return views.series_gaps(metric_rows(spark, raw_dir))


def unknown_status_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Status spellings the dictionary leaves unmapped, counted per source."""
    gold = gold_orders(spark, raw_dir)
    known = ["Delivered", "Cancelled", "Returned", "Failed"]
    return (
        gold.where(F.col("Status_Normalized").isNotNull() & ~F.col("Status_Normalized").isin(known))
        .groupBy(SOURCE, "Status")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(SOURCE, F.desc("rows"), "Status")
    )


def metric_restatements(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How each source-month's reported counts changed as workbooks came late or again."""
    return history.metric_restatements(RawLake.read(spark, raw_dir))


def status_progression(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How order statuses moved between successive exports of the same workbook."""
    return history.status_progression(RawLake.read(spark, raw_dir))


def order_ledger(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One current record per order, from the newest workbook that mentions it."""
    return history.order_ledger(history.order_states(RawLake.read(spark, raw_dir)))


def overlapping_workbooks(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Pairs of current workbooks that hold the same orders."""
    return history.overlapping_workbooks(RawLake.read(spark, raw_dir))
