"""Monthly order metrics and other aggregates over the gold orders.

All aggregates are single `groupBy` passes with partial (map-side) aggregation, so one
hot source or month is combined per task before the shuffle. Metric tables are small
(sources x months) and feed the views in `orderlake.operators.views`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.status import rate
from orderlake.settings import (
    ALL_SOURCES,
    CANCELLED,
    DATE,
    DELIVERED,
    FAILED,
    GUEST_BUYER,
    MONTH,
    ORDER_ID,
    REASON,
    RETURNED,
    SOURCE,
    STATUS,
    STATUS_NORMALIZED,
    YEAR,
)

COUNT_COLUMNS = ("total_orders", "delivered", "cancelled", "returned", "failed")
METRIC_COLUMNS = (*COUNT_COLUMNS, "delivery_rate", "cancel_rate")


def status_column(df: DataFrame) -> Column:
    """The category column the counts use: Status_Normalized, or Status without it."""
    return F.col(STATUS_NORMALIZED if STATUS_NORMALIZED in df.columns else STATUS)


def five_counts(status: Column) -> list[Column]:
    """total_orders and the four exact-category counts; other values count in the total."""
    return [
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(status == DELIVERED).alias("delivered"),
        F.count_if(status == CANCELLED).alias("cancelled"),
        F.count_if(status == RETURNED).alias("returned"),
        F.count_if(status == FAILED).alias("failed"),
    ]


def status_rates(df: DataFrame) -> DataFrame:
    """Add delivery_rate and cancel_rate: count / total_orders * 100, one decimal."""
    return df.withColumns({
        "delivery_rate": rate("delivered", "total_orders"),
        "cancel_rate": rate("cancelled", "total_orders"),
    })


def reject_reserved_source(source: Column) -> Column:
    """Fail the job when a real source is named 'All' (any case), the reserved name of
    the cross-source rows; checked inside the aggregate, with no extra pass."""
    return F.when(
        F.lower(source) == ALL_SOURCES.lower(),
        F.raise_error(F.lit(f"a source may not be named '{ALL_SOURCES}'")),
    ).otherwise(source)


def monthly_by_source(orders: DataFrame) -> DataFrame:
    """The five counts and two rates per (Source, Year, Month), in key order."""
    out = orders.groupBy(SOURCE, YEAR, MONTH).agg(*five_counts(status_column(orders)))
    return status_rates(out).orderBy(SOURCE, YEAR, MONTH)


def monthly_totals(orders: DataFrame) -> DataFrame:
    """The five counts and two rates per (Year, Month) across all sources."""
    out = orders.groupBy(YEAR, MONTH).agg(*five_counts(status_column(orders)))
    return status_rates(out).orderBy(YEAR, MONTH)


def metrics_with_all(orders: DataFrame) -> DataFrame:
    """Per-source monthly metrics plus one 'All' row per month summing the sources.

    One aggregate over two grouping sets, so the orders are read once; the 'All' rates
    are recomputed from the summed counts. A real source named 'All' fails the job.
    """
    src = reject_reserved_source(F.col(SOURCE)).alias(SOURCE)
    agg = (
        orders.select(src, YEAR, MONTH, status_column(orders).alias("_status"))
        .groupingSets([[SOURCE, YEAR, MONTH], [YEAR, MONTH]], SOURCE, YEAR, MONTH)
        .agg(*five_counts(F.col("_status")), F.grouping(SOURCE).alias("_all"))
    )
    out = agg.withColumn(
        SOURCE, F.when(F.col("_all") == 1, F.lit(ALL_SOURCES)).otherwise(F.col(SOURCE))
    ).drop("_all")
    return status_rates(out).select(SOURCE, YEAR, MONTH, *METRIC_COLUMNS)


def cancellation_reasons(orders: DataFrame) -> DataFrame:
    """Cancelled orders per (Year, Month, reason); '' counts as a reason, null does not.
    Ordered by period, then count descending, then reason. Empty without a reason
    column."""
    if REASON not in orders.columns:
        return orders.sparkSession.createDataFrame(
            [], f"{YEAR} int, {MONTH} int, {REASON} string, count bigint"
        )
    status = status_column(orders)
    out = (
        orders.where((status == CANCELLED) & F.col(REASON).isNotNull())
        .groupBy(YEAR, MONTH, REASON)
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return out.orderBy(YEAR, MONTH, F.desc("count"), REASON)


def source_list(metrics: DataFrame) -> DataFrame:
    """Distinct sources without the reserved 'All', ascending by code point."""
    return (
        metrics.where(F.col(SOURCE) != ALL_SOURCES).select(SOURCE).distinct().orderBy(SOURCE)
    )


def period_calendar(metrics: DataFrame, source: str | None = None) -> DataFrame:
    """Per year: its sorted distinct months with data, and the first and last of them.
    Over all sources (excluding the 'All' rows) or for one source."""
    rows = metrics.where(F.col(SOURCE) == source) if source is not None else metrics.where(
        F.col(SOURCE) != ALL_SOURCES
    )
    return (
        rows.groupBy(YEAR)
        .agg(
            F.array_sort(F.collect_set(MONTH)).alias("months"),
            F.min(MONTH).alias("first_month"),
            F.max(MONTH).alias("last_month"),
        )
        .orderBy(YEAR)
    )


def revenue_by_province(orders: DataFrame) -> DataFrame:
    """Per delivery province, across sources: orders, gross and delivered value (0 when no row has an
    Amount) and delivery rate. Orders without a province are left out."""
    delivered = F.col(STATUS_NORMALIZED) == DELIVERED
    value = lambda amount: F.coalesce(F.sum(amount), F.lit(0.0))
    out = orders.where(F.col("Province") != "").groupBy("Province").agg(
        F.count(F.lit(1)).alias("orders"),
        value(F.col("Amount")).alias("gross_value"),
        value(F.when(delivered, F.col("Amount"))).alias("delivered_value"),
        F.count_if(delivered).alias("delivered"),
    )
    return out.withColumn("delivery_rate", rate("delivered", "orders")).drop("delivered").orderBy("Province")


def sku_mix_by_month(orders: DataFrame, k: int = 8) -> DataFrame:
    """The k SKUs with the most orders of each source and month (ties: smaller SKU first), and their
    share in percent of that source-month's orders with a SKU.

    Orders are counted per SKU first, so a best-seller is combined before the shuffle, and
    the ranking sees one row per SKU."""
    month = (SOURCE, YEAR, MONTH)
    counts = orders.where(F.col("SKU") != "").groupBy(*month, "SKU").agg(F.count(F.lit(1)).alias("orders"))
    totals = counts.groupBy(*month).agg(F.sum("orders").alias("total"))
    place = F.row_number().over(Window.partitionBy(*month).orderBy(F.desc("orders"), "SKU"))
    top = counts.withColumn("rank", place).where(F.col("rank") <= k)
    return top.join(totals, list(month)).select(
        *month, "rank", "SKU", "orders", (F.col("orders") / F.col("total") * 100).alias("share")
    ).orderBy(*month, "rank")


def buyer_repeat_rate(orders: DataFrame, guest: int = GUEST_BUYER) -> DataFrame:
    """Per source and month: orders with a known buyer, and how many of them come from buyers who
    ordered from the source in an earlier month. The shared `guest` account is no buyer.

    A buyer's orders are counted per month first, so that the search for the first month sees at most one row a month."""
    counts = orders.where(F.col("Buyer") != guest).groupBy(SOURCE, "Buyer", YEAR, MONTH).agg(F.count(F.lit(1)).alias("orders"))
    month = F.struct(YEAR, MONTH)
    first = F.min(month).over(Window.partitionBy(SOURCE, "Buyer"))
    out = counts.withColumn("again", month > first).groupBy(SOURCE, YEAR, MONTH).agg(
        F.sum("orders").alias("buyer_orders"), F.sum(F.when(F.col("again"), F.col("orders")).otherwise(0)).alias("repeat_orders")
    )
    return out.withColumn("repeat_rate", rate("repeat_orders", "buyer_orders")).orderBy(SOURCE, YEAR, MONTH)


def order_value_by_month(orders: DataFrame, amount: str = "Amount") -> DataFrame:
    """Gross, delivered and refunded value, average order value and priced orders per
    (Source, Year, Month). Sums are 0 when nothing qualifies; the average is null."""
    a = F.col(amount).cast("double") if amount in orders.columns else F.lit(None).cast("double")
    status = status_column(orders)
    return orders.groupBy(SOURCE, YEAR, MONTH).agg(
        F.coalesce(F.sum(a), F.lit(0.0)).alias("gross_value"),
        F.coalesce(F.sum(F.when(status == DELIVERED, a)), F.lit(0.0)).alias("delivered_value"),
        F.coalesce(F.sum(F.when(a < 0, a)), F.lit(0.0)).alias("refunds"),
        F.avg(a).alias("avg_value"),
        F.count(a).alias("priced_orders"),
    ).orderBy(SOURCE, YEAR, MONTH)


def approx_distinct_orders(orders: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Row count and a HyperLogLog++ estimate of distinct order ids per source-month; a
    fixed-size sketch per group, so a hot month costs no more memory than a cold one."""
    return orders.groupBy(SOURCE, YEAR, MONTH).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.approx_count_distinct(ORDER_ID, rsd).alias("distinct_orders"),
    ).orderBy(SOURCE, YEAR, MONTH)


def amount_quantiles(
    orders: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10_000,
    amount: str = "Amount",
) -> DataFrame:
    """Approximate percentiles of order value per source (rank error <= n / accuracy),
    from mergeable per-task sketches; nulls ignored, refunds included."""
    a = F.col(amount).cast("double")
    agg = orders.where(a.isNotNull()).groupBy(SOURCE).agg(
        F.count(F.lit(1)).alias("priced_orders"),
        F.percentile_approx(a, list(quantiles), accuracy).alias("_q"),
    )
    names = [f"p{round(q * 100)}" for q in quantiles]
    return agg.select(
        SOURCE, "priced_orders", *[F.get("_q", i).alias(n) for i, n in enumerate(names)]
    ).orderBy(SOURCE)


def duplicate_order_report(orders: DataFrame) -> DataFrame:
    """Order ids seen more than once within a source: occurrences, distinct months and
    the date span. Metrics count rows, so this sizes the double counting."""
    month_idx = F.col(YEAR) * 12 + F.col(MONTH)
    return (
        orders.where(F.col(ORDER_ID).isNotNull())
        .groupBy(SOURCE, ORDER_ID)
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.count_distinct(month_idx).alias("months"),
            F.min(DATE).alias("first_date"),
            F.max(DATE).alias("last_date"),
        )
        .where(F.col("occurrences") >= 2)
        .orderBy(SOURCE, ORDER_ID)
    )


def aggregate(
    df: DataFrame,
    group_by: Sequence[str],
    aggregations: Mapping[str, str | Sequence[str]],
    order_by: Sequence[str] | None = None,
) -> DataFrame:
    """Generic group-by; outputs are named `{column}_{function}`.

    Functions: sum, mean, min, max (nulls skipped), count (rows, nulls included), first
    and last (the value at the smallest / largest `order_by` key, even when null).
    Unknown function names are ignored. first/last need `order_by` so that the answer
    does not depend on how rows happen to be partitioned.
    """
    exprs: list[Column] = []
    key = F.struct(*order_by) if order_by else None
    for column, fns in aggregations.items():
        for fn in [fns] if isinstance(fns, str) else fns:
            c = F.col(column)
            name = f"{column}_{fn}"
            if fn == "sum":
                exprs.append(F.sum(c).alias(name))
            elif fn == "mean":
                exprs.append(F.avg(c).alias(name))
            elif fn == "min":
                exprs.append(F.min(c).alias(name))
            elif fn == "max":
                exprs.append(F.max(c).alias(name))
            elif fn == "count":
                exprs.append(F.count(F.lit(1)).alias(name))
            elif fn in ("first", "last"):
                if key is None:
                    raise ValueError("first/last need an order_by key")
                pick = F.min_by if fn == "first" else F.max_by
                exprs.append(pick(c, key).alias(name))
    return df.groupBy(*group_by).agg(*exprs)
