"""Period comparisons, pivots and top-k on a sparse made-up monthly series."""

from __future__ import annotations

import pytest

from orderlake.operators import views
from orderlake.operators.metrics import aggregate

COLS = (
    "Source string, Year int, Month int, total_orders bigint, delivered bigint, cancelled bigint, "
    "returned bigint, failed bigint, delivery_rate double, cancel_rate double"
)
# A sparse made-up series: 2024-03..11 are missing, 2024-12 has no deliveries.
SERIES = [
    ("All", 2024, 1, 100, 75, 10, 5, 5, 75.0, 10.0),
    ("All", 2024, 2, 200, 160, 20, 10, 5, 80.0, 10.0),
    ("All", 2024, 12, 50, 0, 5, 0, 0, 0.0, 10.0),
    ("All", 2025, 1, 150, 90, 30, 0, 0, 60.0, 20.0),
    ("web", 2024, 9, 10, 5, 1, 0, 0, 50.0, 10.0),
    ("web", 2024, 12, 20, 10, 2, 0, 0, 50.0, 10.0),
]


@pytest.fixture()
def metrics(spark):
    return spark.createDataFrame(SERIES, COLS)


def test_month_and_year_over_year_use_calendar_predecessors(spark, metrics):
    mom = {(r.Source, r.Year, r.Month): r for r in views.month_over_month(metrics).collect()}
    feb = mom[("All", 2024, 2)]
    assert (feb.total_pct, round(feb.delivered_pct, 6), feb.delivery_pts) == (100.0, 113.333333, 5.0)
    assert mom[("All", 2024, 12)].total_pct is None and mom[("All", 2024, 12)].delivery_pts is None
    jan = mom[("All", 2025, 1)]
    assert (jan.total_pct, jan.delivered_pct, jan.delivery_pts) == (200.0, None, 60.0)
    assert mom[("web", 2024, 12)].total_pct is None
    yoy = {(r.Source, r.Year, r.Month): r for r in views.year_over_year(metrics).collect()}
    assert (yoy[("All", 2025, 1)].total_pct, yoy[("All", 2025, 1)].delivery_pts) == (50.0, -15.0)


def test_count_and_detail_comparisons(spark, metrics):
    counts = [tuple(r) for r in views.period_count_comparison(metrics).collect()]
    assert counts == [("Total", 150, 50, 100), ("Delivered", 90, 0, 75), ("Cancelled", 30, 5, 10), ("Returned", 0, 0, 5)]
    gap = views.period_count_comparison(metrics, "All", (2024, 6)).collect()
    assert gap == []
    detail = {r.metric: r for r in views.period_detail_comparison(metrics, "All", (2024, 12)).collect()}
    assert detail["Total Orders"].previous is None and detail["Total Orders"].mom is None
    assert detail["Delivery Rate"].current == 0.0
    missing = views.period_detail_comparison(metrics, "All", (2023, 5)).collect()
    assert len(missing) == 5 and all(r.current is None for r in missing)


def test_range_filters_summary_and_errors(spark, metrics):
    assert views.period_range_filter(metrics).count() == 6
    assert views.period_range_filter(metrics, (2024, 2), (2024, 12)).count() == 4
    s = views.range_summary(metrics, (2024, 1), (2024, 2)).first()
    assert (s.total_orders, s.delivered, s.delivery_rate) == (300, 235, 235 / 300 * 100)
    empty = views.range_summary(metrics, (2030, 1), (2030, 2)).first()
    assert (empty.total_orders, empty.delivery_rate) == (0, 0.0)
    with pytest.raises(ValueError):
        views.period_range_filter(metrics, (2025, 1), (2024, 1))
    january = views.range_summary(metrics, (2024, 1), (2024, 1))
    shares = {r.status: r.share for r in views.status_distribution(january).collect()}
    # The share's denominator is the categorised orders (95), not all 100 orders.
    assert shares == {k: v / 95 * 100 for k, v in {"Delivered": 75, "Cancelled": 10, "Returned": 5, "Failed": 5}.items()}


def test_trend_pivot_orders_periods_numerically(spark, metrics):
    out = views.source_trend_pivot(metrics, ["web"], periods=2).collect()
    assert [(r.Year, r.Month, r.web) for r in out] == [(2024, 9, 10), (2024, 12, 20)]
    status = {r.metric: r.web for r in views.status_by_source_pivot(metrics, ["web", "shop"], (2024, 9)).collect()}
    assert status["Total"] == 10
    trend = [(r.Year, r.Month) for r in views.trailing_trend(metrics, "All", periods=3).collect()]
    assert trend == [(2024, 2), (2024, 12), (2025, 1)]
    series = views.monthly_volume_series(metrics).collect()
    assert [r.label for r in series] == ["Jan 2024", "Feb 2024", "Dec 2024", "Jan 2025"]
    gaps = views.series_gaps(metrics.where("Source = 'web'")).collect()
    assert [(r.Year, r.Month) for r in gaps] == [(2024, 10), (2024, 11)]


def test_top_reasons_break_ties_by_reason(spark):
    reasons = spark.createDataFrame(
        [(2024, 1, "b", 3), (2024, 1, "a", 3), (2024, 2, "c", 1), (2024, 2, "b", 1)],
        "Year int, Month int, Reason_cancelled string, count bigint",
    )
    top = [tuple(r) for r in views.top_cancellation_reasons(reasons, k=2).collect()]
    assert top == [("b", 4), ("a", 3)]


def test_generic_aggregate_first_last_keep_nulls(spark):
    df = spark.createDataFrame(
        [("s", "p1", 2, None), ("s", "p1", 1, 5.0), ("s", "p2", 1, 7.0)], "g string, p string, r int, a double"
    )
    out = aggregate(df, ["g"], {"a": ["sum", "mean", "count", "first", "last", "nope"]}, order_by=["p", "r"]).first()
    assert (out.a_sum, out.a_mean, out.a_count, out.a_first, out.a_last) == (12.0, 6.0, 3, 5.0, 7.0)
    out2 = aggregate(df, ["g"], {"a": "first"}, order_by=["r", "p"]).first()
    assert out2.a_first == 5.0
