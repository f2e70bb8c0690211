"""Buyer, product and province figures against plain counts over orders drawn for the tests.

One buyer, the guest account and one SKU hold about a third of the rows each."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from orderlake.operators import metrics
from orderlake.settings import GUEST_BUYER


@pytest.fixture(scope="module")
def orders(spark):
    draw = random.Random(3)
    rows = [
        (
            draw.choice(["shop", "Shop", "outlet"]), draw.choice([2023, 2024]), draw.randrange(1, 13),
            draw.choice([7, 7, GUEST_BUYER, GUEST_BUYER, None, draw.randrange(30)]),
            draw.choice(["HOT", "HOT", None, "", f"s{draw.randrange(6)}", f"S{draw.randrange(6)}"]),
            draw.choice(["Huế", "Hue", "", None]), draw.choice([None, -5.0, 12.5]), draw.choice(["Delivered", "Cancelled", None]),
        )
        for _ in range(900)
    ]
    rows.append(("shop", 2024, 1, None, None, "Without amounts", None, "Delivered"))
    return spark.createDataFrame(
        rows, "Source string, Year int, Month int, Buyer bigint, SKU string, Province string, Amount double, Status_Normalized string"
    )


def test_repeat_rate_counts_orders_of_buyers_seen_in_earlier_months(orders):
    months, first = defaultdict(list), {}
    for r in orders.collect():
        if r.Buyer not in (None, GUEST_BUYER):
            months[r.Source, r.Year, r.Month].append(r.Buyer)
            key = (r.Source, r.Buyer)
            first[key] = min(first.get(key, (9999, 0)), (r.Year, r.Month))
    expected = {k: (len(b), sum(first[k[0], x] < k[1:] for x in b)) for k, b in months.items()}
    found = metrics.buyer_repeat_rate(orders).collect()
    assert {tuple(r)[:3]: (r.buyer_orders, r.repeat_orders) for r in found} == expected
    assert all(r.repeat_rate == pytest.approx(100 * r.repeat_orders / r.buyer_orders, abs=0.0501) for r in found)


@pytest.mark.parametrize("k", [2, 8, 1000])
def test_best_sellers_have_defined_ties_and_shares_of_all_orders_with_a_sku(orders, k):
    months = defaultdict(Counter)
    for r in orders.collect():
        if r.SKU:
            months[r.Source, r.Year, r.Month][r.SKU] += 1
    expected = [
        (*month, place, sku, n, 100 * n / counts.total())
        for month, counts in sorted(months.items())
        for place, (sku, n) in enumerate(sorted(counts.items(), key=lambda pair: (-pair[1], pair[0]))[:k], 1)
    ]
    found = [tuple(r) for r in metrics.sku_mix_by_month(orders, k).collect()]
    assert [r[:-1] for r in found] == [r[:-1] for r in expected]
    assert [r[-1] for r in found] == pytest.approx([r[-1] for r in expected])


def test_province_values_and_rates(orders):
    rows = defaultdict(list)
    for r in orders.collect():
        if r.Province:
            rows[r.Province].append(r)
    found = {r.Province: tuple(r)[1:] for r in metrics.revenue_by_province(orders).collect()}
    assert found.keys() == rows.keys() and found["Without amounts"] == (1, 0.0, 0.0, 100.0)
    for name, (n, gross, value, rate) in found.items():
        delivered = [r for r in rows[name] if r.Status_Normalized == "Delivered"]
        assert (n, gross, value) == (len(rows[name]), sum(r.Amount or 0 for r in rows[name]), sum(r.Amount or 0 for r in delivered))
        assert rate == pytest.approx(100 * len(delivered) / n, abs=0.0501)
    assert metrics.revenue_by_province(orders.limit(0)).isEmpty() and metrics.sku_mix_by_month(orders.limit(0)).isEmpty()
