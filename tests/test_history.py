"""Restatements, status moves, the order ledger, overlaps and catching up, against plain versions.

The lake is drawn at random for the tests: paths with several versions, unreadable ones among them, an
order id that a third of the rows share, repeated deliveries and blank ids."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from lake_fixture import CANON, ZIP, small_lake

from orderlake.operators import history, layers, metrics

COUNTS = ("total_orders", "delivered", "cancelled", "returned", "failed")


@pytest.fixture(scope="module")
def lake(spark):
    draw = random.Random(5)
    base, books, rows, file_id = small_lake(spark), [], [], 0
    for path in [f"raw/{source}/{k}.xlsx" for source in ("marketplace", "partner") for k in range(4)]:
        held = []
        for version in range(draw.choice([1, 2, 3, 4])):
            file_id += 1
            written = dt.datetime(2024, draw.randrange(2, 8), draw.choice([1, 10, 10]))
            readable = draw.random() < 0.8
            books.append((file_id, path, 10, written, ZIP if readable else "00", ["Orders"] if readable else None, CANON if readable else None))
            held = [(o, d, draw.choice(["Pending", "Delivered", "Cancelled", None])) if draw.random() < 0.5 else (o, d, s) for o, d, s in held]
            held += [(draw.choice(["HOT", "", None, f"o{draw.randrange(12)}", f" o{draw.randrange(12)} "]), 45306.0 + draw.choice([0, 1, 31]), "Pending") for _ in range(draw.randrange(5))]
            if readable:
                for k, (order, day, status) in enumerate(held):
                    rows += [(file_id, "Orders", k + 1, None, day, order, status, None, float(k))] * draw.choice([1, 1, 2])
    kinds = {t.name: t.dataType for t in base.sheet_rows.schema}
    made = spark.createDataFrame(rows, "file_id bigint, sheet string, row_no int, date_text string, date_serial double, order_ref string, status string, reason string, amount double")
    for name in set(kinds) - set(made.columns):
        made = made.selectExpr("*", f"cast(null as {kinds[name].simpleString()}) as {name}")
    return replace(base, workbooks=spark.createDataFrame(books, base.workbooks.schema), sheet_rows=made)


def current_at(lake, moment):
    return replace(lake, workbooks=lake.workbooks.where(f"modified_at < timestamp_ntz '{moment}'"))


def test_restatements_equal_counts_computed_anew_at_each_snapshot(lake):
    expected, before = set(), {}
    for month in range(2, 9):
        day = dt.date(2024, month, 1)
        now = {(r.Source, r.Year, r.Month): tuple(r[c] for c in COUNTS) for r in metrics.monthly_by_source(layers.orders(current_at(lake, day))).collect()}
        for key in now.keys() | before.keys():
            old, new = before.get(key, (0,) * 5), now.get(key, (0,) * 5)
            if old != new:
                expected.add((*key, day, *new, new[0] - old[0]))
        before = now
    got = [tuple(r) for r in history.metric_restatements(lake).collect()]
    assert len(got) == len(expected) > 5 and set(got) == expected


def version_rows(lake):
    """Silver rows of each readable version, one lake with a single version at a time."""
    found = {}
    for book in lake.workbooks.orderBy("path", "modified_at", "file_id").collect():
        if book.header:
            only = replace(lake, workbooks=lake.workbooks.where(f"file_id = {book.file_id}"))
            found[book.file_id] = (book, layers.orders(only, keep_lineage=True, extras=("Amount",)).collect())
    return found


def test_status_moves_ledger_and_overlaps_equal_plain_versions(lake):
    versions = version_rows(lake)
    moves, by_path = Counter(), defaultdict(list)
    for book, rows in versions.values():
        last = {}
        for r in sorted(rows, key=lambda r: r._row_no):
            if r.Order_ID:
                last[r.Order_ID] = (r.Source, r.Status_Normalized)
        by_path[book.path].append(last)
    for chain in by_path.values():
        for one, other in zip(chain, chain[1:]):
            moves.update((*one[order], other[order][1]) for order in one.keys() & other.keys())
    got = {tuple(r)[:4]: r.share for r in history.status_progression(lake).collect()}
    assert set(got) == {(*key, n) for key, n in moves.items()} and got
    for (source, old, _, n), share in got.items():
        assert share == pytest.approx(100 * n / sum(m for key, m in moves.items() if key[:2] == (source, old)))

    newest = {}
    for book in lake.workbooks.orderBy("modified_at", "file_id").collect():
        newest[book.path] = book.file_id
    orders, held = defaultdict(list), defaultdict(set)
    for file_id in newest.values():
        for r in versions[file_id][1] if file_id in versions else ():
            if r.Order_ID:
                orders[r.Source, r.Order_ID].append(((versions[file_id][0].modified_at, file_id, r._row_no), r))
                held[versions[file_id][0].path].add(r.Order_ID)
    expected = set()
    for key, rows in orders.items():
        r = max(rows, key=lambda pair: pair[0])[1]
        expected.add((*key, r.Date, r.Status_Normalized, r.Reason_cancelled, r.Amount, min(x.Date for _, x in rows), len(rows)))
    states = history.order_states(lake)
    assert {tuple(r) for r in history.order_ledger(states).collect()} == expected
    parts = [history.order_states(replace(lake, workbooks=lake.workbooks.where(f"hash(path) % 2 {sign} 0"))) for sign in ("!=", "=")]
    assert {tuple(r) for r in history.order_ledger(history.merge_order_states(*parts)).collect()} == expected

    pairs = {
        (a, b, len(held[a] & held[b]), len(held[a]), len(held[b]), 100 * len(held[a] & held[b]) / min(len(held[a]), len(held[b])))
        for a in held for b in held if a < b and held[a] & held[b]
    }
    assert {tuple(r) for r in history.overlapping_workbooks(lake).collect()} == pairs and pairs
