"""Baskets, previous prices, the backlog and late-order risk on small tables with expected rows."""

from __future__ import annotations

import random
from collections import Counter
from decimal import Decimal as D
from itertools import combinations

import pytest

from ledgerlens.operators import baskets, late_risk, timeline
from tests.builders import day, line, order, product, tables


def test_pairs_against_a_plain_count_with_one_very_common_product(spark):
    rng = random.Random(5)
    names = {1: "common", 2: "b", 3: "c", 4: None, 5: "b", 6: "é"}
    lines = [(o, p) for o in range(300) for p in [1, *rng.choices(range(1, 9), k=rng.randint(0, 5))]]
    found = baskets.products_bought_together(
        tables(spark, products=[product(i, n) for i, n in names.items()], lines=[line(o, p) for o, p in lines + lines[:50]])
    ).collect()
    held: dict[int, set] = {}
    for o, p in lines:
        if p in names:
            held.setdefault(o, set()).add(names[p])
    single = Counter(n for s in held.values() for n in s)
    pairs = Counter(p for s in held.values() for p in combinations(sorted(s, key=lambda n: (n is not None, n)), 2))
    assert {(r.product_a, r.product_b): r.orders_together for r in found} == dict(pairs)
    for r in found:
        assert r.lift == pytest.approx(len(held) * r.orders_together / (single[r.product_a] * single[r.product_b]))


def test_previous_price_takes_the_last_earlier_day(spark):
    orders = [order(1, "A", day(1)), order(2, "A", day(1)), order(3, "A", day(4)), order(4, "A", day(9)), order(5, "A", None)]
    lines = [line(1, 7, "9.00"), line(2, 7, "2.00"), line(2, 7, "3.00"), line(3, 7, None), line(4, 7, "5.00"), line(5, 7, "8.00"), line(6, 7)]
    rows = timeline.price_before_order(tables(spark, orders=orders, lines=lines + lines[:2])).collect()
    assert sorted((r.order_id, r.previous_date, r.previous_price) for r in rows if r.order_id in (3, 4)) == [
        (3, day(1), D("3.00")), (4, day(1), D("3.00")),
    ]
    assert [r.previous_price for r in rows if r.order_id not in (3, 4)] == [None] * 5


def test_backlog_of_every_day(spark):
    orders = [
        order(1, "A", day(0), day(2), day(4)), order(2, "A", day(1), None, None), order(3, "A", day(1), day(5), day(1)),
        order(4, "A", day(5), day(3), None), order(5, "A", None, day(1), None),
    ]
    rows = timeline.open_orders_by_day(tables(spark, orders=orders + orders[:2]).orders).orderBy("day").collect()
    assert [tuple(r) for r in rows] == [
        (day(0), 1, 1, 0), (day(1), 2, 2, 0), (day(2), 0, 2, 1), (day(3), 0, 2, 1), (day(4), 0, 1, 0), (day(5), 1, 2, 1),
    ]
    assert timeline.open_orders_by_day(tables(spark).orders).count() == 0


def test_risk_follows_the_destination_and_ignores_the_outcome(spark):
    past = [order(i, "A", day(i % 50), day(i % 50 + 10), day(i % 50 + (12 if i % 4 else 5)), "Slow") for i in range(200)]
    past += [order(i, "A", day(i % 50), day(i % 50 + 10), day(i % 50 + (12 if i % 20 == 0 else 5)), "Fast") for i in range(200, 400)]
    new = [order(500, "A", day(60), day(70), None, "slow "), order(501, "A", day(60), day(70), day(99), "Fast"), order(502, "A", day(60), None, day(99), "Slow"),
           order(503, "A", day(60), day(70), day(61), "Elsewhere"), order(504, None, None)]
    found = {r.order_id: r for r in late_risk.late_order_risk(tables(spark, orders=past + new).orders, day(55)).collect()}
    assert {k: r.shipped_late for k, r in found.items()} == {500: None, 501: True, 502: False, 503: False}
    assert found[500].late_probability == pytest.approx(0.75, abs=0.05) and found[501].late_probability == pytest.approx(0.05, abs=0.03)
    assert found[502].late_probability == 0 and 0 < found[503].late_probability < 1
    unknown = late_risk.late_order_risk(tables(spark, orders=new).orders, day(55)).collect()
    assert {r.late_probability for r in unknown} == {0.0, 0.5}


def test_risk_beats_the_average_rate_on_stored_orders(spark, sf001):
    from datetime import date

    from ledgerlens import jobs
    from ledgerlens.model import read_table

    orders = timeline.latest_headers(read_table(spark, sf001, "order_headers"), "order_date", "required_date", "shipped_date")
    past = [r.late for r in orders.where("order_date < '2025-01-01' and shipped_date is not null").selectExpr("coalesce(shipped_date > required_date, false) as late").collect()]
    rate = sum(past) / len(past)
    scored = [r for r in jobs.late_order_risk(spark, sf001, date(2025, 1, 1)).collect() if r.shipped_late is not None]
    error = sum((r.late_probability - r.shipped_late) ** 2 for r in scored)
    assert error <= 0.97 * sum((rate - r.shipped_late) ** 2 for r in scored)
