"""Reorder probabilities: better than one rate for all, and blind to later orders."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from ledgerlens.model import SalesTables
from ledgerlens.operators import reorders
from tests.builders import account, day, line, order, tables

FIRST_DAY = date(2025, 7, 1)


def test_probabilities_beat_the_average_and_ignore_later_orders(spark, sf001):
    t = SalesTables.load(spark, sf001)
    found = {r.company_name: r for r in reorders.reorder_likelihood(t, FIRST_DAY).collect()}
    rate = sum(r.reordered for r in found.values()) / len(found)
    error = sum((r.reorder_probability - r.reordered) ** 2 for r in found.values())
    assert 0 < rate < 1 and error <= 0.95 * sum((rate - r.reordered) ** 2 for r in found.values())
    # Only the latest row of an order counts, so orders placed later are left out whole.
    late = t.orders.where(F.col("order_date") >= FIRST_DAY).select("order_id").distinct()
    earlier = replace(t, orders=t.orders.join(late, "order_id", "left_anti").select(*t.orders.columns))
    for r in reorders.reorder_likelihood(earlier, FIRST_DAY).collect():
        assert not r.reordered and r.reorder_probability == pytest.approx(found[r.company_name].reorder_probability, abs=1e-6)


def test_without_history_every_company_gets_even_odds(spark):
    t = tables(
        spark, [account("A", "One"), account("B", "Two"), account("C", None)], [],
        [order(1, "A", day(0)), order(2, "A", day(179 + 5)), order(3, "B", day(4)), order(4, "B", day(5 + 180)), order(5, "C", day(0))],
        [line(n, 1) for n in range(1, 6)],
    )
    assert {tuple(r) for r in reorders.reorder_likelihood(t, day(5)).collect()} == {("One", True, 0.5), ("Two", False, 0.5)}
