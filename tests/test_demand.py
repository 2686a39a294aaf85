"""Demand forecasts: better than repeating the last quarter, and blind to later orders."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from ledgerlens.model import SalesTables
from ledgerlens.operators import demand
from ledgerlens.operators.timeline import latest_headers
from tests.builders import day, line, order, product, tables

FIRST_DAY = date(2025, 10, 1)


def test_forecast_beats_the_last_quarter_and_ignores_later_orders(spark, sf001):
    t = SalesTables.load(spark, sf001)
    found = {r.product_id: r for r in demand.demand_forecast(t, FIRST_DAY).collect()}
    dated = t.lines.distinct().join(latest_headers(t.orders, "order_date"), "order_id")
    units = lambda since: {
        r.product_id: r.units or 0
        for r in dated.where(F.col("order_date").between(since, since + timedelta(days=91))).groupBy("product_id").agg(F.sum("quantity").alias("units")).collect()
    }
    sold, before = units(FIRST_DAY), units(FIRST_DAY - timedelta(days=92))
    assert len(found) == t.products.count() and all(r.units_sold == sold.get(p, 0) for p, r in found.items())
    error = sum((r.forecast_units - r.units_sold) ** 2 for r in found.values())
    assert error <= 0.9 * sum((before.get(p, 0) - r.units_sold) ** 2 for p, r in found.items())
    earlier = replace(t, orders=t.orders.where(F.col("order_date") < FIRST_DAY))
    for r in demand.demand_forecast(earlier, FIRST_DAY).collect():
        assert r.units_sold == 0 and r.forecast_units == pytest.approx(found[r.product_id].forecast_units, abs=1e-6)


def test_short_history_gives_the_mean(spark):
    t = tables(
        spark, products=[product(1, "a"), product(2, "b")], orders=[order(1, "A", day(0)), order(2, "A", day(10)), order(3, "A", None)],
        lines=[line(1, 1, qty=8), line(1, 1, qty=8), line(2, 1, qty=3), line(2, 9, qty=5), line(3, 1, qty=7)],
    )
    assert {tuple(r) for r in demand.demand_forecast(t, day(5)).collect()} == {(1, 2.0, 3), (2, 0.0, 0)}
    assert {r.forecast_units for r in demand.demand_forecast(tables(spark, products=[product(1, "a")]), day(5)).collect()} == {0.0}


def test_lines_are_not_read_again_after_learning(spark, sf001):
    found = demand.demand_forecast(SalesTables.load(spark, sf001), FIRST_DAY)
    assert not [f for f in found.inputFiles() if "order_" in f]
