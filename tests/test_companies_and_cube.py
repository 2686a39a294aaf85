"""Company names typed differently, and subtotals of revenue, on small tables with expected rows."""

from __future__ import annotations

from decimal import Decimal as D

from ledgerlens.operators import companies, cube
from tests.builders import account, day, line, order, product, tables


def test_spellings_of_one_name_are_one_company(spark):
    names = {
        "B2": "Caf\u00e9 Gro\u00df", "A1": "CAFE\u0301  GROSS ", "C3": "Caf\u00e9 Gro\u00df", "D4": "Cafe Gross", "E5": None, "F6": "  ", "G7": "Cafe Gross.", "H8": "cafe gross",
    }
    found = companies.company_master(tables(spark, accounts=[account(c, n) for c, n in names.items()]).accounts)
    assert {r.customer_id: tuple(r)[1:] for r in found.collect()} == {
        **dict.fromkeys(("A1", "B2", "C3"), ("A1", "Caf\u00e9 Gro\u00df", 3)), **dict.fromkeys(("D4", "H8"), ("D4", "Cafe Gross", 2)),
        "E5": ("E5", None, 1), "F6": ("F6", "  ", 1), "G7": ("G7", "Cafe Gross.", 1),
    }
    assert companies.company_master(tables(spark).accounts).count() == 0


def test_orders_and_companies_count_once_in_each_subtotal(spark):
    catalog = [(p, n, 1, category, *rest) for (p, n, _, _, *rest), category in ((product(1, "a"), 10), (product(2, "b"), 20))]
    t = tables(
        spark, [account("A", "One"), account("B", "Two")], catalog,
        [order(1, "A", day(0)), order(2, "A", day(100), country="Y"), order(3, "B", day(0))],
        [line(1, 1, "2.00"), line(1, 2, "3.00"), line(2, 1, "4.00"), line(3, 9, None), line(8, 1, "1.00")],
    )
    found = {(r.grouped_by, r.quarter, r.ship_country, r.category_id): (r.revenue, r.orders, r.companies) for r in cube.revenue_cube(t).collect()}
    assert found["", None, None, None] == (D(10), 4, 2)
    assert found["quarter", day(0), None, None] == (D(5), 2, 2)
    assert found["quarter", None, None, None] == (D(1), 1, 0)
    assert found["category_id", None, None, 10] == (D(7), 3, 1)
    assert found["category_id", None, None, None] == (None, 1, 1)
    assert found["quarter,ship_country,category_id", day(0), "X", 20] == (D(3), 1, 1)
    assert {k[0] for k in found} == {"", "quarter", "ship_country", "category_id", "quarter,ship_country", "quarter,category_id",
                                     "ship_country,category_id", "quarter,ship_country,category_id"}


def test_groupings_do_not_repeat_the_rows_of_each_company(spark):
    plan = cube.revenue_cube(tables(spark))._jdf.queryExecution().optimizedPlan().toString()
    repeated = [row for row in plan.splitlines() if "Expand" in row]
    assert repeated and not any("company_name" in row for row in repeated)
