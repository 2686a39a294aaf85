"""Small hand-built sales tables for rule tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerlens.model import ACCOUNTS_SCHEMA, ORDER_LINES_SCHEMA, ORDERS_SCHEMA, PRODUCTS_SCHEMA, SalesTables

T0 = dt.datetime(2024, 1, 1, 12, 0, 0)


def account(cid, name):
    return (cid, name, None, None, None, None)


def product(pid, name):
    return (pid, name, None, None, None, Decimal("1.00"), 1, False)


def order(oid, cid, od, rd=None, sd=None, country="X", loaded=T0):
    return (oid, cid, 1, od, rd, sd, 1, Decimal("0.00"), None, None, country, loaded)


def line(oid, pid, price="1.00", qty=1, disc="0.00", loaded=T0):
    p = None if price is None else Decimal(price)
    d = None if disc is None else Decimal(disc)
    return (oid, pid, p, qty, d, loaded)


def tables(spark, accounts=(), products=(), orders=(), lines=()) -> SalesTables:
    return SalesTables(
        accounts=spark.createDataFrame(list(accounts), ACCOUNTS_SCHEMA),
        products=spark.createDataFrame(list(products), PRODUCTS_SCHEMA),
        orders=spark.createDataFrame(list(orders), ORDERS_SCHEMA),
        lines=spark.createDataFrame(list(lines), ORDER_LINES_SCHEMA),
    )


def day(n: int) -> dt.date:
    return dt.date(2024, 1, 1) + dt.timedelta(days=n)
