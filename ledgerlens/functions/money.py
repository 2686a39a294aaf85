"""Money and rounding expressions.

Money stays decimal end to end so sums are exact; only ratios become
doubles. Rounding is half away from zero, which is what Spark's decimal
``round`` does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact net line revenue: DECIMAL(12,2) * INT * (1 - DECIMAL(3,2)) needs four places.
REVENUE_TYPE = "decimal(38,4)"
# Spend rounded to cents.
SPEND_TYPE = "decimal(38,2)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def net_revenue(
    price: str | Column = "unit_price",
    quantity: str | Column = "quantity",
    discount: str | Column = "discount",
) -> Column:
    """``unit_price * quantity * (1 - discount)`` as an exact DECIMAL(38,4).

    NULL when any factor is NULL, so aggregate sums skip such lines.
    """
    qty = _col(quantity).cast("decimal(10,0)")
    return (_col(price) * qty * (F.lit(1) - _col(discount))).cast(REVENUE_TYPE)


def round_cents(amount: str | Column) -> Column:
    """Round a decimal amount half away from zero to two places."""
    return F.round(_col(amount), 2).cast(SPEND_TYPE)


def rounded_mean(total: str | Column, count: str | Column, scale_type: str = "decimal(12,2)") -> Column:
    """Mean of integers ``total / count`` rounded half away from zero to 2 places.

    Integer arithmetic only: ``sign(s) * ((200*|s| + n) div (2n)) / 100``. A
    decimal division would first round to six places and could round twice.
    NULL when ``count`` is zero or NULL.
    """
    s = _col(total).cast("bigint")
    n = _col(count).cast("bigint")
    rounded = F.call_function("div", F.lit(200) * F.abs(s) + n, F.nullif(F.lit(2) * n, F.lit(0)))
    hundredths = F.signum(s).cast("bigint") * rounded
    value = hundredths.cast("decimal(20,0)") / F.lit(100)
    return F.when(n > 0, value.cast(scale_type))


def money_text(amount: str | Column) -> Column:
    """``$1,234.50`` text for a cents amount; negatives as ``$-1,234.50``, NULL as ``$nan``."""
    a = _col(amount)
    return F.concat(F.lit("$"), F.coalesce(F.format_number(round_cents(a), 2), F.lit("nan")))


def percent_text(share: str | Column) -> Column:
    """A double percentage as ``10.54%`` (two places, no separators)."""
    return F.concat(F.format_string("%.2f", _col(share).cast("double")), F.lit("%"))
