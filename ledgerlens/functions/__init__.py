"""Column expressions shared by the operators; all run inside the JVM."""

from ledgerlens.functions.money import (
    REVENUE_TYPE,
    SPEND_TYPE,
    money_text,
    net_revenue,
    round_cents,
    rounded_mean,
)

__all__ = [
    "REVENUE_TYPE",
    "SPEND_TYPE",
    "money_text",
    "net_revenue",
    "round_cents",
    "rounded_mean",
]
