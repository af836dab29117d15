"""Column expressions shared by the reports (dates, money, exact ratios, text), and dealing rows by a key."""

from claimwise.functions.columns import (
    ascii_lower,
    days_between,
    is_exactly,
    money,
    money_sum,
    not_exactly,
    rounded_ratio,
    truncated_mean,
    utc_date,
)
from claimwise.functions.parts import dealt, part_count

__all__ = [
    "ascii_lower",
    "days_between",
    "dealt",
    "is_exactly",
    "money",
    "money_sum",
    "not_exactly",
    "part_count",
    "rounded_ratio",
    "truncated_mean",
    "utc_date",
]
