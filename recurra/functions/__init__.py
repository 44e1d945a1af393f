"""Column expressions shared by the reports."""

from recurra.functions.numeric import (
    as_date,
    money,
    ratio_half_up,
    rounded_units,
    mean_half_up,
    exact_mean,
    to_units,
)
from recurra.functions.amounts import parse_amount, parse_amount_text

__all__ = [
    "as_date",
    "money",
    "ratio_half_up",
    "rounded_units",
    "mean_half_up",
    "exact_mean",
    "to_units",
    "parse_amount",
    "parse_amount_text",
]
