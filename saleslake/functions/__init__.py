"""Column expressions shared by the jobs (all built-in Spark functions)."""

from saleslake.functions.dates import MONTH_ABBREVIATIONS, month_abbreviation, month_to_int, to_calendar_date
from saleslake.functions.money import (
    commission_percent,
    expected_commission,
    money,
    sale_amount,
)
from saleslake.functions.names import full_name

__all__ = [
    "MONTH_ABBREVIATIONS",
    "commission_percent",
    "expected_commission",
    "full_name",
    "money",
    "month_abbreviation",
    "month_to_int",
    "sale_amount",
    "to_calendar_date",
]
