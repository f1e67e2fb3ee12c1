"""Reusable Column expressions for ledger and partner-plan rules."""

from loanbook.functions.dates import as_date, date_lit, day_start, month_key
from loanbook.functions.ledger import (
    charge_category,
    count_if,
    due_day,
    is_matured,
    is_paid,
    is_past_due,
    is_unpaid,
    sum_if,
)

__all__ = [
    "as_date",
    "date_lit",
    "day_start",
    "month_key",
    "charge_category",
    "count_if",
    "due_day",
    "is_matured",
    "is_paid",
    "is_past_due",
    "is_unpaid",
    "sum_if",
]
