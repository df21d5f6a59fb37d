"""Column expressions: strict text readers and name formatting."""
from cardwatch.functions.parsing import (
    day_after_midnight,
    decimal_amount,
    exact_timestamp,
    exact_window_bound,
    file_date,
    listing_date,
    midnight,
)

__all__ = [
    "day_after_midnight",
    "decimal_amount",
    "exact_timestamp",
    "exact_window_bound",
    "file_date",
    "listing_date",
    "midnight",
]
