"""Column expressions for behavioural features of individual visits and purchases."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import datediff, dayofweek, lit, octet_length, rlike, when

SUNDAY, SATURDAY = 1, 7


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def out_of_state_flag(guest_state: Column, resort_state: Column) -> Column:
    """Return 1 if both states are non-null and differ (case- and whitespace-sensitive)."""
    return indicator(guest_state != resort_state)


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the calendar days from start to end, ignoring time of day; negative if reversed."""
    return datediff(end, start).cast("long")


def trip_length(start: Column | str, end: Column | str) -> Column:
    """Return the trip length in calendar days, inclusive, so 23:00 to 01:00 is two days."""
    return days_between(start, end) + 1


def weekend_flag(start: Column | str) -> Column:
    """Return 1 if the trip starts on a Saturday or Sunday."""
    return indicator(dayofweek(start).isin(SATURDAY, SUNDAY))


def single_trip_flag(total_trips: Column) -> Column:
    """Return 1 if the customer has exactly one trip."""
    return indicator(total_trips == 1)


def is_product(product: str, column: str = "purchase_product") -> Column:
    """Match the product name case-insensitively. Whitespace and accents are significant."""
    same_length = octet_length(column) == len(product.encode())
    return same_length & rlike(column, lit(f"(?i){re.escape(product)}"))
