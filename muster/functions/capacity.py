"""Column expressions for shift capacity and the number of texts needed to fill it."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    create_map,
    greatest,
    least,
    lit,
    try_element_at,
)

# Target attendees per shift when no request specifies it: a cap on the host's own maximum for
# some categories, a fixed number for mass events, and a fallback when the host gave no maximum.
MAX_CAPACITIES = {"community-canvass": 25, "debate-watch-party": 100}
FIXED_CAPACITIES = {"town-hall": 10_000, "rally-campaign": 10_000}
FALLBACK_CAPACITY = 20


def default_capacity(category_name: Column, max_attendees: Column) -> Column:
    """Return the default capacity for a shift that has no request."""
    category_cap = _lookup_by_category(MAX_CAPACITIES, category_name)
    return coalesce(
        _lookup_by_category(FIXED_CAPACITIES, category_name),
        least(max_attendees, category_cap),
        lit(FALLBACK_CAPACITY),
    )


def open_places() -> Column:
    """Return ``capacity - attendee_count``: negative if overbooked, null if either is null."""
    return col("capacity").cast("bigint") - col("attendee_count")


def is_open() -> Column:
    """Check whether a shift has remaining capacity; false if that is null."""
    return coalesce(open_places() > 0, lit(False))


def text_quota(open_slots: Column, rate: Decimal) -> Column:
    """Return the text quota, ``floor(open_slots / rate)``; 0 if negative or null.

    Uses integer arithmetic to stay exact: in floating point, 7 slots at 0.07 would give only 99.
    """
    numerator, denominator = rate.as_integer_ratio()
    return call_function(
        "div", greatest(open_slots, lit(0)) * denominator, lit(numerator)
    )


def texts_needed(open_slots: Column, rate: Decimal) -> Column:
    """Return ``open_slots / rate`` without rounding or clamping."""
    numerator, denominator = rate.as_integer_ratio()
    return open_slots * denominator / numerator


def _lookup_by_category(capacities: dict[str, int], category_name: Column) -> Column:
    lookup_map = create_map(
        *(lit(part) for entry in capacities.items() for part in entry)
    )
    return try_element_at(lookup_map, category_name)
