"""Conversions between ten-digit phone numbers and the cell number strings stored in lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, length, lit, right, substr, when

COUNTRY_CODE = "+1"
MIN_PHONE = 1_000_000_000
MAX_PHONE = 9_999_999_999
# Dummy value that people enter in forms to avoid giving a real number.
PLACEHOLDER_PHONE = 9_999_999_999


def format_cell_number(phone: Column) -> Column:
    """Prepend the country code to a phone number; null if the input is null."""
    return concat(lit(COUNTRY_CODE), phone.cast("string"))


def parse_cell_number(cell: Column) -> Column:
    """Parse ``format_cell_number`` output back to a phone number, without validating its length."""
    return substr(cell, lit(len(COUNTRY_CODE) + 1)).try_cast("bigint")


def parse_ten_digits(text: Column) -> Column:
    """Parse ``text`` as a number if it is exactly ten ASCII digits; otherwise null."""
    return when(text.rlike(r"\A[0-9]{10}\z"), text.try_cast("bigint"))


def phone_key(cell: Column) -> Column:
    """Parse the last ten characters of ``cell`` as a phone key; null unless all ten are digits."""
    return parse_ten_digits(right(cell, lit(10)))


def missing_key_reason(cell: Column) -> Column:
    """Return the reason a cell number has no phone key; null if it has one."""
    return (
        when(cell.isNull() | (cell == ""), "empty")
        .when(length(cell) < 10, "too_short")
        .when(phone_key(cell).isNull(), "not_digits")
    )


def is_valid_phone(phone: Column) -> Column:
    """Check whether a phone number has ten digits."""
    return phone.between(MIN_PHONE, MAX_PHONE)


def is_personal_phone(phone: Column) -> Column:
    """Check whether a phone number is usable for matching people: valid and not the placeholder."""
    return is_valid_phone(phone) & (phone != PLACEHOLDER_PHONE)
