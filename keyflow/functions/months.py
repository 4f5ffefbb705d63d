"""Month bitmasks. The calendar is split into 64-month *periods*; a set of months within one period is a ``bigint``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTHS_PER_PERIOD = 64
ORIGIN = date(1970, 1, 1)


def month_number(date_col: Column | str) -> Column:
    """Return the number of months from ``ORIGIN`` to the month of ``date_col``; negative for earlier dates."""
    return (F.year(date_col) - ORIGIN.year) * 12 + F.month(date_col) - 1


def period_index(date_col: Column | str) -> Column:
    """Return the index of the period containing ``date_col``."""
    return F.floor(month_number(date_col) / MONTHS_PER_PERIOD).cast("int")


def month_bit(date_col: Column | str) -> Column:
    """Return a bitmask with only the bit for the month of ``date_col`` set."""
    return _shift_left(1, F.pmod(month_number(date_col), F.lit(MONTHS_PER_PERIOD)))


def month_mask_from(month_offset: Column) -> Column:
    """Return a bitmask of the months from ``month_offset`` to the end of the period."""
    return _shift_left(-1, month_offset)


def month_start_date(period: Column, month_offset: Column) -> Column:
    """Return the first day of the month at ``month_offset`` within ``period``."""
    return F.add_months(F.lit(ORIGIN), period * MONTHS_PER_PERIOD + month_offset)


def _shift_left(value: int, num_bits: Column) -> Column:
    return F.call_function("shiftleft", F.lit(value).cast("bigint"), num_bits)
