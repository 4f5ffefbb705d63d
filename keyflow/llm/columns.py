"""Column expressions shared by multiple operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it inside a lambda."""
    return F.transform(F.array(value), func)[0]


def bitmask_agg(bit_index: Column) -> Column:
    """Aggregate rows into a 64-bit mask with bit ``bit_index % 64`` set for each row."""
    return F.bit_or(
        F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), (bit_index % 64).cast("int")
        )
    )
