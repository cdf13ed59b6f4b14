"""Validation helpers for numeric values from external sources."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, when


def finite_or_null(col_name: str) -> Column:
    """Replace infinite and NaN values with null. Spark orders NaN above infinity."""
    return when(F.abs(col_name) < math.inf, col(col_name))


def is_valid_price(col_name: str) -> Column:
    """Return whether the column's value is finite and greater than zero."""
    return (col(col_name) > 0) & (col(col_name) < math.inf)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to the range ``[low, high]``; null becomes ``low``."""
    return least(greatest(value, lit(low)), lit(high))
