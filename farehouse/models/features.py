"""Features shared by several models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import floor, log2

from farehouse.analytics.selections import lead_days
from farehouse.functions.numeric import clamp


def lead_band() -> Column:
    """Bucket the days until departure on a log scale, starting with single days and capped at 180 days."""
    return floor(3 * log2(clamp(lead_days(), 0, 180) + 1))
