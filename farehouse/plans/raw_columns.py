"""Cast raw columns to staging types, regardless of their types in the source files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import (
    FractionalType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from farehouse.functions.temporal import from_epoch_nanos, parse_date
from farehouse.functions.text import is_blank, normalise_label, normalise_code
from farehouse.sources.delivery import iter_leaf_fields


class RawColumns:
    """Typed column accessors for a raw table. Nested fields are referenced as ``struct.field``.

    Columns are resolved by name, so column order and extra columns are ignored. Only dates are
    parsed leniently; a missing column or a malformed numeric string fails the job.
    """

    def __init__(self, schema: StructType):
        self._types = {
            ".".join(path).lower(): data_type
            for path, data_type in iter_leaf_fields(schema)
        }

    def text(self, name: str) -> Column:
        """Cast the column to string without normalising it."""
        return col(name).cast("string")

    def code(self, name: str) -> Column:
        """Trim and upper-case the column. Blank values become empty strings, not null."""
        return normalise_code(self.text(name))

    def label(self, name: str) -> Column:
        """Trim and lower-case the column."""
        return normalise_label(self.text(name))

    def is_filled(self, name: str) -> Column:
        """Return true where the value is neither null nor blank."""
        return ~is_blank(self.text(name))

    def date(self, name: str) -> Column:
        """Parse the column as a date. Unparseable values become null."""
        return parse_date(self.text(name))

    def amount(self, name: str) -> Column:
        """Cast the column to double."""
        return col(name).cast("double")

    def integer(self, name: str) -> Column:
        """Cast the column to bigint, rounding fractional values to the nearest integer and mapping true to 1."""
        is_fractional = isinstance(self._types.get(name), FractionalType)
        return (F.round(name) if is_fractional else col(name)).cast("bigint")

    def instant(self, name: str) -> Column:
        """Convert epoch nanoseconds or an existing timestamp column to a UTC timestamp."""
        if isinstance(self._types.get(name), (TimestampType, TimestampNTZType)):
            return col(name).cast("timestamp")
        return from_epoch_nanos(self.integer(name))
