"""String helpers for normalising codes and labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat_ws,
    lit,
    lower,
    regexp_replace,
    replace,
    upper,
    when,
)

# The characters with the Unicode White_Space property. Spark's trim removes only the ASCII space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim_whitespace(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace from ``text``."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: Column) -> Column:
    """Return whether ``text`` is empty or only whitespace; null input returns null."""
    return ~text.rlike(r"\P{IsWhite_Space}")


def normalise_code(text: Column) -> Column:
    """Trim and upper-case ``text``.

    Nearly all codes are already normalised, and checking for that costs a third as much as trimming.
    Spark uses the JVM's locale to convert the case of non-ASCII text, so ``i`` is replaced first
    to avoid Turkish casing rules.
    """
    normalised = upper(replace(trim_whitespace(text), lit("i"), lit("I")))
    return when(text.rlike("[^A-Z]"), normalised).otherwise(text)


def normalise_label(text: Column) -> Column:
    """Trim and lower-case ``text``, with the same fast path and locale handling as :func:`normalise_code`."""
    locale_safe_text = replace(trim_whitespace(text), lit("I"), lit("i"))
    normalised = lower(replace(locale_safe_text, lit("\u0130"), lit("i\u0307")))
    return when(text.rlike("[^a-z]"), normalised).otherwise(text)


def file_stem(file_name: Column) -> Column:
    """Strip the extension from a file name. A leading or trailing dot is not an extension separator."""
    return regexp_replace(file_name, r"(?s)(?<=.)\.[^.]+\z", "")


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return a comma-separated string of the names whose condition is true, in the given order."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )
