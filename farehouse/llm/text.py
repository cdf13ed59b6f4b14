"""Column expressions for document text. Words are delimited by ASCII whitespace."""

from __future__ import annotations

import string
import struct
from collections.abc import Callable, Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    split,
    transform,
    translate,
    when,
)

# In Java regexes, whitespace is the space and the five control characters from tab to carriage return.
WORD_PATTERN = r"\S+"

_TYPE_CODES = {"long": "q", "double": "d"}


def null_to_empty(col_name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(col_name).cast("string"), lit(""))


def words(text: Column) -> Column:
    """Split ``text`` into words, in order. Splitting on one literal character is faster than matching each word."""
    return array_remove(split(regexp_replace(text, r"[\t-\r]", " "), " "), "")


def ascii_lower(text: Column) -> Column:
    """Lower-case the ASCII letters in ``text``, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    A named column does not guarantee this: the optimiser may inline its expression into a lambda,
    where it would be re-evaluated for every element.
    """
    return transform(array(value), lambda x: func(x))[0]


def array_literal(values: Sequence[int] | Sequence[float], element_type: str) -> Column:
    """Build a ``long`` or ``double`` array literal in one JVM transfer; ``lit`` makes a Py4J call per element."""
    gateway = SparkSession.active().sparkContext._gateway
    java_array = gateway.new_array(getattr(gateway.jvm, element_type), len(values))
    buffer = gateway.jvm.java.nio.ByteBuffer.wrap(
        struct.pack(f">{len(values)}{_TYPE_CODES[element_type]}", *values)
    )
    getattr(buffer, f"as{element_type.title()}Buffer")().get(java_array)
    return lit(java_array)
