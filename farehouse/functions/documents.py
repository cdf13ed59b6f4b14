"""Helpers for parsing JSON with no guaranteed schema.

Documents are parsed once into Spark's variant type, which preserves whether ``4`` was a number or
a string. Each accessor takes a JSON path and returns null unless the value has the requested type,
so a malformed document can never fail a job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    get,
    lit,
    map_keys,
    schema_of_variant,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)


def parse_json_object(text: Column) -> Column:
    """Parse ``text`` as a variant, returning null unless it is exactly one JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the text is parsed
    as the array ``[text, hash(text)]``, where the hash comes second only if there is no trailing content.
    """
    sentinel = xxhash64(text)
    parsed_array = try_parse_json(
        concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    )

    def extract_object(pair: Column) -> Column:
        return when(
            try_variant_get(pair, "$[1]", "bigint") == sentinel,
            get_variant(pair, "$[0]"),
        )

    return when(
        text.rlike(r"\A\s*+\{"), transform(array(parsed_array), extract_object)[0]
    )


def describe_parse_error(text: Column) -> Column:
    """Return a message explaining why :func:`parse_json_object` returned null for ``text``."""
    return (
        when(text.isNull(), "the body is null")
        .when(~text.rlike(r"\S"), "the body is empty")
        .when(~text.rlike(r"\A\s*+\{"), "the body does not start as a JSON object")
        .when(
            ~text.rlike(r"\}\s*+\z"),
            "the body is cut short or has text after the object",
        )
        .otherwise("the body is not valid JSON")
    )


def get_variant(document: Column, path: str) -> Column:
    """Return the value at ``path`` as a variant."""
    return try_variant_get(document, path, "variant")


def get_as_text(document: Column, path: str) -> Column:
    """Cast the value at ``path`` to a string regardless of type; return null if it is missing or JSON null."""
    return try_variant_get(document, path, "string")


def get_string(document: Column, path: str) -> Column:
    """Return the JSON string at ``path``."""
    return when(
        schema_of_variant(get_variant(document, path)) == "STRING",
        get_as_text(document, path),
    )


def get_integer(document: Column, path: str) -> Column:
    """Return the JSON integer at ``path``, or null for quoted numbers, fractional numbers and booleans."""
    is_integer = schema_of_variant(get_variant(document, path)) == "BIGINT"
    return when(is_integer, try_variant_get(document, path, "bigint"))


def get_array(document: Column, path: str) -> Column:
    """Return the JSON array at ``path`` as an array of variants."""
    return try_variant_get(document, path, "array<variant>")


def get_object_keys(document: Column, path: str) -> Column:
    """Return the keys of the JSON object at ``path``. Values are cast to boolean to avoid copying them."""
    return map_keys(try_variant_get(document, path, "map<string,boolean>"))


def find_first(elements: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the first array element that matches ``predicate``, or null if there is none."""
    return get(F.filter(elements, predicate), 0)
