"""Label rows using an ordered list of validation rules."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, when

from farehouse.functions.text import concat_matching_names


class Rule(NamedTuple):
    """A reason code and the SQL predicate that identifies a violation. A null result is not a violation."""

    reason: str
    broken_when: str


def first_violation(rules: Sequence[Rule]) -> Column:
    """Return the reason code of the first violated rule, or null for a valid row."""
    return coalesce(*[when(expr(rule.broken_when), rule.reason) for rule in rules])


def all_violations(rules: Sequence[Rule]) -> Column:
    """Return the comma-separated reason codes of all violated rules, or an empty string for a valid row."""
    return concat_matching_names(
        {rule.reason: expr(rule.broken_when) for rule in rules}
    )
