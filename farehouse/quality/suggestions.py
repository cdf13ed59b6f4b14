"""Learn additional data quality rules from one delivery and validate the next against them.

A rule is suggested if nearly all rows satisfy it, and is reported with the number of rows it was learned from.
Learned rules are stored in DataFrames, so they scale to large value sets (such as all airports)
and to a separate range per currency.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations, permutations
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, floor, inline, lit, log2

from farehouse.operators.joins import union_by_name
from farehouse.operators.quantiles import exact_quantiles
from farehouse.operators.reuse import materialise
from farehouse.session import run_concurrently, create_summary_df

# Minimum fraction of applicable rows that must satisfy a rule for it to be suggested.
MIN_SUPPORT = 0.98
# Value sets exclude values seen only once, and the rarest values up to this fraction of rows.
RARE_SHARE = 0.002
# Fraction trimmed from each tail before a range's bounds are widened by a factor of 1.5.
TAIL_SHARE = 0.005
# A categorical column has at most row_count ** CATEGORY_GROWTH distinct values. High-cardinality ids exceed this.
CATEGORY_GROWTH = 0.75

_RULE_KEY = ["rule_id", "given"]
_REPORT_COLUMNS = ["kind", "column_name", "rule", "support", "learned_rows"]
_OBSERVATION_TYPE = (
    "struct<rule_id: bigint, given: string, value: string, number: double>"
)
_MEASURE_TYPE = "struct<rule_id: bigint, given: string, low: double, high: double, support: double, learned_rows: bigint>"
# Larger batches make Spark's generated code for a scan too long for the JVM to compile.
_CANDIDATES_PER_SCAN = 6


class CandidateRule(NamedTuple):
    """A candidate rule on the SQL expression ``subject``, learned separately for each value of ``given`` if set."""

    kind: str
    column_name: str
    subject: str
    given: str | None = None

    @property
    def rule_id(self) -> int:
        """The candidate's id in the learned tables. Numeric because it is a grouping key for every observation."""
        return int(
            hashlib.sha256(
                f"{self.kind} {self.subject} {self.given}".encode()
            ).hexdigest()[:15],
            16,
        )


@dataclass(frozen=True)
class LearnedRules:
    """``rules`` holds each rule's description and bounds; ``values`` holds allowed values for sets and dependencies."""

    candidates: Sequence[CandidateRule]
    rules: DataFrame
    values: DataFrame

    def violations(self, rows: DataFrame, key: str) -> DataFrame:
        """Return one row per input row and violated rule, with the row's key and the offending value."""
        violations_df = self._tested(
            rows.withColumn("key_value", col(key)), "key_value"
        ).filter("is_broken")
        return violations_df.select(
            "key_value",
            *_REPORT_COLUMNS,
            F.expr("coalesce(value, string(number)) AS observed"),
        )

    def scorecard(self, rows: DataFrame) -> DataFrame:
        """Return checked and violating row counts per rule, including rules with no violations."""
        count_exprs = {"checked_rows": count("*"), "broken_rows": count_if("is_broken")}
        rule_counts = (
            self._tested(rows)
            .groupBy(*_RULE_KEY)
            .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        )
        return (
            self.rules.join(rule_counts, _RULE_KEY, "left")
            .select(*_REPORT_COLUMNS, *count_exprs)
            .fillna(0, list(count_exprs))
        )

    def _tested(self, rows: DataFrame, *carried: str) -> DataFrame:
        """Evaluate each rule against each row, skipping rows where an input to the rule is null."""
        observations = _extract_observations(
            materialise(rows), self.candidates, *carried
        ).join(self.rules, _RULE_KEY)
        joined_df = observations.join(
            self.values.withColumn("is_allowed", lit(True)),
            [*_RULE_KEY, "value"],
            "left",
        )
        return joined_df.withColumn(
            "is_broken",
            F.expr("coalesce(number NOT BETWEEN low AND high, is_allowed IS NULL)"),
        )


def learn(
    rows: DataFrame,
    currency_columns: Mapping[str, str] | None = None,
    ids: Sequence[str] = (),
) -> LearnedRules:
    """Learn value sets, formats, functional dependencies, ranges and time orderings that hold for nearly all typed rows.

    ``currency_columns`` maps each amount column to its currency column, so its range is learned per currency.
    No value set is learned for high-cardinality columns or those listed in ``ids``.
    """
    rows, currency_columns = materialise(rows), currency_columns or {}
    string_columns = _columns_of_type(rows, "string")
    time_columns = _columns_of_type(rows, "date", "timestamp")
    value_sets = [
        CandidateRule("value_set", name, name)
        for name in _columns_of_type(rows.drop(*ids), "string", "bigint")
    ]
    value_sets += [
        CandidateRule("format", name, _shape(name)) for name in string_columns
    ]
    ranges = [
        CandidateRule("range", name, name, currency_columns.get(name))
        for name in _columns_of_type(rows, "bigint", "double")
    ]
    ranges += [
        CandidateRule("range", a, f"datediff({a}, {b})")
        for a, b in combinations(time_columns, 2)
    ]
    orderings = [
        CandidateRule("order", a, _time_diff_expr(rows, a, b))
        for a, b in permutations(time_columns, 2)
    ]

    tasks = [
        partial(_learn_allowed_values, rows, value_sets),
        partial(_learn_ranges, rows, ranges),
        partial(_learn_orderings, rows, orderings),
    ]
    allowed_values, *bounded_rules = run_concurrently(rows.sparkSession, tasks)
    value_set_ids = {
        rule_id for (rule_id,) in allowed_values.select("rule_id").distinct().collect()
    }
    categorical_columns = [
        rule.subject
        for rule in value_sets
        if rule.rule_id in value_set_ids and rule.subject in string_columns
    ]
    dependencies = [
        CandidateRule("dependency", b, b, a)
        for a, b in permutations(categorical_columns, 2)
    ]
    dependency_rules = _learn_dependencies(
        rows.groupBy(*categorical_columns).agg(count("*").alias("weight")), dependencies
    )

    candidates = [*value_sets, *ranges, *orderings, *dependencies]
    rule_metadata = create_summary_df(
        rows.sparkSession,
        [
            {**rule._asdict(), "rule_id": rule.rule_id, "given_column": rule.given}
            for rule in candidates
        ],
        "rule_id BIGINT, kind STRING, column_name STRING, subject STRING, given_column STRING",
    )
    value_set_rules = allowed_values.groupBy(*_RULE_KEY, "support", "learned_rows").agg(
        count("*").alias("n_values")
    )
    description_expr = """
        CASE kind
            WHEN 'value_set' THEN format_string('%s is one of %d known values', column_name, n_values)
            WHEN 'format' THEN format_string('%s has one of %d known formats', column_name, n_values)
            WHEN 'dependency' THEN format_string('%s = %s', column_name, value)
            WHEN 'order' THEN format_string('%s >= 0', subject)
            ELSE format_string('%s BETWEEN %s AND %s', subject, low, high)
        END || coalesce(' where ' || given_column || ' = ' || given, '')
    """
    rules = (
        union_by_name([value_set_rules, dependency_rules, *bounded_rules])
        .join(rule_metadata, "rule_id")
        .withColumn("rule", F.expr(description_expr))
    )
    rules = materialise(rules.select(*_RULE_KEY, *_REPORT_COLUMNS, "low", "high"))
    accepted_ids = {
        rule_id for (rule_id,) in rules.select("rule_id").distinct().collect()
    }
    values = union_by_name([allowed_values, dependency_rules]).select(
        *_RULE_KEY, "value"
    )
    return LearnedRules(
        [rule for rule in candidates if rule.rule_id in accepted_ids], rules, values
    )


def _extract_observations(
    rows: DataFrame, candidates: Sequence[CandidateRule], *carried: str
) -> DataFrame:
    """Extract ``given`` and the subject's ``value`` or ``number`` for each row and candidate, skipping nulls.

    ``rows`` should be cheap to read, because it is scanned once per batch of candidates.
    """

    def build_observation_expr(rule: CandidateRule) -> str:
        value, number = (
            ("NULL", rule.subject)
            if rule.kind in ("range", "order")
            else (rule.subject, "NULL")
        )
        key_fields = (
            f"""{rule.rule_id}L AS rule_id, string({rule.given or "''"}) AS given"""
        )
        return f"struct({key_fields}, string({value}) AS value, double({number}) AS number)"

    structs = [*map(build_observation_expr, candidates)] or [
        f"CAST(NULL AS {_OBSERVATION_TYPE})"
    ]
    batches = [
        structs[start : start + _CANDIDATES_PER_SCAN]
        for start in range(0, len(structs), _CANDIDATES_PER_SCAN)
    ]
    observations = union_by_name(
        rows.selectExpr(*carried, f"inline(array({', '.join(batch)}))")
        for batch in batches
    )
    return observations.filter(
        "given IS NOT NULL AND (value IS NOT NULL OR number IS NOT NULL)"
    )


def _propagate_counts(
    counts: DataFrame, rule_mapping: Mapping[CandidateRule, CandidateRule]
) -> DataFrame:
    """Re-key ``counts`` from source to target rule ids using ``rule_mapping``, dropping unmapped rules."""
    id_pairs = [
        {"rule_id": source.rule_id, "heir": target.rule_id}
        for source, target in rule_mapping.items()
    ]
    mapped_counts = counts.join(
        create_summary_df(counts.sparkSession, id_pairs, "rule_id BIGINT, heir BIGINT"),
        "rule_id",
    )
    return mapped_counts.withColumn("rule_id", col("heir")).drop("heir")


def _value_counts(rows: DataFrame, candidates: Sequence[CandidateRule]) -> DataFrame:
    """Count each value and format. For columns with value counts, formats are computed once per distinct value."""
    value_sets = {
        rule.column_name: rule for rule in candidates if rule.kind == "value_set"
    }
    derived_formats = [
        rule
        for rule in candidates
        if rule.kind == "format" and rule.column_name in value_sets
    ]
    observations = _extract_observations(
        rows, [rule for rule in candidates if rule not in derived_formats]
    )
    value_counts = materialise(observations.groupBy(*_RULE_KEY, "value").count())
    string_counts = _propagate_counts(
        value_counts, {value_sets[rule.column_name]: rule for rule in derived_formats}
    )
    format_counts = string_counts.groupBy(
        *_RULE_KEY, F.expr(_shape("value")).alias("value")
    ).agg(F.sum("count").alias("count"))
    return value_counts.unionByName(materialise(format_counts))


def _learn_allowed_values(
    rows: DataFrame, candidates: Sequence[CandidateRule]
) -> DataFrame:
    """Learn the allowed values of categorical candidates. Values are bucketed by log2 of their count."""
    value_counts = _value_counts(rows, candidates).withColumn(
        "rarity", floor(log2("count"))
    )
    buckets = value_counts.groupBy("rule_id", "rarity").agg(
        F.sum("count").alias("rows"), count("*").alias("n_values")
    )
    rule_window = Window.partitionBy("rule_id")
    cumulative_rows = F.sum("rows").over(rule_window.orderBy("rarity"))
    frequent_buckets = (
        buckets.withColumns(
            {
                "learned_rows": F.sum("rows").over(rule_window),
                "rarer_rows": cumulative_rows,
            }
        )
        .filter(f"rarity > 0 AND rarer_rows > {RARE_SHARE} * learned_rows")
        .withColumn("support", F.sum("rows").over(rule_window) / col("learned_rows"))
        .withColumn("n_values", F.sum("n_values").over(rule_window))
        .filter(
            f"support >= {MIN_SUPPORT} AND n_values <= pow(learned_rows, {CATEGORY_GROWTH})"
        )
    )
    return materialise(
        value_counts.join(frequent_buckets, ["rule_id", "rarity"]).select(
            *_RULE_KEY, "value", "support", "learned_rows"
        )
    )


def _learn_dependencies(
    combination_counts: DataFrame, candidates: Sequence[CandidateRule]
) -> DataFrame:
    """Learn functional dependencies between categorical columns: the ``value`` implied by each recurring ``given``."""
    # Count each column pair once and reuse the counts for the reverse direction.
    reverse_rules = {
        rule: CandidateRule(rule.kind, rule.given, rule.given, rule.subject)
        for rule in candidates
        if rule.given < rule.subject
    }
    observations = _extract_observations(
        materialise(combination_counts), list(reverse_rules), "weight"
    )
    pair_counts = materialise(
        observations.groupBy(*_RULE_KEY, "value").agg(F.sum("weight").alias("rows"))
    )
    reverse_counts = _propagate_counts(pair_counts, reverse_rules).withColumns(
        {"given": col("value"), "value": col("given")}
    )
    pair_counts = pair_counts.unionByName(reverse_counts)
    top_values = pair_counts.groupBy(*_RULE_KEY).agg(
        F.expr("max(struct(rows, value)) AS best"), F.expr("sum(rows) AS learned_rows")
    )
    overall_support = top_values.groupBy("rule_id").agg(
        (F.sum("best.rows") / F.sum("learned_rows")).alias("explained")
    )
    # Exclude near-constant columns, which trivially depend on any other column.
    marginal_counts = pair_counts.groupBy("rule_id", "value").agg(
        F.sum("rows").alias("rows")
    )
    mode_share = marginal_counts.groupBy("rule_id").agg(
        (F.max("rows") / F.sum("rows")).alias("constant")
    )
    valid_dependencies = overall_support.join(mode_share, "rule_id").filter(
        f"explained >= {MIN_SUPPORT} AND constant < {MIN_SUPPORT}"
    )
    implied_values = top_values.join(valid_dependencies, "rule_id").withColumn(
        "support", F.expr("best.rows / learned_rows")
    )
    implied_values = implied_values.filter(
        f"learned_rows > 1 AND support >= {MIN_SUPPORT}"
    )
    return materialise(
        implied_values.select(*_RULE_KEY, "best.value", "support", "learned_rows")
    )


def _learn_ranges(rows: DataFrame, candidates: Sequence[CandidateRule]) -> DataFrame:
    """Learn quantile-based bounds, widened proportionally so that neither bound changes sign.

    Values with a magnitude of at least 1 are rounded to the nearest integer before computing quantiles.
    """
    finite_observations = _extract_observations(rows, candidates).filter(
        "abs(number) < double('inf')"
    )
    value_counts = materialise(
        finite_observations.groupBy(*_RULE_KEY, "number").agg(count("*").alias("rows"))
    )
    rounded_df = value_counts.withColumn(
        "whole", F.expr("if(abs(number) < 1, number, rint(number))")
    )
    percentiles = {"low": 100 * TAIL_SHARE, "high": 100 * (1 - TAIL_SHARE)}
    quantiles = exact_quantiles(
        rounded_df, _RULE_KEY, "whole", percentiles, weight="rows"
    )
    bounds = quantiles.selectExpr(
        *_RULE_KEY,
        "round(least(low / 1.5, low * 1.5), 2) AS low",
        "round(greatest(high / 1.5, high * 1.5), 2) AS high",
    )
    support = F.expr(
        "sum(if(number BETWEEN low AND high, rows, 0)) / sum(rows) AS support"
    )
    ranges = value_counts.join(materialise(bounds), _RULE_KEY).groupBy(
        *_RULE_KEY, "low", "high"
    )
    return _filter_by_support(ranges.agg(support, F.sum("rows").alias("learned_rows")))


def _learn_orderings(rows: DataFrame, candidates: Sequence[CandidateRule]) -> DataFrame:
    metric_exprs = [
        F.expr(
            f"struct({rule.rule_id}L, '', 0d, double('inf'), avg(int({rule.subject} >= 0)), count({rule.subject}))"
        )
        for rule in candidates
    ]
    metrics = rows.agg(
        array(*metric_exprs).cast(f"array<{_MEASURE_TYPE}>").alias("measures")
    )
    return _filter_by_support(metrics.select(inline("measures")))


def _filter_by_support(metrics: DataFrame) -> DataFrame:
    return materialise(metrics.filter(col("support") >= MIN_SUPPORT))


def _columns_of_type(rows: DataFrame, *dtypes: str) -> list[str]:
    return [name for name, dtype in rows.dtypes if dtype in dtypes]


def _shape(name: str) -> str:
    """Build SQL for a value's format: length, character classes (upper, lower, digit) and other characters, e.g. ``5:Aa-``."""
    class_exprs = [
        f"if({name} RLIKE '[{char_range}]', '{char_range[0]}', '')"
        for char_range in ("A-Z", "a-z", "0-9")
    ]
    return " || ".join(
        [
            f"length({name})",
            "':'",
            *class_exprs,
            f"regexp_replace({name}, '[A-Za-z0-9]+', '')",
        ]
    )


def _time_diff_expr(rows: DataFrame, later: str, earlier: str) -> str:
    """Build SQL for ``later - earlier``, in microseconds if both are timestamps and in days otherwise."""
    if {later, earlier} <= set(_columns_of_type(rows, "timestamp")):
        return f"timestampdiff(MICROSECOND, {earlier}, {later})"
    return f"datediff({later}, {earlier})"
