"""Exact set membership in a few bits per key, for a universe of keys that is known in advance.

The first Bloom filter contains the member keys, the second the first's false positives among the
universe, the third the second's false positives among the members, and so on until a level has no false
positives (Larisch et al., "CRLite", 2017). A membership test is a column expression, not a join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import approx_count_distinct, bool_and, bool_or, col, lit

from farehouse.llm.bloom import BloomFilter
from farehouse.operators.reuse import materialise

MAX_FIRST_LEVEL_PROBES = 16
LATER_LEVEL_PROBES = 4


@dataclass(frozen=True)
class BloomFilterCascade:
    """A cascade of Bloom filters whose levels alternate between member keys and false positives."""

    levels: tuple[BloomFilter, ...]

    @classmethod
    def build(cls, members: DataFrame, universe: DataFrame) -> BloomFilterCascade:
        """Build a cascade for materialised ``members``. Both inputs need a non-null string ``key``, which may repeat.

        The universe is scanned twice, and only keys that pass the first level are shuffled.
        """
        num_keys = members.count()
        universe_size = universe.agg(approx_count_distinct("key")).first()[0]
        num_probes = min(
            MAX_FIRST_LEVEL_PROBES,
            math.ceil(math.log2(2 + universe_size / max(1, num_keys))),
        )
        levels = [BloomFilter.of(members, num_keys, num_probes)]
        candidates = universe.filter(levels[0].may_hold(col("key")))
        tagged = members.selectExpr("key", "true AS listed").union(
            candidates.selectExpr("key", "false")
        )
        key_flags = tagged.groupBy("key").agg(
            bool_or("listed").alias("listed"), bool_and("listed").alias("unseen")
        )
        key_flags = materialise(key_flags.filter("NOT unseen"))
        false_positives = key_flags.filter("NOT listed")
        true_positives = key_flags.filter("listed")
        while num_keys := false_positives.count():
            levels.append(
                BloomFilter.of(
                    false_positives, num_keys, LATER_LEVEL_PROBES, seed=len(levels)
                )
            )
            false_positives, true_positives = (
                materialise(true_positives.filter(levels[-1].may_hold(col("key")))),
                false_positives,
            )
        return cls(tuple(levels))

    def holds(self, key: Column) -> Column:
        """Test whether ``key`` is a member. The result is undefined for keys outside the universe."""
        is_member = lit(False)
        for level in reversed(self.levels):
            is_member = level.may_hold(key) & ~is_member
        return is_member
