"""Bloom filters that are built and probed with column expressions."""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_get,
    col,
    explode,
    expr,
    forall,
    get,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from farehouse.llm.text import array_literal, evaluate_once

SCREEN_BITS = 64 << 20
PREFILTER_PROBES = 7


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter with k = ``probes`` hash functions, seeded by ``seed``.

    It uses 1.44 k bits per key and has a false positive rate of 1 in 2 ** k.
    """

    seed: int
    probes: int
    words: tuple[int, ...] = field(repr=False)

    @classmethod
    def of(
        cls, keys_df: DataFrame, num_keys: int, num_hashes: int, seed: int = 0
    ) -> BloomFilter:
        """Build a filter from ``num_keys`` rows with a ``key`` column. Only the bitset is collected to the driver."""
        words = [0] * max(1, math.ceil(num_keys * num_hashes / math.log(2) / 64))
        bits_df = keys_df.select(
            explode(_bit_positions(col("key"), seed, num_hashes, len(words))).alias(
                "bit"
            )
        )
        words_df = bits_df.groupBy(shiftright("bit", 6)).agg(
            expr("bit_or(shiftleft(1L, int(bit % 64)))")
        )
        for index, word in zip(
            *(column.to_pylist() for column in words_df.toArrow().columns)
        ):
            words[index] = word
        return cls(seed, num_hashes, tuple(words))

    def may_hold(self, key: Column) -> Column:
        """Test ``key`` for membership. False positives are possible, but false negatives are not."""
        words = array_literal(self.words, "long")
        return forall(
            _bit_positions(key, self.seed, self.probes, len(self.words)),
            lambda bit: bit_get(
                get(words, shiftright(bit, 6).cast("int")), (bit % 64).cast("int")
            )
            == 1,
        )


def build_bloom_prefilter(keys_df: DataFrame) -> Column:
    """Build a predicate that matches every ``key`` in the materialised ``keys_df``, with few false positives.

    Rows that fail it can be dropped before the shuffle for a join on those keys. The filter is capped at
    :data:`SCREEN_BITS`, so the false positive rate grows with the key count until every row passes.
    """
    num_keys = keys_df.count()
    num_hashes = min(
        PREFILTER_PROBES, int(SCREEN_BITS * math.log(2) / max(1, num_keys))
    )
    if not num_hashes:
        return lit(True)
    return evaluate_once(
        col("key"), BloomFilter.of(keys_df, num_keys, num_hashes).may_hold
    )


def _bit_positions(key: Column, seed: int, num_hashes: int, num_words: int) -> Column:
    hashes = (xxhash64(lit(seed), lit(i), key) for i in range(num_hashes))
    return array(*(pmod(hash_value, lit(64 * num_words)) for hash_value in hashes))
