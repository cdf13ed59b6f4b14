"""Quality filtering with count-based heuristics and a likelihood ratio against trusted text.

Unigrams and bigrams are hashed into a fixed number of buckets and counted in the trusted documents
and in the whole corpus (Xie et al., "Data Selection for Language Models via Importance
Resampling", 2023). A document's score is the per-n-gram log-likelihood ratio of the two multinomials.
Texts are deduplicated first so that heavily duplicated ones do not dominate the corpus distribution.
Fitting shuffles one hash per document, the candidate duplicate texts, and one row per bucket and task;
scoring is a projection and needs no shuffle.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    crc32,
    explode,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from farehouse.llm.bloom import build_bloom_prefilter
from farehouse.llm.tables import sample_by_hash, compute_group_sizes
from farehouse.llm.text import (
    WORD_PATTERN,
    array_literal,
    evaluate_once,
    null_to_empty,
    words,
)
from farehouse.operators.reuse import materialise

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = "#*$%&|<>"

# With fewer buckets, n-grams from low-quality text collide with common ones, pulling its scores towards the threshold.
BUCKETS = 1 << 16
MAX_TRUSTED_DOCUMENTS = 500_000
PSEUDO_COUNT = 1.0
# Zero would reject half of even a clean corpus; this requires a 1.6x higher per-n-gram corpus likelihood to reject.
MIN_SCORE = -0.5

# Runs of ASCII punctuation are separate tokens, so punctuation noise is counted regardless of the adjacent word.
# The JVM uses a lookup table for explicit character classes, which is faster than a union of named classes.
_PUNCTUATION = re.escape(string.punctuation)
_TOKEN_PATTERN = f"[^{string.whitespace}{_PUNCTUATION}]+|[{_PUNCTUATION}]+"


@dataclass(frozen=True)
class QualityModel:
    """Per-bucket log-likelihood ratios and the score below which a document is rejected."""

    log_ratios: tuple[float, ...] = field(repr=False)
    min_score: float = MIN_SCORE

    def judge(self, docs_df: DataFrame) -> DataFrame:
        """Return ``doc_id``, five text metrics, ``base_failed``, ``kept`` and ``score`` for each row.

        The metrics are ``n_words``; ``word_chars``, the total length of those words; ``n_symbols``, the count of
        :data:`SYMBOLS`; ``n_dup_lines``, the lines that contain a word and duplicate an earlier line; and
        ``n_repeat_words``, the words covered by a trigram that occurs more than once.

        A row is kept if it passes the base rules and scores at least :attr:`min_score`. Null or empty
        text has no words, scores 0 and fails. Rows are evaluated independently and without truncation,
        regardless of id, so duplicate rows get the same verdict. Other columns are ignored.
        """
        text, words_col = col("text"), col("words")
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        metrics = {
            "n_words": size(words_col),
            "word_chars": length(concat_ws("", words_col)),
            "n_symbols": regexp_count(text, lit(f"[{SYMBOLS}]")),
            "n_dup_lines": evaluate_once(
                lines, lambda arr: size(arr) - size(array_distinct(arr))
            ),
            "n_repeat_words": col("n_repeat_words"),
        }
        metrics_df = _with_text_metrics(
            docs_df.select("doc_id", null_to_empty("text").alias("text"))
        )
        return _with_non_inlined_column(metrics_df, "score", self.score(text)).select(
            "doc_id",
            *(metric.cast("long").alias(name) for name, metric in metrics.items()),
            "base_failed",
            (~col("base_failed") & (col("score") >= self.min_score)).alias("kept"),
            "score",
        )

    def keep(self, docs_df: DataFrame) -> DataFrame:
        """Filter to the rows that :meth:`judge` marks as kept, preserving all columns."""
        candidates_df = docs_df.filter(
            self.score(null_to_empty("text")) >= self.min_score
        )
        metrics_df = _with_text_metrics(
            candidates_df.select(
                struct("*").alias("row"), null_to_empty("text").alias("text")
            )
        )
        return metrics_df.filter("NOT base_failed").select("row.*")

    def score(self, text: Column) -> Column:
        """Return the mean n-gram log-ratio, positive if the trusted model fits better than the corpus model."""
        ratios = array_literal(self.log_ratios, "double")

        def mean_log_ratio(hashes: Column) -> Column:
            total = aggregate(
                hashes, lit(0.0), lambda acc, x: acc + get(ratios, _bucket(x))
            )
            return total / greatest(size(hashes), lit(1))

        return evaluate_once(_ngram_hashes(text), mean_log_ratio)


def fit(
    docs_df: DataFrame,
    trusted_df: DataFrame,
    min_score: float = MIN_SCORE,
    max_trusted: int = MAX_TRUSTED_DOCUMENTS,
) -> QualityModel:
    """Fit a model on n-gram counts from all distinct texts and from those whose ``doc_id`` is in ``trusted_df``.

    At most ``max_trusted`` trusted ids are sampled by hash. If there are none, every score is 0 and
    only the base rules apply.
    """
    sample_df = sample_by_hash(
        trusted_df.select("doc_id").dropna().distinct(), max_trusted
    )
    trusted_flags_df = broadcast(sample_df.withColumn("trusted", lit(True)))
    texts_df = docs_df.select("doc_id", null_to_empty("text").alias("text"))
    bucket_counts = (
        _explode_ngram_buckets(
            _deduplicate_texts(texts_df, trusted_flags_df), "trusted"
        )
        .groupBy("bucket")
        .agg(count("*").alias("raw"), count("trusted").alias("target"))
        .collect()
    )
    trusted_fraction = sum(row.target for row in bucket_counts) / max(
        1, sum(row.raw for row in bucket_counts)
    )
    log_ratios = [0.0] * BUCKETS
    for bucket, raw, target in bucket_counts:
        log_ratios[bucket] = round(
            math.log((target + PSEUDO_COUNT) / (trusted_fraction * raw + PSEUDO_COUNT)),
            4,
        )
    return QualityModel(tuple(log_ratios), min_score)


def _deduplicate_texts(texts_df: DataFrame, trusted_flags_df: DataFrame) -> DataFrame:
    """Deduplicate on ``text``, setting ``trusted`` if any copy is trusted. Only candidate duplicates are shuffled."""
    hashed_df = texts_df.withColumn("key", xxhash64("text"))
    maybe_duplicate = build_bloom_prefilter(
        materialise(
            compute_group_sizes(hashed_df, "key").filter("members > 1").select("key")
        )
    )
    flagged_df = hashed_df.join(trusted_flags_df, "doc_id", "left")
    deduplicated_df = (
        flagged_df.filter(maybe_duplicate)
        .groupBy("text")
        .agg(F.max("trusted").alias("trusted"))
    )
    return (
        flagged_df.filter(~maybe_duplicate)
        .select("text", "trusted")
        .unionByName(deduplicated_df)
    )


def _with_non_inlined_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row, since Spark does not inline expressions across a generator."""
    return df.withColumn(name, explode(array(value)))


def _with_text_metrics(texts_df: DataFrame) -> DataFrame:
    """Add the ``words``, ``n_repeat_words`` and ``base_failed`` columns, derived from ``text``.

    A text whose trigram hashes are all distinct has no repeated trigrams. Otherwise, each hash is packed
    with its position and sorted to find candidate repeats, which are verified by comparing their words.
    """
    words_col = col("words")
    trigram_hashes = col("windows")

    def hash_trigrams(word_hashes: Column) -> Column:
        def combine_hashes(acc: Column, first: int) -> Column:
            next_hashes = F.slice(word_hashes, first, size(word_hashes))
            return zip_with(
                acc, next_hashes, lambda a, b: shiftleft(a, 3).bitwiseXOR(b)
            )

        # The last two words start incomplete trigrams, whose hash and text are null.
        return combine_hashes(combine_hashes(word_hashes, 2), 3)

    def unpack_trigram(packed: Column) -> Column:
        pos = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        sep = lit(" ")
        trigram = concat(
            get(words_col, pos),
            sep,
            get(words_col, pos + 1),
            sep,
            get(words_col, pos + 2),
        )
        # With the hash as the first field, the trigrams are already sorted except for hash collisions.
        return struct(
            shiftright(packed, 32).alias("hash"),
            trigram.alias("words"),
            pos.alias("at"),
        )

    may_repeat = size(array_distinct(trigram_hashes)) < size(trigram_hashes) - 1
    packed_hashes = transform(
        trigram_hashes, lambda x, pos: shiftleft(coalesce(x, lit(0)), 32).bitwiseOR(pos)
    )
    candidates = _filter_adjacent_matches(
        trigram_hashes, lambda a, b: shiftright(a.bitwiseXOR(b), 32) == 0
    )
    sorted_trigrams = sort_array(transform(array_distinct(candidates), unpack_trigram))
    repeats = evaluate_once(
        sorted_trigrams,
        lambda arr: _filter_adjacent_matches(
            arr, lambda a, b: a["words"] == b["words"]
        ),
    )
    repeat_positions = flatten(
        transform(
            array_distinct(repeats["at"]), lambda pos: array(pos, pos + 1, pos + 2)
        )
    )
    df = _with_non_inlined_column(texts_df, "words", words(col("text")))
    df = _with_non_inlined_column(
        df,
        "windows",
        evaluate_once(transform(words_col, lambda word: crc32(word)), hash_trigrams),
    )
    # In a separate projection, an array with non-nullable elements is sorted as primitives.
    df = df.withColumn(
        "windows", when(may_repeat, sort_array(packed_hashes)).otherwise(array())
    )
    df = _with_non_inlined_column(
        df, "n_repeat_words", size(array_distinct(repeat_positions)).cast("long")
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * size(
        words_col
    ).cast("long")
    return df.withColumn("base_failed", (size(words_col) < MIN_WORDS) | is_repetitive)


def _filter_adjacent_matches(
    values: Column, is_match: Callable[[Column, Column], Column]
) -> Column:
    """Return the elements of a sorted array that match a neighbour. Those matching both neighbours appear twice."""
    pairs = zip_with(
        values,
        F.slice(values, 2, size(values)),
        lambda a, b: when(is_match(a, b), array(a, b)),
    )
    return flatten(F.filter(pairs, lambda pair: pair.isNotNull()))


def _explode_ngram_buckets(docs_df: DataFrame, passthrough_col: str) -> DataFrame:
    """Emit a ``bucket`` row per hash in :func:`_ngram_hashes`. Avoids lambdas so whole-stage codegen applies."""
    tokens = col("tokens")
    token_hash = crc32("token")
    bigrams = arrays_zip(
        tokens.alias("token"), F.slice(tokens, 2, size(tokens)).alias("next")
    )
    return (
        docs_df.select(passthrough_col, _tokens(null_to_empty("text")).alias("tokens"))
        .select(passthrough_col, inline(bigrams))
        .select(
            passthrough_col,
            _bucket(token_hash).alias("single"),
            _bucket(_bigram_hash(token_hash, crc32("next"))).alias("pair"),
        )
        .unpivot(passthrough_col, ["single", "pair"], "kind", "bucket")
        .filter("bucket IS NOT NULL")
    )


def _ngram_hashes(text: Column) -> Column:
    """Return the hashes of all unigrams and bigrams in ``text``."""

    def append_bigram_hashes(hashes: Column) -> Column:
        left, right = (
            F.slice(hashes, start, greatest(size(hashes) - 1, lit(0)))
            for start in (1, 2)
        )
        return concat(hashes, zip_with(left, right, _bigram_hash))

    return evaluate_once(
        transform(_tokens(text), lambda token: crc32(token)), append_bigram_hashes
    )


def _tokens(text: Column) -> Column:
    return regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)


def _bigram_hash(first: Column, second: Column) -> Column:
    """XOR the upper 16 bits of the first token's hash with the second token's hash."""
    return shiftright(first, 16).bitwiseXOR(second)


def _bucket(ngram_hash: Column) -> Column:
    return ngram_hash.bitwiseAND(BUCKETS - 1)
