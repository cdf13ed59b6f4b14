"""Term extraction and feature selection for text classification.

A term is a lower-case word or a stem: a word prefix followed by an asterisk. Stems let different
inflections of a word match the same term.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, ln

from farehouse.llm.batches import (
    Batches,
    to_flat_bytes,
    from_flat_bytes,
    map_batches,
    split_words,
)

STEM_LENGTHS = (4, 5, 7)

_PUNCTUATION_TO_SPACE = np.where(
    np.isin(np.arange(256), list(string.punctuation.encode())), ord(" "), np.arange(256)
)


def find_term_occurrences(
    texts: pa.Array, vocabulary: Sequence[str] | None = None
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the terms (``vocabulary`` if given) and the text and term indices of each distinct match, sorted."""
    data, offsets = to_flat_bytes(pc.utf8_lower(texts))
    normalised = from_flat_bytes(
        _PUNCTUATION_TO_SPACE.astype(np.uint8)[data], offsets
    ).view(pa.large_string())
    words, text_idx = split_words(normalised)
    unique_words = words.dictionary.cast(pa.string())
    word_idx = words.indices.to_numpy()
    forms = [unique_words]
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(unique_words, 0, length), "*", ""
        )
        forms.append(
            pc.if_else(pc.greater(pc.utf8_length(unique_words), length), stems, None)
        )
    terms = (
        pa.concat_arrays(forms).drop_null().unique()
        if vocabulary is None
        else pa.array(vocabulary, pa.string())
    )
    pairs = []
    for form in forms:
        term_idx = pc.index_in(form, terms).fill_null(-1).to_numpy()[word_idx]
        pairs.append(text_idx[term_idx >= 0] << 32 | term_idx[term_idx >= 0])
    pairs = np.sort(np.concatenate(pairs))
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return terms, pairs >> 32, pairs & 0xFFFFFFFF


def select_predictive_terms(
    df: DataFrame, min_evidence: float, min_precision: float
) -> list[str]:
    """Return the terms in ``text`` that predict class 1, in descending order of evidence.

    ``belief`` is each row's probability of class 1. Evidence is the log-likelihood ratio of a term's
    precision (its class 1 rate) against the class prior. ``weight`` is a sample weight, which lets
    a group of duplicates count as a single text.
    """
    prior = df.agg(F.sum(col("weight") * col("belief")) / F.sum("weight")).first()[0]
    if prior is None or not 0 < prior < 1:
        return []
    schema = "term string, texts double, mass double"
    batch_counts = map_batches(
        df.select("text", "belief", "weight"), _count_terms, schema
    )
    totals = batch_counts.groupBy("term").agg(
        F.sum("texts").alias("texts"), F.sum("mass").alias("mass")
    )
    precision = least(col("mass") / col("texts"), lit(1 - 1e-9))
    kl_divergence = precision * ln(precision / prior) + (1 - precision) * ln(
        (1 - precision) / (1 - prior)
    )
    # Round so that floating-point summation order does not affect the ranking.
    evidence = F.round(col("texts") * kl_divergence, 6)
    scored = totals.filter(precision >= max(prior, min_precision)).withColumn(
        "evidence", evidence
    )
    selected = (
        scored.filter(col("evidence") >= min_evidence)
        .select("term", "evidence")
        .toArrow()
    )
    return selected.sort_by([("evidence", "descending"), ("term", "ascending")])[
        "term"
    ].to_pylist()


def _count_terms(batches: Batches) -> Batches:
    for batch in batches:
        terms, text_idx, term_idx = find_term_occurrences(batch["text"])
        weights, probs = batch["weight"].to_numpy(), batch["belief"].to_numpy()
        doc_freq, positive_freq = (
            np.bincount(term_idx, w[text_idx], len(terms)).astype(float)
            for w in (weights, weights * probs)
        )
        yield pa.record_batch({"term": terms, "texts": doc_freq, "mass": positive_freq})
