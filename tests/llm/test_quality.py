"""Check quality metrics against plain Python and verdicts against held-out labels. The noisy text is synthetic."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import pytest

from farehouse.llm import quality, queries
from farehouse.llm.corpus import read_table, read_trusted_ids
from tests.llm.support import (
    delivered,
    documents,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    split_words,
)
from tests.support import data_folder, records, to_sorted_tuples


def expected_quality_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_reference_and_untrained_model_applies_only_base_rules(spark):
    rng = random.Random(2)
    unique_words = [f"w{i}" for i in range(60)]
    fragments = [
        "a",
        "b",
        "A",
        "a#",
        "<|>",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\t",
        "\xa0",
        "\U0001f600",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(300)]
    texts += [
        " ".join(words)
        for words in (
            unique_words[:49],
            unique_words[:50],
            (2 * unique_words)[:80],
            (2 * unique_words)[:81],
        )
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate([*texts, "a a a", "a a a a", "spam " * 50_000], start=100),
    ]
    docs = documents(spark, rows)
    model = quality.fit(docs, docs.limit(0))
    expected = [expected_quality_metrics(*row[:2]) for row in rows]
    assert Counter(to_sorted_tuples(model.judge(docs))) == Counter(
        (*row, not row[-1], 0.0) for row in expected
    )
    filtered_df = model.keep(docs)
    assert filtered_df.columns == docs.columns
    assert Counter(row.doc_id for row in filtered_df.collect()) == Counter(
        row[0] for row in expected if not row[-1]
    )


def test_trigram_hash_collisions_do_not_count_as_repeats(spark):
    word, colliding_word = "plumless", "buckeroo"
    assert zlib.crc32(word.encode()) == zlib.crc32(colliding_word.encode())
    rows = [
        (1, f"a b {word} x a b {colliding_word}"),
        (2, f"a b {word} x a b {colliding_word} y a b {word}"),
    ]
    docs = documents(spark, rows)
    verdicts_df = quality.fit(docs, docs).judge(docs)
    assert sorted(to_sorted_tuples(verdicts_df.select("doc_id", "n_repeat_words"))) == [
        (1, 0),
        (2, 6),
    ]


def test_scores_match_mean_log_ratios_of_reference_ngram_counts(spark):
    def hash_ngrams(text: str | None) -> list[int]:
        tokens = re.findall(
            r"[^\s!-/:-@\[-`{-~]+|[!-/:-@\[-`{-~]+", text or "", re.ASCII
        )
        unigrams = [zlib.crc32(token.encode()) for token in tokens]
        return [
            ngram % quality.BUCKETS
            for ngram in unigrams
            + [a >> 16 ^ b for a, b in zip(unigrams, unigrams[1:])]
        ]

    texts = [
        *(generate_text(seed, 80) for seed in range(6)),
        None,
        "",
        "one",
        "x".join(map(chr, range(1, 300))),
    ]
    raw_counts, target_counts = (
        Counter(bucket for text in corpus for bucket in hash_ngrams(text))
        for corpus in (texts, texts[:3])
    )
    target_fraction = target_counts.total() / raw_counts.total()
    log_ratios = {
        bucket: math.log((target_counts[bucket] + 1) / (target_fraction * count + 1))
        for bucket, count in raw_counts.items()
    }
    expected = [
        sum(log_ratios[bucket] for bucket in buckets) / max(1, len(buckets))
        for buckets in map(hash_ngrams, texts)
    ]
    docs = documents(spark, list(enumerate(texts)))
    verdicts_df = quality.fit(docs, docs.filter("doc_id < 3")).judge(docs)
    assert [
        score
        for _, score in sorted(to_sorted_tuples(verdicts_df.select("doc_id", "score")))
    ] == pytest.approx(expected, abs=1e-4)


def test_rejects_noisy_text_that_passes_base_rules_regardless_of_length(spark):
    rows = [(seed, generate_text(seed, 300)) for seed in range(200)]
    rows += [
        (seed, generate_text(seed, length).replace(" ", "### "))
        for seed, length in enumerate([60, 300, 3000] * 5, 200)
    ]
    docs = documents(spark, rows)
    verdicts = records(
        quality.fit(docs, docs.filter("doc_id < 150"), max_trusted=100).judge(docs)
    )
    assert {row["doc_id"] for row in verdicts if row["kept"]} == set(range(200))
    rejected_scores = [
        row["score"] for row in verdicts if not row["kept"] and not row["base_failed"]
    ]
    # Scores should be similar even though the longest text is 50 times the length of the shortest.
    assert len(rejected_scores) == 15 and min(rejected_scores) == pytest.approx(
        max(rejected_scores), rel=0.25
    )


@pytest.mark.parametrize(
    "trusted",
    ["doc_id < 100", "doc_id < 100 OR doc_id >= 300"],
    ids=["unlabelled", "trusted"],
)
def test_fit_counts_heavily_duplicated_text_once(spark, trusted):
    rows = [(seed, generate_text(seed, 300)) for seed in range(200)]
    rows += [
        (seed, generate_text(seed, 300).replace(" ", "### "))
        for seed in range(200, 210)
    ]
    duplicates = [(doc_id, generate_text(1000, 1000)) for doc_id in range(210, 315)]
    unique_df, duplicated_df = (
        documents(spark, rows + extra_rows)
        for extra_rows in (duplicates[-1:], duplicates)
    )
    expected_model, model = (
        quality.fit(docs, docs.filter(trusted)) for docs in (unique_df, duplicated_df)
    )
    assert sum(a != b for a, b in zip(model.log_ratios, expected_model.log_ratios)) == 0
    assert {
        row["doc_id"] for row in records(model.judge(duplicated_df)) if not row["kept"]
    } == set(range(200, 210))


def test_distinguishes_words_whose_hashes_share_low_15_bits(spark):
    words = (f"w{i}" for i in range(10**6))
    near_collision = next(
        word
        for word in words
        if (zlib.crc32(word.encode()) ^ zlib.crc32(b"kalo")) & 0xFFFF == 0x8000
    )
    docs = documents(spark, [(1, "kalo"), (2, near_collision)])
    scores = dict(
        to_sorted_tuples(
            quality.fit(docs, docs.filter("doc_id = 1"))
            .judge(docs)
            .select("doc_id", "score")
        )
    )
    assert scores[1] > 0 > scores[2]


def test_verdicts_match_held_out_labels(spark):
    folder = data_folder("sf0.01")
    docs = read_table(spark, folder, "documents")
    verdicts_df = quality.fit(
        docs, read_trusted_ids(spark, folder).filter("doc_id % 3 > 0")
    ).judge(docs)
    assert not re.search("Join|Exchange|Python|Arrow", get_physical_plan(verdicts_df))
    labels = {
        row["doc_id"]: row["quality"]
        for row in delivered("labels")
        if row["doc_id"] % 3 == 0
    }
    held_out_rows = [
        row
        for row in records(verdicts_df)
        if row["doc_id"] in labels and not row["base_failed"]
    ]
    assert {(labels[row["doc_id"]], row["kept"]) for row in held_out_rows} == {
        (0, False),
        (1, True),
    }


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert quality.fit(docs, docs).judge(docs).count() == 0


def test_query_returns_expected_metrics_for_every_document(spark):
    metrics_df = queries.quality_verdicts(spark, data_folder("sf0.01")).drop(
        "kept", "score"
    )
    assert sorted(to_sorted_tuples(metrics_df)) == sorted(
        expected_quality_metrics(row["doc_id"], row["text"])
        for row in delivered("documents")
    )
