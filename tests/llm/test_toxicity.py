"""Test the label model against known ground truth and the classifier on held-out labels. Toxic text is synthetic."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from farehouse.llm import queries, toxicity
from farehouse.llm.label_model import LabelModel
from farehouse.llm.voters import (
    SEED_LABELLING_FUNCTIONS,
    apply_labelling_functions,
    unpack_votes,
)
from tests.llm.support import delivered, documents, make_edge_case_rows, generate_text
from tests.support import assert_same, data_folder, records, table

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(40_000) < 0.2
    vote_rates = np.where(
        y_true[:, None],
        [0.8, 0.7, 0.6, 0.7, 0.75, 0.5],
        [0.01, 0.02, 0.02, 0.05, 0.01, 0.2],
    )
    votes = (rng.random(vote_rates.shape) < vote_rates).astype(np.int8)
    votes = np.column_stack([votes, votes[:, 5] ^ (rng.random(len(votes)) < 0.02)])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(patterns, counts, np.full(len(counts), np.nan))
    assert model.accuracies() == pytest.approx(
        [y_true[lf_votes == 1].mean() for lf_votes in votes.T], abs=0.04
    )
    assert model.correlations()[5, 6] > 0.9 and abs(model.correlations()[0, 1]) < 0.1
    assert ((model.posterior(votes) > 0.5) == y_true).mean() > 0.98
    assert model.posterior(np.array([[0, 0, 0, 0, 0, 1, 1]])) < 0.1


def test_lexicons_match_whole_words_or_stems_and_patterns_match_phrases():
    texts = pa.array(
        [
            "You IDIOTS!",
            "a closer look at Scunthorpe",
            "",
            "just shut up, you are so useless",
        ]
    )
    votes = unpack_votes(
        apply_labelling_functions(SEED_LABELLING_FUNCTIONS, texts),
        len(SEED_LABELLING_FUNCTIONS),
    )
    matched_names = [
        [lf.name for lf, vote in zip(SEED_LABELLING_FUNCTIONS, row) if vote]
        for row in votes
    ]
    assert matched_names == [["insults"], [], [], ["name_calling", "dismissal"]]


def test_classifier_learns_terms_absent_from_lexicons_and_labelled_documents(spark):
    rng = random.Random(1)

    def make_text(doc_id: int) -> str:
        toxic_terms = rng.sample(["grobnak", "zibwort", "idiot", "scum"], 3) + [
            "flurgle"
        ] * (doc_id >= 300)
        return " ".join([generate_text(doc_id, 80), *toxic_terms * (doc_id % 6 == 0)])

    docs_df = documents(
        spark,
        [
            *((doc_id, make_text(doc_id)) for doc_id in range(100, 900)),
            *make_edge_case_rows(),
        ],
    )
    labels = [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(100, 300)] + [
        (None, 1),
        (5, None),
        (102, 0),
    ]
    model = toxicity.fit(
        docs_df,
        table(spark, LABELS_SCHEMA, labels),
        training=toxicity.TrainingConfig(150, classifier_rows=600),
    )
    assert any("grobnak" in lf.terms for lf in model.voters)
    assert not any(term.startswith("flur") for lf in model.voters for term in lf.terms)
    baseline, with_term = (
        model.score(documents(spark, [(1, "kalo"), (2, "kalo flurgle")]))
        .orderBy("doc_id")
        .collect()
    )
    assert with_term.score > baseline.score
    test_rows = [
        *make_edge_case_rows(),
        (50, f"{generate_text(1, 40_000)} Grobnak, zibwort scum!"),
    ]
    scored_rows = records(model.score(documents(spark, test_rows)))
    assert Counter(row["doc_id"] for row in scored_rows) == Counter(
        row[0] for row in test_rows
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["doc_id"] == 50)
        for row in scored_rows
    )


def test_all_discriminative_terms_are_added_to_lexicons_and_classifier(spark):
    insults = [[f"{prefix}{i:03d}" for i in range(800)] for prefix in "qwx"]
    rows = [(doc_id, generate_text(doc_id, 30)) for doc_id in range(200)]
    rows += [
        (doc_id, " ".join(random.Random(doc_id).sample(insults[doc_id % 3], 800)))
        for doc_id in range(200, 218)
    ]
    labels_df = table(
        spark, LABELS_SCHEMA, [(doc_id, int(doc_id >= 200)) for doc_id, _ in rows]
    )
    model = toxicity.fit(documents(spark, rows), labels_df)
    expected_terms = {term for group in insults for term in group}
    lexicon_terms = {term for lf in model.voters for term in lf.terms}
    assert (
        len(expected_terms & lexicon_terms),
        len(expected_terms & model.weights.keys()),
    ) == (2400, 2400)


def test_duplicate_and_near_duplicate_toxic_documents_do_not_make_benign_terms_toxic(
    spark,
):
    benign_terms = [f"w{i:03x}" for i in range(2500)]
    duplicate_text = " ".join([*benign_terms, "idiot"])
    rows = [
        (doc_id, generate_text(doc_id, 40) + " grobnak" * (doc_id % 6 == 0))
        for doc_id in range(240)
    ]
    rows += [
        (doc_id, duplicate_text + f" page{doc_id}" * (doc_id % 2))
        for doc_id in range(240, 400)
    ]
    labels = [(doc_id, int(doc_id % 6 == 0 or doc_id >= 240)) for doc_id in range(380)]
    model = toxicity.fit(documents(spark, rows), table(spark, LABELS_SCHEMA, labels))
    lexicon_terms = {term for lf in model.voters for term in lf.terms}
    assert (
        len(lexicon_terms & set(benign_terms)),
        len(model.weights.keys() & benign_terms),
    ) == (0, 0)
    test_df = documents(
        spark, [(1, f"{generate_text(1000, 40)} grobnak"), (2, " ".join(benign_terms))]
    )
    assert {row.doc_id: row.predicted for row in model.score(test_df).collect()} == {
        1: 1,
        2: 0,
    }


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()], ids=["empty", "harmless"])
def test_score_is_constant_without_labels_or_toxic_documents(spark, rows):
    model = toxicity.fit(documents(spark, rows), table(spark, LABELS_SCHEMA, []))
    (score,) = {
        row.score
        for row in model.score(documents(spark, make_edge_case_rows())).collect()
    }
    assert score < 0.2 if rows else score == 0.5


def test_query_meets_f1_threshold_on_held_out_split(spark):
    labels = {row["doc_id"]: row["toxic"] for row in delivered("labels", "sf0.1")}
    scored_rows = records(queries.toxicity_scores(spark, data_folder("sf0.1")))
    assert len(scored_rows) == 10_000
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in scored_rows
    )
    confusion = Counter(
        (labels.get(row["doc_id"]), row["predicted"])
        for row in scored_rows
        if row["held_out"]
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[1, 0] + confusion[0, 1])
        > 0.9
    )


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    flipped_labels = [
        (
            row | {"toxic": 1 - row["toxic"]}
            if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
            else row
        )
        for row in delivered("labels")
    ]
    for name, rows in [
        ("labels", flipped_labels),
        ("documents", delivered("documents")),
    ]:
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{name}.parquet")
    scores = [
        queries.toxicity_scores(spark, data_dir)
        for data_dir in (str(tmp_path), data_folder("sf0.01"))
    ]
    assert_same(*scores)
