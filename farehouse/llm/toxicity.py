"""A toxicity classifier trained by weak supervision.

Labelling functions (fixed lexicons and patterns, plus lexicons learned from any available labels) vote on
every document. A :class:`~farehouse.llm.label_model.LabelModel` converts the votes into toxicity probabilities,
which serve as soft labels for a sparse logistic regression on term features. The classifier needs only
the text at inference time, and generalises to terms that no labelling function covers.

Duplicates and near-duplicates share a total weight of 1; otherwise their benign words would be learned as toxic.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit

from farehouse.llm.batches import Batches, map_batches
from farehouse.llm.label_model import LabelModel
from farehouse.llm.superminhash import (
    compute_band_keys,
    build_shingle_sets,
    compute_signatures,
)
from farehouse.llm.tables import sample_by_hash, compute_group_sizes
from farehouse.llm.terms import find_term_occurrences, select_predictive_terms
from farehouse.llm.text import null_to_empty
from farehouse.llm.voters import (
    SEED_LABELLING_FUNCTIONS,
    LabellingFunction,
    apply_labelling_functions,
    build_tiered_lexicons,
    unpack_votes,
)
from farehouse.operators.reuse import materialise

# The label model is fitted to at most three counts per vote pattern, regardless of corpus size.
MAX_LABELLING_FUNCTIONS = 18
TRAINING_TASKS = 4
# The probability of colliding in at least one LSH band is 99.7% at Jaccard similarity 0.8, and 0.2% at 0.3.
SHINGLE_WORDS = 5
BAND_ROWS = 8


@dataclass(frozen=True)
class TrainingConfig:
    """Sample size limits and hyperparameters for training. Both samples are selected by a hash of the id."""

    labelled_rows: int = 40_000
    classifier_rows: int = 60_000
    # Regularisation penalty per unit of coefficient magnitude, relative to the sample's total log-likelihood.
    sparsity: float = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """The classifier's per-term ``weights``, with the labelling functions and label model kept for inspection."""

    weights: dict[str, float] = field(repr=False)
    intercept: float
    voters: tuple[LabellingFunction, ...] = field(repr=False)
    label_model: LabelModel = field(repr=False)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, full-text ``score`` in [0, 1], and ``predicted`` (1 if the score is >= 0.5).

        Null or empty text scores the same as text with no known terms. Rows are scored independently,
        regardless of id. Empty input produces empty output, and other columns are ignored.
        """
        scored = map_batches(
            _select_texts(docs),
            partial(_score_batches, self.weights, self.intercept),
            "doc_id long, score double",
        )
        return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def fit(
    docs: DataFrame,
    labels: DataFrame,
    seed_functions: Sequence[LabellingFunction] = SEED_LABELLING_FUNCTIONS,
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train on ``docs``, using the binary ``toxic`` column of ``labels`` for the ids it covers.

    Votes are counted over all documents. Label rows with a null id or value are ignored, and an id with conflicting
    labels is treated as toxic. With no labels, only ``seed_functions`` vote; with no documents, every score is 0.5.
    """
    texts = _select_texts(docs)
    doc_labels = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy(
        "doc_id"
    )
    doc_labels = broadcast(
        sample_by_hash(
            doc_labels.agg(F.max("toxic").cast("double").alias("label")),
            training.labelled_rows,
        )
    )
    sampled_ids = broadcast(
        sample_by_hash(
            texts.select("doc_id").dropna(), training.classifier_rows
        ).distinct()
    )
    texts = texts.join(doc_labels, "doc_id", "left")
    sample = texts.join(
        sampled_ids.withColumn("chosen", lit(True)), "doc_id", "left"
    ).filter("chosen OR label IS NOT NULL")
    sample = materialise(
        sample.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    )

    duplicate_groups = _find_duplicate_groups(sample)
    labelled = sample.filter("label IS NOT NULL")
    labelled = _with_sample_weights(
        labelled, labelled.selectExpr("doc_id", "label AS belief"), duplicate_groups
    )
    labelling_functions = (
        *seed_functions,
        *build_tiered_lexicons(
            select_predictive_terms(labelled, min_evidence=8, min_precision=0.7)
        ),
    )
    if not 0 < len(labelling_functions) <= MAX_LABELLING_FUNCTIONS:
        raise ValueError(
            f"there must be 1 to {MAX_LABELLING_FUNCTIONS} voters, learned ones included, not {len(labelling_functions)}"
        )
    label_model = _fit_label_model(texts, labelling_functions)
    soft_labels = map_batches(
        sample,
        partial(_compute_posteriors, labelling_functions, label_model),
        "doc_id long, belief double",
    )
    sample = _with_sample_weights(sample, materialise(soft_labels), duplicate_groups)
    return ToxicityModel(
        *_fit_classifier(sample, training), labelling_functions, label_model
    )


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long"), null_to_empty("text").alias("text"))


def _find_duplicate_groups(sample: DataFrame) -> DataFrame:
    """Map each duplicate or near-duplicate ``doc_id`` to its group id (``family``): the smallest id sharing a MinHash band."""
    bands = materialise(
        map_batches(
            sample.select("doc_id", "text"),
            _compute_lsh_bands,
            "doc_id long, bands array<long>",
        )
    )
    doc_bands = bands.select("doc_id", explode("bands").alias("band"))
    shared_bands = (
        compute_group_sizes(doc_bands, "band", F.min("doc_id").alias("leader"))
        .filter("members > 1")
        .drop("members")
    )
    return materialise(
        doc_bands.join(broadcast(shared_bands), "band")
        .groupBy("doc_id")
        .agg(F.min("leader").alias("family"))
    )


def _with_sample_weights(
    sample: DataFrame, soft_labels: DataFrame, duplicate_groups: DataFrame
) -> DataFrame:
    """Return each ``text`` with its soft label (``belief``) and sample ``weight``.

    Weights sum to 1 per duplicate group and class (``belief >= 0.5``), so a near-duplicate that differs
    only by an insult is not outweighed by its non-toxic counterparts.
    """
    duplicates = soft_labels.join(broadcast(duplicate_groups), "doc_id").selectExpr(
        "doc_id", "family", "belief >= 0.5 AS leaning"
    )
    group_sizes = broadcast(duplicates.groupBy("family", "leaning").count())
    with_group_sizes = soft_labels.join(
        broadcast(duplicates.join(group_sizes, ["family", "leaning"])), "doc_id", "left"
    )
    weights = materialise(
        with_group_sizes.selectExpr(
            "doc_id", "belief", "1 / coalesce(count, 1) AS weight"
        )
    )
    return sample.join(broadcast(weights), "doc_id").select("text", "belief", "weight")


def _fit_label_model(
    texts: DataFrame, labelling_functions: Sequence[LabellingFunction]
) -> LabelModel:
    votes_df = map_batches(
        texts, partial(_compute_votes, labelling_functions), "votes long, label double"
    )
    pattern_counts = votes_df.groupBy("votes", "label").count().toArrow()
    pattern_counts = pattern_counts.sort_by(
        [("votes", "ascending"), ("label", "ascending")]
    )
    votes, labels, counts = (column.to_numpy() for column in pattern_counts.columns)
    return LabelModel.fit(unpack_votes(votes, len(labelling_functions)), counts, labels)


def _fit_classifier(
    sample: DataFrame, training: TrainingConfig
) -> tuple[dict[str, float], float]:
    """Fit a logistic regression and return its non-zero term weights and intercept.

    Texts with the same terms are aggregated first, then each soft label is expanded into one weighted row per class.
    """
    toxic_sum, clean_sum = (
        F.sum(col("weight") * probability)
        for probability in (col("belief"), 1 - col("belief"))
    )
    total_weight, toxic_weight = (
        total or 0.0 for total in sample.agg(F.sum("weight"), toxic_sum).first()
    )
    terms = select_predictive_terms(sample, min_evidence=5, min_precision=0.3)
    if not terms:
        return {}, math.log((toxic_weight + 0.5) / (total_weight - toxic_weight + 0.5))
    doc_terms = map_batches(
        sample,
        partial(_find_terms, terms),
        "terms array<string>, belief double, weight double",
    )
    weights_by_terms = doc_terms.groupBy("terms").agg(
        toxic_sum.alias("toxic"), clean_sum.alias("clean")
    )
    training_df = weights_by_terms.selectExpr(
        "terms", "stack(2, 1D, toxic, 0D, clean) AS (label, weight)"
    ).filter("weight > 0")
    vectoriser = CountVectorizerModel.from_vocabulary(
        terms, inputCol="terms", outputCol="features", binary=True
    )
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=training.sparsity / total_weight,
        elasticNetParam=0.9,
        standardization=False,
        maxIter=60,
    )
    model = estimator.fit(
        vectoriser.transform(materialise(training_df).coalesce(TRAINING_TASKS))
    )
    return {
        term: float(weight)
        for term, weight in zip(terms, model.coefficients.toArray())
        if weight
    }, model.intercept


def _compute_lsh_bands(batches: Batches) -> Batches:
    for batch in batches:
        band_keys = compute_band_keys(
            compute_signatures(build_shingle_sets(batch["text"], SHINGLE_WORDS)),
            BAND_ROWS,
        )
        offsets = np.arange(0, band_keys.size + 1, band_keys.shape[1], dtype=np.int32)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "bands": pa.ListArray.from_arrays(offsets, band_keys.ravel()),
            }
        )


def _compute_votes(
    labelling_functions: Sequence[LabellingFunction], batches: Batches
) -> Batches:
    for batch in batches:
        yield pa.record_batch(
            {
                "votes": apply_labelling_functions(labelling_functions, batch["text"]),
                "label": batch["label"],
            }
        )


def _compute_posteriors(
    labelling_functions: Sequence[LabellingFunction],
    label_model: LabelModel,
    batches: Batches,
) -> Batches:
    """Yield each row's posterior probability, using its known label instead when available."""
    for batch in batches:
        posterior = label_model.posterior(
            unpack_votes(
                apply_labelling_functions(labelling_functions, batch["text"]),
                len(labelling_functions),
            )
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "belief": pc.coalesce(batch["label"], pa.array(posterior)),
            }
        )


def _find_terms(wanted: Sequence[str], batches: Batches) -> Batches:
    for batch in batches:
        terms, row_indices, term_indices = find_term_occurrences(batch["text"], wanted)
        offsets = np.searchsorted(row_indices, np.arange(batch.num_rows + 1)).astype(
            np.int32
        )
        matched_terms = pa.ListArray.from_arrays(offsets, terms.take(term_indices))
        yield pa.record_batch(
            {
                "terms": matched_terms,
                "belief": batch["belief"],
                "weight": batch["weight"],
            }
        )


def _score_batches(
    weights: dict[str, float], intercept: float, batches: Batches
) -> Batches:
    for batch in batches:
        _, row_indices, term_indices = find_term_occurrences(
            batch["text"], list(weights)
        )
        margin = intercept + np.bincount(
            row_indices, np.array(list(weights.values()))[term_indices], batch.num_rows
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "score": np.exp(-np.logaddexp(0, -margin))}
        )
