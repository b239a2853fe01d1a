"""Classify text quality with a weakly supervised model that needs no labelled data.

1. Heuristic labellers vote on every document, and Spark counts each vote pattern.
2. Expectation-maximisation estimates each labeller's accuracy from these counts.
3. A linear model is trained on hashed features, using the posterior labels of a bounded sample. It
   gives a continuous score where the labellers use fixed thresholds, and is all inference needs.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloakroom.llm.arrays import iter_chunks
from cloakroom.llm.corpus import WORD_PATTERN, text_or_empty
from cloakroom.llm.label_model import LabelModel, sigmoid
from cloakroom.llm.steps import apply_arrow_udf
from cloakroom.llm.text_signals import DEFAULT_LABELLERS, Labeller, TextSignals
from cloakroom.tasks import make_task_function

# Limits the number of distinct vote patterns to 2 ** _MAX_LABELLERS.
_MAX_LABELLERS = 16

_RIDGE = 0.01
_NEWTON_STEPS = 25


@dataclass(frozen=True)
class QualityModel:
    """The estimated accuracy of each labeller, and the linear model trained on their labels."""

    accuracies: dict[str, float]
    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Return the probability that a text is high quality, or 0 if it is null or has no words."""
        text = F.coalesce(text, F.lit(""))
        return apply_arrow_udf(_scores, "double", self.weights, self.bias, text=text)


def fit_quality_model(
    docs: DataFrame,
    labellers: Sequence[Labeller] = DEFAULT_LABELLERS,
    sample_rows: int = 8192,
    dimensions: int = 1024,
) -> QualityModel:
    """Estimate labeller accuracies on all of ``docs``, and train the linear model on a sample.

    Up to ``sample_rows`` distinct texts are sampled deterministically by hash. Their feature
    vectors of size ``dimensions`` are collected to the driver, but the texts are not. Texts without
    words are excluded. If none remain, the model accepts any text with at least one word.
    """
    if not 1 <= len(labellers) <= _MAX_LABELLERS:
        raise ValueError(f"give 1 to {_MAX_LABELLERS} labellers, not {len(labellers)}")
    texts = docs.select(text_or_empty().alias("text")).filter(
        F.col("text").rlike(WORD_PATTERN)
    )
    vote_counts_df = (
        texts.withColumn(
            "votes", apply_arrow_udf(_votes, "long", labellers, text=F.col("text"))
        )
        .groupBy("votes")
        .agg(F.count("*"), F.approx_count_distinct("text"))
    )
    vote_masks, counts, distinct_counts = (
        np.array(sorted(vote_counts_df.collect()), np.int64).reshape(-1, 3).T
    )
    votes_good = np.array([labeller.votes_good for labeller in labellers])
    label_model = LabelModel.fit(
        votes_good, _unpack_votes(vote_masks, len(labellers)), counts
    )

    examples = _sample_distinct_texts(
        texts, sample_rows, int(distinct_counts.sum())
    ).mapInArrow(
        make_task_function(_build_training_examples, labellers, dimensions),
        "draw long, votes long, x array<float>",
    )
    examples = examples.orderBy("draw").limit(sample_rows).toArrow()
    features = pc.list_flatten(examples["x"]).to_numpy().reshape(-1, dimensions)
    targets = label_model.posterior(
        _unpack_votes(examples["votes"].to_numpy(), len(labellers))
    )
    *weights, bias = _fit_logistic(features, targets)
    names = [labeller.name for labeller in labellers]
    accuracies = dict(zip(names, label_model.accuracies().tolist(), strict=True))
    return QualityModel(accuracies, np.array(weights), float(bias))


def classify_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add a ``quality_score`` from 0 to 1, and a ``kept`` flag for scores of at least ``threshold``.

    Null or empty text scores 0, and long texts are not truncated. The score depends only on the
    text, so identical texts score the same, and null ids and duplicate rows need no special
    handling. Empty input yields no rows. Requires no shuffle.
    """
    scored_df = docs.withColumn("quality_score", model.score(text_or_empty()))
    return scored_df.withColumn("kept", F.col("quality_score") >= threshold)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter to the rows that ``classify_quality`` flags as ``kept``, without adding columns."""
    return docs.filter(model.score(text_or_empty()) >= threshold)


def _sample_distinct_texts(
    texts: DataFrame, sample_rows: int, distinct_count: int
) -> DataFrame:
    """Sample about ``sample_rows`` distinct texts by hash, returning the hash as ``draw``."""
    hashed_df = texts.withColumn("draw", F.shiftrightunsigned(F.xxhash64("text"), 1))
    return hashed_df.filter(
        F.col("draw") / 2.0**63 <= sample_rows / max(distinct_count, 1)
    ).distinct()


def _unpack_votes(vote_masks: np.ndarray, labellers: int) -> np.ndarray:
    return vote_masks[:, None] >> np.arange(labellers) & 1 == 1


def _compute_vote_masks(
    labellers: Sequence[Labeller], signals: TextSignals
) -> np.ndarray:
    """Return one bitmask per text, with a bit set for each labeller that fires."""
    vote_matrix = np.column_stack([labeller.fires(signals) for labeller in labellers])
    return vote_matrix @ (1 << np.arange(len(labellers)))


def _votes(labellers: Sequence[Labeller], batch: pa.RecordBatch) -> pa.Array:
    vote_masks = [
        _compute_vote_masks(labellers, TextSignals(chunk["text"]))
        for chunk in iter_chunks([batch])
    ]
    return pa.chunked_array(vote_masks, pa.int64()).combine_chunks()


def _build_training_examples(
    labellers: Sequence[Labeller], dimensions: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        signals = TextSignals(chunk["text"])
        row_indices, feature_indices, values = signals.features(dimensions)
        dense = np.bincount(
            row_indices * dimensions + feature_indices, values, len(chunk) * dimensions
        )
        offsets = np.arange(len(chunk) + 1, dtype=np.int32) * dimensions
        x = pa.ListArray.from_arrays(offsets, dense.astype(np.float32))
        yield pa.record_batch(
            {
                "draw": chunk["draw"],
                "votes": _compute_vote_masks(labellers, signals),
                "x": x,
            }
        )


def _scores(weights: np.ndarray, bias: float, batch: pa.RecordBatch) -> pa.Array:
    scores = []
    for chunk in iter_chunks([batch]):
        signals = TextSignals(chunk["text"])
        row_indices, feature_indices, values = signals.features(len(weights))
        logits = bias + np.bincount(
            row_indices, values * weights[feature_indices], len(chunk)
        )
        scores.append(np.where(signals.sizes > 0, sigmoid(logits), 0.0))
    return pa.chunked_array(scores, pa.float64()).combine_chunks()


def _fit_logistic(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit a ridge logistic regression on soft labels. Return the weights followed by the bias."""
    x = np.column_stack([features, np.ones(len(features), np.float32)])
    weights = np.zeros(x.shape[1], np.float32)
    for _ in range(_NEWTON_STEPS):
        predicted = sigmoid(x @ weights)
        gradient = x.T @ (predicted - targets.astype(np.float32)) + _RIDGE * weights
        weighted_x = x * np.sqrt(predicted * (1 - predicted))[:, None]
        step = np.linalg.solve(
            weighted_x.T @ weighted_x + _RIDGE * np.eye(len(weights)), gradient
        )
        weights -= step
        if step @ gradient < 1e-3:
            break
    return weights.astype(np.float64)
