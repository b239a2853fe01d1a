"""Categorical naive Bayes with per-feature smoothing estimated from the data.

Uninformative features are ignored so they do not add noise. The model is distributed, so feature
and label cardinality are not limited by the memory of a single machine.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloakroom.learning.shrinkage import estimate_prior_rows
from cloakroom.operators.joins import balanced_join
from cloakroom.settings import SHUFFLE_PARTITIONS
from cloakroom.staging import stage

_FEATURE_KEY = ["feature_no", "value"]

# Minimum smoothing toward the prior. Avoids zero probabilities for unseen value-label pairs.
_MIN_PRIOR_ROWS = 0.5


@dataclass(frozen=True)
class Classifier:
    """A fitted naive Bayes model.

    Attributes:
        features: All feature columns passed to ``fit``.
        used: The informative features, or just the first feature if none is informative.
        evidence: The ``weight`` that each feature value adds to a co-occurring ``label``, and the
            label's ``prior``, the log of its relative frequency.
    """

    features: Sequence[str]
    used: Sequence[str]
    evidence: DataFrame

    @classmethod
    def fit(
        cls, train_df: DataFrame, features: Sequence[str], label_col: str
    ) -> "Classifier":
        """Fit on the rows with a non-null label. Null feature values form their own category."""
        counts = stage(
            train_df.filter(F.col(label_col).isNotNull())
            .select(
                F.col(label_col).alias("label"),
                _encode_features(features, present=features),
            )
            .groupBy(*_FEATURE_KEY, "label")
            .count()
        )
        is_constant = F.col("feature_no") == len(features)
        label_counts = counts.filter(is_constant)
        num_rows, sum_squared_counts, majority_label = label_counts.agg(
            F.coalesce(F.sum("count"), F.lit(1)),
            F.coalesce(F.sum(F.pow("count", 2)), F.lit(0.0)),
            F.min_by("label", _score_sort_key("count")),
        ).first()
        priors = label_counts.select(
            "label", F.log(F.col("count") / num_rows).alias("prior")
        )

        prior_weights = _estimate_prior_weights(
            counts, len(features) + 1, num_rows, sum_squared_counts / num_rows
        )
        prior_weight = F.get(F.lit(prior_weights), "feature_no")
        weight = F.log1p(F.col("count") / (prior_weight * F.exp("prior")))
        # A label that never co-occurred with any of a row's values scores only its prior. Of those,
        # only the majority label can win, so it is the only one the constant feature must supply.
        informative_counts = counts.filter(
            (prior_weight < math.inf)
            | (is_constant & (F.col("label") == majority_label))
        )
        evidence = balanced_join(informative_counts, priors, ["label"]).withColumn(
            "weight", weight
        )
        used_features = [
            name
            for name, smoothing in zip(features, prior_weights, strict=False)
            if smoothing < math.inf
        ]
        return cls(
            features, used_features or features[:1], stage(evidence.drop("count"))
        )

    def scores(self, df: DataFrame) -> DataFrame:
        """Return a log ``score`` per combination of ``used`` features and candidate ``label``."""
        # Each combination fans out to one row per feature and label, which AQE cannot anticipate.
        num_partitions = SHUFFLE_PARTITIONS.get(df.sparkSession)
        combinations = df.select(*self.used).distinct().repartition(num_partitions)
        feature_values = combinations.select(
            "*", _encode_features(self.features, self.used)
        )
        return (
            balanced_join(feature_values, self.evidence, _FEATURE_KEY, "inner")
            .groupBy(*self.used, "label")
            .agg((F.max("prior") + F.sum("weight")).alias("score"))
        )

    def predict(self, df: DataFrame, into: str) -> DataFrame:
        """Add the most likely label as ``into``: the smallest on ties, null for an empty model."""
        best_label = F.min_by("label", _score_sort_key("score")).alias(into)
        predictions = stage(self.scores(df).groupBy(*self.used).agg(best_label))
        return balanced_join(df, predictions, self.used)


def _encode_features(features: Sequence[str], present: Sequence[str]) -> Column:
    """Explode the features into (index, string value) rows, with a constant feature appended."""
    values = [
        (F.col(name) if name in present else F.lit(None)).cast("string")
        for name in features
    ]
    return F.posexplode(F.array(*values, F.lit(""))).alias(*_FEATURE_KEY)


def _score_sort_key(score_col: str) -> Column:
    return F.struct(-F.col(score_col), "label")


def _estimate_prior_weights(
    counts: DataFrame, num_features: int, num_rows: int, baseline_hits: float
) -> list[float]:
    """Estimate each feature's prior weight, in rows, from how much it reduces label impurity."""
    feature_stats = (
        counts.groupBy(_FEATURE_KEY)
        .agg(F.sum("count").alias("rows"), F.sum(F.pow("count", 2)).alias("squares"))
        .groupBy("feature_no")
        .agg(
            F.sum(F.col("squares") / F.col("rows")).alias("hits"),
            F.count("*").alias("values"),
            F.sum(F.pow("rows", 2)).alias("squared_sizes"),
        )
        .collect()
    )
    prior_weights = [math.inf] * num_features
    for feature_idx, hits, num_values, sum_squared_sizes in feature_stats:
        prior_weights[feature_idx] = estimate_prior_rows(
            hits - baseline_hits,
            num_rows - hits,
            num_values,
            num_rows,
            sum_squared_sizes,
        )
    return [max(weight, _MIN_PRIOR_ROWS) for weight in prior_weights]
