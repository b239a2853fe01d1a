"""Linear regression with a random intercept per group."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloakroom.learning.shrinkage import estimate_prior_rows
from cloakroom.operators.joins import balanced_join
from cloakroom.staging import stage


@dataclass(frozen=True)
class GroupedRegression:
    """Predicts ``intercept`` + the group effect (``level``) + ``slopes`` times ``features``."""

    group: str
    features: Sequence[Column]
    slopes: Sequence[float]
    intercept: float
    levels: DataFrame

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        group_col: str,
        features: Sequence[Column],
        target_col: str,
    ) -> "GroupedRegression":
        """Fit by least squares in a single scan. The input must not contain nulls or NaNs.

        Slopes are estimated from within-group variation. Group effects are then shrunk toward
        zero, more strongly for smaller groups. A model fitted on empty input predicts 0.
        """
        terms = [term.cast("double") for term in (*features, F.col(target_col))]
        pairs = list(product(terms, repeat=2))
        moments = stage(
            train_df.groupBy(group_col).agg(
                F.count("*").alias("rows"),
                F.array(*map(F.avg, terms)).alias("means"),
                F.array(*[F.covar_pop(*pair) for pair in pairs]).alias("covariances"),
            )
        )
        group_size = F.col("rows")
        pooled = moments.agg(
            *[F.sum(group_size * F.get("covariances", i)) for i in range(len(pairs))]
        )
        sums = pooled.first()
        if sums[0] is None:
            empty_effects = moments.select(group_col, F.lit(0.0).alias("level"))
            return cls(group_col, features, [0.0] * len(features), 0.0, empty_effects)
        scatter = np.array(sums).reshape(len(terms), len(terms))
        slopes = np.linalg.lstsq(scatter[:-1, :-1], scatter[:-1, -1])[0]
        ss_within = float(scatter[-1, -1] - slopes @ scatter[:-1, -1])

        *feature_means, target_mean = (F.get("means", i) for i in range(len(terms)))
        residual = target_mean - _weighted_sum(feature_means, slopes.tolist())
        num_groups, num_rows, sum_squared_sizes, residual_sum, residual_ss = (
            moments.agg(
                F.count("*"),
                F.sum(group_size),
                F.sum(group_size**2),
                F.sum(group_size * residual),
                F.sum(group_size * residual**2),
            ).first()
        )
        intercept = residual_sum / num_rows
        prior_weight = estimate_prior_rows(
            residual_ss - residual_sum * intercept,
            ss_within,
            num_groups,
            num_rows,
            sum_squared_sizes,
        )
        effect = (
            F.lit(0.0)
            if math.isinf(prior_weight)
            else (residual - intercept) * group_size / (group_size + prior_weight)
        )
        group_effects = moments.select(group_col, effect.alias("level"))
        return cls(group_col, features, slopes.tolist(), intercept, group_effects)

    def predict(self, df: DataFrame, into: str) -> DataFrame:
        """Add the prediction as ``into``. Groups not seen in training have a group effect of 0."""
        effect = F.coalesce(F.col(into), F.lit(0.0))
        joined = balanced_join(
            df, self.levels.withColumnRenamed("level", into), [self.group]
        )
        return joined.withColumn(
            into, self.intercept + effect + _weighted_sum(self.features, self.slopes)
        )


def _weighted_sum(values: Sequence[Column], weights: Sequence[float]) -> Column:
    return sum(
        (value * weight for value, weight in zip(values, weights, strict=True)),
        F.lit(0.0),
    )
