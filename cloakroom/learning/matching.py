"""Link noisy external records to released rows, using weights learned from confirmed matches.

Scoring follows Fellegi and Sunter, "A Theory for Record Linkage" (1969): each agreement adds its
log-likelihood ratio for a true match versus a random pair.

A record's candidates are all released rows in the same block within a date tolerance. Their number
grows with the data, so candidate pairs are never materialized. Features are integers, and each
either differs by -1, 0 or +1, or is ignored. A record looks up every such *agreement pattern* with
an equi-join, which returns at most one row per pattern and day and finds the exact best candidate.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloakroom.operators.joins import balanced_join, salted_join, union_all
from cloakroom.staging import stage

# Prior distribution of feature differences in true matches. None represents a larger difference
# or a missing value. The prior has the weight of _PRIOR_MATCHES confirmed matches.
_PRIOR_PROBABILITIES = {-1: 0.12, 0: 0.66, 1: 0.12, None: 0.10}
_PRIOR_MATCHES = 30

_DIFFERENCES = [
    difference for difference in _PRIOR_PROBABILITIES if difference is not None
]

# Scales a 64-bit hash to far below any weight, so that it breaks ties deterministically.
_TIE_BREAK = 2.0**-83


@dataclass(frozen=True)
class Matcher:
    """Ranks released rows as candidate matches for each record.

    Both sides have the ``block``, ``date`` and ``features`` columns; features are longs. Records
    also have a ``key``, and released rows have an ``identity``, which is the value to predict.
    """

    key: str
    identity: str
    block: str
    date: str
    reach: int
    features: Sequence[str]
    weights: Mapping[str, Sequence[float]] | None = None
    day_weights: Sequence[float] | None = None

    def fit(self, confirmed: DataFrame, released: DataFrame) -> "Matcher":
        """Fit the weights on records labeled with their true ``identity``.

        Each record is matched to the highest-scoring released row with that identity.
        """
        confirmed = stage(
            confirmed.dropna(subset=[self.identity, self.block, self.date])
        )
        blocking_keys = [self.identity, self.block]
        candidates = balanced_join(
            released,
            confirmed.select(blocking_keys).distinct(),
            blocking_keys,
            "left_semi",
        )
        matches = stage(self._best_candidates(confirmed, candidates, blocking_keys))
        u_probs = self._chance_agreements(confirmed, released)
        weights = {
            name: _estimate_feature_weights(matches, name, u_probs.get(name, {}))
            for name in self.features
        }
        return replace(self, weights=weights, day_weights=self._day_weights(matches))

    def predict(self, records: DataFrame, released: DataFrame) -> DataFrame:
        """Return the ``key`` and best-matching identity for each record that has a candidate."""
        valid_records = records.dropna(subset=[self.block, self.date])
        min_day, max_day = valid_records.agg(
            F.min(self._day()), F.max(self._day())
        ).first()
        in_date_range = self._day().between(
            F.lit(min_day) - self.reach, F.lit(max_day) + self.reach
        )
        matches = self._best_candidates(
            valid_records, released.filter(in_date_range), [self.block]
        )
        return matches.select(self.key, F.col("found").alias(self.identity))

    def _day(self) -> Column:
        return F.unix_date(self.date)

    def _period(self, day: Column) -> Column:
        """Bucket days into periods so that a range of +/- ``reach`` days overlaps at most two."""
        return F.floor(day / (2 * self.reach + 1))

    def _index(self, released: DataFrame, blocking_keys: Sequence[str]) -> DataFrame:
        """Build an index with one identity per block, day and value pattern, using null as a wildcard.

        Rows that share a pattern get the same score under it, so one representative is enough.
        """
        patterns = released.dropna(subset=[*blocking_keys, self.date]).select(
            *blocking_keys,
            *self.features,
            self._day().alias("day"),
            F.col(self.identity).alias("found"),
        )
        for name in self.features:
            patterns = patterns.withColumn(
                name, F.explode(F.array_distinct(F.array(name, F.lit(None))))
            )
        representative = F.min_by("found", F.xxhash64("found", "day"))
        index = patterns.groupBy(*blocking_keys, "day", *self.features).agg(
            representative.alias("found")
        )
        return index.withColumn("period", self._period(F.col("day")))

    def _probes(self, records: DataFrame, blocking_keys: Sequence[str]) -> DataFrame:
        """Explode each record into one probe per pattern and period, with its feature differences."""
        day = F.col("record_day")
        periods = F.sequence(
            self._period(day - self.reach), self._period(day + self.reach)
        )
        probes = records.select(
            self.key, *blocking_keys, *self.features, self._day().alias("record_day")
        )
        for name in self.features:
            differences = F.when(
                F.col(name).isNotNull(), F.lit(list(_PRIOR_PROBABILITIES))
            )
            probes = probes.select(
                "*",
                F.col(name).isNotNull().alias(f"{name}_known"),
                F.explode_outer(differences).alias(f"{name}_difference"),
            ).withColumn(name, F.try_add(name, f"{name}_difference"))
        return probes.withColumn("period", F.explode(periods))

    def _best_candidates(
        self, records: DataFrame, released: DataFrame, blocking_keys: Sequence[str]
    ) -> DataFrame:
        join_keys = [*blocking_keys, "period", *self.features]
        # Force a sort-merge join: Spark uses pre-explode size estimates and might broadcast a side.
        probes = self._probes(records, blocking_keys)
        index = self._index(released, blocking_keys).hint("merge")
        comparison_cols = [
            f"{name}_{suffix}"
            for name in self.features
            for suffix in ("known", "difference")
        ]
        tie_break = F.xxhash64("found", "day", *comparison_cols) * _TIE_BREAK
        best_match_aggs = [
            F.max_by(name, "score").alias(name)
            for name in ("found", "days_apart", *comparison_cols)
        ]
        return (
            salted_join(probes, index, join_keys, "inner")
            .withColumn("days_apart", F.abs(F.col("day") - F.col("record_day")))
            .filter(F.col("days_apart") <= self.reach)
            .withColumn("score", self._score() + tie_break)
            .groupBy(self.key)
            .agg(*best_match_aggs)
        )

    def _score(self) -> Column:
        """Sum the match weights. Before fitting, rank by the prior and then by date proximity."""
        default_weights = [
            math.log(_PRIOR_PROBABILITIES[d] / _PRIOR_PROBABILITIES[None])
            for d in _DIFFERENCES
        ]
        default_day_weights = [
            -0.01 * days / (self.reach + 1) for days in range(self.reach + 1)
        ]
        score = F.get(F.lit(self.day_weights or default_day_weights), "days_apart")
        for name in self.features:
            weights = F.lit(self.weights[name] if self.weights else default_weights)
            weight_idx = F.col(f"{name}_difference") - min(_DIFFERENCES)
            score += F.coalesce(F.get(weights, weight_idx), F.lit(0.0))
        return score

    def _chance_agreements(
        self, records: DataFrame, released: DataFrame
    ) -> dict[str, dict[int, float]]:
        """Estimate each difference's frequency in random pairs (u-probability) from value counts."""

        def count_values(df: DataFrame, count_col: str) -> DataFrame:
            values = df.unpivot([], list(self.features), "feature", "value").dropna()
            return values.groupBy("feature", "value").agg(
                F.count("*").cast("double").alias(count_col)
            )

        difference = F.explode(F.lit(_DIFFERENCES))
        record_counts = count_values(records, "records").withColumn(
            "difference", difference
        )
        released_counts = count_values(released, "rows").withColumn(
            "difference", difference
        )
        agreement_rate = F.sum(F.col("records") * F.col("rows")) / (
            F.sum("records") * F.sum("rows")
        )
        agreement_rates = (
            union_all(
                [
                    record_counts.withColumn("value", F.try_add("value", "difference")),
                    released_counts,
                ]
            )
            .groupBy("feature", "difference", "value")
            .agg(F.sum("records").alias("records"), F.sum("rows").alias("rows"))
            .groupBy("feature", "difference")
            .agg(F.coalesce(agreement_rate, F.lit(0.0)))
        )
        u_probs: dict[str, dict[int, float]] = {}
        for feature, delta, probability in agreement_rates.collect():
            u_probs.setdefault(feature, {})[delta] = probability
        return u_probs

    def _day_weights(self, matches: DataFrame) -> list[float]:
        """Weight each date gap by its matches per day; a gap of 0 covers one day, others two."""
        match_counts = dict(matches.groupBy("days_apart").count().collect())
        counts_per_day = [
            match_counts.get(days, 0) / (2 if days else 1)
            for days in range(self.reach + 1)
        ]
        return [math.log(count + _PRIOR_MATCHES) for count in counts_per_day]


def _estimate_feature_weights(
    matches: DataFrame, feature: str, u_probs: Mapping[int, float]
) -> list[float]:
    """Return the match weight of each difference in ``_DIFFERENCES``, relative to the wildcard.

    Weights are clamped at zero, so a row never scores higher under a less specific pattern.
    """
    match_counts = dict(
        matches.filter(f"{feature}_known")
        .groupBy(f"{feature}_difference")
        .count()
        .collect()
    )
    all_u_probs = {**u_probs, None: 1 - sum(u_probs.values())}
    min_u_prob = 1 / (sum(match_counts.values()) + _PRIOR_MATCHES)
    odds = {
        difference: (match_counts.get(difference, 0) + _PRIOR_MATCHES * prior)
        / max(all_u_probs.get(difference, 0.0), min_u_prob)
        for difference, prior in _PRIOR_PROBABILITIES.items()
    }
    return [
        max(0.0, math.log(odds[difference] / odds[None])) for difference in _DIFFERENCES
    ]
