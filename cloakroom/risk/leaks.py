"""Measure leakage of protected values through other columns and other releases."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cloakroom.functions.values import to_text
from cloakroom.operators.joins import balanced_join, union_all
from cloakroom.sources.tables import literal_table
from cloakroom.staging import stage

TOKEN_PATTERN = "[A-Za-z0-9]+"
TOKEN_SEPARATOR_PATTERN = "[^A-Za-z0-9]+"


def infer_date_bounds(
    releases: Sequence[DataFrame], code_col: str, shifted: str, reach: int
) -> DataFrame:
    """Bound each code's single original date using its shifted dates in the first k ``releases``.

    Uses only what recipients know: the released rows and the maximum shift of ``reach`` days.
    Returns one row per code and ``release_count``, with ``sighting_count``, the ``earliest_date``
    and ``latest_date`` possible, and the ``candidate_days`` in that range (0 if it is empty).
    """
    observations = union_all(
        df.select(code_col, shifted, F.lit(release_no).alias("release_no")).dropna()
        for release_no, df in enumerate(releases, start=1)
    )
    bounds = []
    for release_count in range(1, len(releases) + 1):
        observed_date = F.when(F.col("release_no") <= release_count, F.col(shifted))
        bounds.append(
            F.struct(
                F.lit(release_count).alias("release_count"),
                F.count(observed_date).alias("sighting_count"),
                F.date_sub(F.max(observed_date), reach).alias("earliest_date"),
                F.date_add(F.min(observed_date), reach).alias("latest_date"),
            )
        )
    candidate_days = F.greatest(
        F.datediff("latest_date", "earliest_date") + 1, F.lit(0)
    )
    return (
        observations.groupBy(code_col)
        .agg(F.array(*bounds).alias("bounds"))
        .select(code_col, F.inline("bounds"))
        .filter("sighting_count > 0")
        .withColumn("candidate_days", candidate_days)
    )


def count_unshifted_date_leaks(
    df: DataFrame, group: str, shifted: str, unshifted: str, offset: str, reach: int
) -> DataFrame:
    """Count, per group, how often an unshifted date reveals the original value of a shifted date.

    ``df`` contains the original dates and each row's ``offset`` of at most ``reach`` days. The
    attacker observes only the lag between the released dates, estimates ``usual_lag`` as the value
    with the most observed lags within ``reach`` of it (the smallest on a tie), and subtracts it
    from ``unshifted``. Rows are pre-aggregated, so windows contain one row per distinct lag and
    offset.
    """
    lag_counts = (
        df.groupBy(group, F.datediff(unshifted, shifted).alias("true_lag"), offset)
        .count()
        .filter(F.col("true_lag").isNotNull())
        .withColumn("seen_lag", F.col("true_lag") - F.col(offset))
    )
    # The earliest range with the maximum row count always ends at an observed lag.
    lag_window = (
        Window.partitionBy(group).orderBy("seen_lag").rangeBetween(-2 * reach, 0)
    )
    estimated_lag = F.min_by(
        F.col("seen_lag") - reach, F.struct(-F.col("in_span"), "seen_lag")
    )
    error = F.abs(F.col("true_lag") - F.col("usual_lag"))
    count = F.col("count")
    return (
        lag_counts.withColumn("in_span", F.sum(count).over(lag_window))
        .withColumn("usual_lag", estimated_lag.over(Window.partitionBy(group)))
        .groupBy(group)
        .agg(
            F.sum(count).alias("row_count"),
            F.first("usual_lag").alias("usual_lag"),
            F.sum(F.when(error == 0, count).otherwise(0)).alias("exact_guesses"),
            F.sum(F.when(error <= 1, count).otherwise(0)).alias("close_guesses"),
            F.sum(F.when(F.col(offset) == 0, count).otherwise(0)).alias("unmoved_rows"),
        )
    )


def find_identifiers_in_text(
    df: DataFrame, key: str, text_col: str, masked_cols: Sequence[str]
) -> DataFrame:
    """Find tokens in ``text_col`` that match an original value of ``masked_cols`` in any row.

    A token is a maximal run of ASCII letters and digits, compared case-insensitively. Returns one
    row per ``key``, ``column_name`` and ``token``, with its ``mention_count`` and ``is_own``, which
    flags a match with the same row's value. Input rows are deduplicated by ``key``.
    """
    token_exprs = []
    for name in masked_cols:
        original = to_text(F.col(name), df.schema[name].dataType)
        token_exprs.append(
            F.when(original.rlike(rf"\A{TOKEN_PATTERN}\z"), F.upper(original))
        )
    text_df = df.select(key, text_col, F.array(*token_exprs).alias("own_tokens"))
    identifiers = (
        text_df.select(F.posexplode("own_tokens").alias("column_no", "token"))
        .dropna()
        .distinct()
    )
    mentions = stage(
        text_df.filter(F.col(text_col) != "")
        .dropDuplicates([key])
        .withColumn(
            "token", F.explode(F.regexp_extract_all(text_col, F.lit(TOKEN_PATTERN), 0))
        )
        .groupBy(key, "own_tokens", F.upper("token").alias("token"))
        .agg(F.count("*").alias("mention_count"))
    )
    return balanced_join(mentions, identifiers, ["token"], "inner").select(
        key,
        F.get(F.lit(list(masked_cols)), "column_no").alias("column_name"),
        "token",
        "mention_count",
        F.get("own_tokens", "column_no").eqNullSafe(F.col("token")).alias("is_own"),
    )


def score_column_leakage(
    df: DataFrame, published: Sequence[str], protected: Sequence[str]
) -> DataFrame:
    """Score how well each published column predicts each protected column.

    ``blind_hits`` is the baseline: the number of rows with the most frequent protected value.
    ``informed_hits`` counts the rows with the most frequent protected value for their published
    value. ``gain`` is the proportional reduction in error, i.e. Goodman and Kruskal's lambda.
    """
    pair_keys = ["published_column", "protected_column"]
    grouping_sets = [
        list(names) for names in (*product(protected), *product(published, protected))
    ]

    def get_grouped_column_name(names: Sequence[str]) -> Column:
        return F.coalesce(*[F.when(F.grouping(name) == 0, name) for name in names])

    hits = stage(
        df.groupingSets(grouping_sets, *published, *protected)
        .agg(
            get_grouped_column_name(published).alias("published_column"),
            get_grouped_column_name(protected).alias("protected_column"),
            F.count("*").alias("rows"),
        )
        .filter(
            F.greatest(F.lit(False), *[F.col(name).isNotNull() for name in protected])
        )
        .groupBy(*pair_keys, *published)
        .agg(F.sum("rows").alias("rows"), F.max("rows").alias("hits"))
        .groupBy(pair_keys)
        .agg(F.sum("rows").alias("row_count"), F.sum("hits").alias("informed_hits"))
    )
    baseline = hits.filter(F.col("published_column").isNull()).select(
        "protected_column", F.col("informed_hits").alias("blind_hits")
    )
    column_pairs = literal_table(
        df.sparkSession,
        product(published, protected),
        "published_column string, protected_column string",
    )
    baseline_hits = F.col("blind_hits")
    gain = F.try_divide(
        F.col("informed_hits") - baseline_hits, F.col("row_count") - baseline_hits
    )
    return (
        column_pairs.join(hits, pair_keys, "left")
        .join(baseline, "protected_column", "left")
        .fillna(0)
        .select(
            *pair_keys, "row_count", "blind_hits", "informed_hits", gain.alias("gain")
        )
    )
