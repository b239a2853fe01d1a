"""Measure disclosure risk from codes that preserve the order and frequency of original values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloakroom.operators.dictionaries import CODE, VALUE, Dictionary
from cloakroom.operators.joins import balanced_join, union_all
from cloakroom.operators.numbering import add_running_totals
from cloakroom.staging import stage


def bound_by_known_values(dictionary: Dictionary, known_df: DataFrame) -> DataFrame:
    """Bound each non-null code by the nearest original values in the single-column ``known_df``.

    Returns ``code``, ``is_known``, ``lower`` and ``upper`` (null if unbounded) and
    ``hidden_among``: the number of unknown codes with the same bounds, or 0 for a known code.
    """
    known_values = known_df.toDF(VALUE).distinct().withColumn("is_known", F.lit(True))
    codes = (
        dictionary.entries.filter(F.col(VALUE).isNotNull())
        .join(known_values, VALUE, "left")
        .select(CODE, VALUE, F.col("is_known").isNotNull().alias("is_known"))
    )
    # Gap n contains the unknown codes between the n-th known code and the next.
    is_known, value = F.col("is_known"), F.col(VALUE)
    codes_with_gap = stage(
        add_running_totals(codes, [CODE], {"gap": is_known.cast("long")})
    )
    lower_bounds = codes_with_gap.select(
        "gap", "is_known", F.when(is_known, value).alias("lower")
    )
    upper_bounds = codes_with_gap.filter(is_known).select(
        (F.col("gap") - 1).alias("gap"), value.alias("upper")
    )
    gaps = (
        union_all([lower_bounds, upper_bounds])
        .groupBy("gap")
        .agg(
            F.max("lower").alias("lower"),
            F.max("upper").alias("upper"),
            F.count_if(~is_known).alias("hidden_among"),
        )
    )
    return balanced_join(codes_with_gap, gaps, ["gap"]).select(
        CODE,
        "is_known",
        "lower",
        F.when(is_known, value).otherwise(F.col("upper")).alias("upper"),
        F.when(is_known, 0).otherwise(F.col("hidden_among")).alias("hidden_among"),
    )


def count_matching_histories(
    df: DataFrame, person_col: str, location_col: str
) -> DataFrame:
    """For each non-null person, count the people with the same row count and the same history.

    A history is the person's row count per location. Histories are compared by an incrementally
    aggregated 128-bit fingerprint, so even very long ones never have to be collected in memory.
    """

    def fingerprint(salt: int) -> Column:
        return F.bit_xor(
            F.xxhash64(F.lit(salt), F.col(location_col).isNull(), location_col, "count")
        )

    person_stats = stage(
        df.filter(F.col(person_col).isNotNull())
        .groupBy(person_col, location_col)
        .count()
        .groupBy(person_col)
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("place_count"),
            F.struct(fingerprint(0).alias("high"), fingerprint(1).alias("low")).alias(
                "history"
            ),
        )
    )
    history_keys = ["row_count", "place_count", "history"]
    histories = stage(
        person_stats.groupBy(history_keys).agg(F.count("*").alias("same_history"))
    )
    counts = histories.groupBy("row_count").agg(
        F.sum("same_history").alias("same_count")
    )
    match_counts = balanced_join(histories, counts, ["row_count"])
    return balanced_join(person_stats, match_counts, history_keys).select(
        person_col, "row_count", "place_count", "same_count", "same_history"
    )
