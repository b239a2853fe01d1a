"""Reports on how the standard rules and their alternatives affect the hospital data's utility."""

from pyspark.sql import DataFrame, SparkSession

from cloakroom.functions.draws import Seed
from cloakroom.jobs.hospital import (
    BUCKETS,
    EXAMPLE_SEED,
    IDENTIFIERS,
    STANDARD_RULES,
    STAY_DATES,
    load_encounters_with_offsets,
    load_table,
)
from cloakroom.operators.rules import OFFSET_DAYS
from cloakroom.utility import datasheet, drift, tradeoffs


def describe_release(
    spark: SparkSession, data_dir: str, seed: Seed = EXAMPLE_SEED
) -> DataFrame:
    """Report the rule and resulting information loss for each column of the standard release.

    The datasheet ships with the release. It counts nulls and distinct values before and after
    de-identification, and contains no data values.
    """
    encounters_df = load_table(spark, data_dir, "encounters")
    return datasheet.describe_rules(
        encounters_df, STANDARD_RULES, order_by=encounters_df.columns, seed=seed
    )


def bucket_width_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare 16 pairs of age and cost bucket widths by unique row count and rounding error.

    Wider buckets leave fewer unique rows within a facility but increase the error. Returns one row
    per pair, with both metrics.
    """
    encounters_df = load_table(spark, data_dir, "encounters").withColumnRenamed(
        "cost_encounter", "cost"
    )
    candidate_widths = {"age": [1, 5, 10, 20], "cost": [100, 500, 1000, 5000]}
    return tradeoffs.compare_bucket_widths(
        encounters_df, ["facility"], candidate_widths
    )


def shift_range_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare five shift ranges by how often they would swap two admissions of a patient.

    Each row gets its own offset, so admissions that are close together can be reordered. The
    expected number of reversed pairs is computed from the date gaps, not by simulation.
    """
    encounters_df = load_table(spark, data_dir, "encounters")
    return tradeoffs.compare_shift_ranges(
        encounters_df, "patient_id", "admission_date", [3, 7, 15, 30, 90]
    )


def cost_summary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how bucketing changes the mean and median cost of each diagnosis group.

    This shows researchers which groups' statistics are reliable. ``zeroed_rows`` counts the small
    nonzero costs that are rounded to zero in the release.
    """
    encounters_df = load_table(spark, data_dir, "encounters")
    return drift.compute_summary_drift(
        encounters_df, "drg", "cost_encounter", BUCKETS["cost_encounter"]
    )


def daily_census_drift(
    spark: SparkSession, data_dir: str, seed: Seed = EXAMPLE_SEED
) -> DataFrame:
    """Measure how date shifting distorts each facility's daily count of occupied beds.

    Shifting preserves length of stay but smooths out peaks. Returns both counts for each facility
    and day with an occupied bed in either the input or the release.
    """
    encounters_df = load_encounters_with_offsets(
        spark, data_dir, ["facility", *STAY_DATES], seed
    )
    return drift.compute_census_drift(
        encounters_df, "facility", *STAY_DATES, OFFSET_DAYS
    )


def readmission_drift(
    spark: SparkSession, data_dir: str, seed: Seed = EXAMPLE_SEED
) -> DataFrame:
    """Measure how per-row date shifting changes each facility's 30-day readmissions.

    The metric spans two encounters with independent offsets. Readmissions are counted using the
    original dates, the released dates and both, which shows the false negatives and positives.
    """
    return drift.compute_readmission_drift(
        load_encounters_with_offsets(
            spark, data_dir, ["facility", *IDENTIFIERS, *STAY_DATES], seed
        ),
        group="facility",
        person="patient_id",
        stay="encounter_id",
        start="admission_date",
        end="discharge_date",
        offset=OFFSET_DAYS,
        within_days=30,
    )
