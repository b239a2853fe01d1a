"""Disclosure risk reports for the hospital tables and their standard release."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakroom.functions.draws import Seed
from cloakroom.functions.numbers import is_finite
from cloakroom.jobs.hospital import (
    AGE_BUCKETS,
    BUCKETS,
    EXAMPLE_SEED,
    IDENTIFIERS,
    SHIFT_DAYS,
    SHIFT_RANGE,
    load_encounters_with_offsets,
    load_table,
)
from cloakroom.operators.dictionaries import build_dictionaries
from cloakroom.operators.joins import union_all
from cloakroom.operators.masking import attach_codes, mask_columns
from cloakroom.operators.numbering import add_row_id
from cloakroom.operators.rules import (
    OFFSET_DAYS,
    bucket_columns,
    move_dates,
    shift_dates,
)
from cloakroom.risk import classes, codes, copies, leaks, linkage, profiles

CLINICAL_TABLES = ("encounters", "lab_results", "claims")
PATIENT_TABLES = (
    *CLINICAL_TABLES,
    "patients",
    "encounter_updates",
    "intake_forms",
    "patient_links",
    "patient_requests",
    "outside_records",
)
MASKED_IDENTIFIERS = (
    ("patients", "patient_id"),
    ("patients", "record_no"),
    ("patients", "full_name"),
    ("encounters", "encounter_id"),
    ("claims", "account_no"),
)

# Seeds for three releases of the same rows. They can be public because this is only a simulation.
SIMULATION_SEEDS = (42, 43, 44)


def profile_input_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the clinical tables to find potential identifiers.

    Returns one row per table and column, with exact counts of nulls, distinct values, singleton
    values and rows with the most frequent value. Columns with many singletons need a rule.
    """
    return union_all(
        _with_table_name(
            table, profiles.profile_columns(load_table(spark, data_dir, table))
        )
        for table in CLINICAL_TABLES
    )


def frequent_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs, such as placeholders, that appear in at least 0.5% of a clinical table's rows.

    Masking preserves frequencies, so their codes are vulnerable to frequency analysis. Counts are
    estimated in one scan per table.
    """
    return union_all(
        _with_table_name(
            table,
            profiles.find_frequent_values(
                load_table(spark, data_dir, table), IDENTIFIERS, 0.005
            ),
        )
        for table in CLINICAL_TABLES
    )


def estimate_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many codes four encounter columns would need, per facility and overall.

    Use this to size dictionaries and mappings before running a release. Row counts are exact, and
    code counts are usually within 2%.
    """
    columns = [*IDENTIFIERS, "admission_date", "race"]
    return profiles.estimate_codes(
        load_table(spark, data_dir, "encounters"), columns, "facility"
    )


def approximate_bucket_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of ages, costs and lab values to help choose bucket widths.

    Seven percentiles per column, from the 1st to the 99th, show where values are dense and where
    the tails begin. Each ``edge`` is a value present in the data.
    """
    numeric_columns = {"encounters": list(BUCKETS), "lab_results": ["result_value"]}
    percentiles = [1, 5, 25, 50, 75, 95, 99]
    return union_all(
        profiles.estimate_percentiles(
            load_table(spark, data_dir, table), columns, percentiles
        )
        for table, columns in numeric_columns.items()
    )


def class_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the release's k-anonymity for every combination of quasi-identifiers.

    Counts equivalence classes by size for each of the 15 combinations of facility, diagnosis, age
    bucket and cost bucket. A row in a class of size 1 is uniquely identified by those columns.
    """
    released_df = bucket_columns(load_table(spark, data_dir, "encounters"), BUCKETS)
    return classes.compute_class_size_distribution(
        released_df, ["facility", "drg", *BUCKETS]
    )


def class_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the l-diversity of encounter diagnoses per facility and age bucket.

    Even a large equivalence class discloses the diagnosis if all its rows share it. Look for
    ``top_share`` or ``effective_drgs`` values near 1.
    """
    released_df = bucket_columns(load_table(spark, data_dir, "encounters"), AGE_BUCKETS)
    return classes.compute_l_diversity(
        released_df, ["facility", "age"], "drg"
    ).withColumnsRenamed(
        {
            "distinct_values": "distinct_drgs",
            "top_value": "top_drg",
            "effective_values": "effective_drgs",
        }
    )


def class_cost_closeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the t-closeness of encounter costs per facility and age bucket.

    ``distance`` (0 to 1) compares a class's cost distribution with the overall one. The higher it
    is, the more an attacker learns about a cost just by knowing the patient's equivalence class.
    """
    encounters_df = load_table(spark, data_dir, "encounters").filter(
        is_finite(F.col("cost_encounter"))
    )
    return classes.compute_t_closeness(
        bucket_columns(encounters_df, BUCKETS), ["facility", "age"], "cost_encounter"
    )


def unshifted_date_leak(
    spark: SparkSession, data_dir: str, seed: Seed = EXAMPLE_SEED
) -> DataFrame:
    """Count, per facility, how often the unshifted last-updated date leaks the discharge date.

    Each facility has a typical lag between discharge and closing the record. An attacker can
    estimate that lag from the release and subtract it. Compare ``exact_guesses`` with the baseline
    ``unmoved_rows``, the number of rows whose released date equals the original.
    """
    columns = ["facility", "discharge_date", "last_updated_date"]
    return leaks.count_unshifted_date_leaks(
        load_encounters_with_offsets(spark, data_dir, columns, seed),
        group="facility",
        shifted="discharge_date",
        unshifted="last_updated_date",
        offset=OFFSET_DAYS,
        reach=SHIFT_DAYS,
    )


def identifiers_left_in_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patient and encounter IDs in the free-text remarks of lab results.

    Masking a column does not help if its values also appear in free text. Returns one row per
    result and ID found; ``is_own`` flags the worst case, which links a code to its original value.
    """
    lab_results_df = load_table(spark, data_dir, "lab_results")
    return leaks.find_identifiers_in_text(
        lab_results_df, "result_id", "remarks", IDENTIFIERS
    )


def revealing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how well each encounter column without a rule predicts each protected column.

    Use this to find rules missing from a config. A ``gain`` of 0 means the published column does
    not improve the prediction, and 1 means it fully determines the protected column.
    """
    return leaks.score_column_leakage(
        load_table(spark, data_dir, "encounters"),
        published=["facility", "last_updated_date", "drg"],
        protected=["patient_id", "admission_date", "discharge_date", "race", "age"],
    )


def outside_linkage_risk(
    spark: SparkSession, data_dir: str, seed: Seed = EXAMPLE_SEED
) -> DataFrame:
    """Count the released rows that match each external record in a linkage attack.

    A row matches if it has the same facility and age bucket and is within the shift range of the
    visit date. A unique match, reported in ``only_row_id``, re-identifies the patient.
    """
    encounters_df = load_encounters_with_offsets(
        spark, data_dir, ["facility", "age", "admission_date"], seed
    )
    shifted_df = move_dates(encounters_df, ["admission_date"], F.col(OFFSET_DAYS))
    candidates_df = linkage.count_candidates(
        known=bucket_columns(
            load_table(spark, data_dir, "outside_records"), AGE_BUCKETS
        ),
        released=bucket_columns(shifted_df, AGE_BUCKETS),
        on=["facility", "age"],
        known_date="visit_date",
        released_date="admission_date",
        reach=SHIFT_DAYS,
    )
    return candidates_df.select("record_id", "candidate_rows", "only_row_id")


def mask_order_leak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer bounds on each masked patient ID from the confirmed identities.

    Masking is order-preserving, so an unknown ID lies between the nearest known IDs. Returns each
    code with its bounds and the number of codes that share them.
    """
    dictionaries = build_dictionaries(
        load_table(spark, data_dir, "encounters"), ["patient_id"]
    )
    confirmed_df = load_table(spark, data_dir, "outside_records").select(
        "confirmed_patient_id"
    )
    return codes.bound_by_known_values(
        dictionaries["patient_id"], confirmed_df
    ).withColumnsRenamed(
        {"code": "patient_code", "lower": "lower_id", "upper": "upper_id"}
    )


def patient_history_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the uniqueness of each masked patient's encounter history.

    A code links all of a patient's encounters. For each code, counts the patients with the same
    total row count and those with the same row counts per facility; 1 means the patient is unique.
    """
    encounters_df = load_table(spark, data_dir, "encounters")
    histories_df = codes.count_matching_histories(
        encounters_df, "patient_id", "facility"
    )
    masked_df = attach_codes(
        histories_df, build_dictionaries(encounters_df, ["patient_id"])
    ).masked()
    return masked_df.toDF(
        "patient_code",
        "row_count",
        "facility_count",
        "same_count_patients",
        "same_history_patients",
    )


def find_identifier_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all patient tables for columns that contain values of a masked identifier.

    A config masks columns by name, so the same IDs in another column would be released unmasked.
    Returns one row per overlapping identifier and column, with counts of shared values and rows.
    """
    tables = {name: load_table(spark, data_dir, name) for name in PATIENT_TABLES}
    return copies.find_copies(tables, MASKED_IDENTIFIERS)


def narrow_dates_across_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer bounds on each order date from one, two and three releases of the lab results.

    A specimen's code links its rows, but offsets are drawn independently per row and release, so
    each observation narrows the range of possible order dates.
    """
    lab_results_df = load_table(spark, data_dir, "lab_results")
    numbered_df = add_row_id(
        lab_results_df, ["result_id"], keep=["specimen_tag", "order_date"]
    )
    tagged_df = numbered_df.withColumn("specimen_code", F.col("specimen_tag"))
    masked_df = mask_columns(tagged_df, ["specimen_code"]).filter(
        F.col("specimen_tag").isNotNull()
    )
    releases = [
        shift_dates(masked_df, ["order_date"], *SHIFT_RANGE, seed)
        for seed in SIMULATION_SEEDS
    ]
    return leaks.infer_date_bounds(releases, "specimen_code", "order_date", SHIFT_DAYS)


def _with_table_name(table_name: str, report: DataFrame) -> DataFrame:
    return report.select(F.lit(table_name).alias("table_name"), "*")
