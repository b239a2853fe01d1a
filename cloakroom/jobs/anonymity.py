"""Jobs that anonymize encounter releases and aggregate tables using k-anonymity (k = 5)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakroom.anonymity.extremes import clip_outliers
from cloakroom.anonymity.free_text import redact_identifiers
from cloakroom.anonymity.margins import build_suppressed_crosstab
from cloakroom.anonymity.ranges import split_at_medians
from cloakroom.anonymity.suppression import (
    blank_small_classes,
    count_people_with_subtotals,
    find_stable_classes,
)
from cloakroom.anonymity.widths import search_widths, generalize_per_row
from cloakroom.functions.numbers import is_finite
from cloakroom.jobs.hospital import (
    AGE_BUCKETS,
    BUCKETS,
    IDENTIFIERS,
    VALID_AGE_RANGE,
    MIN_CLASS_SIZE,
    load_table,
)
from cloakroom.operators.dictionaries import build_dictionaries
from cloakroom.operators.joins import balanced_join
from cloakroom.operators.masking import attach_codes
from cloakroom.operators.rules import bucket_columns

QUASI_IDENTIFIERS = ("facility", "drg", "age")


def suppress_small_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask encounters and null the quasi-identifiers of classes with fewer than five patients.

    The quasi-identifiers are facility, diagnosis and age. All rows are kept to preserve totals, and
    ``suppressed`` flags the affected ones. Class size counts distinct patients rather than rows,
    because five encounters of the same patient provide no anonymity.
    """
    encounters = bucket_columns(load_table(spark, data_dir, "encounters"), AGE_BUCKETS)
    suppressed = blank_small_classes(
        encounters.select(*IDENTIFIERS, *QUASI_IDENTIFIERS),
        QUASI_IDENTIFIERS,
        "patient_id",
        MIN_CLASS_SIZE,
    )
    return attach_codes(
        suppressed, build_dictionaries(encounters, IDENTIFIERS)
    ).masked()


def suppress_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the classes to keep so that any two quasi-identifiers match at least five rows.

    An equivalence class is a combination of facility, diagnosis and age bucket. Suppressing one can
    expose others, so the check repeats until all remaining classes pass. Returns each class with
    its row count and a ``kept`` flag.
    """
    encounters = bucket_columns(load_table(spark, data_dir, "encounters"), AGE_BUCKETS)
    return find_stable_classes(encounters, QUASI_IDENTIFIERS, known=2, k=MIN_CLASS_SIZE)


def publish_small_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up patient counts by district, diagnosis and age, suppressing counts below five.

    ``level_no`` is the number of dimensions a row is grouped by. Each group counts distinct
    patients, so a subtotal is not the sum of its child rows.
    """
    encounters = bucket_columns(
        _load_encounters_with_district(spark, data_dir), AGE_BUCKETS
    )
    dimensions = ["district", "drg", "age"]
    counts = count_people_with_subtotals(
        encounters, dimensions, "patient_id", MIN_CLASS_SIZE
    )
    return counts.withColumnRenamed("people", "patient_count")


def protect_table_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count encounter rows by district and diagnosis, with complementary cell suppression.

    Suppressing only counts below five would leave them recoverable from the marginal totals, so
    additional cells are suppressed too. ``all_districts`` and ``all_drgs`` flag the totals, and
    suppressed cells have a null ``stay_count``.
    """
    encounters = _load_encounters_with_district(spark, data_dir)
    crosstab = build_suppressed_crosstab(
        encounters, rows="drg", columns="district", k=MIN_CLASS_SIZE
    )
    return crosstab.withColumnsRenamed(
        {"all_district": "all_districts", "all_drg": "all_drgs", "count": "stay_count"}
    )


def search_bucket_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively widen the age and cost buckets until at most 5% of rows are exposed.

    A row is exposed if fewer than five rows share its facility and both buckets. Returns one row
    per step, for up to twelve doublings. The last row has the widths to use in the config.
    """
    encounters = load_table(spark, data_dir, "encounters")
    steps = search_widths(
        encounters, ["facility"], BUCKETS, MIN_CLASS_SIZE, percent=5, max_steps=12
    )
    return steps.withColumnsRenamed(
        {"age": "age_width", "cost_encounter": "cost_width"}
    )


def widen_buckets_per_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generalize age and cost per row, widening buckets only for encounters in small classes.

    A global width would reduce the precision of every row to protect a few. ``level_no`` is the
    number of times a row's widths were doubled. Both values are set to null if the row is still
    exposed after five doublings.
    """
    encounters = load_table(spark, data_dir, "encounters").select(
        "facility", "drg", *BUCKETS
    )
    generalized = generalize_per_row(
        encounters, ["facility"], BUCKETS, MIN_CLASS_SIZE, levels=6
    )
    return generalized.select("facility", "drg", "level_no", *BUCKETS)


def split_into_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each facility's encounters into age, admission and cost ranges of at least five rows.

    Groups are repeatedly split at the median, so ranges are narrow where data is dense and wide
    where it is sparse. Returns one row per final group, with its bounds and encounter count.
    """
    encounters = (
        load_table(spark, data_dir, "encounters")
        .dropna(subset=["age", "admission_date"])
        .filter(is_finite(F.col("cost_encounter")))
        .withColumnsRenamed({"admission_date": "admission", "cost_encounter": "cost"})
    )
    return split_at_medians(
        encounters, ["facility"], ["age", "admission", "cost"], MIN_CLASS_SIZE
    )


def cap_rare_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip age and cost outliers to bounds reached by at least five patients.

    Bucketing does not protect the oldest patient or the largest bill, and such cases tend to be
    publicly known. All encounters are kept, with their facility and diagnosis. Ages outside 0 to
    110 are treated as unknown and set to null.
    """
    encounters = load_table(spark, data_dir, "encounters")
    valid_ranges = {"age": VALID_AGE_RANGE}
    clipped = clip_outliers(
        encounters, list(BUCKETS), "patient_id", MIN_CLASS_SIZE, valid_ranges
    )
    return clipped.select("facility", "drg", *BUCKETS)


def redact_lab_remarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace patient and encounter IDs in lab remarks with placeholders.

    This fixes the leak detected by ``identifiers_left_in_text`` and leaves the rest of each remark
    readable. All results are kept, with their ID and test code.
    """
    results = load_table(spark, data_dir, "lab_results")
    redacted = redact_identifiers(results, "remarks", IDENTIFIERS)
    return redacted.select("result_id", "test_code", "remarks")


def _load_encounters_with_district(spark: SparkSession, data_dir: str) -> DataFrame:
    districts = load_table(spark, data_dir, "facilities").select("facility", "district")
    return balanced_join(
        load_table(spark, data_dir, "encounters"), districts, ["facility"]
    )
