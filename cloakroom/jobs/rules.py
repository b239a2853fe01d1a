"""Jobs that apply individual de-identification rules and their variants to the hospital tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakroom.functions.draws import Seed
from cloakroom.functions.names import ROW_ID
from cloakroom.jobs.hospital import (
    BUCKETS,
    EXAMPLE_SEED,
    IDENTIFIERS,
    LAB_TIMES,
    SHIFT_RANGE,
    load_table,
)
from cloakroom.operators.components import find_roots, build_person_dictionary
from cloakroom.operators.dictionaries import CODE, VALUE
from cloakroom.operators.joins import balanced_join, union_all
from cloakroom.operators.masking import (
    CodedRows,
    build_mapping,
    mask_across_tables,
    mask_columns,
)
from cloakroom.operators.numbering import add_row_id
from cloakroom.operators.rules import (
    bucket_columns,
    draw_day_offset,
    remove_columns,
    sample_people,
    shift_dates,
)
from cloakroom.sources.sandbox import Sandbox
from cloakroom.staging import stage, staging_scope
from cloakroom.utility.tradeoffs import compute_offset_histogram


def number_rows_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign deterministic row IDs to encounters, which have no key, by sorting on all columns.

    Only identical rows tie, so tie-breaking does not affect the result. The seeded offsets in the
    risk and drift reports depend on these IDs.
    """
    encounters_df = load_table(spark, data_dir, "encounters")
    return add_row_id(encounters_df, order_by=encounters_df.columns)


def number_claims_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row IDs to claims, ordered by service date (nulls first) and then claim ID.

    The IDs are consecutive from 1 to N, even though each task sees only one range of the claims.
    """
    return add_row_id(
        load_table(spark, data_dir, "claims"), order_by=["service_date", "claim_id"]
    )


def mask_patient_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask the manually entered patient columns as is, without trimming or case folding.

    Patients with the same name or email get the same code, which reveals likely duplicate
    registrations without exposing the name.
    """
    columns = ["record_no", "full_name", "email"]
    return mask_columns(
        load_table(spark, data_dir, "patients").select("patient_id", *columns), columns
    )


def mask_typed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask a floating-point, a boolean and three temporal columns, each in its native sort order.

    Ranking them as strings would put 10.0 before 9.0 and treat 0.0 and -0.0 as distinct. Null gets
    the first code and NaN the next.
    """
    columns = ["result_value", "is_abnormal", *LAB_TIMES]
    return mask_columns(
        load_table(spark, data_dir, "lab_results").select("result_id", *columns),
        columns,
    )


def mask_with_shuffled_codes(
    spark: SparkSession, data_dir: str, seed: Seed = EXAMPLE_SEED
) -> DataFrame:
    """Mask patient and encounter IDs with codes that do not preserve the original order.

    Values are ranked by a hash keyed with ``seed``. Codes are still consecutive and equal values
    still share a code, but the attack in ``mask_order_leak`` no longer works.
    """
    encounters_df = load_table(spark, data_dir, "encounters").select(
        *IDENTIFIERS, "facility", "admission_date"
    )
    return mask_columns(encounters_df, IDENTIFIERS, secret=seed)


def mask_shared_across_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write four tables with shared patient codes and return each code's row count per table.

    Masking the tables separately would give a patient four different codes and break joins. The
    shared dictionary covers the IDs in all four and is stored as a restricted table.
    """
    count_aliases = {
        "patients": "patient_rows",
        "encounters": "encounter_rows",
        "lab_results": "lab_rows",
        "claims": "claim_rows",
    }
    sandbox = Sandbox(spark)
    with staging_scope():
        tables = {name: load_table(spark, data_dir, name) for name in count_aliases}
        masked_tables, dictionary = mask_across_tables(tables, "patient_id")
        codes_df = dictionary.entries.select(VALUE, CODE).toDF(
            "patient_id", "patient_code"
        )
        sandbox.store("patient_codes", codes_df)
        for name, masked_df in masked_tables.items():
            sandbox.store(name, masked_df)

    written_df = union_all(
        sandbox.read(name).select("patient_id", F.lit(name).alias("table"))
        for name in count_aliases
    )
    return written_df.groupBy(F.col("patient_id").alias("patient_code")).agg(
        *[
            F.count_if(F.col("table") == name).alias(alias)
            for name, alias in count_aliases.items()
        ]
    )


def map_patient_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mapping for the patient identifier columns, with row IDs ordered by patient ID.

    Returns one row per patient and column, with the original value and its code as strings.
    """
    columns = ["patient_id", "record_no", "full_name"]
    patients_df = load_table(spark, data_dir, "patients").select(columns)
    return build_mapping(add_row_id(patients_df, order_by=["patient_id"]), columns)


def mapping_text_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a single mapping for an integer, a string, a date and a decimal claims column.

    Original values are stored as strings so all four fit in one table. They are ranked before the
    cast, so codes follow numeric and chronological order rather than lexicographic order.
    """
    columns = ["account_no", "payer", "service_date", "billed_amount"]
    claims_df = load_table(spark, data_dir, "claims").select("claim_id", *columns)
    return build_mapping(add_row_id(claims_df, order_by=["claim_id"]), columns)


def draw_claim_offsets(
    spark: SparkSession, data_dir: str, seed: Seed = EXAMPLE_SEED
) -> DataFrame:
    """Recompute each claim's date offset from the seed.

    Offsets are never stored. Subtracting them from the released dates recovers the original dates.
    """
    claims_df = add_row_id(
        load_table(spark, data_dir, "claims").select("claim_id"), order_by=["claim_id"]
    )
    return draw_day_offset(claims_df, *SHIFT_RANGE, seed)


def draw_day_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a new random offset for every encounter and compare observed and expected frequencies.

    This checks the offset distribution and returns one row per offset from -15 to 15. Rounding
    makes each endpoint half as likely as an interior offset.
    """
    row_ids_df = load_table(spark, data_dir, "encounters").select(
        F.monotonically_increasing_id().alias(ROW_ID)
    )
    return compute_offset_histogram(
        draw_day_offset(row_ids_df, *SHIFT_RANGE), *SHIFT_RANGE
    )


def shift_claim_dates(
    spark: SparkSession, data_dir: str, seed: Seed = EXAMPLE_SEED
) -> DataFrame:
    """Shift both dates of each claim by the same offset, preserving the time to payment.

    Row IDs are ordered by claim ID, and each claim gets its own offset of up to 15 days.
    """
    date_columns = ["service_date", "paid_date"]
    claims_df = add_row_id(
        load_table(spark, data_dir, "claims").select("claim_id", *date_columns),
        ["claim_id"],
    )
    return shift_dates(claims_df, date_columns, *SHIFT_RANGE, seed)


def shift_across_clock_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift all lab dates and timestamps by 120 days, with the same result in any time zone.

    Equal bounds give every row the same offset. Instants shift by 24-hour periods and wall-clock
    times by calendar days, so daylight saving time affects neither.
    """
    lab_results_df = load_table(spark, data_dir, "lab_results").select(
        "result_id", *LAB_TIMES
    )
    return shift_dates(lab_results_df, LAB_TIMES, 120, 120, key="result_id")


def shift_dates_per_patient(
    spark: SparkSession, data_dir: str, seed: Seed = EXAMPLE_SEED
) -> DataFrame:
    """Shift encounters and claims by one offset per patient, preserving intervals between them.

    Use this for longitudinal studies. The offset depends only on ``seed`` and the patient ID, so it
    also applies to rows added later. The trade-off is that one known date reveals all of a
    patient's other dates. Returns the union of both tables with shared patient codes.
    """
    date_columns_by_table = {
        "encounters": ("admission_date", "discharge_date"),
        "claims": ("service_date", "paid_date"),
    }
    periods_df = union_all(
        load_table(spark, data_dir, table)
        .select(F.lit(table), "patient_id", *date_columns)
        .toDF("source_table", "patient_id", "start_date", "end_date")
        for table, date_columns in date_columns_by_table.items()
    )
    shifted_df = shift_dates(
        periods_df, ["start_date", "end_date"], *SHIFT_RANGE, seed, key="patient_id"
    )
    return mask_columns(shifted_df, ["patient_id"]).withColumnRenamed(
        "patient_id", "patient_code"
    )


def remove_contact_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace patient names, emails and addresses with nulls.

    The three columns stay in place so that downstream queries still run. They are never read from
    disk.
    """
    return remove_columns(
        load_table(spark, data_dir, "patients"), ["full_name", "email", "address"]
    )


def bucket_claim_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket two decimal columns and one integer column of the claims table.

    Amounts remain decimals with the same scale, and a reversal rounds symmetrically with its
    original charge. The unit count becomes a double.
    """
    widths = {"billed_amount": 500, "paid_amount": 50, "unit_count": 4}
    return bucket_columns(
        load_table(spark, data_dir, "claims").select("claim_id", *widths), widths
    )


def sample_patients_for_release(
    spark: SparkSession, data_dir: str, seed: Seed = EXAMPLE_SEED
) -> DataFrame:
    """Release all encounters for a 10% sample of patients, so no one is known to be included.

    Sampling depends only on ``seed`` and the patient ID, so a refresh selects the same patients.
    IDs are masked after sampling, since gaps in the codes would reveal who was excluded.
    """
    encounters_df = load_table(spark, data_dir, "encounters").select(
        *IDENTIFIERS, "facility", "drg", *BUCKETS
    )
    sampled_df = stage(sample_people(encounters_df, "patient_id", share=0.1, seed=seed))
    return bucket_columns(mask_columns(sampled_df, IDENTIFIERS), BUCKETS)


def mask_linked_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the encounters with one code per person and return the restricted dictionary.

    Linked IDs are grouped into connected components, ignoring link direction, so that a patient
    registered twice does not appear as two people. The result maps each patient ID in the
    encounters to that person's smallest ID, ID count and code.
    """
    encounters_df = load_table(spark, data_dir, "encounters")
    links_df = load_table(spark, data_dir, "patient_links")
    sandbox = Sandbox(spark)
    with staging_scope():
        roots_df = find_roots(links_df, "patient_id", "linked_patient_id")
        sandbox.store(
            "dictionary", build_person_dictionary(encounters_df, "patient_id", roots_df)
        )
    dictionary_df = sandbox.read("dictionary")
    coded_df = balanced_join(
        encounters_df, dictionary_df.select("patient_id", "person_code"), ["patient_id"]
    )
    sandbox.store("output", CodedRows(coded_df, {"patient_id": "person_code"}).masked())
    return dictionary_df
