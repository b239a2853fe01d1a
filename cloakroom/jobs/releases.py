"""End-to-end release jobs that read a stored config and write output and mapping tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakroom.functions.draws import Seed
from cloakroom.functions.names import ROW_ID
from cloakroom.jobs.hospital import (
    EXAMPLE_SEED,
    IDENTIFIERS,
    LAB_RULES,
    MASK_ONLY_RULES,
    SHIFT_RANGE,
    STANDARD_RULES,
    join_original_values,
    load_table,
    publish,
    store_config,
    table_path,
)
from cloakroom.operators.joins import balanced_join, rebalance_if_skewed, hot_keys
from cloakroom.plans import config
from cloakroom.plans.job import deidentify_table, load_job, prepare_job, run_job
from cloakroom.plans.release import deidentify
from cloakroom.plans.spec import DeidSpec
from cloakroom.sources.sandbox import Sandbox
from cloakroom.sources.tables import literal_table, read_table

CLAIM_RULES = DeidSpec(
    masked=("encounter_id", "patient_id", "account_no"),
    shifted=("service_date", "paid_date"),
    shift_range=SHIFT_RANGE,
    removed=("payer",),
    bucketed={"billed_amount": 100, "paid_amount": 50, "unit_count": 10},
)


def deidentify_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish encounters with the standard rules (all four rule types) and return the output.

    This is the main workflow: the job takes only the name of a config table. Both IDs are masked,
    admission and discharge dates are shifted by the same offset of up to 15 days, race is nulled,
    and age and cost are bucketed. Offsets are regenerated on every call and are not retained.
    """
    return publish(spark, data_dir, "encounters", STANDARD_RULES).output()


def publish_mapping_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish encounters with both IDs masked and return the mapping to their original values.

    Each encounter produces two mapping rows that join to the output on row ID. Access must be
    restricted to the data custodian, since the mapping is the only link from a code to a person.
    """
    return publish(spark, data_dir, "encounters", MASK_ONLY_RULES).read().mapping


def deidentify_with_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a minimal three-field config and return the default output table.

    Study teams can omit fields they do not use. This config masks the patient ID, skips empty and
    null column names, and leaves the listed dates unchanged because no shift range is set.
    """
    sandbox = Sandbox(spark)
    input_table = sandbox.attach("encounters", table_path(data_dir, "encounters"))
    minimal_config = literal_table(
        spark,
        [(input_table, ["", None, "patient_id"], list(STANDARD_RULES.shifted))],
        f"{config.INPUT} string, {config.MASKED} array<string>, {config.SHIFTED} array<string>",
    )
    deidentify_table(spark, sandbox.store("config", minimal_config))
    return read_table(spark, input_table + config.OUTPUT_SUFFIX)


def deidentify_without_masks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish encounters with IDs nulled instead of masked, so there is no mapping to leak.

    All three dates are shifted by the same offset of up to 30 days, which also prevents leakage
    through ``last_updated_date``. The reversed bounds and the sign of the age bucket width do not
    affect the result.
    """
    spec = DeidSpec(
        shifted=("admission_date", "discharge_date", "last_updated_date"),
        shift_range=(30, -30),
        removed=(*IDENTIFIERS, "race"),
        bucketed={"age": -10, "cost_encounter": 250},
    )
    return publish(spark, data_dir, "encounters", spec).output()


def deidentify_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the patients table, which has names in multiple scripts and nested columns.

    Names are masked without normalization, so different spellings get different codes. The entire
    address struct is nulled, while the allergies array passes through unchanged.
    """
    spec = DeidSpec(
        masked=("patient_id", "record_no", "full_name"),
        shifted=("birth_date", "death_date", "registered_local"),
        shift_range=SHIFT_RANGE,
        removed=("email", "address"),
        bucketed={"height_cm": 10, "weight_kg": 5},
    )
    return publish(spark, data_dir, "patients", spec).output()


def deidentify_lab_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish lab results, shifting a date, a timestamp and a local timestamp by the same offset.

    The order-to-report interval is preserved to the microsecond. Specimen tags are ranked in byte
    order, and remarks are nulled because the free text can contain IDs.
    """
    return publish(spark, data_dir, "lab_results", LAB_RULES).output()


def deidentify_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish claims, processing decimal amounts and long account numbers at full precision.

    Neither is cast to double, which would make adjacent account numbers collide and put amounts
    near a rounding boundary in the wrong bucket.
    """
    return publish(spark, data_dir, "claims", CLAIM_RULES).output()


def deidentify_claims_repeatably(
    spark: SparkSession, data_dir: str, seed: Seed = EXAMPLE_SEED
) -> DataFrame:
    """De-identify claims deterministically through the Python API, without a config or catalog.

    Row IDs are assigned in claim ID order and offsets are derived from ``seed``. Returns the output
    without writing a table, which is useful for trying out rules in a notebook.
    """
    return deidentify(
        load_table(spark, data_dir, "claims"), CLAIM_RULES, ["claim_id"], seed
    ).output


def deidentify_wide_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the intake forms table, masking 17 of its 40 columns.

    All 17 dictionaries are built with one scan and one sort, so a wide table needs no more passes
    than a narrow one. Each column still gets its own code sequence, starting at 1.
    """
    spec = DeidSpec(
        masked=("patient_id", *_make_numbered_names("ref", 16)),
        shifted=_make_numbered_names("date", 8),
        shift_range=SHIFT_RANGE,
        removed=_make_numbered_names("answer", 2),
        bucketed=dict.fromkeys(_make_numbered_names("measure", 8), 10),
    )
    return publish(spark, data_dir, "intake_forms", spec).output()


def deidentify_orders_repeatably(
    spark: SparkSession, data_dir: str, seed: Seed = EXAMPLE_SEED
) -> DataFrame:
    """De-identify orders deterministically for a given seed.

    Row IDs are assigned by ascending order key, and offsets are derived from the row ID and
    ``seed``. A lost release can be rebuilt without exposing a second shift of the same dates.
    """
    spec = DeidSpec(
        masked=("o_custkey",),
        shifted=("o_orderdate",),
        shift_range=SHIFT_RANGE,
        removed=("o_orderpriority",),
        bucketed={"o_totalprice": 1000},
    )
    return deidentify(
        load_table(spark, data_dir, "orders"), spec, ["o_orderkey"], seed
    ).output


def publish_encounters_repeatably(
    spark: SparkSession, data_dir: str, seed: Seed = EXAMPLE_SEED
) -> DataFrame:
    """Publish the standard release deterministically and return the output.

    This is the release that the risk and drift reports describe.
    """
    sort_cols = load_table(spark, data_dir, "encounters").columns
    return publish(
        spark, data_dir, "encounters", STANDARD_RULES, sort_cols, seed
    ).output()


def release_joined_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one row per encounter, enriched with patient, facility and claims data.

    Joining before masking means that codes cover only the values in the extract and researchers
    need no crosswalk between tables. Claims are aggregated per encounter before the join to avoid
    fan-out. Unmatched encounters are kept, with nulls in the joined columns.
    """
    encounters = load_table(spark, data_dir, "encounters")
    lookups = {
        "facility": load_table(spark, data_dir, "facilities").select(
            "facility", "district"
        ),
        "patient_id": load_table(spark, data_dir, "patients").select(
            "patient_id", "sex", "address.postal_code"
        ),
        "encounter_id": load_table(spark, data_dir, "claims")
        .groupBy("encounter_id")
        .agg(F.sum("billed_amount").alias("billed_total")),
    }
    extract = rebalance_if_skewed(encounters)
    for join_key, lookup in lookups.items():
        non_null_lookup = lookup.filter(F.col(join_key).isNotNull())
        find_hot_keys = partial(hot_keys, encounters, [join_key])
        extract = balanced_join(
            extract, non_null_lookup, [join_key], find_hot=find_hot_keys
        )
    extract = extract.select(
        *IDENTIFIERS, "postal_code", "district", "sex", "drg", "age", "billed_total"
    )

    spec = DeidSpec(
        masked=(*IDENTIFIERS, "postal_code"), bucketed={"age": 5, "billed_total": 1000}
    )
    sandbox = Sandbox(spark)
    config_table = store_config(sandbox, sandbox.store("extract", extract), spec)
    return deidentify_table(spark, config_table).output()


def release_per_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one partition per facility in a single job, each with its own row IDs and codes.

    Recipients cannot link partitions by code. Encounters with a null facility get their own
    partition, and mappings are written to a separate table. Returns the output of all partitions.
    """
    sandbox = Sandbox(spark)
    input_table = sandbox.attach("encounters", table_path(data_dir, "encounters"))
    job = config.JobConfig(
        input_table, sandbox.name("outputs"), sandbox.name("mappings"), STANDARD_RULES
    )
    outputs = run_job(spark, job, within=["facility"]).output()
    return outputs.select(ROW_ID, *read_table(spark, input_table).columns)


def restart_release_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery by interrupting a job after it publishes its mapping and rerunning.

    No cleanup happens between runs. The result joins the written output to the original values in
    the written mapping on row ID, to show that the two tables are consistent.
    """
    sandbox = Sandbox(spark)
    input_table = sandbox.attach("encounters", table_path(data_dir, "encounters"))
    config_table = store_config(sandbox, input_table, MASK_ONLY_RULES)
    next(prepare_job(spark, load_job(spark, config_table)).switch_steps())

    release = deidentify_table(spark, config_table).read()
    return join_original_values(release, "facility", "admission_date", "cost_encounter")


def _make_numbered_names(prefix: str, count: int) -> tuple[str, ...]:
    return tuple(f"{prefix}_{i:02}" for i in range(1, count + 1))
