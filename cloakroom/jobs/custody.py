"""Data custodian jobs for managing published releases of the hospital tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakroom.custody.codes import build_bridge_table, compact_mapping
from cloakroom.custody.erasure import erase_people, find_withdrawn_people
from cloakroom.custody.increments import append_rows, merge_changes
from cloakroom.custody.ledger import ROWS_PER_PART
from cloakroom.custody.reconciliation import reconcile
from cloakroom.custody.tracing import find_released_rows, reidentify, restore_originals
from cloakroom.functions.dates import utc_period_start
from cloakroom.functions.names import ROW_ID
from cloakroom.jobs.hospital import (
    BUCKETS,
    ENCOUNTER_FEED,
    IDENTIFIERS,
    LAB_RULES,
    MASK_ONLY_RULES,
    UNSHIFTED_RULES,
    join_original_values,
    load_table,
    publish,
    publish_mapping,
)
from cloakroom.plans.published import PublishedRelease
from cloakroom.plans.release import deidentify
from cloakroom.plans.spec import DeidSpec
from cloakroom.settings import sortable_splits
from cloakroom.sources.sandbox import Sandbox
from cloakroom.staging import staging_scope

# Minimum number of abnormal lab results for researchers to flag a patient.
RECALL_THRESHOLD = 3


def reconcile_lab_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish lab results and reconcile the written tables against the input for each rule.

    This is the final validation before delivery and does not require the seed. Returns one row per
    column and check, and ``passed`` must be true for all of them. Unmasked IDs, incorrect codes and
    unshifted dates all fail validation.
    """
    release = publish(spark, data_dir, "lab_results", LAB_RULES).read()
    return reconcile(load_table(spark, data_dir, "lab_results"), release, LAB_RULES)


def restore_from_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish encounters, then restore masked values using only the output and mapping tables.

    Both IDs and the admission date are restored to their original values and types. Removed and
    bucketed columns are not in the mapping, so they keep their released values.
    """
    spec = DeidSpec(
        masked=(*IDENTIFIERS, "admission_date"), removed=("race",), bucketed=BUCKETS
    )
    release = publish(spark, data_dir, "encounters", spec).read()
    return restore_originals(
        release, load_table(spark, data_dir, "encounters").schema, spec.masked
    ).drop(ROW_ID)


def compact_code_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the stored encounter mapping into a dictionary with one row per code and return it.

    Row IDs are not needed for code lookups. Each entry has the original value and the number of
    cells that contain it.
    """
    mapping = publish_mapping(
        load_table(spark, data_dir, "encounters"), [*IDENTIFIERS, "facility"]
    )
    sandbox = Sandbox(spark)
    sandbox.store("dictionary", compact_mapping(mapping))
    return sandbox.read("dictionary")


def recall_flagged_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contact details for the patients flagged for abnormal lab results.

    Using only the release, researchers flag codes with three or more abnormal results. The
    custodian re-identifies only those codes through the mapping and joins to the patients table.
    """
    release = publish(
        spark, data_dir, "lab_results", DeidSpec(masked=("patient_id",))
    ).read()
    flagged = (
        release.output.filter("is_abnormal")
        .groupBy(F.col("patient_id").alias("patient_code"))
        .agg(F.count_distinct("result_id").alias("abnormal_results"))
        .filter(F.col("abnormal_results") >= RECALL_THRESHOLD)
    )
    contacts = load_table(spark, data_dir, "patients").select(
        "patient_id", "full_name", "email"
    )
    reidentified = reidentify(
        flagged, "patient_code", release.mapping, contacts.schema["patient_id"]
    )
    return reidentified.join(contacts, "patient_id", "left").select(
        *flagged.columns, *contacts.columns
    )


def bridge_codes_between_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a bridge table that links encounter codes across three separately published tables.

    Each release assigns its own codes, so recipients cannot join encounters, lab results and claims
    directly. The bridge has one row per encounter found in at least two of the tables and contains
    no original values.
    """
    tables = {
        "encounter_code": "encounters",
        "lab_code": "lab_results",
        "claim_code": "claims",
    }
    mappings = {
        code_column: publish_mapping(
            load_table(spark, data_dir, table), ["encounter_id"]
        )
        for code_column, table in tables.items()
    }
    return build_bridge_table(mappings, "encounter_id")


def answer_access_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published patient and encounter codes for each subject access request.

    Responses are read from the written tables, so they reflect what was actually shared. Returns
    one row per request and encounter code. Unmatched requests are included with a count of 0.
    """
    release = publish(spark, data_dir, "encounters", MASK_ONLY_RULES).read()
    requests = load_table(spark, data_dir, "patient_requests").filter(
        F.col("request_kind") == "access"
    )
    responses = find_released_rows(
        release,
        requests.select("request_id", "patient_id"),
        "patient_id",
        "encounter_id",
    )
    return responses.select(
        "request_id",
        F.col("encounter_id").alias("encounter_code"),
        F.col("person_code").alias("patient_code"),
        "released_rows",
    )


def erase_withdrawn_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish encounters, erase patients who withdrew consent and return the remaining output.

    A later consent overrides a withdrawal. Rows are located through the mapping and deleted from
    both tables. All other row IDs and codes are preserved, so downstream work remains valid.
    """
    published = _publish_for_maintenance(spark, data_dir, UNSHIFTED_RULES)
    withdrawn = find_withdrawn_people(
        load_table(spark, data_dir, "patient_requests"), "patient_id"
    )
    erase_people(published, withdrawn, UNSHIFTED_RULES.masked)
    return published.output()


def append_with_stable_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish encounters, append the feed by month and return the new rows' IDs and codes.

    A full refresh would reassign the codes. Instead, existing values keep their codes, and new
    codes and row IDs continue from the current maximum. Appending a batch is idempotent.
    """
    updates = (
        load_table(spark, data_dir, "encounter_updates")
        .filter(~F.col("is_deleted"))
        .withColumn("delivery_month", utc_period_start(F.col("received_at"), "month"))
        .drop("received_at", "is_deleted")
    )
    # The release tracks row lineage in these columns, which are null for the initial load.
    initial_load = load_table(spark, data_dir, "encounters").withColumns(
        {
            "update_id": F.lit(None).cast("long"),
            "delivery_month": F.lit(None).cast("date"),
        }
    )
    sandbox = Sandbox(spark)
    published = PublishedRelease(spark, sandbox.name("output"), sandbox.name("mapping"))
    with staging_scope(), sortable_splits(spark):
        published.write_drafts(
            deidentify(initial_load, MASK_ONLY_RULES), ROWS_PER_PART, in_order=True
        )
    published.switch()

    for batch in _split_by_month(updates, F.col("delivery_month")):
        append_rows(published, batch, MASK_ONLY_RULES, key="update_id")

    appended = published.output().filter(F.col("update_id").isNotNull())
    return appended.select(
        "update_id",
        "delivery_month",
        ROW_ID,
        F.col("patient_id").alias("patient_code"),
        F.col("encounter_id").alias("encounter_code"),
    )


def upsert_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish encounters, then merge inserts, updates and deletes from the change feed.

    The latest change per encounter replaces or deletes its rows, unless the release already has a
    newer version. Published codes are preserved and the mapping is kept in sync. Returns the merged
    output.
    """
    published = _publish_for_maintenance(spark, data_dir, UNSHIFTED_RULES)
    changes = load_table(spark, data_dir, "encounter_updates")
    merge_changes(published, changes, UNSHIFTED_RULES, ENCOUNTER_FEED)
    return published.output()


def maintain_release_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply an erasure and monthly change batches to a release, then replay the first batch.

    The steps share only persisted state. Erased patients are never reinserted, stale versions never
    undo a delete, and codes are retained after their rows are deleted. Returns each row joined to
    its original values from the mapping.
    """
    published = _publish_for_maintenance(spark, data_dir, MASK_ONLY_RULES)
    withdrawn = find_withdrawn_people(
        load_table(spark, data_dir, "patient_requests"), "patient_id"
    )
    erase_people(published, withdrawn, MASK_ONLY_RULES.masked, ENCOUNTER_FEED)

    month_start = utc_period_start(F.col("received_at"), "month")
    batches = _split_by_month(
        load_table(spark, data_dir, "encounter_updates"), month_start
    )
    for batch in batches + batches[:1]:
        merge_changes(published, batch, MASK_ONLY_RULES, ENCOUNTER_FEED)
    return join_original_values(published.read(), "last_updated_date", "cost_encounter")


def _publish_for_maintenance(
    spark: SparkSession, data_dir: str, spec: DeidSpec
) -> PublishedRelease:
    return publish(spark, data_dir, "encounters", spec, rows_per_part=ROWS_PER_PART)


def _split_by_month(rows: DataFrame, month_start: Column) -> list[DataFrame]:
    """Split rows into one batch per month, in ascending order with nulls first."""
    epoch_day = F.unix_date(month_start)
    days = [day for (day,) in rows.select(epoch_day).distinct().collect()]
    days.sort(key=lambda day: (day is not None, day))
    return [rows.filter(epoch_day.eqNullSafe(day)) for day in days]
