"""Streaming jobs that replay the hospital's feeds from stored tables.

Each feed arrives in several out-of-order batches. The query stops after each batch and resumes from
its checkpoint for the next, simulating a scheduled job.
"""

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cloakroom.custody.codes import compact_mapping
from cloakroom.functions.dates import utc_period_start
from cloakroom.functions.draws import Seed
from cloakroom.jobs.hospital import (
    AGE_BUCKETS,
    BUCKETS,
    ENCOUNTER_FEED,
    ENCOUNTER_SCHEMA,
    EXAMPLE_SEED,
    IDENTIFIERS,
    SHIFT_RANGE,
    MIN_CLASS_SIZE,
    load_table,
    publish_mapping,
)
from cloakroom.operators.joins import union_all
from cloakroom.operators.rules import bucket_columns
from cloakroom.plans.spec import DeidSpec
from cloakroom.sources.csv_files import read_lines, write_files
from cloakroom.sources.replay import replay, split_into_deliveries
from cloakroom.sources.sandbox import Sandbox
from cloakroom.streaming.batches import BATCH_ID, StreamRun
from cloakroom.streaming.classes import KAnonymityFilter, report_exposure
from cloakroom.streaming.codes import (
    mask_with_incremental_codes,
    mask_with_known_codes,
    store_dictionary,
)
from cloakroom.streaming.copies import deduplicate_stream
from cloakroom.streaming.row_rules import (
    publish_deduplicated_stream,
    publish_csv_exports,
)
from cloakroom.streaming.upserts import upsert_change_feed


def stream_csv_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """De-identify CSV exports as they arrive in a landing directory, processing each file once.

    The rules are stateless: IDs, dates and race are set to null, and age and cost are bucketed.
    Each file is parsed using its own header, and invalid lines are quarantined. Returns the output.
    """
    date_columns = ("admission_date", "discharge_date", "last_updated_date")
    spec = DeidSpec(removed=(*IDENTIFIERS, *date_columns, "race"), bucketed=BUCKETS)
    sandbox, landing_dir, run = _prepare_stream(spark)
    output = sandbox.name("output")
    quarantine = sandbox.name("quarantine")
    archived_lines = load_table(spark, data_dir, "encounter_csv_lines")
    for batch in split_into_deliveries(archived_lines, "file_name"):
        write_files(batch, landing_dir)
        lines = read_lines(spark.readStream, landing_dir)
        publish_csv_exports(
            lines, ENCOUNTER_SCHEMA, spec, output, quarantine, run
        ).awaitTermination()
    return sandbox.read("output").drop(BATCH_ID)


def stream_row_rules(
    spark: SparkSession, data_dir: str, seed: Seed = EXAMPLE_SEED
) -> DataFrame:
    """Apply shift, remove and bucket rules to the lab results stream, publishing each result once.

    The date offset is derived from ``seed`` and the result ID, so a replay cannot produce a second
    offset that would help narrow down the original dates. Returns the output.
    """
    spec = DeidSpec(
        shifted=("order_date", "collected_at", "reported_local"),
        shift_range=SHIFT_RANGE,
        removed=(*IDENTIFIERS, "remarks"),
        bucketed={"result_value": 5},
    )
    sandbox, landing_dir, run = _prepare_stream(spark)

    def start_query(results: DataFrame) -> StreamingQuery:
        projected = results.drop("is_abnormal", "specimen_tag")
        return publish_deduplicated_stream(
            projected, spec, "result_id", seed, sandbox.name("output"), run
        )

    replay(
        load_table(spark, data_dir, "lab_results"),
        "result_id",
        landing_dir,
        start_query,
    )
    return sandbox.read("output")


def stream_mask_known_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask the change feed with the published patient codes, withholding unmatched patients.

    Recipients can join the feed to their existing release. Changes for unmatched patients are held
    in a restricted table until the next release. Returns each change once, with a status of
    ``released`` or ``held``.
    """
    spec = DeidSpec(masked=("patient_id",), bucketed=AGE_BUCKETS)
    sandbox, landing_dir, run = _prepare_stream(spark)
    mapping = publish_mapping(load_table(spark, data_dir, "encounters"), spec.masked)
    store_dictionary(compact_mapping(mapping), sandbox.name("dictionary"))

    def start_query(updates: DataFrame) -> StreamingQuery:
        return mask_with_known_codes(
            updates.select("update_id", "patient_id", "is_deleted", "facility", "age"),
            spec,
            key="update_id",
            dictionary=sandbox.name("dictionary"),
            output=sandbox.name("output"),
            held=sandbox.name("held"),
            run=run,
        )

    replay(
        load_table(spark, data_dir, "encounter_updates"),
        "update_id",
        landing_dir,
        start_query,
    )
    released = sandbox.read("output").withColumnRenamed("patient_id", "patient_code")
    held = bucket_columns(sandbox.read("held"), AGE_BUCKETS)
    return _union_with_status(released, held).select(
        "update_id", "status", "patient_code", "is_deleted", "facility", "age"
    )


def stream_assign_stable_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential codes to new patients in the lab feed and return the row count per code.

    An unbounded stream cannot be ranked, so each micro-batch extends a persisted dictionary before
    its rows are published. Assigned codes never change.
    """
    sandbox, landing_dir, run = _prepare_stream(spark)

    def start_query(results: DataFrame) -> StreamingQuery:
        return mask_with_incremental_codes(
            results,
            DeidSpec(masked=("patient_id",)),
            dictionary=sandbox.name("dictionary"),
            output=sandbox.name("output"),
            run=run,
        )

    replay(
        load_table(spark, data_dir, "lab_results"),
        "result_id",
        landing_dir,
        start_query,
    )
    row_counts = (
        sandbox.read("output").groupBy(F.col("patient_id").alias("code")).count()
    )
    return (
        sandbox.read("dictionary")
        .join(row_counts, "code", "left")
        .select(
            F.col("original_value").cast("long").alias("patient_id"),
            F.col("code").alias("patient_code"),
            F.col("count").alias("row_count"),
        )
    )


def stream_upsert_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change feed into a de-identified table of current encounters.

    Encounter codes are stable across updates. A late-arriving version never overwrites a newer one
    or undoes a delete. Returns the final state of the table.
    """
    sandbox, landing_dir, run = _prepare_stream(spark)
    value_columns = ["facility", "drg", *BUCKETS]

    def start_query(updates: DataFrame) -> StreamingQuery:
        return upsert_change_feed(
            updates.select(*astuple(ENCOUNTER_FEED), *value_columns),
            DeidSpec(masked=("encounter_id",), bucketed=BUCKETS),
            ENCOUNTER_FEED,
            dictionary=sandbox.name("dictionary"),
            state=sandbox.name("state"),
            output=sandbox.name("output"),
            run=run,
        )

    replay(
        load_table(spark, data_dir, "encounter_updates"),
        "update_id",
        landing_dir,
        start_query,
    )
    encounter_code = F.col("encounter_id").alias("encounter_code")
    return sandbox.read("output").select("update_id", encounter_code, *value_columns)


def stream_hold_small_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buffer each change until at least five patients share its facility and age bucket.

    Once a class reaches five patients, its buffered changes are flushed and later ones are
    published immediately. Buffered rows never expire. Returns all changes except deletes, with a
    status of ``released`` or ``held``.
    """
    sandbox, landing_dir, run = _prepare_stream(spark)
    output_columns = ["update_id", "facility", "age", "drg"]
    anonymity_filter = KAnonymityFilter(
        telling=["facility", "age"],
        person="patient_id",
        k=MIN_CLASS_SIZE,
        output=sandbox.name("output"),
        held=sandbox.name("held"),
        opened=sandbox.name("opened"),
    )

    def start_query(updates: DataFrame) -> StreamingQuery:
        return anonymity_filter.start(_get_active_changes(updates, "drg"), run)

    replay(
        load_table(spark, data_dir, "encounter_updates"),
        "update_id",
        landing_dir,
        start_query,
    )
    return _union_with_status(
        sandbox.read("output"), anonymity_filter.waiting(spark)
    ).select(*output_columns, "status")


def stream_weekly_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a weekly report of changes whose facility and age could re-identify a patient.

    Returns one row per UTC week and facility. ``exposed_rows`` counts the changes in age buckets
    with fewer than two patients. Late-arriving changes update the week they belong to.
    """
    sandbox, landing_dir, run = _prepare_stream(spark)

    def start_query(updates: DataFrame) -> StreamingQuery:
        week_start = utc_period_start(F.col("received_at"), "week")
        return report_exposure(
            _get_active_changes(updates, "received_at").withColumn(
                "week_start", week_start
            ),
            period="week_start",
            group="facility",
            telling=["age"],
            person="patient_id",
            tallies=sandbox.name("tallies"),
            report=sandbox.name("report"),
            run=run,
        )

    replay(
        load_table(spark, data_dir, "encounter_updates"),
        "update_id",
        landing_dir,
        start_query,
    )
    return sandbox.read("report").select(
        "week_start", "facility", "row_count", "class_count", "exposed_rows"
    )


def _prepare_stream(spark: SparkSession) -> tuple[Sandbox, str, StreamRun]:
    sandbox = Sandbox(spark)
    return sandbox, sandbox.folder("landing"), StreamRun(sandbox.folder("checkpoint"))


def _get_active_changes(updates: DataFrame, extra_column: str) -> DataFrame:
    """Drop deletes and duplicates, keeping IDs, facility, bucketed age and ``extra_column``."""
    active = updates.filter(~F.col("is_deleted"))
    projected = active.select(
        "update_id", "patient_id", "facility", "age", extra_column
    )
    return bucket_columns(deduplicate_stream(projected, "update_id"), AGE_BUCKETS)


def _union_with_status(released: DataFrame, held: DataFrame) -> DataFrame:
    return union_all(
        [
            released.withColumn("status", F.lit("released")),
            held.withColumn("status", F.lit("held")),
        ]
    )
