"""Jobs that train models on historical hospital data and evaluate them on the latest year."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakroom.functions.draws import Seed
from cloakroom.functions.numbers import bucket, is_finite
from cloakroom.jobs.hospital import (
    BUCKETS,
    EXAMPLE_SEED,
    VALID_AGE_RANGE,
    SHIFT_RANGE,
    load_table,
    load_raw_tables,
)
from cloakroom.learning import advice
from cloakroom.learning.classifier import Classifier
from cloakroom.learning.matching import Matcher
from cloakroom.learning.precedents import Precedents, get_approved_rules
from cloakroom.learning.regression import GroupedRegression
from cloakroom.operators.dictionaries import CODE, VALUE, build_dictionaries
from cloakroom.operators.joins import balanced_join
from cloakroom.operators.masking import attach_codes
from cloakroom.operators.rules import bucket_columns, shift_dates
from cloakroom.plans.config import MAPPING_SUFFIX, OUTPUT_SUFFIX, JobConfig
from cloakroom.plans.spec import Rule
from cloakroom.staging import stage

FIRST_TEST_DAY = date(2024, 1, 1)

# Minimum model confidence required to flag a column in an approved config.
MIN_CONFIDENCE_TO_FLAG = 0.9

# Admission dates are shifted by up to 15 days, and external dates can be off by up to 3 more.
LINKAGE_DAYS = 18

NEW_TABLE = "raw.intake_forms"


def infer_removed_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an attribute inference attack that predicts race from the released columns.

    Nulling a column offers little protection if other columns predict it. Trains a classifier on
    encounters before 2024 and returns the actual and predicted race for each later encounter.
    """
    features = ["facility", "drg", *BUCKETS]
    encounters = bucket_columns(
        load_table(spark, data_dir, "encounters").dropna(subset=["race"]), BUCKETS
    )
    train_df, test_df = _split_train_test(encounters, "admission_date")
    model = Classifier.fit(train_df, features, "race")
    return model.predict(test_df.select(*features, "race"), into="predicted_race")


def cost_model_on_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict costs with one model trained on raw data and another trained on bucketed data.

    Similar accuracy means that bucketing preserves the data's utility for modelling. Both models
    train on encounters before 2024. Returns each later encounter's cost and both predictions.
    """
    encounters = (
        load_table(spark, data_dir, "encounters")
        .dropna(subset=["drg", "age"])
        .withColumn("stay_days", F.datediff("discharge_date", "admission_date"))
        .filter(is_finite(F.col("cost_encounter")) & (F.col("stay_days") >= 0))
    )
    min_age, max_age = map(F.lit, VALID_AGE_RANGE)
    features = [F.least(F.greatest("age", min_age), max_age), F.col("stay_days")]
    train_df, test_df = _split_train_test(encounters, "admission_date")
    predictions = test_df.select("drg", "age", "stay_days", "cost_encounter")
    for name, df in (("raw", train_df), ("release", bucket_columns(train_df, BUCKETS))):
        model = GroupedRegression.fit(df, "drg", features, "cost_encounter")
        predictions = model.predict(predictions, into=f"{name}_prediction")
    return predictions


def learned_record_linkage(
    spark: SparkSession, data_dir: str, seed: Seed = EXAMPLE_SEED
) -> DataFrame:
    """Simulate a linkage attack that matches the latest year's external records to patient codes.

    A matcher learns weights for age, length of stay, cost and date from confirmed matches before
    2024. Returns each later record's predicted code and, where known, its true code, so that the
    attack can be scored.
    """
    encounters = load_table(spark, data_dir, "encounters")
    dictionaries = build_dictionaries(encounters, ["patient_id"])
    date_cols = ["admission_date", "discharge_date"]
    shifted = shift_dates(encounters, date_cols, *SHIFT_RANGE, seed, key="encounter_id")
    released = stage(
        attach_codes(bucket_columns(shifted, BUCKETS), dictionaries)
        .masked()
        .select(
            F.col("patient_id").alias("patient_code"),
            "facility",
            F.col("admission_date").alias("visit_date"),
            *_build_linkage_features(
                F.datediff("discharge_date", "admission_date"), F.col("cost_encounter")
            ),
        )
    )

    # Original IDs are used only to look up the patient codes of confirmed matches.
    code_lookup = dictionaries["patient_id"].entries.select(VALUE, CODE).dropna()
    labelled = balanced_join(
        load_table(spark, data_dir, "outside_records"),
        code_lookup.toDF("confirmed_patient_id", "patient_code"),
        ["confirmed_patient_id"],
    )
    external_records = stage(
        labelled.select(
            "record_id",
            "patient_code",
            "facility",
            "visit_date",
            *_build_linkage_features(F.col("stay_days"), F.col("quoted_cost")),
        )
    )
    train_df, test_df = _split_train_test(external_records, "visit_date")
    matcher = Matcher(
        key="record_id",
        identity="patient_code",
        block="facility",
        date="visit_date",
        reach=LINKAGE_DAYS,
        features=["age_band", "stay_days", "cost_band"],
    ).fit(train_df, released)
    predictions = matcher.predict(test_df.drop("patient_code"), released)
    return test_df.join(
        predictions.toDF("record_id", "predicted_code"), "record_id", "left"
    ).select("record_id", "predicted_code", F.col("patient_code").alias("true_code"))


def suggest_column_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a rule for each intake form column and include the resulting draft config.

    Suggestions are based on how existing valid configs treat columns with a similar name, type and
    profile. Each has a ``confidence`` and its bucket width or shift range. ``draft_config``
    combines them as JSON and should be reviewed manually before it is run.
    """
    suggestions = _suggest_for_intake_forms(spark, data_dir)
    draft_json = (
        _build_draft_config(suggestions).select(F.to_json(F.struct("*"))).first()[0]
    )
    return suggestions.select(
        F.lit(NEW_TABLE).alias("table_name"),
        *suggestions.drop("shift_range").columns,
        F.get("shift_range", 0).alias("shift_min_days"),
        F.get("shift_range", 1).alias("shift_max_days"),
        F.lit(draft_json).alias("draft_config"),
    )


def draft_catalog_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draft config rules for every catalog table that has no approved config.

    Rules are based on how approved configs treat columns with a similar name, type and profile.
    Returns the five rule fields per ``table_id``, plus the ``doubtful_columns`` to review first.
    """
    catalog, approved_configs = _load_catalog_and_approvals(spark, data_dir)
    unapproved = catalog.join(approved_configs, "table_id", "left_anti")
    return Precedents.learn(catalog, approved_configs).draft(unapproved)


def find_unprotected_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns that an approved config publishes unchanged but that likely need a rule.

    Columns omitted from a config pass through as is. Each finding includes the ``rule_name``
    applied to similar columns in other configs and the model's ``confidence``.
    """
    catalog, approved_configs = _load_catalog_and_approvals(spark, data_dir)
    passthrough = get_approved_rules(catalog, approved_configs).filter(
        F.col("approved_rule") == Rule.NONE.value
    )
    return (
        Precedents.learn(catalog, approved_configs)
        .suggest(stage(passthrough))
        .filter(F.col("rule_name") != Rule.NONE.value)
        .filter(F.col("confidence") >= MIN_CONFIDENCE_TO_FLAG)
        .select("table_id", "column_name", "data_type", "rule_name", "confidence")
    )


def _load_catalog_and_approvals(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "catalog_columns"), load_table(
        spark, data_dir, "approved_configs"
    )


def _suggest_for_intake_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_tables = load_raw_tables(spark, data_dir)
    column_profiles = advice.describe_columns(
        {**raw_tables, NEW_TABLE: load_table(spark, data_dir, "intake_forms")}
    )
    schemas = {name: df.schema for name, df in raw_tables.items()}
    configs = load_table(spark, data_dir, "deid_configs")
    return stage(
        advice.suggest_rules(
            configs, "config_name", schemas, column_profiles, NEW_TABLE
        )
    )


def _build_draft_config(suggestions: DataFrame) -> DataFrame:
    spec = advice.build_draft_spec(suggestions)
    job = JobConfig(
        NEW_TABLE, NEW_TABLE + OUTPUT_SUFFIX, NEW_TABLE + MAPPING_SUFFIX, spec
    )
    return job.to_table(suggestions.sparkSession)


def _split_train_test(df: DataFrame, date_col: str) -> tuple[DataFrame, DataFrame]:
    """Split rows into training and test sets by date, excluding rows with a null date."""
    return df.filter(F.col(date_col) < FIRST_TEST_DAY), df.filter(
        F.col(date_col) >= FIRST_TEST_DAY
    )


def _build_linkage_features(stay_days: Column, cost: Column) -> list[Column]:
    """Bin age, length of stay and cost so that external records are usually off by at most one band.

    A cost band is one bucket wide for small amounts and about 25% of the amount for large ones.
    """
    age_band = bucket(F.col("age"), BUCKETS["age"]) / BUCKETS["age"]
    cost_bucket_index = (
        bucket(cost, BUCKETS["cost_encounter"]) / BUCKETS["cost_encounter"]
    )
    cost_band = F.rint(4 * F.asinh(cost_bucket_index / 4))
    return [
        age_band.try_cast("long").alias("age_band"),
        stay_days.cast("long").alias("stay_days"),
        cost_band.try_cast("long").alias("cost_band"),
    ]
