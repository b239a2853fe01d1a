"""Check deterministic jobs against their reference SQL queries."""

from cloakroom.jobs import (
    anonymity,
    anonymity_sql,
    configs,
    configs_sql,
    custody,
    custody_sql,
    feeds,
    feeds_sql,
    intake,
    intake_sql,
    releases,
    releases_sql,
    risk,
    risk_sql,
    rules,
    rules_sql,
    transfers,
    transfers_sql,
    utility,
    utility_sql,
)
from tests.support import assert_same_table, parametrize_jobs

REFERENCE_QUERIES = {
    transfers.read_patients_by_name: transfers_sql.ALL_PATIENTS,
    transfers.exchange_claims_as_csv: transfers_sql.CLAIMS_WITHOUT_EMPTY_TEXT,
    transfers.store_order_release: releases_sql.REPEATABLE_ORDERS,
    transfers.store_patient_mapping: rules_sql.PATIENT_MAPPING,
    releases.deidentify_claims_repeatably: releases_sql.REPEATABLE_CLAIMS,
    releases.publish_encounters_repeatably: releases_sql.REPEATABLE_ENCOUNTERS,
    releases.deidentify_orders_repeatably: releases_sql.REPEATABLE_ORDERS,
    rules.number_claims_by_date: rules_sql.CLAIMS_BY_DATE,
    rules.mask_patient_names: rules_sql.MASKED_NAMES,
    rules.map_patient_names: rules_sql.PATIENT_MAPPING,
    rules.draw_claim_offsets: rules_sql.CLAIM_OFFSETS,
    rules.shift_claim_dates: rules_sql.SHIFTED_CLAIM_DATES,
    rules.remove_contact_details: rules_sql.PATIENTS_WITHOUT_CONTACTS,
    rules.bucket_claim_amounts: rules_sql.BUCKETED_AMOUNTS,
    rules.number_rows_in_order: rules_sql.ENCOUNTERS_IN_ORDER,
    rules.mask_typed_columns: rules_sql.TYPED_CODES,
    rules.mask_with_shuffled_codes: rules_sql.SHUFFLED_CODES,
    rules.mask_shared_across_tables: rules_sql.ROWS_PER_SHARED_CODE,
    rules.mask_linked_patients: rules_sql.LINKED_PEOPLE,
    rules.mapping_text_forms: rules_sql.CLAIM_MAPPING,
    rules.shift_across_clock_changes: rules_sql.LAB_TIMES_120_DAYS_LATER,
    rules.shift_dates_per_patient: rules_sql.DATES_SHIFTED_PER_PATIENT,
    rules.sample_patients_for_release: rules_sql.SAMPLED_PATIENT_STAYS,
    configs.validate_config_values: configs_sql.FIRST_CONFIG_ERRORS,
    configs.validate_config_columns: configs_sql.COLUMN_VALIDATION_RESULTS,
    configs.run_all_configs: configs_sql.BATCH_OUTCOMES,
    intake.check_csv_files: intake_sql.FILE_CHECKS,
    intake.infer_csv_schema: intake_sql.INFERRED_TYPES,
    intake.load_encounter_csv: intake_sql.VALID_LINES,
    custody.reconcile_lab_release: custody_sql.PASSED_LAB_CHECKS,
    custody.restore_from_mapping: custody_sql.RESTORED_ENCOUNTERS,
    custody.compact_code_dictionary: custody_sql.CODE_DICTIONARY,
    custody.recall_flagged_patients: custody_sql.RECALLED_PATIENTS,
    custody.bridge_codes_between_tables: custody_sql.BRIDGED_CODES,
    custody.answer_access_requests: custody_sql.ACCESS_REQUEST_RESPONSES,
    custody.append_with_stable_codes: custody_sql.APPENDED_ROWS,
    anonymity.suppress_small_classes: anonymity_sql.SMALL_CLASSES_SUPPRESSED,
    anonymity.publish_small_cell_counts: anonymity_sql.PATIENT_COUNTS_WITH_SUBTOTALS,
    anonymity.search_bucket_widths: anonymity_sql.WIDTH_SEARCH_STEPS,
    anonymity.widen_buckets_per_row: anonymity_sql.GENERALIZED_ROWS,
    anonymity.cap_rare_extremes: anonymity_sql.CLIPPED_STAYS,
    anonymity.redact_lab_remarks: anonymity_sql.REDACTED_REMARKS,
    risk.profile_input_columns: risk_sql.COLUMN_PROFILES,
    risk.class_size_distribution: risk_sql.CLASS_SIZES,
    risk.class_diversity: risk_sql.DIAGNOSIS_DIVERSITY,
    risk.class_cost_closeness: risk_sql.COST_CLOSENESS,
    risk.unshifted_date_leak: risk_sql.DISCHARGE_GUESSES,
    risk.identifiers_left_in_text: risk_sql.LEAKING_TOKENS,
    risk.revealing_columns: risk_sql.GUESSING_GAINS,
    risk.outside_linkage_risk: risk_sql.LINKAGE_CANDIDATES,
    risk.mask_order_leak: risk_sql.CODE_BOUNDS,
    risk.patient_history_uniqueness: risk_sql.IDENTICAL_HISTORIES,
    risk.find_identifier_copies: risk_sql.IDENTIFIER_COPIES,
    risk.narrow_dates_across_releases: risk_sql.NARROWED_ORDER_DATES,
    utility.describe_release: utility_sql.RELEASE_DATASHEET,
    utility.bucket_width_tradeoff: utility_sql.WIDTH_TRADEOFFS,
    utility.shift_range_tradeoff: utility_sql.RANGE_TRADEOFFS,
    utility.cost_summary_drift: utility_sql.COST_SUMMARIES,
    utility.daily_census_drift: utility_sql.DAILY_CENSUS,
    utility.readmission_drift: utility_sql.READMISSIONS,
    feeds.stream_csv_intake: feeds_sql.DEIDENTIFIED_EXPORTS,
    feeds.stream_row_rules: feeds_sql.DEDUPLICATED_LAB_RESULTS,
    feeds.stream_mask_known_codes: feeds_sql.UPDATES_WITH_KNOWN_CODES,
    feeds.stream_hold_small_classes: feeds_sql.GATED_UPDATES,
    feeds.stream_weekly_risk: feeds_sql.WEEKLY_EXPOSURE,
}


@parametrize_jobs(*REFERENCE_QUERIES)
def test_job_matches_reference_query(tables, result, job):
    expected = tables.arrow(REFERENCE_QUERIES[job])
    assert_same_table(result, expected)
