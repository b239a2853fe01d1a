"""DuckDB reference queries for the individual de-identification rules and their variants."""

from cloakroom.jobs.hospital_sql import (
    BUCKETED_AGE,
    BUCKETED_COST,
    ENCOUNTER_CODE,
    NUMBERED_CLAIMS,
    NUMBERED_ENCOUNTERS,
    PATIENT_CODE,
    code_sql,
    uniform_sql,
    mapping_sql,
    bucket_sql,
    bucket_decimal_sql,
    add_row_id_sql,
    day_offset_sql,
)

ENCOUNTERS_IN_ORDER = f"SELECT * FROM {NUMBERED_ENCOUNTERS}"

CLAIMS_BY_DATE = f"SELECT * FROM {add_row_id_sql('claims', 'service_date', 'claim_id')}"

MASKED_NAMES = f"""
SELECT patient_id, {code_sql("record_no")} AS record_no, {code_sql("full_name")} AS full_name,
       {code_sql("email")} AS email
FROM patients
"""

TYPED_CODES = f"""
SELECT result_id, {code_sql("NOT isnan(result_value) NULLS FIRST, result_value")} AS result_value,
       {code_sql("is_abnormal")} AS is_abnormal, {code_sql("order_date")} AS order_date,
       {code_sql("collected_at")} AS collected_at, {code_sql("reported_local")} AS reported_local
FROM lab_results
"""

SHUFFLED_CODES = f"""
SELECT {code_sql("sha256('42:patient_id:' || patient_id)")} AS patient_id,
       {code_sql("sha256('42:encounter_id:' || encounter_id)")} AS encounter_id,
       facility, admission_date
FROM encounters
"""

ROWS_PER_SHARED_CODE = f"""
SELECT {PATIENT_CODE} AS patient_code,
       count(*) FILTER (origin = 'patients') AS patient_rows,
       count(*) FILTER (origin = 'encounters') AS encounter_rows,
       count(*) FILTER (origin = 'lab_results') AS lab_rows,
       count(*) FILTER (origin = 'claims') AS claim_rows
FROM (SELECT patient_id, 'patients' AS origin FROM patients
      UNION ALL SELECT patient_id, 'encounters' FROM encounters
      UNION ALL SELECT patient_id, 'lab_results' FROM lab_results
      UNION ALL SELECT patient_id, 'claims' FROM claims)
GROUP BY patient_id
"""

PATIENT_MAPPING = mapping_sql(
    add_row_id_sql("patients", "patient_id"), ["patient_id", "record_no", "full_name"]
)

CLAIM_MAPPING = mapping_sql(
    NUMBERED_CLAIMS, ["account_no", "payer", "service_date", "billed_amount"]
)

CLAIM_OFFSETS = f"""
SELECT row_id, claim_id, {day_offset_sql("row_id")} AS offset_days FROM {NUMBERED_CLAIMS}
"""

SHIFTED_CLAIM_DATES = f"""
SELECT row_id, claim_id, service_date + {day_offset_sql("row_id")} AS service_date,
       paid_date + {day_offset_sql("row_id")} AS paid_date
FROM {NUMBERED_CLAIMS}
"""

LAB_TIMES_120_DAYS_LATER = """
SELECT result_id, order_date + 120 AS order_date,
       collected_at + INTERVAL 2880 HOUR AS collected_at,
       reported_local + INTERVAL 120 DAY AS reported_local
FROM lab_results
"""

DATES_SHIFTED_PER_PATIENT = f"""
SELECT source_table, {PATIENT_CODE} AS patient_code,
       start_date + {day_offset_sql("patient_id")} AS start_date,
       end_date + {day_offset_sql("patient_id")} AS end_date
FROM (SELECT 'encounters', patient_id, admission_date, discharge_date FROM encounters
      UNION ALL SELECT 'claims', patient_id, service_date, paid_date FROM claims
     ) AS periods (source_table, patient_id, start_date, end_date)
"""

PATIENTS_WITHOUT_CONTACTS = """
SELECT * REPLACE (NULL::BIGINT AS full_name, NULL::BIGINT AS email, NULL::BIGINT AS address)
FROM patients
"""

BUCKETED_AMOUNTS = f"""
SELECT claim_id, {bucket_decimal_sql("billed_amount", 500, scale=2)} AS billed_amount,
       {bucket_decimal_sql("paid_amount", 50, scale=9)} AS paid_amount,
       {bucket_sql("unit_count", 4)} AS unit_count
FROM claims
"""

SAMPLED_PATIENT_STAYS = f"""
SELECT {PATIENT_CODE} AS patient_id, {ENCOUNTER_CODE} AS encounter_id, facility, drg,
       {BUCKETED_AGE} AS age, {BUCKETED_COST} AS cost_encounter
FROM encounters
WHERE patient_id IS NOT NULL AND {uniform_sql("patient_id")} < 0.1
"""

LINKED_PEOPLE = f"""
WITH RECURSIVE links AS (
    SELECT * FROM (SELECT patient_id AS one, linked_patient_id AS other FROM patient_links
                   UNION SELECT linked_patient_id, patient_id FROM patient_links)
    WHERE one IS NOT NULL AND other IS NOT NULL),
reached (patient_id, id) AS (
    SELECT DISTINCT patient_id, patient_id FROM encounters
    UNION SELECT patient_id, other FROM reached JOIN links ON one = id)
SELECT patient_id, min(id) AS person_id, count(id) AS id_count, {code_sql("min(id)")} AS person_code
FROM reached
GROUP BY patient_id
"""
