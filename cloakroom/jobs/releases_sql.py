"""Reference DuckDB SQL for the release jobs.

For jobs with random row IDs and offsets, the query omits the row ID and leaves dates unshifted.
"""

from cloakroom.jobs.hospital_sql import (
    BUCKETED_AGE,
    BUCKETED_COST,
    ENCOUNTER_CODE,
    ENCOUNTERS_WITH_OFFSETS,
    NUMBERED_CLAIMS,
    NUMBERED_ENCOUNTERS,
    PATIENT_CODE,
    code_sql,
    mapping_sql,
    bucket_sql,
    bucket_decimal_sql,
    add_row_id_sql,
    day_offset_sql,
    unshifted_release_sql,
)

UNSHIFTED_ENCOUNTERS = unshifted_release_sql("encounters")

UNSHIFTED_ENCOUNTERS_PER_FACILITY = unshifted_release_sql(
    "encounters", "PARTITION BY facility"
)

ENCOUNTER_MAPPING_CELLS = f"""
SELECT * EXCLUDE (row_id) FROM ({mapping_sql(NUMBERED_ENCOUNTERS, ["patient_id", "encounter_id"])})
"""

ENCOUNTERS_WITH_PATIENT_CODES = (
    f"SELECT * REPLACE ({PATIENT_CODE} AS patient_id) FROM encounters"
)

UNSHIFTED_ENCOUNTERS_WITHOUT_IDS = f"""
SELECT * REPLACE (
    NULL::BIGINT AS patient_id, NULL::BIGINT AS encounter_id, NULL::BIGINT AS race,
    {bucket_sql("age", 10)} AS age, {bucket_sql("cost_encounter", 250)} AS cost_encounter)
FROM encounters
"""

UNSHIFTED_PATIENTS = f"""
SELECT * REPLACE (
    {PATIENT_CODE} AS patient_id,
    {code_sql("record_no")} AS record_no, {code_sql("full_name")} AS full_name,
    NULL::BIGINT AS email, NULL::BIGINT AS address,
    {bucket_sql("height_cm", 10)} AS height_cm, {bucket_sql("weight_kg", 5)} AS weight_kg)
FROM patients
"""

UNSHIFTED_LAB_RESULTS = f"""
SELECT * REPLACE (
    {ENCOUNTER_CODE} AS encounter_id, {PATIENT_CODE} AS patient_id,
    {code_sql("specimen_tag")} AS specimen_tag,
    NULL::BIGINT AS remarks, {bucket_sql("result_value", 5)} AS result_value)
FROM lab_results
"""

_CLAIM_RULES = f"""
    {ENCOUNTER_CODE} AS encounter_id, {PATIENT_CODE} AS patient_id,
    {code_sql("account_no")} AS account_no, NULL::BIGINT AS payer,
    {bucket_decimal_sql("billed_amount", 100, scale=2)} AS billed_amount,
    {bucket_decimal_sql("paid_amount", 50, scale=9)} AS paid_amount,
    {bucket_sql("unit_count", 10)} AS unit_count
"""

UNSHIFTED_CLAIMS = f"SELECT * REPLACE ({_CLAIM_RULES}) FROM claims"

REPEATABLE_CLAIMS = f"""
SELECT * REPLACE (
    {_CLAIM_RULES},
    service_date + {day_offset_sql("row_id")} AS service_date,
    paid_date + {day_offset_sql("row_id")} AS paid_date)
FROM {NUMBERED_CLAIMS}
"""

UNSHIFTED_FORMS = f"""
SELECT * REPLACE (
    {PATIENT_CODE} AS patient_id,
    {", ".join(f"{code_sql(f'ref_{n:02}')} AS ref_{n:02}" for n in range(1, 17))},
    {", ".join(f"{bucket_sql(f'measure_{n:02}', 10)} AS measure_{n:02}" for n in range(1, 9))},
    NULL::BIGINT AS answer_01, NULL::BIGINT AS answer_02)
FROM intake_forms
"""

REPEATABLE_ORDERS = f"""
SELECT row_id, o_orderkey, {code_sql("o_custkey")} AS o_custkey, o_orderstatus,
       {bucket_sql("o_totalprice", 1000)} AS o_totalprice,
       o_orderdate + to_days({day_offset_sql("row_id")}) AS o_orderdate,
       NULL::BIGINT AS o_orderpriority
FROM {add_row_id_sql("orders", "o_orderkey")}
"""

REPEATABLE_ENCOUNTERS = f"""
SELECT row_id, {PATIENT_CODE} AS patient_id, {ENCOUNTER_CODE} AS encounter_id, facility,
       admission_date + shift AS admission_date, discharge_date + shift AS discharge_date,
       last_updated_date, drg, NULL::BIGINT AS race, {BUCKETED_AGE} AS age, {BUCKETED_COST} AS cost_encounter
FROM {ENCOUNTERS_WITH_OFFSETS}
"""

JOINED_EXTRACT = f"""
WITH billed AS (SELECT encounter_id, sum(billed_amount) AS total FROM claims GROUP BY ALL)
SELECT {code_sql("e.patient_id")} AS patient_id, {code_sql("e.encounter_id")} AS encounter_id,
       {code_sql("p.address.postal_code")} AS postal_code, district, sex, drg, {BUCKETED_AGE} AS age,
       {bucket_decimal_sql("total", 1000, scale=2)} AS billed_total
FROM encounters e
LEFT JOIN patients p ON p.patient_id = e.patient_id
LEFT JOIN facilities f ON f.facility = e.facility
LEFT JOIN billed b ON b.encounter_id = e.encounter_id
"""

CODES_WITH_ORIGINALS = f"""
SELECT {PATIENT_CODE} AS patient_code, {ENCOUNTER_CODE} AS encounter_code,
       patient_id::VARCHAR AS patient_original, encounter_id AS encounter_original,
       facility, admission_date, cost_encounter
FROM encounters
"""
