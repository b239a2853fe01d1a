"""DuckDB SQL reference queries for the custodian jobs, using source data and no random IDs."""

from cloakroom.jobs.hospital_sql import (
    BUCKETED_AGE,
    BUCKETED_COST,
    ENCOUNTER_CODE,
    PATIENT_CODE,
    code_sql,
)

_CODED_ENCOUNTERS = f"""
(SELECT *, {PATIENT_CODE} AS patient_code, {ENCOUNTER_CODE} AS encounter_code FROM encounters)
"""

_RELEASED_COLUMNS = f"""
patient_code AS patient_id, encounter_code AS encounter_id, facility, admission_date,
discharge_date, last_updated_date, drg, NULL::BIGINT AS race, {BUCKETED_AGE} AS age, {BUCKETED_COST} AS cost_encounter
"""


def _stable_codes_sql(relation: str) -> str:
    """Build SQL that assigns patient and encounter codes by earliest ``arrival``, then by value."""
    return f"""(
SELECT *, {code_sql("patient_since, patient_id")} AS patient_code,
       {code_sql("encounter_since, encounter_id")} AS encounter_code
FROM (SELECT *, min(arrival) OVER (PARTITION BY patient_id) AS patient_since,
             min(arrival) OVER (PARTITION BY encounter_id) AS encounter_since
      FROM {relation}))
"""


RESTORED_ENCOUNTERS = f"""
SELECT * REPLACE (NULL::BIGINT AS race, {BUCKETED_AGE} AS age, {BUCKETED_COST} AS cost_encounter) FROM encounters
"""

CODE_DICTIONARY = "\nUNION ALL\n".join(
    f"SELECT '{column}' AS column_name, {code_sql(column)} AS code, {column}::VARCHAR AS original_value,"
    f" count(*) AS cell_count FROM encounters GROUP BY {column}"
    for column in ("patient_id", "encounter_id", "facility")
)

RECALLED_PATIENTS = f"""
SELECT patient_code, abnormal_results, patient_id, full_name, email
FROM (SELECT patient_id, {PATIENT_CODE} AS patient_code,
             count(DISTINCT result_id) FILTER (is_abnormal) AS abnormal_results
      FROM lab_results GROUP BY patient_id)
LEFT JOIN patients USING (patient_id)
WHERE abnormal_results >= 3 AND patient_id IS NOT NULL
"""

BRIDGED_CODES = f"""
SELECT encounter_code, lab_code, claim_code
FROM (SELECT DISTINCT encounter_id, {ENCOUNTER_CODE} AS encounter_code FROM encounters)
FULL JOIN (SELECT DISTINCT encounter_id, {ENCOUNTER_CODE} AS lab_code FROM lab_results)
    USING (encounter_id)
FULL JOIN (SELECT DISTINCT encounter_id, {ENCOUNTER_CODE} AS claim_code FROM claims)
    USING (encounter_id)
WHERE list_count([encounter_code, lab_code, claim_code]) >= 2
"""

ACCESS_REQUEST_RESPONSES = f"""
SELECT request_id, encounter_code, patient_code, count(patient_code) AS released_rows
FROM patient_requests LEFT JOIN {_CODED_ENCOUNTERS} USING (patient_id)
WHERE request_kind = 'access'
GROUP BY ALL
"""

ENCOUNTERS_AFTER_ERASURE = f"""
WITH last_words AS (
    SELECT patient_id AS asker, request_kind FROM patient_requests
    WHERE request_kind IN ('withdraw', 'consent')
    QUALIFY row_number() OVER (
        PARTITION BY patient_id ORDER BY requested_at DESC, request_id DESC) = 1)
SELECT {_RELEASED_COLUMNS}
FROM {_CODED_ENCOUNTERS} e
ANTI JOIN last_words ON asker = e.patient_id AND request_kind = 'withdraw'
"""

APPENDED_ROWS = f"""
WITH delivered AS (
    SELECT DISTINCT update_id, patient_id, encounter_id,
           date_trunc('month', make_timestamp(epoch_us(received_at)))::DATE AS arrival
    FROM encounter_updates WHERE NOT is_deleted
    UNION ALL SELECT NULL, patient_id, encounter_id, '-infinity'::DATE FROM encounters)
SELECT update_id, arrival AS delivery_month,
       row_number() OVER (ORDER BY arrival, update_id) AS row_id, patient_code, encounter_code
FROM {_stable_codes_sql("delivered")}
QUALIFY update_id IS NOT NULL
"""

MERGED_ENCOUNTERS = f"""
WITH everything AS (
    SELECT *, 0 AS arrival FROM encounters
    UNION ALL BY NAME SELECT *, 1 AS arrival FROM encounter_updates),
coded AS {_stable_codes_sql("everything")},
winners AS (
    SELECT * FROM coded WHERE arrival = 1 AND encounter_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY encounter_id ORDER BY last_updated_date DESC NULLS LAST, update_id DESC) = 1),
applied AS (
    SELECT * FROM winners w
    WHERE NOT EXISTS (
        SELECT 1 FROM encounters e
        WHERE e.encounter_id = w.encounter_id
          AND e.last_updated_date > coalesce(w.last_updated_date, '-infinity'::DATE)))
SELECT {_RELEASED_COLUMNS}
FROM (SELECT * FROM coded ANTI JOIN applied USING (encounter_id) WHERE arrival = 0
      UNION ALL SELECT * FROM applied WHERE NOT is_deleted)
"""

# Codes for values missing from the initial release are unspecified, so they are null here.
MAINTAINED_ENCOUNTERS = f"""
WITH erased AS (
    SELECT patient_id FROM patient_requests WHERE request_kind IN ('withdraw', 'consent')
    QUALIFY request_kind = 'withdraw' AND row_number() OVER (
        PARTITION BY patient_id ORDER BY requested_at DESC, request_id DESC) = 1),
winners AS (
    SELECT * FROM encounter_updates WHERE encounter_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY encounter_id ORDER BY last_updated_date DESC NULLS LAST, update_id DESC) = 1),
applied AS (
    SELECT * FROM winners w
    WHERE NOT EXISTS (
        SELECT 1 FROM encounters e
        WHERE e.encounter_id = w.encounter_id
          AND e.last_updated_date > coalesce(w.last_updated_date, '-infinity'::DATE))),
merged AS (
    SELECT * FROM encounters ANTI JOIN applied USING (encounter_id)
    UNION ALL BY NAME SELECT * FROM applied WHERE NOT is_deleted),
patient_codes AS (SELECT DISTINCT patient_id AS id, patient_code FROM {_CODED_ENCOUNTERS}),
encounter_codes AS (SELECT DISTINCT encounter_id AS id, encounter_code FROM {_CODED_ENCOUNTERS})
SELECT patient_code, encounter_code, patient_id::VARCHAR AS patient_original,
       encounter_id AS encounter_original, last_updated_date, cost_encounter
FROM merged ANTI JOIN erased USING (patient_id)
LEFT JOIN patient_codes p ON p.id IS NOT DISTINCT FROM patient_id
LEFT JOIN encounter_codes e ON e.id IS NOT DISTINCT FROM encounter_id
"""

PASSED_LAB_CHECKS = """
SELECT unnest(columns) AS column_name, check_name,
       (SELECT count(*) FROM lab_results) AS row_count, true AS passed
FROM (VALUES ('numbered', ['row_id']),
             ('rows_together', [NULL]),
             ('unchanged', ['result_id', 'test_code', 'is_abnormal']),
             ('in_tandem', ['order_date', 'collected_at', 'reported_local']),
             ('blank', ['remarks']),
             ('rounded', ['result_value']),
             ('originals_mapped', ['encounter_id', 'patient_id', 'specimen_tag']),
             ('ranked', ['encounter_id', 'patient_id', 'specimen_tag']),
             ('codes_mapped', ['encounter_id', 'patient_id', 'specimen_tag'])
     ) AS checks (check_name, columns)
UNION ALL
SELECT NULL, unnest(['offsets_in_range', 'offsets_vary']), count(*), true FROM lab_results
WHERE order_date IS NOT NULL OR collected_at IS NOT NULL OR reported_local IS NOT NULL
"""
