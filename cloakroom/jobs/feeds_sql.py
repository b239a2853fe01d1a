"""DuckDB SQL reference queries for the final output of each streaming job.

Codes that depend on arrival order are omitted.
"""

from cloakroom.jobs.hospital_sql import (
    BUCKETED_AGE,
    BUCKETED_COST,
    PATIENT_CODE,
    bucket_sql,
    day_offset_sql,
)
from cloakroom.jobs.intake_sql import VALID_LINES

_ACTIVE_CHANGES = f"""
(SELECT DISTINCT * REPLACE ({BUCKETED_AGE} AS age) FROM encounter_updates WHERE NOT is_deleted)
"""

DEIDENTIFIED_EXPORTS = f"""
SELECT file_name, NULL::BIGINT AS patient_id, NULL::BIGINT AS encounter_id, facility,
       NULL::BIGINT AS admission_date, NULL::BIGINT AS discharge_date,
       NULL::BIGINT AS last_updated_date, drg, NULL::BIGINT AS race,
       {BUCKETED_AGE} AS age, {BUCKETED_COST} AS cost_encounter
FROM ({VALID_LINES})
"""

DEDUPLICATED_LAB_RESULTS = f"""
SELECT result_id, NULL::BIGINT AS encounter_id, NULL::BIGINT AS patient_id, test_code,
       order_date + shift AS order_date, collected_at + to_hours(24 * shift) AS collected_at,
       reported_local + to_days(shift) AS reported_local,
       {bucket_sql("result_value", 5)} AS result_value, NULL::BIGINT AS remarks
FROM (SELECT DISTINCT *, {day_offset_sql("result_id")} AS shift FROM lab_results)
"""

UPDATES_WITH_KNOWN_CODES = f"""
SELECT DISTINCT update_id, if(patient_code IS NULL, 'held', 'released') AS status, patient_code,
       is_deleted, facility, {BUCKETED_AGE} AS age
FROM encounter_updates u
LEFT JOIN (SELECT DISTINCT patient_id, {PATIENT_CODE} AS patient_code FROM encounters) known
  ON known.patient_id IS NOT DISTINCT FROM u.patient_id
"""

RESULTS_PER_PATIENT = (
    "SELECT patient_id, count(*) AS row_count FROM lab_results GROUP BY ALL"
)

CURRENT_STAYS = f"""
SELECT update_id, facility, drg, {BUCKETED_AGE} AS age, {BUCKETED_COST} AS cost_encounter
FROM encounter_updates
WHERE encounter_id IS NOT NULL
QUALIFY NOT is_deleted AND row_number() OVER (
    PARTITION BY encounter_id ORDER BY last_updated_date DESC NULLS LAST, update_id DESC) = 1
"""

GATED_UPDATES = f"""
SELECT update_id, facility, age, drg,
       if(count(DISTINCT patient_id) OVER (PARTITION BY facility, age) >= 5, 'released', 'held')
           AS status
FROM {_ACTIVE_CHANGES}
"""

WEEKLY_EXPOSURE = f"""
SELECT week_start, facility, sum(size)::BIGINT AS row_count, count(*) AS class_count,
       sum(if(people < 2, size, 0))::BIGINT AS exposed_rows
FROM (SELECT date_trunc('week', make_timestamp(epoch_us(received_at)))::DATE AS week_start,
             facility, age, count(*) AS size, count(DISTINCT patient_id) AS people
      FROM {_ACTIVE_CHANGES} GROUP BY ALL)
GROUP BY ALL
"""
