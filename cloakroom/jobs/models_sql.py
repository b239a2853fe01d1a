"""Reference DuckDB SQL for the models' test sets and the baselines they must match or beat."""

from cloakroom.jobs.hospital_sql import (
    BUCKETED_AGE,
    BUCKETED_COST,
    PATIENT_CODE,
    day_offset_sql,
)

RACES_WITH_FACILITY_BASELINE = f"""
WITH training AS (
    SELECT facility, race FROM encounters
    WHERE race IS NOT NULL AND admission_date < DATE '2024-01-01'),
by_facility AS (
    SELECT facility, first(race ORDER BY n DESC, race) AS guess
    FROM (SELECT facility, race, count(*) AS n FROM training GROUP BY ALL) GROUP BY facility)
SELECT e.facility, drg, {BUCKETED_AGE} AS age, {BUCKETED_COST} AS cost_encounter, race,
       coalesce(guess, (SELECT race FROM training GROUP BY race
                        ORDER BY count(*) DESC, race LIMIT 1)) AS guess
FROM encounters e LEFT JOIN by_facility f ON f.facility IS NOT DISTINCT FROM e.facility
WHERE race IS NOT NULL AND admission_date >= DATE '2024-01-01'
"""

COSTS_WITH_DIAGNOSIS_BASELINE = """
SELECT drg, age, (discharge_date - admission_date)::INTEGER AS stay_days, cost_encounter,
       coalesce(avg(training_cost) OVER (PARTITION BY drg), avg(training_cost) OVER ()) AS guess
FROM (SELECT *, if(admission_date < DATE '2024-01-01', cost_encounter, NULL) AS training_cost
      FROM encounters)
WHERE drg IS NOT NULL AND age IS NOT NULL AND isfinite(cost_encounter)
  AND discharge_date >= admission_date
QUALIFY training_cost IS NULL
"""

RECORDS_WITH_NEAREST_AGE_BASELINE = f"""
WITH released AS MATERIALIZED (
    SELECT patient_id, {PATIENT_CODE} AS code, facility, {BUCKETED_AGE} AS age,
           admission_date + {day_offset_sql("encounter_id")} AS admitted
    FROM encounters),
candidates AS (
    SELECT record_id, true_code, code,
           rank() OVER (PARTITION BY record_id ORDER BY abs(r.age - o.age) NULLS LAST) AS age_rank
    FROM outside_records o
    LEFT JOIN (SELECT DISTINCT patient_id AS confirmed_patient_id, code AS true_code FROM released)
        USING (confirmed_patient_id)
    LEFT JOIN released r
      ON r.facility = o.facility AND admitted BETWEEN visit_date - 18 AND visit_date + 18
    WHERE visit_date >= DATE '2024-01-01')
SELECT record_id, true_code, list(DISTINCT code) AS candidate_codes,
       coalesce(avg((code = true_code)::INTEGER) FILTER (age_rank = 1), 0) AS chance_of_guess
FROM candidates GROUP BY record_id, true_code
"""

APPROVED_RULES = """
SELECT table_id, column_name, data_type, approved_on,
       CASE WHEN list_contains(columns_masked_but_relative, column_name) THEN 'mask'
            WHEN list_contains(columns_dates_moved_in_tandem, column_name) THEN 'shift'
            WHEN list_contains(columns_removed, column_name) THEN 'remove'
            WHEN list_contains(list_filter(columns_bucketed, lambda name, n: n % 2 = 1),
                               column_name) THEN 'bucket'
            ELSE 'none' END AS approved_rule
FROM catalog_columns JOIN approved_configs USING (table_id)
"""

TEST_RULES_WITH_NAME_BASELINE = f"""
WITH decided AS ({APPROVED_RULES}),
early AS (FROM decided WHERE approved_on < DATE '2024-01-01'),
by_name AS (SELECT lower(column_name) AS name, mode(approved_rule) AS guess FROM early GROUP BY 1),
by_type AS (SELECT data_type, mode(approved_rule) AS guess FROM early GROUP BY 1)
SELECT table_id, column_name, approved_rule, coalesce(by_name.guess, by_type.guess) AS guess
FROM decided LEFT JOIN by_name ON name = lower(column_name) LEFT JOIN by_type USING (data_type)
WHERE approved_on >= DATE '2024-01-01'
"""
