"""Brute-force DuckDB reference queries for the data utility reports."""

from itertools import product

from cloakroom.jobs.hospital_sql import (
    BUCKETED_COST,
    ENCOUNTERS_WITH_OFFSETS,
    bucket_sql,
)
from cloakroom.jobs.releases_sql import REPEATABLE_ENCOUNTERS

_RULES = {
    "patient_id": "mask",
    "encounter_id": "mask",
    "facility": "none",
    "admission_date": "shift",
    "discharge_date": "shift",
    "last_updated_date": "none",
    "drg": "none",
    "race": "remove",
    "age": "bucket",
    "cost_encounter": "bucket",
}

RELEASE_DATASHEET = f"WITH released AS MATERIALIZED ({REPEATABLE_ENCOUNTERS})" + "UNION ALL".join(
    f"""
SELECT '{column}' AS column_name, '{rule}' AS rule_name,
       (SELECT count(*) - count({column}) FROM encounters) AS nulls_before,
       (SELECT count(*) - count({column}) FROM released) AS nulls_after,
       (SELECT count(DISTINCT {column}) FROM encounters) AS distinct_before,
       (SELECT count(DISTINCT {column}) FROM released) AS distinct_after
""" for column, rule in _RULES.items()
)

WIDTH_TRADEOFFS = "UNION ALL".join(f"""
SELECT {age_width} AS age_width, {cost_width} AS cost_width,
       count(*) AS class_count, count(*) FILTER (size = 1) AS unique_rows,
       (SELECT avg(abs({bucket_sql("age", age_width)} - age)) FROM encounters) AS age_error,
       (SELECT avg(abs({bucket_sql("cost_encounter", cost_width)} - cost_encounter))
        FROM encounters WHERE isfinite(cost_encounter)) AS cost_error
FROM (SELECT count(*) AS size FROM encounters
      GROUP BY facility, {bucket_sql("age", age_width)}, {bucket_sql("cost_encounter", cost_width)})
""" for age_width, cost_width in product((1, 5, 10, 20), (100, 500, 1000, 5000)))

RANGE_TRADEOFFS = """
WITH gaps AS (
    SELECT admission_date - lag(admission_date) OVER (
               PARTITION BY patient_id ORDER BY admission_date) AS gap
    FROM (SELECT DISTINCT patient_id, admission_date FROM encounters
          WHERE patient_id IS NOT NULL AND admission_date IS NOT NULL)),
offsets AS (
    SELECT r, days, if(abs(days) = r, 0.25, 0.5)::DOUBLE / r AS chance
    FROM (SELECT r, unnest(range(-r, r + 1)) AS days
          FROM unnest([3, 7, 15, 30, 90]) AS ranges (r))),
leads AS (
    SELECT r, earlier.days - later.days AS lead, sum(earlier.chance * later.chance) AS chance
    FROM offsets earlier JOIN offsets later USING (r) GROUP BY ALL)
SELECT r AS range_days, (SELECT count(gap) FROM gaps) AS pair_count,
       (SELECT count(*) FROM gaps WHERE gap < 2 * r) AS pairs_at_risk,
       sum(chance * (SELECT count(*) FROM gaps WHERE gap < lead)) AS expected_reversed
FROM leads GROUP BY r
"""

COST_SUMMARIES = f"""
SELECT drg, count(*) AS row_count, avg(cost_encounter) AS raw_mean, avg({BUCKETED_COST}) AS released_mean,
       list_sort(list(cost_encounter))[(count(*) + 1) // 2] AS raw_median,
       list_sort(list({BUCKETED_COST}))[(count(*) + 1) // 2] AS released_median,
       count(*) FILTER (cost_encounter <> 0 AND {BUCKETED_COST} = 0) AS zeroed_rows
FROM encounters WHERE isfinite(cost_encounter) GROUP BY drg
"""

DAILY_CENSUS = f"""
WITH nights AS (
    SELECT facility, shift,
           admission_date + unnest(range(discharge_date - admission_date))::INTEGER AS night
    FROM {ENCOUNTERS_WITH_OFFSETS})
SELECT facility, census_date,
       count(*) FILTER (is_raw) AS raw_count, count(*) FILTER (NOT is_raw) AS released_count
FROM (SELECT facility, night AS census_date, true AS is_raw FROM nights
      UNION ALL SELECT facility, night + shift, false FROM nights)
GROUP BY ALL
"""

READMISSIONS = f"""
WITH kept AS MATERIALIZED (
    SELECT * FROM {ENCOUNTERS_WITH_OFFSETS}
    WHERE patient_id IS NOT NULL AND encounter_id IS NOT NULL
      AND admission_date IS NOT NULL AND discharge_date IS NOT NULL),
flags AS (
    SELECT a.facility,
           bool_or(b.admission_date - a.discharge_date BETWEEN 1 AND 30) AS raw,
           bool_or(b.admission_date - a.discharge_date + b.shift - a.shift BETWEEN 1 AND 30)
               AS released
    FROM kept a LEFT JOIN kept b ON a.patient_id = b.patient_id AND a.encounter_id <> b.encounter_id
    GROUP BY a.row_id, a.facility)
SELECT facility, count(*) AS row_count, count(*) FILTER (raw) AS raw_readmitted,
       count(*) FILTER (released) AS released_readmitted,
       count(*) FILTER (raw AND released) AS both_readmitted
FROM flags GROUP BY facility
"""
