"""Brute-force DuckDB reference queries for the risk reports."""

from itertools import combinations, product

from cloakroom.jobs.hospital_sql import (
    BUCKETED_AGE,
    BUCKETED_COST,
    ENCOUNTERS_WITH_OFFSETS,
    PATIENT_CODE,
    code_sql,
    bucket_sql,
    add_row_id_sql,
    day_offset_sql,
)
from cloakroom.jobs.risk import PATIENT_TABLES


def _profile_sql(table: str, normalize_zero_clause: str = "") -> str:
    return f"""
SELECT '{table}' AS table_name, name AS column_name,
       coalesce(sum(uses), 0)::BIGINT AS row_count,
       coalesce(sum(uses) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
       count(cell) AS distinct_count, count(cell) FILTER (uses = 1) AS single_count,
       coalesce(max(uses) FILTER (cell IS NOT NULL), 0) AS top_count
FROM pragma_table_info('{table}')
LEFT JOIN (SELECT name, cell, count(*) AS uses
           FROM (SELECT COLUMNS(*)::VARCHAR FROM (SELECT * {normalize_zero_clause} FROM {table}))
           UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
           GROUP BY ALL) USING (name)
GROUP BY name
"""


COLUMN_PROFILES = "UNION ALL".join(
    [
        _profile_sql("encounters", "REPLACE (cost_encounter + 0.0 AS cost_encounter)"),
        _profile_sql("lab_results", "REPLACE (result_value + 0.0 AS result_value)"),
        _profile_sql("claims"),
    ]
)

IDENTIFIER_COUNTS = "UNION ALL".join(
    f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, {column}::VARCHAR AS original_value,
       count(*) AS true_rows, (SELECT count(*) FROM {table}) AS table_rows
FROM {table} WHERE {column} IS NOT NULL GROUP BY {column}
"""
    for table in ("encounters", "lab_results", "claims")
    for column in ("patient_id", "encounter_id")
)

EXACT_CODE_COUNTS = "UNION ALL".join(f"""
SELECT '{column}' AS column_name, if(grouping(facility) = 1, 'all', 'facility') AS scope_name,
       facility, count(*) AS row_count, count(DISTINCT [{column}]) AS codes
FROM encounters GROUP BY ROLLUP (facility)
""" for column in ("patient_id", "encounter_id", "admission_date", "race"))

CLASS_SIZES = "UNION ALL".join(
    f"""
SELECT '{",".join(columns)}' AS column_set, class_size, count(*) AS class_count,
       sum(class_size)::BIGINT AS row_count
FROM (SELECT count(*) AS class_size
      FROM (SELECT facility, drg, {BUCKETED_AGE} AS age, {BUCKETED_COST} AS cost_encounter FROM encounters)
      GROUP BY {", ".join(columns)})
GROUP BY class_size
"""
    for size in range(1, 5)
    for columns in combinations(("facility", "drg", "age", "cost_encounter"), size)
)

DIAGNOSIS_DIVERSITY = f"""
SELECT facility, age, sum(n)::BIGINT AS row_count, count(*) AS distinct_drgs,
       first(drg ORDER BY n DESC, drg) AS top_drg, max(p) AS top_share,
       exp(-sum(p * ln(p))) AS effective_drgs
FROM (SELECT *, n / sum(n) OVER (PARTITION BY facility, age) AS p
      FROM (SELECT facility, {BUCKETED_AGE} AS age, drg, count(*) AS n
            FROM encounters WHERE drg IS NOT NULL GROUP BY ALL))
GROUP BY facility, age
"""

COST_CLOSENESS = f"""
WITH used AS (
    SELECT facility, {BUCKETED_AGE} AS age, {BUCKETED_COST} AS cost FROM encounters WHERE isfinite(cost_encounter)),
overall AS (SELECT DISTINCT cost AS edge, cume_dist() OVER (ORDER BY cost) AS share FROM used),
gaps AS (
    SELECT facility, age, count(*) AS row_count, abs(avg((cost <= edge)::INTEGER) - share) AS gap
    FROM (SELECT *, unnest((SELECT list(overall) FROM overall), recursive := true) FROM used)
    GROUP BY facility, age, edge, share)
SELECT facility, age, row_count, sum(gap) / greatest(count(*) - 1, 1) AS distance
FROM gaps GROUP BY ALL
"""

DISCHARGE_GUESSES = f"""
WITH used AS (
    SELECT [facility] AS site, shift, last_updated_date - discharge_date AS true_lag,
           last_updated_date - (discharge_date + shift) AS lag
    FROM {ENCOUNTERS_WITH_OFFSETS} WHERE lag IS NOT NULL),
usual AS (
    SELECT site, first(guess ORDER BY votes DESC, guess)::INTEGER AS usual_lag
    FROM (SELECT site, guess, count(*) AS votes
          FROM (SELECT site, unnest(range(lag - 15, lag + 16)) AS guess FROM used) GROUP BY ALL)
    GROUP BY site)
SELECT site[1] AS facility, count(*) AS row_count, usual_lag,
       count(*) FILTER (true_lag = usual_lag) AS exact_guesses,
       count(*) FILTER (abs(true_lag - usual_lag) <= 1) AS close_guesses,
       count(*) FILTER (shift = 0) AS unmoved_rows
FROM used JOIN usual USING (site)
GROUP BY site, usual_lag
"""

_ASCII_UPPER = "'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'"

LEAKING_TOKENS = "UNION ALL".join(f"""
SELECT result_id, '{column}' AS column_name, token, count(*) AS mention_count,
       token IS NOT DISTINCT FROM translate({column}::VARCHAR, {_ASCII_UPPER}) AS is_own
FROM (SELECT result_id, {column}, upper(unnest(regexp_extract_all(remarks, '[A-Za-z0-9]+'))) AS token
      FROM (SELECT DISTINCT result_id, {column}, remarks FROM lab_results))
WHERE token IN (SELECT translate({column}::VARCHAR, {_ASCII_UPPER}) FROM lab_results)
GROUP BY result_id, token, {column}
""" for column in ("patient_id", "encounter_id"))

GUESSING_GAINS = "UNION ALL".join(
    f"""
SELECT '{published}' AS published_column, '{protected}' AS protected_column, *,
       (informed_hits - blind_hits) / nullif(row_count - blind_hits, 0) AS gain
FROM (SELECT (SELECT count({protected}) FROM encounters) AS row_count,
             (SELECT coalesce(max(n), 0)
              FROM (SELECT count({protected}) AS n FROM encounters GROUP BY {protected})) AS blind_hits,
             (SELECT coalesce(sum(best), 0)::BIGINT
              FROM (SELECT max(n) AS best
                    FROM (SELECT {published}, count({protected}) AS n
                          FROM encounters GROUP BY {published}, {protected})
                    GROUP BY {published})) AS informed_hits)
"""
    for published, protected in product(
        ("facility", "last_updated_date", "drg"),
        ("patient_id", "admission_date", "discharge_date", "race", "age"),
    )
)

LINKAGE_CANDIDATES = f"""
SELECT record_id, count(row_id) AS candidate_rows,
       if(count(row_id) = 1, min(row_id), NULL) AS only_row_id
FROM outside_records o
LEFT JOIN {ENCOUNTERS_WITH_OFFSETS} e
  ON e.facility = o.facility AND {bucket_sql("e.age", 5)} = {bucket_sql("o.age", 5)}
 AND admission_date + shift BETWEEN visit_date - 15 AND visit_date + 15
GROUP BY record_id
"""

CODE_BOUNDS = f"""
WITH codes AS (
    SELECT patient_id, {PATIENT_CODE} AS patient_code, confirmed_patient_id AS known_id
    FROM (SELECT DISTINCT patient_id FROM encounters)
    LEFT JOIN (SELECT DISTINCT confirmed_patient_id FROM outside_records)
      ON confirmed_patient_id = patient_id),
bounded AS (
    SELECT patient_code, known_id IS NOT NULL AS is_known,
           max(known_id) OVER (ORDER BY patient_code) AS lower_id,
           min(known_id) OVER (ORDER BY patient_code DESC) AS upper_id
    FROM codes WHERE patient_id IS NOT NULL)
SELECT *, count(*) FILTER (NOT is_known) OVER (PARTITION BY lower_id, upper_id) AS hidden_among
FROM bounded
"""

IDENTICAL_HISTORIES = f"""
WITH histories AS (
    SELECT patient_id, {PATIENT_CODE} AS patient_code, sum(n)::BIGINT AS row_count,
           count(*) AS facility_count, list([facility, n] ORDER BY facility) AS history
    FROM (SELECT patient_id, facility, count(*) AS n FROM encounters GROUP BY ALL)
    GROUP BY patient_id)
SELECT patient_code, row_count, facility_count,
       count(*) OVER (PARTITION BY row_count) AS same_count_patients,
       count(*) OVER (PARTITION BY history) AS same_history_patients
FROM histories WHERE patient_id IS NOT NULL
"""


def _normalized_cells_sql(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, name AS column_name,
       translate(trim(cell, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
           AS cell
FROM (UNPIVOT (SELECT if(typeof(COLUMNS(*)) IN ('VARCHAR', 'INTEGER', 'BIGINT'),
                         COLUMNS(*)::VARCHAR, NULL) FROM {table})
      ON COLUMNS(*) INTO NAME name VALUE cell)
"""


IDENTIFIER_COPIES = f"""
WITH cells AS (
    SELECT *, table_name || '.' || column_name AS name, count(*) AS uses
    FROM ({"UNION ALL".join(map(_normalized_cells_sql, PATIENT_TABLES))})
    WHERE cell <> '' GROUP BY ALL),
sizes AS (SELECT name, count(*) AS distinct_values FROM cells GROUP BY name)
SELECT i.name AS identifier_name, c.table_name, c.column_name, distinct_values,
       count(*) AS shared_values, sum(c.uses)::BIGINT AS exposed_rows,
       count(*) / distinct_values AS containment
FROM cells c JOIN sizes USING (name) JOIN cells i ON i.cell = c.cell AND i.name <> c.name
WHERE i.name IN ('patients.patient_id', 'patients.record_no', 'patients.full_name',
                 'encounters.encounter_id', 'claims.account_no')
GROUP BY i.name, c.table_name, c.column_name, distinct_values
"""

NARROWED_ORDER_DATES = f"""
WITH coded AS (
    SELECT *, {code_sql("specimen_tag")} AS specimen_code
    FROM {add_row_id_sql("lab_results", "result_id")}),
released AS (
    SELECT specimen_code, seed - 41 AS release_no, order_date + {day_offset_sql("row_id", "seed")} AS day
    FROM coded, (VALUES (42), (43), (44)) AS seeds (seed)
    WHERE specimen_tag IS NOT NULL AND order_date IS NOT NULL)
SELECT specimen_code, release_count, count(*) AS sighting_count,
       max(day) - 15 AS earliest_date, min(day) + 15 AS latest_date,
       greatest(min(day) - max(day) + 31, 0)::INTEGER AS candidate_days
FROM released JOIN (VALUES (1), (2), (3)) AS counts (release_count) ON release_no <= release_count
GROUP BY specimen_code, release_count
"""
