"""DuckDB SQL reference queries for the suppression and generalization jobs."""

from cloakroom.jobs.hospital_sql import (
    BUCKETED_AGE,
    ENCOUNTER_CODE,
    PATIENT_CODE,
    bucket_sql,
)

SMALL_CLASSES_SUPPRESSED = f"""
SELECT {PATIENT_CODE} AS patient_id, {ENCOUNTER_CODE} AS encounter_id,
       if(suppressed, NULL, facility) AS facility, if(suppressed, NULL, drg) AS drg,
       if(suppressed, NULL, {BUCKETED_AGE}) AS age, suppressed
FROM (SELECT *,
             count(DISTINCT patient_id) OVER (PARTITION BY facility, drg, {BUCKETED_AGE}) < 5 AS suppressed
      FROM encounters)
"""

PATIENT_COUNTS_WITH_SUBTOTALS = f"""
SELECT (3 - grouping(district) - grouping(drg) - grouping(age))::INTEGER AS level_no,
       district, drg, age,
       if(count(DISTINCT patient_id) < 5, NULL, count(DISTINCT patient_id)) AS patient_count,
       count(DISTINCT patient_id) < 5 AS suppressed
FROM (SELECT district, drg, {BUCKETED_AGE} AS age, patient_id
      FROM encounters LEFT JOIN facilities USING (facility))
GROUP BY ROLLUP (district, drg, age)
HAVING count(*) > 0
"""

UNPROTECTED_STAY_COUNTS = """
SELECT district, drg, grouping(district) = 1 AS all_districts, grouping(drg) = 1 AS all_drgs,
       count(*) AS stay_count
FROM encounters LEFT JOIN facilities USING (facility)
GROUP BY CUBE (district, drg)
HAVING count(*) > 0
"""

WIDTH_SEARCH_STEPS = f"""
WITH RECURSIVE widths AS (
    SELECT 5::BIGINT << a AS age_width, 1000::BIGINT << unnest(range(13 - a)) AS cost_width
    FROM range(13) AS doublings (a)),
classes AS (
    SELECT age_width, cost_width, count(e.one) AS size
    FROM widths LEFT JOIN (SELECT *, 1 AS one FROM encounters) e ON true
    GROUP BY age_width, cost_width, facility,
             {bucket_sql("age", "age_width")}, {bucket_sql("cost_encounter", "cost_width")}),
exposure AS MATERIALIZED (
    SELECT age_width, cost_width, sum(if(size < 5, size, 0))::BIGINT AS exposed_rows,
           20 * exposed_rows <= sum(size) AS goal_met
    FROM classes GROUP BY age_width, cost_width),
steps AS (
    SELECT 0 AS step_no, * FROM exposure WHERE age_width = 5 AND cost_width = 1000
    UNION ALL
    (SELECT s.step_no + 1, x.*
     FROM steps s JOIN exposure x
       ON (x.age_width = 2 * s.age_width AND x.cost_width = s.cost_width)
       OR (x.age_width = s.age_width AND x.cost_width = 2 * s.cost_width)
     WHERE NOT s.goal_met
     ORDER BY x.exposed_rows, x.cost_width LIMIT 1))
SELECT * FROM steps
"""


def _assign_levels_sql(level: int) -> str:
    if level < 0:
        return "(SELECT *, NULL::INTEGER AS level_no FROM encounters)"
    buckets = f"{bucket_sql('age', 5 << level)}, {bucket_sql('cost_encounter', 1000 << level)}"
    class_size = f"count(*) OVER (PARTITION BY level_no, facility, {buckets})"
    return f"""(
SELECT * REPLACE (coalesce(level_no, if({class_size} >= 5, {level}, NULL)) AS level_no)
FROM {_assign_levels_sql(level - 1)})
"""


GENERALIZED_ROWS = f"""
SELECT facility, drg, level_no, {bucket_sql("age", "(5 << level_no)")} AS age,
       {bucket_sql("cost_encounter", "(1000 << level_no)")} AS cost_encounter
FROM {_assign_levels_sql(5)}
"""


def _clip_sql(column: str) -> str:
    low, high = (
        f"""(SELECT {agg_func}({column}) FROM stays
             WHERE patient_id IS NOT NULL AND isfinite({column}::DOUBLE)
             GROUP BY patient_id ORDER BY 1 {direction} LIMIT 1 OFFSET 4)"""
        for agg_func, direction in (("min", "ASC"), ("max", "DESC"))
    )
    clipped = f"CASE WHEN {column} < {low} THEN {low} WHEN {column} > {high} THEN {high} ELSE {column} END"
    return f"if({low} <= {high}, if(isnan({column}::DOUBLE), {column}, {clipped}), NULL) AS {column}"


CLIPPED_STAYS = f"""
WITH stays AS (SELECT * REPLACE (if(age BETWEEN 0 AND 110, age, NULL) AS age) FROM encounters)
SELECT facility, drg, {_clip_sql("age")}, {_clip_sql("cost_encounter")} FROM stays
"""

REDACTED_REMARKS = """
WITH split AS (
    SELECT DISTINCT result_id, regexp_extract_all(remarks, '[A-Za-z0-9]+|[^A-Za-z0-9]+') AS pieces
    FROM lab_results),
pieces AS (
    SELECT result_id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place FROM split),
redacted AS (
    SELECT result_id, string_agg(CASE
               WHEN NOT regexp_full_match(piece, '[A-Za-z0-9]+') THEN piece
               WHEN piece IN (SELECT patient_id::VARCHAR FROM lab_results) THEN '[patient_id]'
               WHEN upper(piece) IN (SELECT upper(encounter_id) FROM lab_results
                                     WHERE regexp_full_match(encounter_id, '[A-Za-z0-9]+'))
               THEN '[encounter_id]'
               ELSE piece END, '' ORDER BY place) AS clean
    FROM pieces
    GROUP BY result_id)
SELECT result_id, test_code, coalesce(clean, remarks) AS remarks
FROM lab_results LEFT JOIN redacted USING (result_id)
"""
