"""Reference DuckDB SQL for validating and loading CSV exports."""

from cloakroom.jobs.hospital_sql import unshifted_release_sql

_COLUMN_TYPES = {
    "patient_id": "BIGINT",
    "encounter_id": "VARCHAR",
    "facility": "BIGINT",
    "admission_date": "DATE",
    "discharge_date": "DATE",
    "last_updated_date": "DATE",
    "drg": "BIGINT",
    "race": "VARCHAR",
    "age": "BIGINT",
    "cost_encounter": "DOUBLE",
}
_TYPE_PATTERNS = {
    "BIGINT": "-?[0-9]+",
    "DOUBLE": r"-?[0-9]+(\.[0-9]+)?",
    "DATE": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "VARCHAR": ".*",
}


def _matches_type_sql(expr: str, sql_type: str) -> str:
    matches_pattern = f"regexp_full_match({expr}, '{_TYPE_PATTERNS[sql_type]}')"
    return f"({matches_pattern} AND try_cast({expr} AS {sql_type}) IS NOT NULL)"


def _field_sql(name: str) -> str:
    return f"fields[list_position(header, '{name}')]"


_SPLIT_LINES = """(
SELECT *, first(fields) OVER in_file AS header, row_number() OVER in_file > 1 AS is_later
FROM (
    SELECT *, list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
    FROM encounter_csv_lines)
WINDOW in_file AS (PARTITION BY file_name ORDER BY line_no))
"""

_ALL_FIELDS_VALID = " AND ".join(
    f"({_field_sql(name)} = '' OR {_matches_type_sql(_field_sql(name), sql_type)})"
    for name, sql_type in _COLUMN_TYPES.items()
)

_VALIDATED_LINES = f"""(
SELECT *, list_sort(header) = {sorted(_COLUMN_TYPES)} AS header_ok,
       coalesce(is_later AND header_ok AND len(fields) = 10 AND {_ALL_FIELDS_VALID}, false) AS is_good,
       is_later AND NOT is_good AND line_text <> '' AS is_bad
FROM {_SPLIT_LINES})
"""

FILE_CHECKS = f"""
SELECT file_name, header_ok,
       count(*) FILTER (is_good) AS good_lines, count(*) FILTER (is_bad) AS bad_lines,
       min(line_no) FILTER (is_bad) AS first_bad_line,
       header_ok AND NOT bool_or(is_bad) AS loads_cleanly
FROM {_VALIDATED_LINES}
GROUP BY file_name, header_ok
"""

VALID_LINES = f"""
SELECT file_name,
       {", ".join(f"try_cast(nullif({_field_sql(n)}, '') AS {t}) AS {n}" for n, t in _COLUMN_TYPES.items())}
FROM {_VALIDATED_LINES}
WHERE is_good
"""

UNSHIFTED_VALID_LINES = unshifted_release_sql(f"({VALID_LINES})")

INFERRED_TYPES = f"""
WITH cells AS (
    SELECT file_name, unnest(range(1, len(header) + 1)) AS place, unnest(header) AS column_name,
           unnest(fields) AS field, is_later
    FROM {_SPLIT_LINES}
    WHERE len(fields) = len(header))
SELECT file_name, place::INTEGER AS column_position, column_name,
       CASE WHEN bool_and({_matches_type_sql("field", "BIGINT")}) FILTER (is_value) THEN 'bigint'
            WHEN bool_and({_matches_type_sql("field", "DOUBLE")}) FILTER (is_value) THEN 'double'
            WHEN bool_and({_matches_type_sql("field", "DATE")}) FILTER (is_value) THEN 'date'
            ELSE 'string' END AS inferred_type,
       count(*) FILTER (is_value) AS filled_values
FROM (SELECT *, is_later AND field <> '' AS is_value FROM cells)
GROUP BY file_name, place, column_name
"""
