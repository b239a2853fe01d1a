"""DuckDB SQL reference queries for config validation and batch run results."""

from cloakroom.jobs.hospital import RAW_TABLES

_CONFIGS = r"""(
SELECT config_name, table_name_input,
       coalesce(table_name_output, table_name_input || '_deid') AS output_name,
       coalesce(table_name_output_mapping, table_name_input || '_deid_mapping') AS mapping_name,
       [table_name_input, output_name, mapping_name] AS table_names,
       [regexp_replace(lower(n), '^spark_catalog\.', '') FOR n IN table_names] AS plain_names,
       [n FOR n IN coalesce(columns_masked_but_relative, []) IF n <> ''] AS mask_names,
       [n FOR n IN coalesce(columns_dates_moved_in_tandem, []) IF n <> ''] AS shift_names,
       [n FOR n IN coalesce(columns_removed, []) IF n <> ''] AS remove_names,
       coalesce(columns_bucketed, []) AS pairs,
       [coalesce(pairs[i], '') FOR i IN range(1, len(pairs) + 1, 2)] AS bucket_names,
       [coalesce(pairs[i], '') FOR i IN range(2, len(pairs) + 1, 2)] AS widths,
       [n FOR n IN mask_names || shift_names || remove_names || bucket_names IF n <> ''] AS named,
       len(coalesce(scale_date_movement, [])) AS bounds
FROM deid_configs)
"""

FIRST_CONFIG_ERRORS = f"""
SELECT config_name, output_name, mapping_name,
       CASE WHEN table_name_input IS NULL THEN 'INPUT_REQUIRED'
            WHEN list_bool_or([len(string_split(n, '.')) NOT IN (2, 3) FOR n IN table_names])
                THEN 'TABLE_NAME'
            WHEN bounds NOT IN (0, 2) THEN 'RANGE_LENGTH'
            WHEN len(pairs) % 2 = 1 THEN 'BUCKET_PAIRS'
            WHEN list_bool_or([NOT regexp_full_match(w, '[+-]?[0-9]+')
                               OR coalesce(try_cast(w AS BIGINT), 0) = 0 FOR w IN widths])
                THEN 'BUCKET_WIDTH'
            WHEN len(list_distinct(named)) < len(named) THEN 'DUPLICATE_COLUMN'
            WHEN len(list_distinct(plain_names)) < 3 THEN 'TABLE_CLASH'
            ELSE 'OK' END AS error_code
FROM {_CONFIGS}
"""

_INPUT_COLUMNS = " UNION ALL ".join(
    f"SELECT 'raw.{table}' AS input, name AS column_name, cid + 1 AS column_position, type"
    f" FROM pragma_table_info('{table}')"
    for table in RAW_TABLES
)

_LISTED_COLUMNS = " UNION ".join(
    f"SELECT config_name, input, '{rule}' AS rule_name, unnest({rule}_names) AS column_name"
    " FROM found"
    for rule in ("mask", "shift", "remove", "bucket")
)

COLUMN_VALIDATION_RESULTS = f"""
WITH inputs AS ({_INPUT_COLUMNS}),
found AS (
    SELECT *, plain_names[1] AS input FROM {_CONFIGS}
    WHERE plain_names[1] IN (SELECT input FROM inputs)),
listed AS ({_LISTED_COLUMNS})
SELECT config_name, rule_name, column_name, column_position,
       CASE WHEN type IS NULL THEN 'UNKNOWN_COLUMN'
            WHEN rule_name = 'shift' AND NOT regexp_full_match(type, 'DATE|TIMESTAMP[A-Z ]*')
                THEN 'SHIFT_TYPE'
            WHEN rule_name = 'bucket'
                 AND NOT regexp_full_match(type, 'BIGINT|INTEGER|FLOAT|DOUBLE|DECIMAL[(0-9,)]*')
                THEN 'BUCKET_TYPE'
            WHEN rule_name = 'mask' AND (type LIKE 'STRUCT%' OR type LIKE '%[]') THEN 'MASK_TYPE'
            ELSE 'OK' END AS verdict
FROM listed LEFT JOIN inputs USING (input, column_name)
UNION ALL
SELECT config_name, 'none', column_name, column_position, 'OK'
FROM found JOIN inputs USING (input)
WHERE NOT list_contains(named, column_name)
UNION ALL
SELECT config_name, 'none', '', NULL, 'INPUT_NOT_FOUND'
FROM deid_configs ANTI JOIN found USING (config_name)
"""

_COLUMN_SIZES = " UNION ALL ".join(
    f"""SELECT 'raw.{table}' AS input, (SELECT count(*) FROM {table}) AS cells, *
        FROM (UNPIVOT (SELECT count(DISTINCT [COLUMNS(*)]) FROM {table})
              ON COLUMNS(*) INTO NAME column_name VALUE codes)"""
    for table in RAW_TABLES
)

BATCH_OUTCOMES = f"""
WITH verdicts AS ({COLUMN_VALIDATION_RESULTS}),
sizes AS ({_COLUMN_SIZES}),
sound AS (
    SELECT config_name FROM ({FIRST_CONFIG_ERRORS}) WHERE error_code = 'OK'
    EXCEPT SELECT config_name FROM verdicts WHERE verdict <> 'OK'),
written AS (
    SELECT config_name, 'written' AS status, max(cells) AS output_rows,
           sum(cells) FILTER (rule_name = 'mask') AS mapping_rows,
           sum(codes) FILTER (rule_name = 'mask') AS code_count
    FROM sound
    JOIN (SELECT config_name, plain_names[1] AS input FROM {_CONFIGS}) USING (config_name)
    JOIN verdicts USING (config_name)
    JOIN sizes USING (input, column_name)
    GROUP BY config_name)
SELECT config_name, coalesce(status, 'rejected') AS status,
       coalesce(output_rows, 0) AS output_rows, coalesce(mapping_rows, 0)::BIGINT AS mapping_rows,
       coalesce(code_count, 0)::BIGINT AS code_count
FROM deid_configs LEFT JOIN written USING (config_name)
"""
