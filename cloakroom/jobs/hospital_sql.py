"""Reference DuckDB SQL for the de-identification rules. Uses global windows; not built to scale."""


def code_sql(expr: str, partition_clause: str = "") -> str:
    return f"dense_rank() OVER ({partition_clause} ORDER BY {expr} NULLS FIRST)"


def bucket_sql(expr: str, width: int | str) -> str:
    """Return SQL that buckets a number. Adding 0.0 normalizes negative zero."""
    return f"(round({expr}::DOUBLE / {width}) * {width} + 0.0)"


def bucket_decimal_sql(expr: str, width: int, scale: int) -> str:
    """Return SQL that buckets a decimal using integer arithmetic on its unscaled value."""
    unscaled_value = f"replace(abs({expr})::VARCHAR, '.', '')::HUGEINT"
    unscaled_width = width * 10**scale
    bucket_index = (
        f"((2 * {unscaled_value} + {unscaled_width}) // {2 * unscaled_width})"
    )
    return f"(sign({expr}) * {bucket_index} * {width})::DECIMAL(38, {scale})"


def uniform_sql(key: str, seed: str = "42") -> str:
    digest = f"sha256({seed} || ':' || coalesce({key}::VARCHAR, ''))"
    return f"(('0x' || substr({digest}, 1, 13))::BIGINT / 4503599627370496::DOUBLE)"


def day_offset_sql(key: str, seed: str = "42") -> str:
    return f"round({uniform_sql(key, seed)} * 30 - 15)::INTEGER"


def mapping_sql(table: str, columns: list[str]) -> str:
    """Return SQL that builds the mapping for ``columns``. The table must have a ``row_id``."""
    return "\nUNION ALL\n".join(
        f"SELECT row_id, '{name}' AS column_name, {name}::VARCHAR AS original_value,"
        f" ({code_sql(name)})::VARCHAR AS de_id_value FROM {table}"
        for name in columns
    )


def add_row_id_sql(table: str, *order_by: str) -> str:
    sort_keys = ", ".join(f"{key} NULLS FIRST" for key in order_by)
    return (
        f"(SELECT row_number() OVER (ORDER BY {sort_keys}) AS row_id, * FROM {table})"
    )


BUCKETED_AGE = bucket_sql("age", 5)
BUCKETED_COST = bucket_sql("cost_encounter", 1000)
PATIENT_CODE = code_sql("patient_id")
ENCOUNTER_CODE = code_sql("encounter_id")

ENCOUNTER_COLUMNS = (
    "patient_id, encounter_id, facility, admission_date, discharge_date, last_updated_date,"
    " drg, race, age, cost_encounter"
)
NUMBERED_ENCOUNTERS = add_row_id_sql(
    "encounters",
    *ENCOUNTER_COLUMNS.split(", ")[:-1],
    "NOT isnan(cost_encounter)",
    "cost_encounter",
)
ENCOUNTERS_WITH_OFFSETS = (
    f"(SELECT *, {day_offset_sql('row_id')} AS shift FROM {NUMBERED_ENCOUNTERS})"
)
NUMBERED_CLAIMS = add_row_id_sql("claims", "claim_id")


def unshifted_release_sql(table: str, partition_clause: str = "") -> str:
    """Return SQL that applies the standard rules to encounters, without date shifts or row IDs."""
    return f"""
SELECT {code_sql("patient_id", partition_clause)} AS patient_id,
       {code_sql("encounter_id", partition_clause)} AS encounter_id,
       facility, admission_date, discharge_date, last_updated_date, drg,
       NULL::BIGINT AS race, {BUCKETED_AGE} AS age, {BUCKETED_COST} AS cost_encounter
FROM {table}
"""
