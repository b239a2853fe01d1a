"""Schema, defaults and validation for config tables.

Defaults and value checks are Spark SQL expressions, so the same definitions apply to a single
job's config and to a bulk review of submitted configs.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegralType,
    LongType,
    NullType,
    StringType,
    StructField,
    StructType,
)

from cloakroom.errors import DeidConfigError, Fault
from cloakroom.functions.names import quoted
from cloakroom.plans.spec import DeidSpec, Rule
from cloakroom.sources.tables import literal_table, read_table, table_exists

# Config table field names, and the suffixes of the default output and mapping table names.
INPUT = "table_name_input"
OUTPUT = "table_name_output"
MAPPING = "table_name_output_mapping"
MASKED = "columns_masked_but_relative"
SHIFTED = "columns_dates_moved_in_tandem"
SHIFT_RANGE = "scale_date_movement"
REMOVED = "columns_removed"
BUCKETED = "columns_bucketed"
OUTPUT_SUFFIX = "_deid"
MAPPING_SUFFIX = "_deid_mapping"

CONFIG_SCHEMA = (
    StructType()
    .add(INPUT, StringType())
    .add(OUTPUT, StringType())
    .add(MAPPING, StringType())
    .add(MASKED, ArrayType(StringType()))
    .add(SHIFTED, ArrayType(StringType()))
    .add(SHIFT_RANGE, ArrayType(LongType()))
    .add(REMOVED, ArrayType(StringType()))
    .add(BUCKETED, ArrayType(StringType()))
)

# Maps each rule to the resolved config column that lists its target columns.
RULE_LISTS = {
    Rule.MASK: "masked",
    Rule.SHIFT: "shifted",
    Rule.REMOVE: "removed",
    Rule.BUCKET: "bucketed",
}

_TABLE_FIELDS = {"input_name": INPUT, "output_name": OUTPUT, "mapping_name": MAPPING}
_NAME_PARTS = (2, 3)
_NAME_FORM = "database.table or catalog.database.table"

# SQL for each column of a resolved config. A width that is not a non-zero integer becomes null.
_RESOLVED_COLUMNS = {
    "input_name": INPUT,
    "output_name": f"coalesce({OUTPUT}, {INPUT} || '{OUTPUT_SUFFIX}')",
    "mapping_name": f"coalesce({MAPPING}, {INPUT} || '{MAPPING_SUFFIX}')",
    "masked": f"filter({MASKED}, name -> name != '')",
    "shifted": f"filter({SHIFTED}, name -> name != '')",
    "removed": f"filter({REMOVED}, name -> name != '')",
    "bounds": SHIFT_RANGE,
    "bucketed": f"transform(filter({BUCKETED}, (_, n) -> n % 2 = 0), name -> coalesce(name, ''))",
    "widths": rf"""transform(
        filter({BUCKETED}, (_, n) -> n % 2 = 1),
        text -> if(text RLIKE r'\A[+-]?0*[1-9][0-9]*\z', try_cast(text AS BIGINT), NULL))""",
}


@dataclass(frozen=True)
class JobConfig:
    """The input table, target tables and rules of a de-identification job."""

    input_name: str
    output_name: str
    mapping_name: str
    spec: DeidSpec

    @classmethod
    def from_resolved(cls, row: Row) -> "JobConfig":
        """Build a job from a ``resolve_configs`` row, raising ``DeidConfigError`` if invalid."""
        if row.fault:
            raise DeidConfigError(Fault(row.fault.code), row.fault.detail)
        spec = DeidSpec(
            masked=tuple(row.masked),
            shifted=tuple(row.shifted),
            shift_range=_get_bounds(row.bounds),
            removed=tuple(row.removed),
            bucketed=dict(zip(row.bucketed, row.widths, strict=True)),
        )
        return cls(row.input_name, row.output_name, row.mapping_name, spec)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the one-row config table that describes this job."""
        spec = self.spec
        buckets = [
            item for name, width in spec.bucketed.items() for item in (name, str(width))
        ]
        arrays = map(
            list, (spec.masked, spec.shifted, spec.shift_range, spec.removed, buckets)
        )
        row = (self.input_name, self.output_name, self.mapping_name, *arrays)
        return literal_table(spark, [row], CONFIG_SCHEMA)


def read_config(spark: SparkSession, config_table: str) -> JobConfig:
    """Read a one-row config table, raising ``DeidConfigError`` on the first validation error."""
    if len(config_table.split(".")) not in _NAME_PARTS:
        raise DeidConfigError(
            Fault.CONFIG_NAME, f"{config_table!r} is not {_NAME_FORM}"
        )
    if not table_exists(spark, config_table):
        raise DeidConfigError(
            Fault.CONFIG_NOT_FOUND, f"there is no table {config_table!r}"
        )
    rows = resolve_configs(read_table(spark, config_table)).take(2)
    if len(rows) != 1:
        found = "several rows" if rows else "no row"
        raise DeidConfigError(
            Fault.CONFIG_ROWS, f"{config_table!r} has {found}; it needs one"
        )
    return JobConfig.from_resolved(rows[0])


def resolve_configs(configs_df: DataFrame, label_col: str | None = None) -> DataFrame:
    """Apply defaults to each config and find its first validation error, without table lookups.

    ``label_col`` is an optional extra column that identifies each config. The result contains it,
    ``input_name``, ``output_name``, ``mapping_name``, the ``RULE_LISTS`` columns, ``bounds``,
    ``widths`` and ``fault`` (a struct of ``code`` and ``detail``, or null if the values are valid).
    """
    label_cols = [label_col] if label_col else []
    _check_fields(configs_df.drop(*label_cols).schema)
    label_exprs = list(map(quoted, label_cols))
    return (
        configs_df.selectExpr(
            *label_exprs,
            *[_field_or_default_sql(configs_df, field) for field in CONFIG_SCHEMA],
        )
        .selectExpr(
            *label_exprs,
            *[f"{sql} AS {name}" for name, sql in _RESOLVED_COLUMNS.items()],
        )
        .selectExpr("*", f"{_first_error_sql()} AS fault")
    )


def canonical_input_name() -> Column:
    """Return a resolved config's input name, lowercased and without the current catalog prefix."""
    return F.expr(_canonical_name_sql("input_name"))


def _check_fields(schema: StructType) -> None:
    for name in schema.names:
        if name not in CONFIG_SCHEMA.names:
            detail = f"{name!r} is not one of {', '.join(CONFIG_SCHEMA.names)}"
            raise DeidConfigError(Fault.UNKNOWN_FIELD, detail)
    if INPUT not in schema.names:
        raise DeidConfigError(Fault.INPUT_REQUIRED, f"the config has no field {INPUT}")
    for field in schema:
        expected = CONFIG_SCHEMA[field.name].dataType
        if not _is_compatible_type(field.dataType, expected):
            actual = field.dataType.simpleString()
            detail = f"{field.name} must be {expected.simpleString()}, not {actual}"
            raise DeidConfigError(Fault.FIELD_TYPE, detail)


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    """Check a field's type, allowing SQL literals: any integer width, ``NULL`` and ``array()``."""
    if isinstance(actual, NullType):
        return True
    if isinstance(expected, ArrayType):
        return isinstance(actual, ArrayType) and _is_compatible_type(
            actual.elementType, expected.elementType
        )
    return isinstance(actual, IntegralType if expected == LongType() else StringType)


def _field_or_default_sql(configs_df: DataFrame, field: StructField) -> str:
    """Return SQL casting a field to its declared type, defaulting to null or an empty array."""
    value_sql = field.name if field.name in configs_df.columns else "NULL"
    if isinstance(field.dataType, ArrayType):
        value_sql = f"coalesce({value_sql}, array())"
    return f"CAST({value_sql} AS {field.dataType.simpleString()}) AS {field.name}"


def _get_bounds(raw_bounds: list[int | None]) -> tuple[int, int]:
    """Return the min and max of the non-null bounds, or (0, 0) if there are none."""
    bounds = [bound for bound in raw_bounds if bound is not None] or [0]
    return min(bounds), max(bounds)


def _canonical_name_sql(name: str) -> str:
    lowercased = f"lower({name})"
    prefix = "lower(current_catalog()) || '.'"
    unqualified = f"substr({lowercased}, length({prefix}) + 1)"
    return f"if(startswith({lowercased}, {prefix}), {unqualified}, {lowercased})"


def _duplicate_names_sql(names: str) -> str:
    return f"filter({names}, (name, n) -> name != '' AND array_position({names}, name) <= n)"


def _first_error_sql() -> str:
    """Return SQL for the ``code`` and ``detail`` of a resolved config's first validation error."""

    def error_when(
        code: Fault, condition: str, detail: str, invalid_values: str = "NULL"
    ) -> str:
        message_sql = f"concat_ws(' ', '{detail}', {invalid_values})"
        return f"WHEN {condition} THEN named_struct('code', '{code}', 'detail', {message_sql})"

    def error_when_any(code: Fault, invalid_values: str, detail: str) -> str:
        return error_when(code, f"size({invalid_values}) > 0", detail, invalid_values)

    def is_malformed_sql(name: str) -> str:
        return f"size(split({name}, '[.]')) NOT IN {_NAME_PARTS}"

    has_unpaired_bucket = "size(bucketed) != size(widths)"
    invalid_width_cols = "filter(bucketed, (_, n) -> get(widths, n) IS NULL)"
    duplicate_cols = _duplicate_names_sql(f"concat({', '.join(RULE_LISTS.values())})")
    duplicate_tables = _duplicate_names_sql(
        f"array({', '.join(map(_canonical_name_sql, _TABLE_FIELDS))})"
    )
    checks = [
        error_when(Fault.INPUT_REQUIRED, "input_name IS NULL", f"{INPUT} is null"),
        *[
            error_when(
                Fault.TABLE_NAME,
                is_malformed_sql(name),
                f"{field} must be {_NAME_FORM}",
            )
            for name, field in _TABLE_FIELDS.items()
        ],
        error_when(
            Fault.RANGE_LENGTH,
            "size(bounds) NOT IN (0, 2)",
            f"{SHIFT_RANGE} needs two bounds",
        ),
        error_when(
            Fault.BUCKET_PAIRS,
            has_unpaired_bucket,
            f"{BUCKETED} must alternate names and widths",
        ),
        error_when_any(
            Fault.BUCKET_WIDTH, invalid_width_cols, "no non-zero integer width for"
        ),
        error_when_any(
            Fault.DUPLICATE_COLUMN, duplicate_cols, "more than one rule for"
        ),
        error_when_any(
            Fault.TABLE_CLASH, duplicate_tables, "two table names stand for"
        ),
    ]
    return f"CASE {' '.join(checks)} END"
