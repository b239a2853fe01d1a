"""Define and validate the de-identification rule for each column of a table."""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from enum import StrEnum

from pyspark.sql.types import (
    ArrayType,
    CalendarIntervalType,
    DataType,
    MapType,
    NumericType,
    StructType,
    VariantType,
)

from cloakroom.errors import DeidConfigError, Fault
from cloakroom.functions.dates import TEMPORAL_TYPES, max_shift_days
from cloakroom.functions.names import ROW_ID

UNRANKED_TYPES = (ArrayType, StructType, MapType, VariantType, CalendarIntervalType)


class Rule(StrEnum):
    MASK = "mask"
    SHIFT = "shift"
    REMOVE = "remove"
    BUCKET = "bucket"
    NONE = "none"


def get_type_error(rule: Rule, data_type: DataType) -> Fault | None:
    """Return the error code if ``rule`` does not support ``data_type``, otherwise None."""
    if rule is Rule.SHIFT and not isinstance(data_type, TEMPORAL_TYPES):
        return Fault.SHIFT_TYPE
    if rule is Rule.BUCKET and not isinstance(data_type, NumericType):
        return Fault.BUCKET_TYPE
    if rule is Rule.MASK and isinstance(data_type, UNRANKED_TYPES):
        return Fault.MASK_TYPE
    return None


@dataclass(frozen=True)
class DeidSpec:
    """The de-identification rules for a table.

    Each top-level column has at most one rule, matched by exact name. Unlisted columns pass
    through unchanged.

    Attributes:
        masked: Columns whose values are replaced with codes.
        shifted: Temporal columns that are shifted by the same random number of days per row.
        shift_range: The bounds of the shift in days, in either order.
        removed: Columns whose values are replaced with null.
        bucketed: The bucket width for each numeric column to round. The width's sign is ignored.
    """

    masked: Sequence[str] = ()
    shifted: Sequence[str] = ()
    shift_range: tuple[int, int] = (0, 0)
    removed: Sequence[str] = ()
    bucketed: Mapping[str, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if any(
            isinstance(names, str)
            for names in (self.masked, self.shifted, self.removed)
        ):
            raise DeidConfigError(
                Fault.FIELD_TYPE, "columns must be given as a list of names"
            )
        if len(self.shift_range) != 2:
            raise DeidConfigError(
                Fault.RANGE_LENGTH, "shift_range needs exactly two bounds"
            )
        for name, width in self.bucketed.items():
            if not isinstance(width, int) or width == 0:
                detail = (
                    f"the width of {name!r} must be a non-zero integer, not {width!r}"
                )
                raise DeidConfigError(Fault.BUCKET_WIDTH, detail)
        for name, count in Counter(name for name, _ in self.assignments()).items():
            if count > 1:
                raise DeidConfigError(
                    Fault.DUPLICATE_COLUMN, f"{name!r} is named {count} times"
                )

    def assignments(self) -> list[tuple[str, Rule]]:
        """Return each listed column with its rule."""
        columns_by_rule = {
            Rule.MASK: self.masked,
            Rule.SHIFT: self.shifted,
            Rule.REMOVE: self.removed,
            Rule.BUCKET: self.bucketed,
        }
        return [
            (name, rule) for rule, names in columns_by_rule.items() for name in names
        ]

    def rule_of(self, name: str) -> Rule:
        return dict(self.assignments()).get(name, Rule.NONE)

    def require(self, name: str, rule: Rule) -> None:
        """Raise ``ValueError`` unless a column that a job depends on has the given rule."""
        if self.rule_of(name) is not rule:
            raise ValueError(
                f"{name!r} must have the rule '{rule}', not '{self.rule_of(name)}'"
            )

    def check(self, schema: StructType) -> None:
        """Validate the rules against ``schema``, raising ``DeidConfigError`` if incompatible."""
        if ROW_ID in map(str.lower, schema.names):
            raise DeidConfigError(
                Fault.RESERVED_COLUMN, f"the input has its own {ROW_ID} column"
            )
        errors = []
        max_offset = max(map(abs, self.shift_range))
        for name, rule in self.assignments():
            if name not in schema.names:
                detail = f"cannot {rule} {name!r}: the input has no such column"
                errors.append(DeidConfigError(Fault.UNKNOWN_COLUMN, detail))
            elif error_code := get_type_error(rule, schema[name].dataType):
                detail = f"cannot {rule} {name!r}: it is {schema[name].dataType.simpleString()}"
                errors.append(DeidConfigError(error_code, detail))
            elif rule is Rule.SHIFT and max_offset > max_shift_days(
                schema[name].dataType
            ):
                detail = (
                    f"a shift by {max_offset} days would overflow the type of {name!r}"
                )
                errors.append(DeidConfigError(Fault.RANGE_SIZE, detail))
        if errors:
            raise min(errors, key=lambda error: list(Fault).index(error.code))
