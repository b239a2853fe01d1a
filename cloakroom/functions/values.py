"""Type-specific comparison, sorting and string serialization of values."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    StringType,
    StructType,
    TimestampType,
)

from cloakroom.functions.dates import to_utc_wall_clock
from cloakroom.functions.names import column


def strip_collation(data_type: DataType) -> DataType:
    """Return the type without any string collation, so that values compare exactly."""
    return StringType() if isinstance(data_type, StringType) else data_type


def sort_keys(schema: StructType, names: Sequence[str]) -> list[Column]:
    """Return ascending sort keys: nulls, then NaN, then other values. Strings use binary order."""
    keys = []
    for name in names:
        value = column(name)
        data_type = schema[name].dataType
        if isinstance(data_type, FloatType | DoubleType):
            keys += [value.isNotNull(), F.when(~F.isnan(value), value)]
        else:
            keys.append(value.cast(strip_collation(data_type)))
    return keys


def to_text(value: Column, data_type: DataType) -> Column:
    """Serialize a value to the string stored in a mapping. ``from_text`` is the exact inverse.

    Uses Spark's cast, except for binary (hex, as it may not be valid UTF-8) and timestamps (UTC).
    """
    if isinstance(data_type, BinaryType):
        return F.hex(value)
    if isinstance(data_type, TimestampType):
        return F.concat(to_utc_wall_clock(value).cast("string"), F.lit("+00:00"))
    return value.cast(StringType())


def from_text(text: Column, data_type: DataType) -> Column:
    """Deserialize a string produced by ``to_text``."""
    return F.unhex(text) if isinstance(data_type, BinaryType) else text.cast(data_type)
