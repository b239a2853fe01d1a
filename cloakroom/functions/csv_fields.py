"""Strict parsing of CSV lines.

Spark's casts and CSV reader are lenient: they trim whitespace and accept ``1e3`` as a number or
``2024-1`` as a date. This module rejects any value that is not in the plain format for its type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, FractionalType, IntegralType

# A field is either quoted, with inner quotes escaped by doubling, or does not start with a quote.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+'

_INTEGER_PATTERN = r"-?[0-9]+"
_DECIMAL_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def split_fields(line: Column) -> Column:
    """Split a line into unquoted, untrimmed fields. Return null if its quoting is malformed."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    is_well_formed = line.rlike(rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z")
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        is_well_formed, F.transform(fields, _unquote)
    )


def parse_field(text: Column, data_type: DataType) -> Column:
    """Parse a field as ``data_type``. Return null if it is empty or invalid for that type."""
    if isinstance(data_type, IntegralType):
        is_valid = text.rlike(rf"\A{_INTEGER_PATTERN}\z")
    elif isinstance(data_type, FractionalType):
        is_valid = text.rlike(rf"\A{_DECIMAL_PATTERN}\z")
    elif isinstance(data_type, DateType):
        is_valid = text.rlike(rf"\A{_DATE_PATTERN}\z")
    else:
        is_valid = text != ""
    return F.when(is_valid, text.try_cast(data_type))


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)
