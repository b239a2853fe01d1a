"""Parse and validate CSV exports that have a header and no multiline records.

Input rows have ``file_name``, ``line_no`` and ``line_text``. Each file has its own header, and
values are mapped by header name, because mapping by position could de-identify the wrong column.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StructType

from cloakroom.functions.csv_fields import parse_field, split_fields
from cloakroom.operators.joins import balanced_join, hot_keys_of_counts
from cloakroom.staging import stage

# Candidate types for inference, narrowest first. Columns that match none fall back to string.
_INFERRED_TYPES = (LongType(), DoubleType(), DateType())


def find_headers(lines: DataFrame, file: str = "file_name") -> DataFrame:
    """Return the ``header`` fields, ``header_line_no`` and ``line_count`` of each file."""
    return (
        lines.groupBy(file)
        .agg(
            F.min_by("line_text", "line_no").alias("header"),
            F.min("line_no").alias("header_line_no"),
            F.count("*").alias("line_count"),
        )
        .withColumn("header", split_fields(F.col("header")))
    )


def parse_lines(
    lines: DataFrame, schema: StructType, file: str = "file_name"
) -> DataFrame:
    """Add ``header_ok``, ``header_line_no`` and the parsed ``record`` (null for invalid lines).

    A header is valid if it lists exactly the columns of ``schema``, in any order. A line is valid
    if its header is valid, it is not itself a header, and it has one field per column, each empty
    or parseable as that column's type. An unparseable value invalidates the whole line instead of
    being coerced to null.
    """
    names = F.lit(schema.names)
    is_valid_header = F.sort_array("header") == F.sort_array(names)
    positions = F.transform(
        names, lambda name: F.array_position("header", name).cast("int") - 1
    )
    headers = stage(
        find_headers(lines, file)
        .withColumn("places", F.when(is_valid_header, positions))
        .drop("header")
    )
    find_hot_keys = partial(hot_keys_of_counts, headers, [file], F.col("line_count"))

    fields = F.col("fields")
    ordered_fields = F.array(
        *[F.get(fields, F.get("places", i)) for i in range(len(schema))]
    )
    is_complete = F.col("places").isNotNull() & (F.size(fields) == len(schema))
    raw_values = [F.get("texts", i) for i in range(len(schema))]
    parsed_values = [
        parse_field(raw_value, field.dataType).alias(field.name)
        for raw_value, field in zip(raw_values, schema, strict=True)
    ]
    is_valid = F.col("texts") != names
    for raw_value, name in zip(raw_values, schema.names, strict=True):
        is_valid &= (raw_value == "") | F.col("values").getField(name).isNotNull()
    return (
        balanced_join(lines, headers.drop("line_count"), [file], find_hot=find_hot_keys)
        .withColumn("fields", split_fields(F.col("line_text")))
        .withColumn("texts", F.when(is_complete, ordered_fields))
        .withColumn("values", F.struct(*parsed_values))
        .select(
            *lines.columns,
            F.col("places").isNotNull().alias("header_ok"),
            "header_line_no",
            F.when(is_valid, F.col("values")).alias("record"),
        )
    )


def check_files(lines: DataFrame, schema: StructType) -> DataFrame:
    """Report whether each file would load cleanly, and the number of its first invalid line."""
    is_valid = F.col("record").isNotNull()
    is_invalid = (
        ~is_valid
        & (F.col("line_no") > F.col("header_line_no"))
        & (F.col("line_text") != "")
    )
    return (
        parse_lines(lines, schema)
        .groupBy("file_name", "header_ok")
        .agg(
            F.count_if(is_valid).alias("good_lines"),
            F.count_if(is_invalid).alias("bad_lines"),
            F.min(F.when(is_invalid, F.col("line_no"))).alias("first_bad_line"),
        )
        .withColumn("loads_cleanly", F.col("header_ok") & (F.col("bad_lines") == 0))
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Return the narrowest type and the non-empty value count for each column of each file.

    Only lines with the same field count as their header are considered. Lines are pre-aggregated
    by field count before the header join, to avoid shuffling individual lines.
    """
    text = F.col("text")
    last_parse_failures = [
        F.max(F.when(parse_field(text, dtype).isNull(), F.col("line_no"))).alias(
            dtype.simpleString()
        )
        for dtype in _INFERRED_TYPES
    ]
    join_keys = ["file_name", "field_count", "place"]
    field_stats = (
        lines.withColumn("fields", split_fields(F.col("line_text")))
        .withColumn("field_count", F.size("fields"))
        .select("*", F.posexplode_outer("fields").alias("place", "text"))
        .filter(text != "")
        .groupBy(join_keys)
        .agg(F.count("*").alias("filled"), *last_parse_failures)
    )
    header_fields = find_headers(lines).select(
        "file_name",
        "header_line_no",
        F.size("header").alias("field_count"),
        F.posexplode("header").alias("place", "column_name"),
    )

    # The field statistics include the header line, so exclude it here.
    non_empty_count = F.coalesce("filled", F.lit(0)) - (
        F.col("column_name") != ""
    ).cast("long")
    matching_types = [
        F.when(
            F.coalesce(type_name, "header_line_no") == F.col("header_line_no"),
            type_name,
        )
        for type_name in (dtype.simpleString() for dtype in _INFERRED_TYPES)
    ]
    inferred = F.coalesce(
        F.when(non_empty_count > 0, F.coalesce(*matching_types)), F.lit("string")
    )
    return header_fields.join(field_stats, join_keys, "left").select(
        "file_name",
        (F.col("place") + 1).alias("column_position"),
        "column_name",
        inferred.alias("inferred_type"),
        non_empty_count.alias("filled_values"),
    )
