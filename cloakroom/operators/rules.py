"""The shift, remove and bucket rules. Each is a stateless projection that supports streaming."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from cloakroom.functions.dates import add_days
from cloakroom.functions.draws import Seed, day_offset, resolve_seed, uniform
from cloakroom.functions.names import ROW_ID, column, make_unique_name
from cloakroom.functions.numbers import bucket, bucket_decimal
from cloakroom.functions.values import to_text

OFFSET_DAYS = "offset_days"


def draw_day_offset(
    df: DataFrame,
    min_days: int,
    max_days: int,
    seed: Seed | None = None,
    key: str = ROW_ID,
    into: str = OFFSET_DAYS,
) -> DataFrame:
    """Add a random whole-day offset between ``min_days`` and ``max_days`` per ``key`` value.

    The default key gives one offset per row. Anyone with the seed and key can recompute the
    offset, so if ``seed`` is omitted, a random seed is generated and never stored.
    """
    return df.withColumn(
        into, day_offset(resolve_seed(seed), _key_text(df, key), min_days, max_days)
    )


def move_dates(df: DataFrame, columns: Sequence[str], days: Column) -> DataFrame:
    """Add ``days`` to each listed date, timestamp_ntz or timestamp column, preserving nulls."""
    return df.withColumns(
        {
            name: add_days(column(name), df.schema[name].dataType, days)
            for name in columns
        }
    )


def shift_dates(
    df: DataFrame,
    columns: Sequence[str],
    min_days: int,
    max_days: int,
    seed: Seed | None = None,
    key: str = ROW_ID,
) -> DataFrame:
    """Shift the listed columns of each row by the same random offset, which is not published.

    Intervals within a row are preserved. Using a person id as ``key`` also preserves intervals
    across that person's rows.
    """
    if not columns:
        return df
    offset_col = make_unique_name("offset", df.columns)
    offset_df = draw_day_offset(df, min_days, max_days, seed, key, into=offset_col)
    return move_dates(offset_df, columns, F.col(offset_col)).drop(offset_col)


def remove_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each listed column with an all-null long column of the same name and position."""
    return df.withColumns({name: F.lit(None).cast("long") for name in columns})


def bucket_columns(df: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """Round each listed column to the nearest multiple of its width, with ties away from zero.

    Decimals stay exact and keep their scale; all other numeric types become doubles.
    """
    bucket_exprs = {}
    for name, width in widths.items():
        data_type = df.schema[name].dataType
        if isinstance(data_type, DecimalType):
            bucket_exprs[name] = bucket_decimal(column(name), width, data_type.scale)
        else:
            bucket_exprs[name] = bucket(column(name), width)
    return df.withColumns(bucket_exprs)


def sample_people(
    df: DataFrame, person_col: str, share: float, seed: Seed
) -> DataFrame:
    """Sample a fraction (``share``) of people using a secret seed, keeping all of their rows.

    Null ids are excluded. For a given seed, selection depends only on the id, so it is stable
    across tables and appends. Do not reuse the seed of a per-person date shift: membership in
    the sample would leak the person's offset.
    """
    return df.filter(
        column(person_col).isNotNull()
        & (uniform(seed, _key_text(df, person_col)) < share)
    )


def _key_text(df: DataFrame, key: str) -> Column:
    return to_text(column(key), df.schema[key].dataType)
