"""Top and bottom coding for outliers that bucketing cannot hide, such as a patient aged 112."""

from collections.abc import Mapping, Sequence
from numbers import Number

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloakroom.functions.numbers import is_finite
from cloakroom.staging import stage, staging_scope

Bounds = tuple[Number, Number]


def compute_clipping_bounds(
    df: DataFrame, columns: Sequence[str], person_col: str, k: int
) -> dict[str, Bounds | None]:
    """Return each column's widest bounds with at least ``k`` people at or beyond each bound.

    Non-finite values and null person ids are ignored, and each person counts once regardless of
    row count. A column maps to None if it has too few people or its bounds would cross.
    """
    min_max_exprs = []
    for name in columns:
        value = F.when(is_finite(F.col(name)), F.col(name))
        min_max_exprs += [
            F.min(value).alias(f"{name}_min"),
            F.max(value).alias(f"{name}_max"),
        ]
    bounds = {}
    with staging_scope():
        per_person_df = stage(
            df.filter(F.col(person_col).isNotNull())
            .groupBy(person_col)
            .agg(*min_max_exprs)
        )
        for name in columns:
            low = _get_kth_value(per_person_df, f"{name}_min", k, ascending=True)
            high = _get_kth_value(per_person_df, f"{name}_max", k, ascending=False)
            bounds[name] = None if low is None or low > high else (low, high)
    return bounds


def clip_outliers(
    df: DataFrame,
    columns: Sequence[str],
    person_col: str,
    k: int,
    valid: Mapping[str, Bounds] | None = None,
) -> DataFrame:
    """Clip each column to the bounds from ``compute_clipping_bounds``, preserving rows and types.

    Null and NaN are not clipped. A column without bounds is set to null, since all its values
    would be rare. Values outside a column's ``valid`` range are set to null first. Otherwise,
    common sentinel values such as an age of 999 would become the bounds and leave real outliers
    unclipped.
    """
    for name, valid_range in (valid or {}).items():
        df = df.withColumn(name, F.when(F.col(name).between(*valid_range), F.col(name)))
    clipped_cols = {}
    for name, bounds in compute_clipping_bounds(df, columns, person_col, k).items():
        value = _clip(F.col(name), *bounds) if bounds else F.lit(None)
        clipped_cols[name] = value.cast(df.schema[name].dataType)
    return df.withColumns(clipped_cols)


def _clip(value: Column, low: Number, high: Number) -> Column:
    return (
        F.when(value < low, low)
        .when((value > high) & ~F.isnan(value), high)
        .otherwise(value)
    )


def _get_kth_value(df: DataFrame, name: str, k: int, ascending: bool) -> Number | None:
    top_k_rows = df.select(name).dropna().sort(name, ascending=ascending).take(k)
    return top_k_rows[-1][name] if len(top_k_rows) == k else None
