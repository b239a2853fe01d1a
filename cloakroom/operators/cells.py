"""Unpivot columns into one table of cells so they can all be processed in one scan and shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cloakroom.functions.names import column
from cloakroom.functions.values import strip_collation

COLUMN_NO = "column_no"
USES = "uses"


class CellLayout:
    """Cell schema: a column index and one slot per data type, with only the matching slot populated.

    Values keep their native type instead of being cast to strings, preserving ordering and equality.
    """

    def __init__(self, schema: StructType, columns: Sequence[str]):
        self.columns = list(columns)
        self.types = {
            name: strip_collation(schema[name].dataType) for name in self.columns
        }
        distinct_types = list(dict.fromkeys(self.types.values()))
        self.slot_types = {
            f"slot{i}": data_type for i, data_type in enumerate(distinct_types)
        }
        self.slots = list(self.slot_types)
        self.slot_of = {
            name: self.slots[distinct_types.index(data_type)]
            for name, data_type in self.types.items()
        }

    def is_column(self, name: str) -> Column:
        return F.col(COLUMN_NO) == self.columns.index(name)

    def column_name(self) -> Column:
        return F.get(F.lit(self.columns), F.col(COLUMN_NO))

    def count_values(self, df: DataFrame, **group_exprs: Column) -> DataFrame:
        """Return one row per group, column and distinct value, with its count in ``uses``.

        Null counts as a value. All NaNs are grouped together, as are 0.0 and -0.0.
        """
        cells = F.inline(F.array(*[self._cell(name) for name in self.columns]))
        return (
            df.select(*[expr.alias(name) for name, expr in group_exprs.items()], cells)
            .groupBy(COLUMN_NO, *group_exprs, *self.slots)
            .agg(F.count("*").alias(USES))
        )

    def _cell(self, name: str) -> Column:
        slots = [
            (column(name) if slot == self.slot_of[name] else F.lit(None))
            .cast(data_type)
            .alias(slot)
            for slot, data_type in self.slot_types.items()
        ]
        return F.struct(F.lit(self.columns.index(name)).alias(COLUMN_NO), *slots)
