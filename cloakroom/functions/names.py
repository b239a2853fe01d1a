"""Safe handling of column names, which may contain dots, spaces, backticks or SQL keywords."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ROW_ID = "row_id"


def quoted(name: str) -> str:
    """Quote ``name`` as a single SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with this literal name."""
    return F.col(quoted(name))


def make_unique_name(base: str, existing: Iterable[str]) -> str:
    """Return a helper column name that does not collide with ``existing``, ignoring case."""
    lowercase_names = {name.lower() for name in existing}
    name = f"_{base}"
    while name.lower() in lowercase_names:
        name += "_"
    return name


def make_helper_names(
    base: str, names: Iterable[str], existing: Sequence[str]
) -> dict[str, str]:
    """Map each of ``names`` to a unique, unused helper column name."""
    return {
        name: make_unique_name(f"{base}{index}", existing)
        for index, name in enumerate(names)
    }
