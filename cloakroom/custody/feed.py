"""Column configuration and deduplication for change data capture (CDC) feeds."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloakroom.functions.names import column, quoted


@dataclass(frozen=True)
class ChangeFeed:
    """Names of the control columns in a CDC feed of full-row changes.

    Attributes:
        key: Identifies the changed record. Changes with a null key are skipped.
        version: Orders the versions of a record; null is the oldest.
        sequence: Identifies a change and breaks ties between changes with the same version.
        deleted: True if the change deletes the record.
    """

    key: str
    version: str
    sequence: str
    deleted: str

    @property
    def columns(self) -> list[str]:
        return [self.key, self.version, self.sequence, self.deleted]

    def winners(self, changes_df: DataFrame) -> DataFrame:
        """Return the latest change for each record. Each task shuffles only one row per key."""
        sort_key = F.struct(quoted(self.version), quoted(self.sequence))
        latest = F.max_by(F.struct(*map(quoted, changes_df.columns)), sort_key)
        keyed_df = changes_df.filter(column(self.key).isNotNull())
        return (
            keyed_df.groupBy(column(self.key))
            .agg(latest.alias("_latest"))
            .select("_latest.*")
        )
