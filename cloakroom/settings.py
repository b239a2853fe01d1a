"""Size thresholds read from the Spark config. They affect plan selection, never results."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Total broadcast budget per operator call. Anything beyond it falls back to a shuffle join.
BROADCAST_BYTES = Setting("spark.cloakroom.broadcastBytes", 64 * 1024 * 1024)

# A join key with at least this many rows is treated as skewed and spread across tasks.
HOT_KEY_ROWS = Setting("spark.cloakroom.hotKeyRows", 100_000)

# Maximum size of a group loaded into memory by a single Python task.
GROUP_ROWS_PER_TASK = Setting("spark.cloakroom.groupRowsPerTask", 1_000_000)

SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)

# Compression codec for release rows, which are rewritten whenever their partition changes.
COMPRESSION = "zstd"

_MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"

# Rows are roughly ten times larger in memory than on disk.
_SORTABLE_SPLIT_BYTES = 32 * 1024 * 1024

# Jobs may share a session: the first to start lowers the split size, the last to end restores it.
_split_lock = Lock()
_split_ref_counts: Counter[SparkSession] = Counter()
_original_split_sizes: dict[SparkSession, str] = {}


@contextmanager
def sortable_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the input split size so that a task can sort its rows without spilling."""
    with _split_lock:
        if not _split_ref_counts[spark]:
            _original_split_sizes[spark] = spark.conf.get(_MAX_PARTITION_BYTES_CONF)
            split_bytes = (
                spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
            )
            spark.conf.set(
                _MAX_PARTITION_BYTES_CONF, min(split_bytes, _SORTABLE_SPLIT_BYTES)
            )
        _split_ref_counts[spark] += 1
    try:
        yield
    finally:
        with _split_lock:
            _split_ref_counts[spark] -= 1
            if not _split_ref_counts[spark]:
                del _split_ref_counts[spark]
                spark.conf.set(
                    _MAX_PARTITION_BYTES_CONF, _original_split_sizes.pop(spark)
                )
