"""Durable intermediate results, kept in the shared folder named by ``spark.checkpoint.dir``.

Row ids and codes must come out the same each time a plan is evaluated, also after an executor is
lost. Caching cannot promise that, so such results are written once as Parquet and read back.
Staged data holds original values. Unlike ``checkpoint()`` files it is therefore removed: when the
enclosing ``staging_scope`` ends or, outside any scope, when the application does.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from cloakroom.settings import COMPRESSION

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Logical plan nodes that can be simple column projections.
_PROJECTION_NODES = ("SubqueryAlias", "Project")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It is optional only in local mode."""
    context = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or context.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if context.master != "local" and not context.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="cloakroom-"))
    return context.getCheckpointDir()


class ScratchFolder:
    """A unique temporary directory on shared storage. The library deletes no other directories.

    Unless ``keep_at_exit`` is set, it is deleted on application exit at the latest.
    """

    def __init__(
        self,
        spark: SparkSession,
        purpose: str = "staging",
        keep_at_exit: bool = False,
        parent: str | None = None,
    ):
        name = f"cloakroom-{purpose}-{uuid.uuid4().hex}"
        location = spark._jvm.org.apache.hadoop.fs.Path(
            parent or get_shared_folder(spark), name
        )
        self._file_system = location.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._file_system.makeQualified(location)
        self.path: str = self._location.toString()
        self._file_system.mkdirs(self._location)
        if not keep_at_exit:
            self._file_system.deleteOnExit(self._location)

    def subfolder(self, name: str) -> str:
        """Create a subdirectory and return its path."""
        self._file_system.mkdirs(self._location.suffix(f"/{name}"))
        return f"{self.path}/{name}"

    def stage(
        self, df: DataFrame, name: str = "rows", compression: str | None = None
    ) -> DataFrame:
        """Write ``df`` to this directory as Parquet and read it back."""
        path = f"{self.path}/{name}"
        df.write.parquet(path, compression=compression)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the names of the files and subdirectories in a directory."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = location.getFileSystem(spark._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in file_system.listStatus(location)]


_scope: ContextVar[ExitStack | None] = ContextVar("staging_scope", default=None)


@contextmanager
def staging_scope() -> Iterator[None]:
    """Delete all data staged inside the block on exit, whether it succeeds or fails.

    DataFrames built in the block must be written or collected before it exits.
    """
    with ExitStack() as exit_stack:
        exit_stack.callback(_scope.reset, _scope.set(exit_stack))
        yield


def register_cleanup(callback: Callable[[], None]) -> None:
    """Register ``callback`` to run when the innermost ``staging_scope`` exits, if one is active."""
    if (exit_stack := _scope.get()) is not None:
        exit_stack.callback(callback)


def create_scoped_folder(spark: SparkSession) -> ScratchFolder:
    """Create a scratch directory that is deleted when the innermost ``staging_scope`` exits."""
    folder = ScratchFolder(spark)
    register_cleanup(folder.remove)
    return folder


def stage(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize ``df`` to durable storage and return it with its lineage truncated."""
    return create_scoped_folder(df.sparkSession).stage(df, compression=compression)


def stage_in_buckets(df: DataFrame, join_key: str, num_buckets: int) -> DataFrame:
    """Stage ``df`` bucketed by ``join_key`` for shuffle-free joins with identically bucketed data.

    Spark supports bucketing only for tables, so a table is registered in the current database until
    the files are loaded. File size is a poor estimate of row count, so always use a join hint.
    """
    spark = df.sparkSession
    name = f"cloakroom_staging_{uuid.uuid4().hex}"
    # Parquet v2 uses delta encoding, which stores ascending numbers compactly.
    options = {"compression": COMPRESSION, "parquet.writer.version": "v2"}
    writer = (
        df.write.bucketBy(num_buckets, join_key).sortBy(join_key).options(**options)
    )
    try:
        writer.saveAsTable(
            name, "parquet", path=f"{create_scoped_folder(spark).path}/rows"
        )
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def snapshot(df: DataFrame) -> DataFrame:
    """Return a snapshot of ``df`` that yields the same rows on every read.

    Plain file scans are already stable, since Spark lists the files only once. Anything else is
    staged: a view, a join, a database table, or a table whose partitions are listed on each read.
    """
    return df if is_plain_scan(df) else stage(df)


def is_plain_scan(df: DataFrame) -> bool:
    """Return whether ``df`` only projects columns from a file scan or a local relation."""
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() in _PROJECTION_NODES and plan.outputSet().subsetOf(
        plan.inputSet()
    ):
        plan = plan.child()
    if plan.nodeName() == "LogicalRelation":
        return plan.relation().getClass().getSimpleName() == "HadoopFsRelation" and (
            plan.relation().location().getClass().getSimpleName() != "CatalogFileIndex"
        )
    return plan.nodeName() == "LocalRelation"


class RollingStage:
    """Stages the result of each loop iteration, retaining only the latest."""

    def __init__(self) -> None:
        self._latest: ScratchFolder | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Stage ``df``, then delete the previously staged result."""
        previous_folder, self._latest = self._latest, create_scoped_folder(
            df.sparkSession
        )
        staged_df = self._latest.stage(df)
        if previous_folder:
            previous_folder.remove()
        return staged_df
