"""Read CSV files with headers, failing fast or quarantining bad lines, and write them out."""

import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamReader

from cloakroom.sources.csv_lines import parse_lines
from cloakroom.staging import stage
from cloakroom.tasks import make_task_function

# Consecutive lines concatenated per block. Line numbers are unique, so this is an upper bound.
_BLOCK_LINES = 1_000


class LoadResult(NamedTuple):
    """Typed rows parsed from CSV exports, and the non-empty lines that were quarantined."""

    rows: DataFrame
    quarantine: DataFrame


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read well-formed CSV files with headers, inferring the schema unless ``schema`` is given.

    Empty fields are read as null. Fails on a malformed line or a header that does not match the
    schema. Use ``load_exports`` for untrusted files.

    Set ``multi_line`` if quoted fields may contain line breaks. Each file is then read by one task.
    """
    return spark.read.csv(
        path,
        schema=schema,
        header=True,
        inferSchema=schema is None,
        enforceSchema=False,
        escape='"',
        mode="FAILFAST",
        multiLine=multi_line,
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``read_csv``-compatible files with headers to a new folder, preserving whitespace."""
    df.write.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_lines(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Read the lines of a folder's files, in batch or as a stream. Large files are split."""
    encoded_name = F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    in_first_split = F.col("_metadata.file_block_start") == 0
    return reader.text(folder).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.url_decode(encoded_name).alias("file_name"),
        in_first_split.alias("in_first_split"),
        F.col("value").alias("line_text"),
    )


def load_exports(lines: DataFrame, schema: StructType) -> LoadResult:
    """Split a ``read_lines`` batch into typed rows and quarantined lines, keeping ``file_name``."""
    # These IDs only need to rank each file's first line lowest within a single evaluation.
    line_no = F.when(F.col("in_first_split"), F.monotonically_increasing_id())
    parsed = stage(
        parse_lines(
            lines.withColumn("line_no", line_no), schema, file="file_path"
        ).select(
            "file_path",
            "file_name",
            "record",
            F.when(F.col("record").isNull(), F.struct("line_no", "line_text")).alias(
                "refused"
            ),
        )
    )
    rejected = parsed.filter(F.col("refused").isNotNull()).select(
        "file_path", "file_name", "refused.*"
    )
    headers = rejected.groupBy("file_path").agg(F.min("line_no").alias("line_no"))
    first_split_rejected = rejected.filter(F.col("line_no").isNotNull()).join(
        headers, ["file_path", "line_no"], "left_anti"
    )
    quarantine = first_split_rejected.unionByName(
        rejected.filter(F.col("line_no").isNull())
    )
    return LoadResult(
        rows=parsed.filter(F.col("record").isNotNull()).select("file_name", "record.*"),
        quarantine=quarantine.filter(F.col("line_text") != "").select(
            "file_name", "line_text"
        ),
    )


def write_files(lines: DataFrame, folder: str) -> None:
    """Write ``line_text``, ordered by ``line_no``, to UTF-8 files named exactly ``file_name``.

    Spark's writers generate their own file names, so each task streams its files directly. Lines
    are first sorted and concatenated into blocks in parallel, so even for a very large file its
    single writer only has to copy bytes. Existing files are never overwritten and must have
    identical content.
    """
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))[
        "line_text"
    ]
    blocks = (
        lines.groupBy(
            "file_name", F.floor(F.col("line_no") / _BLOCK_LINES).alias("block")
        )
        .agg(
            F.concat(F.array_join(sorted_lines, "\n"), F.lit("\n"))
            .cast("binary")
            .alias("content")
        )
        .repartition("file_name")
        .sortWithinPartitions("file_name", "block")
    )
    written_df = blocks.mapInArrow(
        make_task_function(_write_partition, folder), "file_name string"
    )
    written_df.write.format("noop").mode("append").save()


def _write_partition(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each file to a hidden temporary path first, so task retries leave no partial output."""
    location = re.sub(r"^s3[an]:", "s3:", re.sub(r"^file:/+", "/", folder))
    file_system, root = pyarrow.fs.FileSystem.from_uri(location)
    file_system.create_dir(root)
    blocks = (block for batch in batches for block in batch.to_pylist())
    file_names = []
    for name, file_blocks in groupby(blocks, key=itemgetter("file_name")):
        if not re.fullmatch(r"[^._/\\:][^/\\:]*", name):
            raise ValueError(f"{name!r} is not the name of a plain, visible file")
        temp_path = f"{root}/.{uuid.uuid4().hex}"
        with file_system.open_output_stream(temp_path) as stream:
            for block in file_blocks:
                stream.write(block["content"])
        _commit_file(file_system, temp_path, f"{root}/{name}")
        file_names.append(name)
    yield pa.record_batch({"file_name": pa.array(file_names, pa.string())})


def _commit_file(file_system: pyarrow.fs.FileSystem, temp_path: str, path: str) -> None:
    """Move a completed file to its final path, unless an earlier task attempt committed it."""
    if not file_system.get_file_info(path).is_file:
        file_system.move(temp_path, path)
        return
    checksums_match = _digest(file_system, temp_path) == _digest(file_system, path)
    file_system.delete_file(temp_path)
    if not checksums_match:
        raise FileExistsError(f"{path} exists with other content")


def _digest(file_system: pyarrow.fs.FileSystem, path: str) -> bytes:
    with file_system.open_input_file(path) as stream:
        return hashlib.file_digest(stream, "sha256").digest()
