"""List a directory tree as a DataFrame of files.

Jobs receive landing files as rows of `file_id`, `folder`, `file_name` and `modified_at`, plus
either inline content in `file_bytes` or a `path` and `file_size`. Spark's `binaryFile` source is
unsuitable: it skips empty files, so an older export would silently be used instead of an empty
one; it reads every version when only the latest is needed; and in streaming mode it misses files
that are overwritten under the same name.
"""

from collections import deque
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

from reqsync.layouts import FileRejectedError
from reqsync.operators.shape import union_by_name
from reqsync.operators.tuning import repartition_if_small
from reqsync.sources.tables import single_row_table
from reqsync.task_files import open_file_system, register_module_by_value
from reqsync.workspace import exists, qualify_path, materialize

# Per-task limits on assigned folders and on additional subfolders to descend into.
MAX_DISTRIBUTED_FOLDERS = 256
FURTHER_FOLDERS = 16
BATCH_ENTRIES = 10_000

# Approximate total size of the files assigned to each task.
TARGET_BYTES_PER_TASK = 128 * 2**20

_ENTRY_ARROW_SCHEMA = pa.schema(
    {
        "relative": pa.string(),
        "is_file": pa.bool_(),
        "modified_at": pa.timestamp("us"),
        "file_size": pa.int64(),
    }
)
_ENTRY_SPARK_SCHEMA = from_arrow_schema(_ENTRY_ARROW_SCHEMA, prefer_timestamp_ntz=True)


def list_files(spark: SparkSession, root: str, missing_ok: bool = False) -> DataFrame:
    """Return a snapshot of the files under `root`, listed on the executors. No content is read.

    Each task returns its unvisited folders, which are redistributed until none remain. This bounds
    the number of folders per task, regardless of the tree's depth or skew.

    An overwritten file gets a new `file_id`. Unless `missing_ok` is set, a missing `root` raises
    `FileNotFoundError`, so a mistyped path is not mistaken for a day with no input.
    """
    if not (missing_ok or exists(spark, root)):
        raise FileNotFoundError(f"there is no folder {root}")
    root = qualify_path(spark, root)
    parallelism = spark.sparkContext.defaultParallelism
    frontier = single_row_table(spark).selectExpr("'' AS relative")
    listings = []
    while True:
        entries = materialize(
            frontier.mapInArrow(partial(list_folders, root), _ENTRY_SPARK_SCHEMA)
        )
        listings.append(entries.where("is_file"))
        frontier = entries.where("NOT is_file").select("relative")
        if not (num_pending := frontier.count()):
            return _select_file_metadata(root, union_by_name(listings))
        frontier = frontier.repartition(
            max(
                min(num_pending, parallelism),
                -(-num_pending // MAX_DISTRIBUTED_FOLDERS),
            )
        )


def list_single_file(spark: SparkSession, path: str) -> DataFrame:
    """Return the `list_files` row for one file, using its parent folder as the root."""
    folder, _, name = qualify_path(spark, path).rpartition("/")
    file_system, base_path = open_file_system(folder)
    file_info = file_system.get_file_info(f"{base_path}/{name}")
    if not file_info.is_file:
        raise FileNotFoundError(f"there is no file {path}")
    entries = pa.Table.from_pylist(
        [_build_entry(f"/{name}", file_info)], _ENTRY_ARROW_SCHEMA
    )
    return _select_file_metadata(
        folder, spark.createDataFrame(entries, _ENTRY_SPARK_SCHEMA)
    )


def list_folders(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """List the given folders, yielding files and unvisited subfolders. Runs on executors."""
    entries = _walk_folders(
        root, (folder for batch in batches for folder in batch["relative"].to_pylist())
    )
    while chunk := list(islice(entries, BATCH_ENTRIES)):
        yield pa.RecordBatch.from_pylist(chunk, _ENTRY_ARROW_SCHEMA)


def repartition_files_by_size(files: DataFrame) -> DataFrame:
    """Repartition based on total file size. Large tables with inline content are not shuffled."""
    if "file_bytes" in files.columns:
        return repartition_if_small(files)
    total_bytes = files.agg(F.sum("file_size")).first()[0] or 0
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    return files.repartition(max(parallelism, total_bytes // TARGET_BYTES_PER_TASK))


def make_file_opener(
    files: pa.RecordBatch, row_index: int
) -> Callable[[], pa.NativeFile]:
    """Return a function that opens the row's file from its bytes or path. Runs on executors."""
    if "file_bytes" in files.column_names:
        return partial(
            pa.BufferReader, files["file_bytes"][row_index].as_buffer() or b""
        )
    metadata = (
        files[column][row_index].as_py()
        for column in ("path", "modified_at", "file_size")
    )
    return partial(_open_listed_file, *metadata)


def with_file_bytes(files: DataFrame) -> DataFrame:
    """Load file content into `file_bytes` if missing. Intended for formats with small files."""
    files = repartition_files_by_size(files)
    if "file_bytes" in files.columns:
        return files
    schema = StructType([*files.schema, StructField("file_bytes", BinaryType())])
    return files.mapInArrow(_read_files, schema)


def _get_modified_at(file_info: FileInfo) -> datetime | None:
    return file_info.mtime and file_info.mtime.astimezone(UTC).replace(tzinfo=None)


def _open_listed_file(
    path: str, modified_at: datetime, file_size: int
) -> pa.NativeFile:
    file_system, location = open_file_system(path)
    file_info = file_system.get_file_info(location)
    if (
        not file_info.is_file
        or file_info.size != file_size
        or _get_modified_at(file_info) > modified_at
    ):
        raise FileRejectedError("changed")
    return file_system.open_input_file(location)


def _select_file_metadata(root: str, entries: DataFrame) -> DataFrame:
    return entries.select(
        F.xxhash64("relative", "modified_at", "file_size").alias("file_id"),
        F.regexp_extract("relative", r"(?s)\A/(.*)/", 1).alias("folder"),
        F.substring_index("relative", "/", -1).alias("file_name"),
        "modified_at",
        F.concat(F.lit(root), "relative").alias("path"),
        "file_size",
    )


def _build_entry(relative: str, found: FileInfo) -> dict:
    return dict(
        zip(
            _ENTRY_ARROW_SCHEMA.names,
            (relative, found.is_file, _get_modified_at(found), found.size),
        )
    )


def _walk_folders(root: str, assigned_folders: Iterator[str]) -> Iterator[dict]:
    file_system, base_path = open_file_system(root)
    queue = deque(assigned_folders)
    subfolder_budget = FURTHER_FOLDERS
    while queue:
        folder = queue.popleft()
        for child in file_system.get_file_info(
            FileSelector(base_path + folder, allow_not_found=True)
        ):
            relative = f"{folder}/{child.base_name}"
            is_folder = child.type == FileType.Directory
            if child.base_name.startswith("."):
                continue
            if is_folder and subfolder_budget:
                queue.append(relative)
                subfolder_budget -= 1
            elif is_folder or child.is_file:
                yield _build_entry(relative, child)


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, path in enumerate(batch["path"].to_pylist()):
            file_system, location = open_file_system(path)
            with file_system.open_input_file(location) as file:
                content = pa.array([file.read()], pa.binary())
            yield batch.slice(i, 1).append_column("file_bytes", content)


register_module_by_value(__name__)
