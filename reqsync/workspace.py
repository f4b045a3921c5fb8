"""Scratch space on shared storage and file system utilities."""

import os
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from weakref import WeakKeyDictionary

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scratch_roots: dict[tuple[str, str], str] = {}
_scratch_tables: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scratch_lock = threading.Lock()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` with its scheme and authority, so it resolves identically on every node."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """List the names in `folder` that match a glob `pattern`; empty if the folder is missing."""
    file_system, glob_path = _resolve_hadoop_path(spark, f"{folder}/{pattern}")
    return [
        status.getPath().getName() for status in file_system.globStatus(glob_path) or ()
    ]


def touch(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


@contextmanager
def draft_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a hidden temporary folder in `parent`, deleting it and any contents left on exit."""
    temp_path = f"{parent}/.draft-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    file_system.mkdirs(hadoop_path)
    try:
        yield temp_path
    finally:
        file_system.delete(hadoop_path, True)


def rename_if_absent(spark: SparkSession, folder: str, target: str) -> bool:
    """Rename a non-empty folder to `target`. Return False if `target` already exists.

    Exactly one concurrent caller succeeds wherever renames are atomic: on POSIX file systems,
    on HDFS and in object stores with a hierarchical namespace.
    """
    file_system, source = _resolve_hadoop_path(spark, qualify_path(spark, folder))
    _, destination = _resolve_hadoop_path(spark, qualify_path(spark, target))
    hadoop = spark._jvm.org.apache.hadoop.fs
    try:
        # Bypass Hadoop locally: if its rename fails, it copies the folder into the existing target.
        if file_system.getUri().getScheme() == "file":
            os.rename(source.toUri().getPath(), destination.toUri().getPath())
        else:
            context = hadoop.FileContext.getFileContext(
                file_system.getUri(), file_system.getConf()
            )
            no_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 0)
            context.rename(source, destination, no_options)
    except (OSError, Py4JJavaError):
        if not file_system.exists(destination):
            raise
        return False
    return True


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's scratch folder, which is deleted on JVM exit."""
    key = (spark.sparkContext.applicationId, get_shared_folder(spark))
    with _scratch_lock:
        if key not in _scratch_roots:
            root = qualify_path(spark, f"{key[1]}/reqsync-{uuid.uuid4().hex}")
            file_system, hadoop_path = _resolve_hadoop_path(spark, root)
            file_system.mkdirs(hadoop_path)
            file_system.deleteOnExit(hadoop_path)
            _scratch_roots[key] = root
    return f"{_scratch_roots[key]}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once into a scratch table and return that table.

    Unlike a cache, the table survives executor loss, truncates the lineage, allows column
    pruning and gives the planner accurate size statistics.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    df.write.parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    with _scratch_lock:
        _scratch_tables[materialized_df] = path
    return materialized_df


def replace_materialized(previous_df: DataFrame, df: DataFrame) -> DataFrame:
    """Materialize `df`, then delete `previous_df`, so a loop keeps only its latest result.

    Only scratch tables created by `materialize` in this application are ever deleted.
    """
    materialized_df = materialize(df)
    with _scratch_lock:
        path = _scratch_tables.pop(previous_df, None)
    if path is not None:
        file_system, hadoop_path = _resolve_hadoop_path(previous_df.sparkSession, path)
        file_system.delete(hadoop_path, True)
    return materialized_df


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
