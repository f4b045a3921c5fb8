"""File access from inside Spark tasks, for formats without a Spark connector."""

import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

from pyarrow import NativeFile
from pyarrow.fs import FileSystem
from pyspark import cloudpickle

# Maps Hadoop URI schemes to their Arrow equivalents, where the two differ.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def register_module_by_value(module_name: str) -> None:
    """Pickle a module by value so its functions ship with the tasks that call them.

    Executors then do not need this package installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def open_file_system(full_path: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified path to an Arrow file system and the path within it."""
    scheme, rest = full_path.split(":", 1)
    return FileSystem.from_uri(
        f"{ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )


@contextmanager
def create_file(full_path: str) -> Iterator[NativeFile]:
    """Write a file atomically so that the task can be retried safely."""
    file_system, path = open_file_system(full_path)
    folder = path.rpartition("/")[0]
    temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
    file_system.create_dir(folder)
    stream = file_system.open_output_stream(temp_path, compression=None)
    try:
        with stream:
            yield stream
    except BaseException:
        file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, path)


register_module_by_value(__name__)
