"""Read and write binary files on shared storage from Spark tasks.

Each task attempt writes to unique file names, and a manifest table committed by Spark lists the
files from successful attempts. Orphaned files from a lost executor are therefore never read.
"""

import itertools
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import SparkSession

from clickflow.sources import files

# Maps Hadoop URI schemes to their Arrow equivalents.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve_new_folder(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI of an output folder, which must not exist yet."""
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    return files.qualify_path(spark, folder)


def generate_attempt_file_names(suffix: str) -> Iterator[str]:
    """Yield file names unique to this task attempt. They sort by partition, then creation order."""
    task = TaskContext.get()
    for file_idx in itertools.count():
        yield f"{task.partitionId():08d}-{file_idx:06d}-{task.taskAttemptId()}{suffix}"


def create(uri: str) -> pa.NativeFile:
    """Open a new file for writing, creating parent directories as needed."""
    file_system, path = _resolve_filesystem(uri)
    file_system.create_dir(path.rpartition("/")[0])
    return file_system.open_output_stream(path, compression=None)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith(("/", "file:")):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(
        f"{ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, '/:@')}"
    )
