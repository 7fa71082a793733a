"""Shared storage for intermediate results, and parallel execution of independent Spark jobs."""

import os
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.util import inheritable_thread_target

from clickflow.sources.files import resolve

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in ``spark.checkpoint.dir``.

    A single-machine session without the setting gets a temporary folder. On a cluster such a
    folder would be lost with its machine, so there the setting is required.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="clickflow-")
    folder = folder.rstrip("/")
    if not checkpoint_dir or urlparse(folder).path not in checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder


def generate_unique_name(prefix: str) -> str:
    """Generate a folder or database name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{get_shared_folder(spark)}/{generate_unique_name(purpose)}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder, so that the result survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of queries built in this block as soon as they finish.

    Otherwise the files stay on the executors' disks until garbage collection triggers cleanup.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


class ScratchTable:
    """A DataFrame materialized as Parquet in a new subfolder of the shared folder.

    Unlike a checkpoint, it supports column pruning and its storage can be freed immediately.
    As a context manager, it returns the DataFrame on entry and deletes the files on exit.
    """

    def __init__(self, df: DataFrame, purpose: str):
        self._spark = df.sparkSession
        self._folder = new_scratch_path(self._spark, purpose)
        with releasing_shuffles(self._spark):
            df.select("*").write.parquet(self._folder, compression="zstd")
        self.rows = self._spark.read.schema(df.schema).parquet(self._folder)

    def discard(self) -> None:
        """Delete the scratch folder. ``rows`` cannot be read afterwards."""
        file_system, hadoop_path = resolve(self._spark, self._folder)
        file_system.delete(hadoop_path, True)

    def __enter__(self) -> DataFrame:
        return self.rows

    def __exit__(self, *exc_info: object) -> None:
        self.discard()


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package's location on the driver to the Python workers' ``PYTHONPATH``."""
    environment = spark.sparkContext.environment
    paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    root = str(Path(__file__).resolve().parents[1])
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join(filter(None, [*paths, root]))


def run_in_parallel(
    spark: SparkSession, funcs: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run callables that submit Spark jobs in a thread pool, and return their results in order.

    Concurrent jobs use the cores that a single job would leave idle between stages. They inherit
    the caller's job group and tags, so cancelling the caller cancels them too.
    """
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func)) for func in funcs
        ]
        return [future.result() for future in futures]
