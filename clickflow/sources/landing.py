"""List the files in a landing folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.sources import files


def file_manifest(spark: SparkSession, path: str) -> DataFrame:
    """List files under ``path`` with their relative ``path``, top-level ``folder`` and ``n_bytes``.

    Only file metadata is read, never the contents. Empty files, and marker and checksum files
    whose names start with ``_`` or ``.``, are excluded, as they are by every Spark reader.
    ``folder`` is null for files directly under ``path``.
    """
    root = files.qualify_path(spark, path).rstrip("/")
    relative_path = F.substr("path", F.lit(len(root) + 2))
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files_df.select(
        relative_path.alias("path"),
        F.when(
            relative_path.contains("/"), F.substring_index(relative_path, "/", 1)
        ).alias("folder"),
        F.col("length").alias("n_bytes"),
    )


def get_max_file_size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of the largest file under ``path``, or 0 if there are no files."""
    return file_manifest(spark, path).agg(F.max("n_bytes")).collect()[0][0] or 0
