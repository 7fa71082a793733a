"""Size thresholds for choosing between a fast plan for small inputs and one that scales.

Each threshold is a Spark setting, so it can be set with ``--conf``. None of them affects results.
Only `PORTABLE_BYTES` has no fallback plan, so inputs that exceed it are rejected.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer Spark setting with a default."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size, in uncompressed bytes, of a table to broadcast.
BROADCAST_BYTES = IntSetting("spark.clickflow.broadcastBytes", 64 * 1024 * 1024)

# Maximum rows per key or group that a single task joins or ranks before the group is split.
GROUP_ROWS = IntSetting("spark.clickflow.groupRows", 300_000)

# Maximum measured size, in bytes, of a set of stored forests to compile into column expressions.
FOREST_BYTES = IntSetting("spark.clickflow.forestBytes", 512 * 1024)

# Maximum measured size, in bytes, of the vocabulary embedded in a portable model.
PORTABLE_BYTES = IntSetting("spark.clickflow.portableBytes", 256 * 1024 * 1024)
