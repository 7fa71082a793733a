"""Random draws that depend only on a row's id and a seed.

Unlike ``rand()``, they give the same value however the rows are partitioned and however often a
task is retried. Draws for different purposes are independent of each other.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def draw(row_id: Column, purpose: str, seed: int) -> Column:
    """A uniform integer in ``[0, 2**63)``."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(f"{purpose}:{seed}"), row_id), 1)


def hash_fraction(row_id: Column, purpose: str, seed: int) -> Column:
    """A uniform double in ``[0, 1)``."""
    return F.shiftright(draw(row_id, purpose, seed), 10) / float(2**53)


def portable_digest(row_id: Column, seed: int) -> Column:
    """The hexadecimal MD5 of ``<seed>:<id>``: slower than `draw`, but any tool can repeat it."""
    return F.md5(F.concat(F.lit(f"{seed}:"), row_id.cast("string")))


def leading_bits(digest: Column) -> Column:
    """The first 60 bits of a hexadecimal digest, as an integer that sorts as the digest does."""
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")
