"""Deterministic train/test splits by key hash, independent of row order and file layout."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAIN, TEST = "train", "test"
DEFAULT_SEED = 42
_RESOLUTION = 1 << 32


def random_split(
    key: Column, train_fraction: float, seed: int = DEFAULT_SEED
) -> Column:
    """Assign 'train' with probability ``train_fraction``, else 'test'; the split varies by seed."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(_RESOLUTION))
    return F.when(bucket < train_fraction * _RESOLUTION, TRAIN).otherwise(TEST)


def md5_split(key: Column, train_fraction: float) -> Column:
    """Split on the first byte of the key's MD5 digest, so other tools can reproduce the result."""
    first_byte = F.conv(F.substring(F.md5(key), 1, 2), 16, 10).cast("int")
    return F.when(first_byte < round(train_fraction * 256), TRAIN).otherwise(TEST)
