"""Bounded samples for fitting models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HASH_RANGE = 1 << 62


def sample_by_hash(df: DataFrame, size: int, *keys: str) -> DataFrame:
    """Return a deterministic uniform sample: the `size` rows with the lowest hash of `keys`.

    A plain top-k would send `size` rows from every task to a single task. To avoid that, rows are first filtered
    by a hash threshold that slightly more than `2 * size` rows are expected to pass.
    """
    key_hash = F.pmod(F.xxhash64(*keys), F.lit(_HASH_RANGE))
    fraction = min(1.0, (2 * size + 100) / max(df.count(), 1))
    return (
        df.filter(key_hash < int(fraction * _HASH_RANGE)).orderBy(key_hash).limit(size)
    )
