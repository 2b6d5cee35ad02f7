"""Deterministic hash-based sampling by key, independent of row order and partitioning."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, xxhash64

SEED = 42
DEMO_FRACTION = 0.2
_HASH_RANGE = 2**40


def sampling_hash(key: Column | str, salt: str, seed: int = SEED) -> Column:
    """Return a uniform 64-bit hash of the key. Different salts give independent hashes."""
    return xxhash64(lit(f"{salt}:{seed}"), key)


def sample_flag(
    key: Column | str, fraction: float = DEMO_FRACTION, seed: int = SEED
) -> Column:
    """Flag a deterministic sample of approximately ``fraction`` of the keys."""
    bucket = pmod(sampling_hash(key, "demo", seed), lit(_HASH_RANGE))
    return bucket < round(fraction * _HASH_RANGE)
