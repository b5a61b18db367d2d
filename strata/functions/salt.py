"""Hashing, bucketing and random draws used to salt skewed join keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seed of Spark's xxhash64; a salt is repeatable on every run and machine.
HASH_SEED = 42


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash_key(c: Column | str) -> Column:
    """XXH64 of the value (UTF-8 bytes for strings), seed 42, as signed bigint."""
    return F.xxhash64(_col(c))


def positive_mod(c: Column | str, n: int) -> Column:
    """Non-negative remainder of ``c`` modulo ``n`` (0 to n-1), also for negative ``c``."""
    return F.pmod(_col(c), F.lit(n))


def hash_bucket(c: Column | str, n: int) -> Column:
    """Deterministic bucket 0 to n-1 of a value, as int."""
    return positive_mod(hash_key(c), n).cast("int")


def random_scaled(n: int, seed: int) -> Column:
    """Seeded uniform double in [0, n)."""
    return F.rand(seed) * F.lit(n)


def cast_int(c: Column | str) -> Column:
    """Truncate toward zero to int (2.99 gives 2, -2.99 gives -2); NULL stays NULL.

    ``try_cast`` keeps values outside the int range NULL instead of failing the task.
    """
    return _col(c).try_cast("int")
