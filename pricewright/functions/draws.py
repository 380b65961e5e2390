"""Repeatable random draws from hashes.

A draw is a function of a seed, a stream name (one per generated column) and
a row key, so generated values do not depend on partitioning, row order or
task retries. With ``s = '<seed>:<stream>:<key>'`` the draw is the first 32
bits of ``md5(s)`` divided by 2^32, a value in [0, 1); the same expression
is easy to reproduce in other SQL engines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_TO_32 = 4294967296.0


def uniform(seed: int, stream: str, key: Column) -> Column:
    """A draw in [0, 1) from the first 32 bits of ``md5('<seed>:<stream>:<key>')``."""
    s = F.concat_ws(":", F.lit(str(seed)), F.lit(stream), key.cast("string"))
    bits = F.conv(F.substring(F.md5(s), 1, 8), 16, 10).cast("bigint")
    return bits.cast("double") / F.lit(TWO_TO_32)


def integer_between(seed: int, stream: str, key: Column, low: int, high: int) -> Column:
    """A whole number in [low, high], both inclusive."""
    return (F.lit(low) + F.floor(uniform(seed, stream, key) * F.lit(high - low + 1))).cast("long")


def cents_between(seed: int, stream: str, key: Column, low_cents: int, high_cents: int) -> Column:
    """An amount with 2 decimals in [low, high], drawn in whole cents, as decimal(12,2)."""
    cents = integer_between(seed, stream, key, low_cents, high_cents)
    return (cents.cast("decimal(14,0)") / F.lit(100)).cast("decimal(12,2)")


def pick(seed: int, stream: str, key: Column, choices: Sequence[str]) -> Column:
    """One of ``choices``, each equally likely."""
    index = integer_between(seed, stream, key, 1, len(choices))
    return F.element_at(F.array(*[F.lit(c) for c in choices]), index.cast("int"))
