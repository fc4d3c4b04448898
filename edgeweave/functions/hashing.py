"""Seeded, repeatable pseudo-random choices computed from the data itself.

A value ``v`` passes a coin flip with probability ``p`` for seed ``s`` when
the first 8 hex digits of ``md5("<s>:<v>")``, read as an unsigned 32-bit
integer, are below ``p * 2**32``.  The rule depends only on the value, so it
gives the same answer on every run, partitioning and engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash32(col: Column, seed: int) -> Column:
    """Unsigned 32-bit hash of ``"<seed>:<value>"`` (first 8 hex digits of MD5)."""
    text = F.concat(F.lit(f"{seed}:"), col.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def coin_flip(col: Column, seed: int, p: float) -> Column:
    """True for values that pass a seeded coin flip of probability ``p``."""
    return hash32(col, seed).cast("double") < F.lit(float(p) * float(1 << 32))
