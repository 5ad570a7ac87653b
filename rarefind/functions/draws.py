"""Deterministic random values derived from a seed, a namespace and a row key.

Unlike ``rand()``, the values are stable across repartitioning and task retries.
The namespace keeps random streams for different uses independent under the same seed.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

RANDOM_BITS = 60
_MANTISSA_BITS = 53


def seeded_random_int(
    seed: int, namespace: str, *keys: Column | str, bits: int = RANDOM_BITS
) -> Column:
    """Return a uniform integer in ``[0, 2 ** bits)``."""
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(f"{namespace}:{seed}"), *keys), 64 - bits
    )


def uniform(seed: int, namespace: str, *keys: Column | str) -> Column:
    """Return a uniform double in ``[0, 1)``."""
    return seeded_random_int(seed, namespace, *keys, bits=_MANTISSA_BITS) / float(
        2**_MANTISSA_BITS
    )


def create_rng(seed: int, namespace: str, *keys: int) -> np.random.Generator:
    """Create a seeded NumPy generator for a single tree, block or search."""
    return np.random.default_rng([seed % 2**64, *namespace.encode(), *keys])
