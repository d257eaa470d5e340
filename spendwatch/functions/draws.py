"""Deterministic pseudorandom values derived from a seed and a row key.

Unlike ``rand``, they do not depend on partitioning or row order, so task retries and reruns
produce the same rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    cos,
    format_string,
    lit,
    log,
    pmod,
    shiftrightunsigned,
    sqrt,
    xxhash64,
)

_UNIFORM_BITS = 52


@dataclass(frozen=True)
class KeyedRandom:
    """Random generator keyed on the ``key`` column. Each ``salt`` gives an independent sample."""

    seed: int
    key: str

    def _bits(self, salt: str) -> Column:
        return xxhash64(lit(f"{self.seed}/{salt}"), self.key)

    def uniform(self, salt: str, low: float = 0.0, high: float = 1.0) -> Column:
        """Sample uniformly between ``low`` and ``high``."""
        random_bits = shiftrightunsigned(self._bits(salt), 64 - _UNIFORM_BITS)
        return low + (high - low) * ((random_bits + 0.5) / float(2**_UNIFORM_BITS))

    def normal(self, salt: str) -> Column:
        """Sample from the standard normal distribution using the Box-Muller transform."""
        radius = sqrt(-2.0 * log(self.uniform(f"{salt}/radius")))
        return radius * cos(self.uniform(f"{salt}/angle", 0.0, math.tau))

    def index(self, salt: str, count: int) -> Column:
        """Sample an integer uniformly from 0 to ``count`` - 1."""
        return pmod(self._bits(salt), lit(count))

    def choice(self, salt: str, options: Sequence[str]) -> Column:
        """Sample one value from a short list of options."""
        return lit(list(options))[self.index(salt, len(options))]

    def hex_digits(self, salt: str, count: int) -> Column:
        """Generate ``count`` lowercase hexadecimal digits. ``count`` must be at most 15."""
        return format_string(f"%0{count}x", self.index(salt, 16**count))
