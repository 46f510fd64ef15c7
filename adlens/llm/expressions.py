"""Column helpers for operators implemented purely with native Spark expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def uniform(*keys: Column | str) -> Column:
    """Hash the keys to a pseudorandom number in [0, 1). It is deterministic, so task retries get the same value."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(1 << 53)
