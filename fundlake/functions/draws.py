"""Deterministic pseudorandom values."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, xxhash64

from fundlake.functions import ColumnOrName

_STEP = Decimal("0.000001")


def keyed_uniform(
    seed: int, stream: str, keys: list[ColumnOrName], bounds: tuple[str, str]
) -> Column:
    """Return a uniformly distributed ``decimal(7,6)`` within the inclusive ``bounds``.

    The value is derived from a hash of the seed, stream name and keys. Unlike ``rand``, it is
    deterministic across cluster sizes and task retries.
    """
    low, high = (int(Decimal(bound) / _STEP) for bound in bounds)
    steps = pmod(xxhash64(lit(f"{seed}/{stream}"), *keys), lit(high - low + 1)) + low
    return (steps.cast("decimal(7,0)") * lit(_STEP)).cast("decimal(7,6)")
