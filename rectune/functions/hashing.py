"""Seeded, reproducible hash draws for splits and samples.

A pair's draw is ``u = int(first 8 hex digits of md5("seed:user:item"), 16) / 2**32``: it depends
only on the seed and the key, so all lines of one pair land on the same side, and the result does
not depend on partitioning, order or the engine (the same formula runs in DuckDB).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def pair_draw(user: Column | str, item: Column | str, seed: int = 42) -> Column:
    """Uniform draw in [0, 1) from the md5 of ``seed:user:item``."""
    text = F.concat_ws(":", F.lit(str(seed)), F.col(user) if isinstance(user, str) else user,
                       F.col(item) if isinstance(item, str) else item)
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("bigint") / F.lit(TWO_POW_32)
