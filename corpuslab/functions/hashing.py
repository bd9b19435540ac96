"""Layout-independent pseudo-random draws.

``key_hash(key, seed)`` maps a key to ``[0, 1)``: the first eight hex digits of
``md5("<seed>:<key>")`` read as an unsigned integer and divided by 2^32. A row's
draw depends only on its key, never on partitioning or row order, so samples
built on it repeat exactly on any cluster layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def key_hash(key: Column | str, seed: int) -> Column:
    """Uniform draw in ``[0, 1)`` from the md5 of ``"<seed>:<key>"``."""
    key_col = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key_col.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / F.lit(TWO_POW_32)
