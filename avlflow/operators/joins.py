"""Joins against small dimension tables whose size is checked first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension side, in estimated bytes, that is broadcast to every task.
MAX_BROADCAST_BYTES = 256 * 1024 * 1024


def dimension_join(big: DataFrame, small: DataFrame, on, how: str, small_rows: int, row_bytes: int = 64) -> DataFrame:
    """Join ``big`` to ``small``, broadcasting ``small`` only when its size is proven small.

    ``small_rows`` is an upper bound on the rows of ``small`` (for example a
    count of the table it was built from).  Beyond the limit the plan falls
    back to a shuffled join, which adaptive execution can still split when a
    key is skewed.
    """
    if small_rows * row_bytes <= MAX_BROADCAST_BYTES:
        small = F.broadcast(small)
    return big.join(small, on=on, how=how)
