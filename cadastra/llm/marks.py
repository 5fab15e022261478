"""A bitmap of fixed size that says which values are worth keeping.

A first pass over texts finds what occurs in several of them; in a second,
each task needs to know which of its own items those are.  However many there
are, the bitmap has ``2 ** BITS`` bits.  It may keep an item too many, never
one too few, so an exact join follows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 26


def marked(values: DataFrame, value: Column) -> np.ndarray:
    """The bitmap of ``value``, numbers from 0 to before ``2 ** 32``."""
    place = F.shiftright(value.cast("long"), 32 - BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(F.lit(63).cast("long")).cast("int"))
    groups = values.groupBy(F.shiftright(place, 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()  # 2 ** (BITS - 6) rows at most
    bitmap = np.zeros(1 << (BITS - 6), dtype=np.int64)
    bitmap[groups.column("at").to_numpy()] = groups.column("bits").to_numpy()
    return bitmap.view(np.uint64)


def are_marked(bitmap: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which of the numbers may be in the bitmap?"""
    place = values.astype(np.uint64) >> np.uint64(32 - BITS)
    return (bitmap[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
