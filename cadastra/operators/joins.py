"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows under which a small side is broadcast (e.g. one row per delivered
# file); beyond it the join stays a shuffle join, whose skewed partitions
# adaptive execution splits.
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, otherwise: str | None = None) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    The size is checked by counting (one short job over an already small,
    aggregated frame), never guessed.  A larger frame is returned unmarked,
    or with the join hint ``otherwise`` (e.g. ``"merge"``) so that no
    estimate can turn it into a broadcast.
    """
    small = df.limit(max_rows + 1).count() <= max_rows
    if small:
        return F.broadcast(df)
    return df.hint(otherwise) if otherwise else df


#: Keys with more than 1 / HEAVY_SHARE of the rows are spread over SPREAD
#: tasks; there are fewer than HEAVY_SHARE of them, whatever the table's size.
HEAVY_SHARE = 200
SPREAD = 64


def look_up(rows: DataFrame, entries: DataFrame, key: str) -> DataFrame:
    """Left join of ``rows`` with ``entries``, which has one row for each key.

    A key that holds a large share of the rows would fill one task.  Its rows
    are dealt out over several, and its entry is copied to each; so are rows
    without a key, which find no entry.
    """
    counts = rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_heavy")).agg(F.count(F.lit(1)).alias("_n"))
    least = rows.count() / HEAVY_SHARE
    heavy = [r["_heavy"] for r in counts.where(F.col("_n") > least).select("_heavy").collect()]  # fewer than HEAVY_SHARE
    is_heavy = F.col(key).isin(heavy) if heavy else F.lit(False)
    seat = (F.monotonically_increasing_id() % SPREAD).cast("int")
    dealt = rows.withColumn("_seat", F.when(F.col(key).isNull() | is_heavy, seat).otherwise(0))
    seats = F.when(is_heavy, F.sequence(F.lit(0), F.lit(SPREAD - 1))).otherwise(F.array(F.lit(0)))
    return dealt.join(entries.withColumn("_seat", F.explode(seats)), [key, "_seat"], "left").drop("_seat")
