"""Reusable metric states: profile batches once, combine them later.

A state holds what a metric needs to be recomputed over any union of
batches: row and non-NULL counts and maximum lengths (one row per batch), and
for Uniqueness the exact frequency of every key (one row per key per batch).
States of batches combine by summing counts, taking maxima and summing key
frequencies, so adding a delivery never rescans earlier batches.  Stored
states are plain Parquet folders, one per batch.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class StateSpec:
    """Which metrics a state supports."""

    completeness: tuple[str, ...]
    max_length: tuple[str, ...] = ()
    uniqueness: tuple[str, ...] = ()


def scalar_state(df: DataFrame, spec: StateSpec) -> DataFrame:
    """One row: size, non-NULL counts and maximum lengths."""
    return df.agg(
        F.count(F.lit(1)).alias("size"),
        *[F.count(F.col(c)).alias(f"nn__{c}") for c in spec.completeness],
        *[F.max(F.char_length(F.col(c))).alias(f"len__{c}") for c in spec.max_length],
    )


def frequency_state(df: DataFrame, column: str) -> DataFrame:
    """Frequency of every non-NULL value of ``column``."""
    return df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("key")).agg(F.count(F.lit(1)).alias("n"))


def save_state(df: DataFrame, spec: StateSpec, root: str, batch_id: str) -> None:
    """Compute and store the state of one batch under ``root/batch_id``."""
    write_state(scalar_state(df, spec), {c: frequency_state(df, c) for c in spec.uniqueness}, f"{root}/{batch_id}")


def combine_states(spark: SparkSession, spec: StateSpec, folders: list[str]) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Merge stored states into one state (sums, maxima, summed key
    frequencies), in the stored format, e.g. to compact many batches."""
    scal = spark.read.parquet(*[f"{f}/scalar" for f in folders])
    scalar = scal.agg(
        F.sum("size").alias("size"),
        *[F.sum(f"nn__{c}").alias(f"nn__{c}") for c in spec.completeness],
        *[F.max(f"len__{c}").alias(f"len__{c}") for c in spec.max_length],
    )
    freqs = {
        c: spark.read.parquet(*[f"{f}/freq/{c}" for f in folders]).groupBy("key").agg(F.sum("n").alias("n"))
        for c in spec.uniqueness
    }
    return scalar, freqs


def write_state(scalar: DataFrame, freqs: dict[str, DataFrame], folder: str) -> None:
    """Store a state (as ``combine_states`` returns it) under ``folder``; its
    parts are independent and written side by side."""
    parts = {f"{folder}/scalar": scalar} | {f"{folder}/freq/{c}": freq for c, freq in freqs.items()}

    def write(path: str) -> None:
        parts[path].write.mode("overwrite").parquet(path)

    with ThreadPoolExecutor(max_workers=len(parts)) as pool:
        for done in [pool.submit(inheritable_thread_target(scalar.sparkSession)(write), path) for path in parts]:
            done.result()


def _metric_row(entity: str, instance: str, name: str, value) -> F.Column:
    return F.struct(
        F.lit(entity).alias("entity"),
        F.lit(instance).alias("instance"),
        F.lit(name).alias("name"),
        value.cast("double").alias("value"),
    )


def combined_metrics(
    spark: SparkSession, spec: StateSpec, root: str, batch_ids: list[str] | None = None
) -> DataFrame:
    """Metrics of the union of the stored batches (all of them when
    ``batch_ids`` is None), from their states alone."""
    return combined_metrics_of(spark, spec, [f"{root}/{b}" for b in (batch_ids or ["*"])])


def combined_metrics_of(spark: SparkSession, spec: StateSpec, folders: list[str]) -> DataFrame:
    """Metrics of the union of the states stored in ``folders``."""
    scal = spark.read.parquet(*[f"{f}/scalar" for f in folders])
    agg = scal.agg(
        F.sum("size").alias("size"),
        *[F.sum(f"nn__{c}").alias(f"nn__{c}") for c in spec.completeness],
        *[F.max(f"len__{c}").alias(f"len__{c}") for c in spec.max_length],
    )
    rows = [_metric_row("Dataset", "*", "Size", F.col("size"))]
    rows += [
        _metric_row("Column", c, "Completeness", F.try_divide(F.col(f"nn__{c}"), F.col("size")))
        for c in spec.completeness
    ]
    rows += [_metric_row("Column", c, "MaxLength", F.col(f"len__{c}")) for c in spec.max_length]
    out = agg.select(F.inline(F.array(*rows)))
    for c in spec.uniqueness:
        freq = spark.read.parquet(*[f"{f}/freq/{c}" for f in folders]).groupBy("key").agg(F.sum("n").alias("n"))
        uniq = freq.agg(
            F.try_divide(F.count_if(F.col("n") == 1), F.sum("n")).cast("double").alias("value")
        ).select(F.lit("Column").alias("entity"), F.lit(c).alias("instance"), F.lit("Uniqueness").alias("name"), "value")
        out = out.unionByName(uniq)
    return out
