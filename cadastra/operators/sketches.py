"""Bounded-error estimates for tables too large to count exactly often.

* distinct counts: HyperLogLog++ (``approx_count_distinct``), one fixed-size
  register array per task, merged;
* quantiles: Greenwald-Khanna summaries (``percentile_approx``), rank error
  at most ``n / accuracy``;
* heavy hitters: candidates from a frequent-items sketch (``approx_top_k``),
  then counted exactly;
* profiles of a sample of rows, and of keys where repetition matters.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastra.operators.metrics import Metric, Uniqueness, profile


def approx_distinct_columns(df: DataFrame, columns: list[str], rsd: float = 0.01) -> DataFrame:
    """One row per column, ``(coluna, estimativa)``: every sketch is built in
    the same pass over the table."""
    agg = df.agg(*[F.approx_count_distinct(c, rsd).cast("double").alias(f"_e{i}") for i, c in enumerate(columns)])
    return agg.select(
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("coluna"), F.col(f"_e{i}").alias("estimativa")) for i, c in enumerate(columns)])
        )
    )


def approx_quantiles(df: DataFrame, column: str, probabilities: list[float], accuracy: int = 10_000) -> DataFrame:
    """One row per probability: a value of ``column`` whose rank is within
    ``n / accuracy`` of ``p * n``; NULL and NaN are left out."""
    c = F.col(column)
    finite = df.where(c.isNotNull() & ~F.isnan(c))
    q = finite.agg(F.percentile_approx(c, list(probabilities), accuracy).alias("q"))
    return q.select(
        F.inline(F.arrays_zip(F.array(*[F.lit(float(p)) for p in probabilities]).alias("p"), F.col("q").alias("valor")))
    )


def heavy_hitters(df: DataFrame, column: str, share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Exactly the keys of ``column`` that hold at least ``share`` of the
    non-NULL rows, with their counts, in two passes over that column.

    The first finds candidates with a sketch of ``tracked`` counters in each
    task.  Its estimates are off by a few rows in ``tracked``, so among twice
    as many candidates as keys can hold such a share, none is missing.  The
    second counts the candidates.
    """
    most = math.ceil(1 / share)
    if tracked < 20 * most:
        raise ValueError("the share is too small for so few counters")
    keys = df.select(F.col(column).cast("string").alias(column)).where(F.col(column).isNotNull())
    top = keys.agg(F.expr(f"approx_top_k(`{column}`, {2 * most}, {tracked})").alias("top"))
    candidates = top.select(F.explode("top.item").alias(column))
    counted = keys.join(F.broadcast(candidates), column, "left_semi").groupBy(column).agg(F.count(F.lit(1)).alias("linhas_estimadas"))
    return counted.where(F.col("linhas_estimadas") >= share * keys.agg(F.count(F.lit(1))).scalar())


def sampled_profile(df: DataFrame, metrics: list[Metric], fraction: float, seed: int) -> DataFrame:
    """Estimates of a metric list from a share of the table.

    Most metrics come from a random sample of rows, Size scaled back; MaxLength,
    Minimum and Maximum are those of the sample.  In such a sample repeated
    keys look unique, so Uniqueness counts the keys seen once among a sample of
    keys, each with all its rows, over the sampled rows that have a key.
    """
    rows = df.sample(withReplacement=False, fraction=fraction, seed=seed)
    parts = [profile(rows, [m for m in metrics if not isinstance(m, Uniqueness)])]
    for m in metrics:
        if isinstance(m, Uniqueness):
            chosen = F.pmod(F.xxhash64(F.lit(seed), *m.columns), F.lit(1_000_000)) < fraction * 1_000_000
            counts = df.select(*m.columns).dropna(how="all").where(chosen).groupBy(*m.columns).count()
            total = rows.select(*m.columns).dropna(how="all").agg(F.count(F.lit(1)).alias("n")).scalar()
            value = F.least(F.try_divide(F.count_if(F.col("count") == 1), total), F.lit(1.0))
            parts.append(profile(df.limit(0), [m]).select("entity", "instance", "name").join(F.broadcast(counts.agg(value.alias("value")))).select(
                "*", F.when(F.col("value").isNull(), "failure").otherwise("success").alias("status"), F.when(F.col("value").isNull(), "empty").alias("reason")
            ))
    scaled = F.when(F.col("name") == "Size", F.col("value") / F.lit(fraction)).otherwise(F.col("value"))
    return reduce(DataFrame.unionByName, parts).withColumn("value", scaled)
