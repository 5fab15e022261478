"""How the data of a key changed: over time, and from one table to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def version_history(statements: DataFrame, key: str, at: str, order: list[str], columns: list[str]) -> DataFrame:
    """The versions of every non-NULL ``key``, with the time each was valid.

    Each row states the key's ``columns`` from the time ``at`` on; of several
    at one time, the last by ``order`` counts.  Equal consecutive statements
    are one version (NULL equals NULL, NaN equals NaN), and data that returns
    after a change is a new one.  Returns ``key``, ``versao`` from 1,
    ``valida_de``, ``valida_ate`` (NULL for the current version) and ``columns``.

    Statements are reduced to one for each key and time before they are
    ordered, so a key's window has as many rows as there were deliveries.
    """
    last = statements.where(F.col(key).isNotNull()).groupBy(key, F.col(at).alias("valida_de")).agg(
        F.max_by(F.struct(*columns), F.struct(*order)).alias("dados")
    )
    times = Window.partitionBy(key).orderBy("valida_de")
    changed = ~F.col("dados").eqNullSafe(F.lag("dados").over(times))
    versions = last.withColumn("mudou", changed).where("mudou")
    return versions.select(
        key, F.row_number().over(times).alias("versao"), "valida_de", F.lead("valida_de").over(times).alias("valida_ate"), "dados.*"
    )


def delivery_changes(base: DataFrame, batch: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """What a delivery says about each of its non-NULL keys.

    A column has changed if a delivered row holds a value there that none of
    the key's rows in ``base`` holds; NULL and NaN are values like others.
    Returns ``key``, ``situacao`` (``nova`` if ``base`` lacks the key,
    ``alterada`` or ``igual``) and ``colunas_alteradas`` in table order.

    Rows are taken apart into single values and counted by key, column and
    value, so rows are never paired, however often a key is repeated.
    """
    # Adding zero makes -0.0 the same text as 0.0.
    texts = [(F.col(c) + F.lit(0.0) if dict(base.dtypes)[c] == "double" else F.col(c)).cast("string") for c in columns]
    values = lambda df, new: df.where(F.col(key).isNotNull()).select(key, F.posexplode(F.array(*texts)).alias("coluna", "valor"), F.lit(new).alias("nova"))
    sides = values(base, False).unionByName(values(batch, True)).groupBy(key, "coluna", "valor").agg(
        F.bool_or("nova").alias("entregue"), F.bool_or(~F.col("nova")).alias("conhecido")
    )
    keys = sides.groupBy(key).agg(
        F.bool_or("entregue").alias("entregue"), F.bool_or("conhecido").alias("conhecida"),
        F.array_sort(F.collect_set(F.when(~F.col("conhecido"), F.col("coluna")))).alias("mudaram"),  # as many as columns
    )
    names = F.array(*map(F.lit, columns))
    changed = F.when(F.col("conhecida"), F.transform("mudaram", lambda i: F.get(names, i))).otherwise(F.array().cast("array<string>"))
    status = F.when(~F.col("conhecida"), "nova").when(F.size("mudaram") > 0, "alterada").otherwise("igual")
    return keys.where("entregue").select(key, status.alias("situacao"), changed.alias("colunas_alteradas"))
