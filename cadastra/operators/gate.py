"""Rules learned from a table, that a later delivery has to keep."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A column may be filled by this share less than before.
ABNORMAL_DROP = 0.05


def delivery_rules(base: DataFrame, batch: DataFrame, filled: list[str], coded: list[str], drop: float = ABNORMAL_DROP) -> DataFrame:
    """One row per rule: ``coluna, regra, limite, observado, aprovada, reprovadas``.

    ``completude``, for the columns ``filled``: the share of rows that are not
    NULL is at most ``drop`` below that of ``base``.  ``dominio``, for the
    columns ``coded``: every value is NULL or occurs in ``base``.  An empty
    delivery keeps all rules; an empty ``base`` asks for no filled columns.

    Values are counted before they meet those of ``base``, so that repeated
    codes cost one row.
    """

    def values(df: DataFrame) -> DataFrame:
        columns = list(dict.fromkeys([*filled, *coded]))
        pairs = F.array(*[F.struct(F.lit(c).alias("coluna"), (F.col(c) if c in coded else F.when(F.col(c).isNotNull(), "")).alias("valor")) for c in columns])
        return df.select(F.inline(pairs)).groupBy("coluna", "valor").agg(F.count(F.lit(1)).alias("n"))

    sides = values(batch).withColumn("antes", F.lit(None).cast("long")).unionByName(values(base).select("coluna", "valor", F.lit(None).cast("long").alias("n"), F.col("n").alias("antes")))
    both = sides.groupBy("coluna", "valor").agg(F.sum("n").alias("n"), F.sum("antes").alias("antes"))
    rows = both.groupBy("coluna").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("linhas"), F.sum("antes").alias("linhas_antes"),
        F.coalesce(F.sum(F.when(F.col("valor").isNull(), F.col("n"))), F.lit(0)).alias("vazias"),
        F.coalesce(F.sum(F.when(F.col("valor").isNull(), F.col("antes"))), F.lit(0)).alias("vazias_antes"),
        F.coalesce(F.sum(F.when(F.col("valor").isNotNull() & F.col("antes").isNull(), F.col("n"))), F.lit(0)).alias("desconhecidas"),
    )
    kept = lambda failed, total: F.coalesce(F.try_divide(F.col(total) - F.col(failed), F.col(total)), F.lit(1.0))
    rule = lambda name, limit, failed: F.struct(
        F.lit(name).alias("regra"), limit.alias("limite"), kept(failed, "linhas").alias("observado"), F.col(failed).cast("long").alias("reprovadas")
    )
    least = F.coalesce(F.try_divide(F.col("linhas_antes") - F.col("vazias_antes"), F.col("linhas_antes")), F.lit(0.0)) - F.lit(drop)
    rules = F.array_compact(F.array(
        F.when(F.col("coluna").isin(filled), rule("completude", least, "vazias")), F.when(F.col("coluna").isin(coded), rule("dominio", F.lit(1.0), "desconhecidas"))
    ))
    return rows.select("coluna", F.explode(rules).alias("r")).select(
        "coluna", "r.regra", "r.limite", "r.observado", (F.col("r.observado") >= F.col("r.limite")).alias("aprovada"), "r.reprovadas"
    )
