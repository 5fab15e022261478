"""One row for each partner of a company, from several deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastra.operators.joins import broadcast_if_small
from cadastra.operators.name_matching import linked_names, match_key

NAME = "nome_do_socio_ou_razao_social"


def merged_partners(partners: DataFrame, delivery: DataFrame) -> DataFrame:
    """The cleaned partner rows of both tables, one for each partner.

    Rows are one partner if company and tax id are the same (NULL is an id
    like any other) and their names are in one group of spellings; rows
    without a name are one group.  The partner keeps the spelling that most
    rows have (of several, the least), and its other columns from one whole
    row, of the delivery where it has one there.  Added columns: ``grafias``
    (distinct spellings), ``linhas`` (rows in both tables) and ``novo`` (only
    the delivery has it).

    Names with another spelling are few and looked up beforehand, so the rows
    are dealt out once, and a partner that was sent very often is one row by then.
    """
    keys = ["cnpj_basico", "cnpj_ou_cpf_do_socio"]
    others = [c for c in partners.columns if c not in keys]
    rows = partners.withColumn("sent", F.lit(False)).unionByName(delivery.withColumn("sent", F.lit(True)))
    # The length tells where the first id ends, and a NULL is left out.
    scope = F.concat_ws(":", F.coalesce(F.length("cnpj_basico"), F.lit(-1)), *keys)
    rows = rows.withColumns({"scope": scope, "name": match_key(F.col(NAME))})
    linked = linked_names(rows.where(F.col(NAME).isNotNull()).select("scope", "name"))
    # Names without a letter or digit have an empty key and stay as they are.
    group = F.struct(F.coalesce("least", "name"), F.when(F.col("name") == "", F.col(NAME)))
    merged = rows.join(broadcast_if_small(linked), ["scope", "name"], "left").groupBy(*keys, group.alias("group")).agg(
        F.mode(NAME, deterministic=True).alias(NAME),
        F.size(F.collect_set(NAME)).cast("long").alias("grafias"),
        F.count(F.lit(1)).alias("linhas"),
        F.min("sent").alias("novo"),
        F.max(F.struct("sent", *others)).alias("row"),
    )
    return merged.select(*[F.col(c) if c in (NAME, *keys) else F.col(f"row.{c}") for c in partners.columns], "grafias", "linhas", "novo")
