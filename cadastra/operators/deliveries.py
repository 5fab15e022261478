"""Reports over delivered files: re-deliveries and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastra.functions import utc_date
from cadastra.operators.joins import broadcast_if_small
from cadastra.sources.delivered import entity_of, reference_month_of


def redelivered_files(lines: DataFrame) -> DataFrame:
    """Files delivered more than once, their first and last delivery, and
    whether every delivery holds the same multiset of (line number, line).

    Exact comparison without pairing deliveries: count each line per
    delivery, then per (file, line number, line) check that every delivery
    has it, and the same number of times.
    """
    deliveries = lines.groupBy("arquivo", "recebido_em").agg(F.count(F.lit(1)).alias("_n"))
    per_file = (
        deliveries.groupBy("arquivo")
        .agg(
            F.count(F.lit(1)).alias("entregas"),
            F.min("recebido_em").alias("primeira"),
            F.max("recebido_em").alias("ultima"),
        )
        .where(F.col("entregas") >= 2)
    )
    repeated = lines.join(broadcast_if_small(per_file.select("arquivo")), "arquivo", "left_semi")
    copies = repeated.groupBy("arquivo", "linha_num", "linha", "recebido_em").agg(F.count(F.lit(1)).alias("c"))
    per_line = copies.groupBy("arquivo", "linha_num", "linha").agg(
        F.count(F.lit(1)).alias("having"), F.min("c").alias("lo"), F.max("c").alias("hi")
    )
    agreement = per_line.join(per_file.select("arquivo", "entregas"), "arquivo").groupBy("arquivo").agg(
        F.bool_and((F.col("having") == F.col("entregas")) & (F.col("lo") == F.col("hi"))).alias("identicas")
    )
    return per_file.join(agreement, "arquivo", "left").select(
        "arquivo", "entregas", "primeira", "ultima", F.coalesce("identicas", F.lit(True)).alias("identicas")
    )


def delivery_lateness_report(lines: DataFrame) -> DataFrame:
    """Per file: entity, reference month, first arrival, lines of that
    delivery and months between the reference month and the arrival (UTC)."""
    per_delivery = lines.groupBy("arquivo", "recebido_em").agg(F.count(F.lit(1)).alias("linhas"))
    first = per_delivery.groupBy("arquivo").agg(
        F.min_by(F.struct("recebido_em", "linhas"), F.col("recebido_em")).alias("d")
    )
    month = reference_month_of(F.col("arquivo"))
    arrived = utc_date(F.col("d.recebido_em"))
    lateness = (F.year(arrived) * 12 + F.month(arrived)) - (
        F.substring(month, 1, 4).try_cast("int") * 12 + F.substring(month, 5, 2).try_cast("int")
    )
    return first.select(
        "arquivo",
        entity_of(F.col("arquivo")).alias("entidade"),
        month.alias("mes_referencia"),
        F.col("d.recebido_em").alias("recebido_em"),
        F.col("d.linhas").alias("linhas"),
        lateness.cast("int").alias("meses_atraso"),
    )
