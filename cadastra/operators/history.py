"""Analytics over the stored metric history.

The history holds one record per (run, metric) write; a retried run is
written again with a later ``gravado_em``.  Every report first keeps the
latest write per (run_id, entity, instance, name) with ``max_by``, an
aggregation with partial merging on every task (Spark runs it sort-based, as
its buffer is a struct).  Per-metric windows (previous day) are partitioned
by metric, so each window partition is bounded by the number of days, not by
the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadastra.functions import utc_date
from cadastra.registry import COMPANIES, COMPANY_COLUMNS, PARTNER_COLUMNS, PARTNERS

HISTORY_COLUMNS = [
    "run_id", "zona", "tabela", "run_ts", "gravado_em", "entity", "instance", "name",
    "value", "status", "reason", "banco", "repositorio",
]
RECORD_KEY = ["run_id", "entity", "instance", "name"]
METRIC_KEY = ["zona", "tabela", "entity", "instance", "name"]


def latest_records(history: DataFrame) -> DataFrame:
    """One row per (run_id, entity, instance, name): its latest write."""
    others = [c for c in HISTORY_COLUMNS if c not in RECORD_KEY]
    latest = history.groupBy(*RECORD_KEY).agg(
        F.max_by(F.struct(*others), F.col("gravado_em")).alias("r")
    )
    return latest.select(*[F.col(c) if c in RECORD_KEY else F.col(f"r.{c}").alias(c) for c in HISTORY_COLUMNS])


def metric_daily_series(history: DataFrame) -> DataFrame:
    """Per metric and UTC day, the value of that day's latest run, with the
    previous day's value and the change."""
    latest = latest_records(history).withColumn("dia", utc_date("run_ts"))
    # One (zone, table, day) holds the records of that day's few runs, so the
    # day's run is picked by a window over it, in the same pass.
    day = Window.partitionBy("zona", "tabela", "dia")
    daily = latest.withColumn("_run", F.max_by("run_id", F.struct("run_ts", "run_id")).over(day)).where(
        F.col("run_id") == F.col("_run")
    )
    w = Window.partitionBy(*METRIC_KEY).orderBy("dia")
    prev = F.lag("value").over(w)
    return daily.select(
        *METRIC_KEY,
        "dia",
        F.col("value").alias("valor"),
        prev.alias("valor_anterior"),
        (F.col("value") - prev).alias("variacao"),
    )


def metric_change_flags(
    daily: DataFrame, size_change: float = 0.2, completeness_drop: float = 0.05
) -> DataFrame:
    """Metric days where Size moved by more than ``size_change`` of the
    previous value, or a Completeness fell by more than ``completeness_drop``."""
    v, p = F.col("valor"), F.col("valor_anterior")
    motivo = (
        F.when((F.col("name") == "Size") & (F.abs(v - p) > F.lit(size_change) * p), F.lit("size_change"))
        .when((F.col("name") == "Completeness") & ((p - v) > F.lit(completeness_drop)), F.lit("completeness_drop"))
    )
    return (
        daily.where(v.isNotNull() & p.isNotNull())
        .withColumn("motivo", motivo)
        .where(F.col("motivo").isNotNull())
        .select("zona", "tabela", "instance", "name", "dia", "valor", "valor_anterior", "motivo")
    )


def latest_metrics_per_table(history: DataFrame) -> DataFrame:
    """The value of every metric from the newest run (by run_ts) of its
    zone and table; a late write of an older run never wins."""
    latest = latest_records(history)
    best = latest.groupBy(*METRIC_KEY).agg(
        F.max_by(F.struct("value", "status", "run_id", "run_ts"), F.struct("run_ts", "run_id")).alias("r")
    )
    return best.select(*METRIC_KEY, "r.value", "r.status", "r.run_id", "r.run_ts")


def positional_names() -> dict[str, dict[str, str]]:
    """Raw positional column -> processed name, per table."""
    return {
        COMPANIES: {f"_c{i}": n for i, n in enumerate(COMPANY_COLUMNS)},
        PARTNERS: {f"_c{i}": n for i, n in enumerate(PARTNER_COLUMNS)},
    }


def raw_vs_processed_completeness(daily: DataFrame, names: dict[str, dict[str, str]] | None = None) -> DataFrame:
    """Completeness before and after cleaning, per table, day and column,
    raw columns matched to processed names by position."""
    names = names or positional_names()
    lookup = F.create_map(
        *[F.lit(x) for t, m in names.items() for raw, proc in m.items() for x in (f"{t}|{raw}", proc)]
    )
    comp = daily.where(F.col("name") == "Completeness")
    raw = comp.where(F.col("zona") == "raw").select(
        "tabela", "dia",
        F.try_element_at(lookup, F.concat_ws("|", "tabela", "instance")).alias("coluna"),
        F.col("valor").alias("bruto"),
    ).where(F.col("coluna").isNotNull())
    processed = comp.where(F.col("zona") == "processed").select(
        "tabela", "dia", F.col("instance").alias("coluna"), F.col("valor").alias("processado")
    )
    return raw.join(processed, ["tabela", "dia", "coluna"]).where(
        F.col("bruto").isNotNull() & F.col("processado").isNotNull()
    ).select("tabela", "dia", "coluna", "bruto", "processado", (F.col("processado") - F.col("bruto")).alias("diferenca"))


def failed_metrics_report(history: DataFrame) -> DataFrame:
    """How often each metric failed, with its reason and first and last day."""
    failed = latest_records(history).where(F.col("status") == "failure").withColumn("dia", utc_date("run_ts"))
    return failed.groupBy("zona", "tabela", "instance", "name", "reason").agg(
        F.count_distinct("run_id").alias("falhas"),
        F.min("dia").alias("primeiro_dia"),
        F.max("dia").alias("ultimo_dia"),
    )


def missing_run_days(history: DataFrame, first_day: dt.date | str, last_day: dt.date | str) -> DataFrame:
    """(zone, table, day) in the period with no profiling record that day.

    The calendar is generated per (zone, table) pair with ``sequence``, so no
    join multiplies data; the period bounds its size.
    """
    pairs = history.select("zona", "tabela").distinct()
    calendar = pairs.select(
        "zona", "tabela",
        F.explode(F.sequence(F.to_date(F.lit(str(first_day))), F.to_date(F.lit(str(last_day))))).alias("dia"),
    )
    seen = history.select("zona", "tabela", utc_date("run_ts").alias("dia")).distinct()
    return calendar.join(seen, ["zona", "tabela", "dia"], "left_anti")
