"""Delivered file lines ingested as a stream.

Each micro-batch (``foreachBatch``) drops files already seen in earlier
micro-batches, keeps each remaining file's first delivery, parses the lines,
and writes under ``root``:

* ``raw/<entity>/batch_id=N``  the positional raw records ``_c0..`` with the
  file, arrival and line they came from (the accepted lines, read back by
  ``read_accepted``)
* ``quarantine/batch_id=N``  rejected lines with the reason
* ``metric_history``  partner-metric snapshots (optional)

and its running state under the checkpoint folder:

* ``month_counts/batch_id=N``  accepted lines per (entity, reference month)
* ``partner_state/batch_id=N`` metric state of the partner records (optional),
  compacted every ``COMPACT_EVERY`` micro-batches into ``partner_compact``
* ``seen_files/batch_id=N``  file names seen in that micro-batch.  Every output of micro-batch N is written with overwrite
into its own ``batch_id=N`` folder and the seen files last, so a micro-batch
replayed after a failure rewrites exactly what it wrote before: the result
after any stop and restart equals a single uninterrupted run.  Progress
(source offsets) lives in Spark's checkpoint; nothing is dropped for
lateness, since no watermark is used and file names, not times, decide what
was seen.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cadastra.operators.metric_state import StateSpec, combine_states, combined_metrics_of, save_state, write_state
from cadastra.sources import delivered
from cadastra.sources.catalog import ensure_namespace
from cadastra.sources.delivered import ENTITY_WIDTHS, reference_month_of
from cadastra.sources.history_store import save_metrics, tag_metrics

PARTNER_STATE = StateSpec(
    completeness=tuple(f"_c{i}" for i in range(11)), max_length=("_c3",), uniqueness=("_c0", "_c3")
)
# Every this many micro-batches the partner states are compacted into one.
COMPACT_EVERY = 16


def _read_optional(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


class LineIngest:
    """The micro-batch function of the delivered-line stream."""

    def __init__(
        self,
        root: str,
        checkpoint: str,
        profile_partners: bool = False,
        widths: dict[str, int] | None = None,
        raw_namespace: str | None = None,
    ):
        self.root = root.rstrip("/")
        self.checkpoint = checkpoint.rstrip("/")
        self.profile_partners = profile_partners
        self.widths = widths or ENTITY_WIDTHS
        self.raw_namespace = raw_namespace

    def _register_raw(self, spark: SparkSession, entity: str, width: int, batch_id: int) -> None:
        """Keep the raw table ``<namespace>.<entity>`` (partitioned by the
        micro-batch that loaded the rows) aware of this micro-batch."""
        name = f"`{self.raw_namespace}`.`{entity}`"
        columns = ", ".join(f"_c{i} STRING" for i in range(width))
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns}, batch_id INT) USING parquet "
            f"PARTITIONED BY (batch_id) LOCATION '{self.root}/raw/{entity}'"
        )
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION (batch_id={int(batch_id)})")
        spark.catalog.refreshTable(f"{self.raw_namespace}.{entity}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines = batch.select("arquivo", "recebido_em", "linha_num", "linha")
        seen = _read_optional(spark, f"{self.checkpoint}/seen_files", "arquivo string, batch_id int")
        if seen is not None:
            seen = seen.where(F.col("batch_id") < batch_id).select("arquivo")
        parsed = delivered.parse_lines(delivered.first_deliveries(lines, seen), self.widths)
        # Of an accepted line only the fields are read again.
        parsed = parsed.withColumn("linha", F.when(F.col("motivo").isNotNull(), F.col("linha"))).persist()
        try:
            accepted = delivered.accepted_lines(parsed)
            out = f"batch_id={batch_id}"

            def raw_records(entity: str) -> None:
                records = accepted.where(F.col("entidade") == entity).select(
                    *[F.col("campos")[i].alias(f"_c{i}") for i in range(self.widths[entity])], "arquivo", "recebido_em", "linha_num"
                )
                records.write.mode("overwrite").parquet(f"{self.root}/raw/{entity}/{out}")

            def register(entity: str) -> None:
                if self.raw_namespace:
                    self._register_raw(spark, entity, self.widths[entity], batch_id)

            def raw_table(entity: str) -> None:
                raw_records(entity)
                register(entity)

            def quarantine() -> None:
                delivered.rejected_lines(parsed).write.mode("overwrite").parquet(f"{self.root}/quarantine/{out}")

            def month_counts() -> None:
                counts = accepted.groupBy("entidade", reference_month_of(F.col("arquivo")).alias("mes_referencia"))
                counts.agg(F.count(F.lit(1)).alias("linhas")).write.mode("overwrite").parquet(f"{self.checkpoint}/month_counts/{out}")

            def partner_state() -> None:
                partners = delivered.records_of(accepted, "socios", self.widths["socios"])
                save_state(partners, PARTNER_STATE, f"{self.checkpoint}/partner_state", out)
                if batch_id > 0 and batch_id % COMPACT_EVERY == 0:
                    compact_partner_state(spark, self.checkpoint, batch_id)
                self._store_snapshot(spark, batch, batch_id)

            # The first write parses and keeps the lines.  The others only read
            # them and are short, so they run side by side, each with the steps
            # that need nothing but its result.
            if self.raw_namespace:
                ensure_namespace(spark, self.raw_namespace)
            first, *others = self.widths
            raw_records(first)
            steps = [partial(register, first), *(partial(raw_table, e) for e in others), quarantine, month_counts]
            steps += [partner_state] * self.profile_partners
            with ThreadPoolExecutor(max_workers=len(steps)) as pool:
                for done in [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]:
                    done.result()
            parsed.select("arquivo").distinct().write.mode("overwrite").parquet(f"{self.checkpoint}/seen_files/{out}")
        finally:
            parsed.unpersist()

    def _store_snapshot(self, spark: SparkSession, batch: DataFrame, batch_id: int) -> None:
        """Append the current partner metrics to the metric history, keyed by
        the micro-batch and timed by its latest arrival (so a replay rewrites
        the same records)."""
        arrived = batch.agg(F.max("recebido_em")).first()[0]
        if arrived is None:
            return
        tags = {"table": "socios", "source": "stream"}
        snapshot = tag_metrics(
            partner_profile_snapshot(spark, self.checkpoint, batch_id), f"stream-batch-{batch_id:08d}", arrived, tags
        )
        save_metrics(snapshot, f"{self.root}/metric_history", "raw", "socios")


def start_line_ingest(
    lines_stream: DataFrame,
    root: str,
    checkpoint: str,
    profile_partners: bool = False,
    available_now: bool = True,
    raw_namespace: str | None = None,
) -> StreamingQuery:
    """Start the ingest stream; with ``available_now`` it processes what is
    in the source and stops (restart it later to continue).  With
    ``raw_namespace`` the raw records also form catalog tables there."""
    writer = (
        lines_stream.writeStream.foreachBatch(
            LineIngest(root, checkpoint, profile_partners, raw_namespace=raw_namespace)
        )
        .option("checkpointLocation", f"{checkpoint.rstrip('/')}/progress")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_accepted(spark: SparkSession, root: str, widths: dict[str, int] | None = None) -> DataFrame:
    """Every accepted line so far, in the accepted-line shape, read back from
    the raw records (which keep their file, arrival and line)."""
    return delivered.read_loaded_records(spark, f"{root}/raw", widths or ENTITY_WIDTHS).select(
        *delivered.ACCEPTED_COLUMNS
    )


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/quarantine").select(*delivered.REJECTED_COLUMNS)


def read_month_counts(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Running counts kept in the stream's checkpoint: the per-micro-batch
    counts summed."""
    return spark.read.parquet(f"{checkpoint}/month_counts").groupBy("entidade", "mes_referencia").agg(
        F.sum("linhas").cast("long").alias("linhas")
    )


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _latest_batch(spark: SparkSession, checkpoint: str) -> int:
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(f"{checkpoint}/partner_state")
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [st.getPath().getName() for st in fs.listStatus(base)]
    return max(int(n.split("=", 1)[1]) for n in names if n.startswith("batch_id="))


def partner_state_folders(spark: SparkSession, checkpoint: str, upto: int) -> list[str]:
    """The stored states covering micro-batches ``0..upto``: the latest
    compacted state at or below ``upto`` and the deltas after it."""
    base = (upto // COMPACT_EVERY) * COMPACT_EVERY
    compacted = f"{checkpoint}/partner_compact/batch_id={base}"
    if base > 0 and _exists(spark, f"{compacted}/scalar"):
        folders, first = [compacted], base + 1
    else:
        folders, first = [], 0
    deltas = [f"{checkpoint}/partner_state/batch_id={k}" for k in range(first, upto + 1)]
    return folders + [d for d in deltas if _exists(spark, f"{d}/scalar")]


def compact_partner_state(spark: SparkSession, checkpoint: str, batch_id: int) -> None:
    """Merge the states up to ``batch_id`` into one compacted state (from the
    previous compaction and the deltas since), so later snapshots read a
    bounded number of folders.  Rewriting it on a replay gives the same."""
    scalar, freqs = combine_states(spark, PARTNER_STATE, partner_state_folders(spark, checkpoint, batch_id - 1) + [
        f"{checkpoint}/partner_state/batch_id={batch_id}"
    ])
    write_state(scalar, freqs, f"{checkpoint}/partner_compact/batch_id={batch_id}")


def partner_profile_snapshot(spark: SparkSession, checkpoint: str, upto: int | None = None) -> DataFrame:
    """Raw partner metrics over every partner record ingested up to
    micro-batch ``upto`` (the latest when None), from the states kept in the
    stream's checkpoint: at most one compacted state plus the deltas since."""
    upto = _latest_batch(spark, checkpoint) if upto is None else upto
    metrics = combined_metrics_of(spark, PARTNER_STATE, partner_state_folders(spark, checkpoint, upto))
    return metrics.withColumns(
        {
            "status": F.when(F.col("value").isNull(), F.lit("failure")).otherwise(F.lit("success")),
            "reason": F.when(F.col("value").isNull(), F.lit("empty")),
        }
    )
