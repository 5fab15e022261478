"""The latest record per (run, metric), maintained while history records
stream in.

Spark's own streaming aggregation keeps, in the query's checkpointed state
store, the record with the greatest ``gravado_em`` per (run_id, entity,
instance, name); in update mode each micro-batch emits only the keys whose
latest record changed.  Those are upserted into a latest-record catalog
table partitioned by ``run_id``: for the runs touched, the stored rows are
merged with the changes and the run partitions are overwritten (dynamic
partition overwrite), so other runs are never read or rewritten and a
replayed micro-batch writes the same rows again.  No watermark is set: a record written days
after its run is applied like any other, never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cadastra.operators.history import HISTORY_COLUMNS, RECORD_KEY
from cadastra.sources.catalog import session_conf
from cadastra.session import checkpoint_root


class LatestUpsert:
    """Micro-batch function: merge changed latest records into the table."""

    def __init__(self, table: str, table_path: str):
        self.table = table
        self.table_path = table_path.rstrip("/")

    def __call__(self, changes: DataFrame, batch_id: int) -> None:
        spark = changes.sparkSession
        checkpoint_root(spark)
        # Materialised once (reliably, in the checkpoint folder) since it is
        # read twice: for the touched runs and for the merge.
        changes = changes.select(*HISTORY_COLUMNS).checkpoint(eager=True)
        if changes.isEmpty():
            return
        ordered = [c for c in HISTORY_COLUMNS if c != "run_id"] + ["run_id"]
        if not spark.catalog.tableExists(self.table):
            changes.select(*ordered).write.partitionBy("run_id").option("path", self.table_path).saveAsTable(self.table)
            return
        stored = spark.table(self.table).join(changes.select("run_id").distinct(), "run_id", "left_semi").select(*HISTORY_COLUMNS)
        kept = stored.join(changes.select(*RECORD_KEY), RECORD_KEY, "left_anti")
        merged = kept.unionByName(changes).checkpoint(eager=True)
        with session_conf(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
            merged.select(*ordered).repartition("run_id").write.insertInto(self.table, overwrite=True)


def latest_records_stream(history_stream: DataFrame) -> DataFrame:
    """Streaming aggregation: latest write per (run, metric)."""
    others = [c for c in HISTORY_COLUMNS if c not in RECORD_KEY]
    agg = history_stream.groupBy(*RECORD_KEY).agg(F.max_by(F.struct(*others), F.col("gravado_em")).alias("r"))
    return agg.select(*[F.col(c) if c in RECORD_KEY else F.col(f"r.{c}").alias(c) for c in HISTORY_COLUMNS])


def start_latest_records(
    history_stream: DataFrame, table: str, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start maintaining the latest-record catalog table ``table`` stored at
    ``table_path`` (its namespace must exist)."""
    writer = (
        latest_records_stream(history_stream)
        .writeStream.outputMode("update")
        .foreachBatch(LatestUpsert(table, table_path))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_latest_records(spark: SparkSession, table: str) -> DataFrame:
    """The latest-record table, one row per (run, metric)."""
    return spark.table(table).select(*HISTORY_COLUMNS)
