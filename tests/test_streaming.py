"""Micro-batch functions of the streams: replays and restarts never double
or lose rows."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadastra.operators.history import HISTORY_COLUMNS, latest_records
from cadastra.sources import delivered
from cadastra.sources.catalog import ensure_namespace
from cadastra.streaming import delivered_stream, history_stream
from conftest import spark_rows

LINES_SCHEMA = "arquivo string, recebido_em timestamp, linha_num long, linha string"


def _lines(spark, rows):
    return spark.createDataFrame(rows, LINES_SCHEMA)


def test_line_ingest_replay_and_redelivery(spark, scratch_dir):
    # Made-up deliveries: a company file, its later re-delivery, and a partner file.
    t1, t2, t3 = (dt.datetime(2026, 1, d, 9, 0) for d in (2, 3, 4))
    batch0 = [
        ("empresas_202601_000001.csv", t1, 1, '"00000001";"A";"2062";"49";"1,00";"01";""'),
        ("empresas_202601_000001.csv", t1, 2, '"00000002";"B"'),
    ]
    batch1 = [
        ("empresas_202601_000001.csv", t2, 1, '"00000009";"LATE COPY";"1";"1";"1";"1";"1"'),
        ("socios_202512_000001.csv", t3, 1, '"00000001";"2";"P";"***111111**";"49";"20200229";;;;"00";"4"'),
    ]
    ingest = delivered_stream.LineIngest(
        f"{scratch_dir}/out", f"{scratch_dir}/ck", profile_partners=True, raw_namespace="registro_raw_stream_test"
    )
    ingest(_lines(spark, batch0), 0)
    ingest(_lines(spark, batch0), 0)  # replay of the same micro-batch after a failure
    ingest(_lines(spark, batch1), 1)
    got = spark_rows(delivered_stream.read_accepted(spark, f"{scratch_dir}/out"))
    want = spark_rows(delivered.ingest_delivered_lines(_lines(spark, batch0 + batch1)))
    assert got == want
    assert [r[2] for r in got if r[0].startswith("empresas")] == [1]
    rejected = spark_rows(delivered_stream.read_quarantine(spark, f"{scratch_dir}/out"))
    assert [(r[2], r[4]) for r in rejected] == [(2, "field_count")]
    counts = {(r[0], r[1]): r[2] for r in delivered_stream.read_month_counts(spark, f"{scratch_dir}/ck").collect()}
    assert counts == {("empresas", "202601"): 1, ("socios", "202512"): 1}
    assert spark.table("registro_raw_stream_test.empresas").count() == 1
    assert spark.table("registro_raw_stream_test.socios").select("_c3").first()[0] == "***111111**"
    snapshot = delivered_stream.partner_profile_snapshot(spark, f"{scratch_dir}/ck")
    metrics = {(r[1], r[2]): r[3] for r in snapshot.collect()}
    assert metrics[("*", "Size")] == 1.0 and metrics[("_c3", "MaxLength")] == 11.0


HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("zona", T.StringType()),
        T.StructField("tabela", T.StringType()),
        T.StructField("run_ts", T.TimestampType()),
        T.StructField("gravado_em", T.TimestampType()),
        T.StructField("entity", T.StringType()),
        T.StructField("instance", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("banco", T.StringType()),
        T.StructField("repositorio", T.StringType()),
    ]
)


def _record(run, written_day, value):
    run_ts = dt.datetime(2026, 1, 1, 2, 0)
    return (run, "raw", "empresas", run_ts, dt.datetime(2026, 1, written_day, 3, 0), "Dataset", "*", "Size",
            value, "success", None, "registro_raw", "metricas-qualidade/")


def test_latest_upsert_keeps_newest_write_across_batches(spark, scratch_dir):
    # Made-up history records: run r1 retried later, a late write of an old value, run r2.
    first = [_record("r1", 1, 10.0), _record("r2", 1, 5.0)]
    second = [_record("r1", 3, 12.0)]
    third = [_record("r1", 2, 11.0)]
    ensure_namespace(spark, "registro_metricas_test")
    table = "registro_metricas_test.recentes"
    upsert = history_stream.LatestUpsert(table, f"{scratch_dir}/latest")
    state = []
    for i, rows in enumerate([first, second, third]):
        state += rows
        changes = latest_records(spark.createDataFrame(state, HISTORY_SCHEMA))
        upsert(changes, i)
        if i == 1:
            upsert(changes, i)  # replay
    got = {r["run_id"]: r["value"] for r in history_stream.read_latest_records(spark, table).collect()}
    assert got == {"r1": 12.0, "r2": 5.0}
    assert history_stream.read_latest_records(spark, table).columns == HISTORY_COLUMNS


def test_latest_records_stream_plan_is_stateful_aggregation(spark, scratch_dir):
    src = f"{scratch_dir}/src"
    spark.createDataFrame([_record("r1", 1, 1.0)], HISTORY_SCHEMA).write.parquet(src)
    stream = spark.readStream.schema(HISTORY_SCHEMA).parquet(src)
    agg = history_stream.latest_records_stream(stream)
    assert agg.isStreaming
    ensure_namespace(spark, "registro_metricas_test2")
    q = history_stream.start_latest_records(
        stream, "registro_metricas_test2.recentes", f"{scratch_dir}/latest", f"{scratch_dir}/ck"
    )
    q.awaitTermination()
    out = history_stream.read_latest_records(spark, "registro_metricas_test2.recentes")
    assert out.count() == 1
    assert out.where(F.col("value") == 1.0).count() == 1


def test_partner_states_compact_without_changing_metrics(spark, scratch_dir, monkeypatch):
    from cadastra.operators.metrics import profile
    from cadastra.operators.suites import raw_partners_suite

    monkeypatch.setattr(delivered_stream, "COMPACT_EVERY", 2)
    # Made-up partner files, one per micro-batch, with a company id repeated across files.
    batches = []
    for b in range(5):
        when = dt.datetime(2026, 1, 1 + b, 9, 0)
        rows = [
            (f"socios_202601_00000{b}.csv", when, i + 1, f'"0000000{i % 2}";"2";"P{b}{i}";"***00000{i}**";"49";"20200229";;;;"00";"4"')
            for i in range(3)
        ]
        batches.append(rows)
    ingest = delivered_stream.LineIngest(f"{scratch_dir}/out", f"{scratch_dir}/ck", profile_partners=True)
    for b, rows in enumerate(batches):
        ingest(_lines(spark, rows), b)
        if b == 2:
            ingest(_lines(spark, rows), b)  # replay, compaction included
    assert os.path.isdir(f"{scratch_dir}/ck/partner_compact/batch_id=4")
    folders = delivered_stream.partner_state_folders(spark, f"{scratch_dir}/ck", 4)
    assert folders == [f"{scratch_dir}/ck/partner_compact/batch_id=4"]
    got = {(r[0], r[1], r[2]): r[3] for r in delivered_stream.partner_profile_snapshot(spark, f"{scratch_dir}/ck").collect()}
    all_rows = _lines(spark, [r for rows in batches for r in rows])
    want = {
        (r[0], r[1], r[2]): r[3]
        for r in profile(delivered.records_of(delivered.ingest_delivered_lines(all_rows), "socios"), raw_partners_suite()).collect()
    }
    assert got == want
