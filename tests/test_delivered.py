"""Delivered-line parsing against a plain-Python reading of the same rules."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest
from hypothesis import strategies as st
from cadastra.sources import delivered
from conftest import rows_of, spark_rows

WIDTHS = {"empresas": 7, "socios": 11}


def parse_line(entity: str, line: str):
    """Plain-Python reading: (fields, None) when accepted, (None, reason) when not."""
    body = line[:-1] if line.endswith("\r") else line
    if body == "":
        return None, "blank"
    if body.count('"') % 2 == 1:
        return None, "open_quote"
    fields, cur, inside = [], "", False
    for ch in body:
        if ch == '"':
            inside = not inside
            cur += ch
        elif ch == ";" and not inside:
            fields.append(cur)
            cur = ""
        else:
            cur += ch
    fields.append(cur)
    values = []
    for f in fields:
        v = f[1:-1].replace('""', '"') if len(f) >= 2 and f[0] == '"' and f[-1] == '"' else f
        values.append(None if v == "" else v)
    if entity not in WIDTHS:
        return None, "unknown_entity"
    if len(values) != WIDTHS[entity]:
        return None, "field_count"
    return values, None


def brute_force(lines: pd.DataFrame):
    first = lines.groupby("arquivo")["recebido_em"].transform("min")
    lines = lines[lines["recebido_em"] == first]
    accepted, rejected = [], []
    for r in lines.itertuples(index=False):
        entity = r.arquivo.split("_", 1)[0]
        values, reason = parse_line(entity, r.linha)
        if reason is None:
            accepted.append((r.arquivo, r.recebido_em, r.linha_num, entity, values))
        else:
            rejected.append((r.arquivo, r.recebido_em, r.linha_num, r.linha, reason))
    return rows_of(accepted), rows_of(rejected)


def _lines(spark, rows):
    schema = "arquivo string, recebido_em timestamp, linha_num long, linha string"
    return spark.createDataFrame(rows, schema)


def test_parser_on_hand_made_lines(spark):
    # Made-up delivered lines covering quoting, blanks, widths and re-delivery.
    t1, t2 = dt.datetime(2026, 1, 2, 10, 0), dt.datetime(2026, 2, 1, 9, 0)
    rows = [
        ("empresas_202601_000001.csv", t1, 1, '"00000001";"AÇÃO; LTDA";"2062";"49";"1000,50";"01";""\r'),
        ("empresas_202601_000001.csv", t1, 2, '"00000002";"SAY ""HI""";2046;10;"9,00";03;'),
        ("empresas_202601_000001.csv", t1, 3, ""),
        ("empresas_202601_000001.csv", t1, 4, "\r"),
        ("empresas_202601_000001.csv", t1, 5, '"00000003";"CUT MID'),
        ("empresas_202601_000001.csv", t1, 6, "cnpj;nome;natureza"),
        ("empresas_202601_000001.csv", t1, 7, '"";"";"";"";"";"";""'),
        ("empresas_202601_000001.csv", t2, 1, '"00000009";"LATER";"1";"1";"1";"1";"1"'),
        ("socios_202512_000001.csv", t2, 1, '"00000001";"2";"P";"***1**";"49";"20200229";;"";;"00";"4"'),
        ("socios_202512_000001.csv", t2, 2, '"00000001";"2";"P"'),
        ("outros_202601_000001.csv", t1, 1, "a;b"),
    ]
    lines = _lines(spark, rows)
    got_acc = spark_rows(delivered.ingest_delivered_lines(lines))
    got_rej = spark_rows(delivered.quarantine_malformed_lines(lines))
    want_acc, want_rej = brute_force(pd.DataFrame(rows, columns=["arquivo", "recebido_em", "linha_num", "linha"]))
    assert got_acc == want_acc
    assert got_rej == want_rej
    acc = {r[2]: r[4] for r in got_acc if r[0].startswith("empresas")}
    assert acc[1] == ("00000001", "AÇÃO; LTDA", "2062", "49", "1000,50", "01", None)
    assert acc[2][1] == 'SAY "HI"'
    assert acc[7] == (None,) * 7
    reasons = {(r[0][:5], r[2]): r[4] for r in got_rej}
    assert reasons[("empre", 3)] == "blank" and reasons[("empre", 4)] == "blank"
    assert reasons[("empre", 5)] == "open_quote" and reasons[("empre", 6)] == "field_count"


def test_ingest_matches_brute_force_on_odd_lines(spark, odd):
    path = os.path.join(odd, "arquivo_linhas.parquet")
    lines = spark.read.parquet(path)
    pdf = pd.read_parquet(path)
    pdf["recebido_em"] = pdf["recebido_em"].dt.tz_convert("UTC").dt.tz_localize(None)
    want_acc, want_rej = brute_force(pdf)
    got_acc = spark_rows(delivered.ingest_delivered_lines(lines))
    got_rej = spark_rows(delivered.quarantine_malformed_lines(lines))
    assert got_acc == want_acc
    assert got_rej == want_rej
    # every line of every first delivery appears exactly once in one of the two
    first = delivered.first_deliveries(lines).count()
    assert len(got_acc) + len(got_rej) == first


def test_load_is_idempotent_per_file(spark, sf001, scratch_dir):
    lines = spark.read.parquet(os.path.join(sf001, "arquivo_linhas.parquet"))
    args = (f"{scratch_dir}/raw", f"{scratch_dir}/q", f"{scratch_dir}/loaded")
    first = delivered.load_delivered_lines(lines, *args).count()
    second = delivered.load_delivered_lines(lines, *args).count()
    assert first > 0 and second == 0
    stored = spark.read.parquet(f"{scratch_dir}/raw/empresas").count() + spark.read.parquet(
        f"{scratch_dir}/raw/socios"
    ).count()
    assert stored == first
    socios = spark.read.parquet(f"{scratch_dir}/raw/socios")
    assert socios.columns == [f"_c{i}" for i in range(11)] + delivered.PROVENANCE_COLUMNS
    everything = delivered.read_loaded_records(spark, f"{scratch_dir}/raw", delivered.ENTITY_WIDTHS)
    assert spark_rows(everything) == spark_rows(delivered.ingest_delivered_lines(lines))


field_text = st.text(alphabet=st.sampled_from(list('ab ;"\'Ç\t')), min_size=1, max_size=6)
field_lists = st.lists(st.one_of(st.none(), field_text), min_size=1, max_size=12)


def _encode(fields, quote_all: bool) -> str:
    out = []
    for f in fields:
        if f is None:
            out.append("")
        elif quote_all or any(ch in f for ch in ';"'):
            out.append('"' + f.replace('"', '""') + '"')
        else:
            out.append(f)
    return ";".join(out)


@pytest.mark.parametrize("step", ["empresas", "socios", "quarantine"])
def test_a_stopped_load_leaves_nothing_and_loses_nothing(spark, odd, scratch_dir, step):
    lines = spark.read.parquet(os.path.join(odd, "arquivo_linhas.parquet"))
    half = lines.where("recebido_em < '2026-03-15'")
    raw, quarantine, manifest = places = (f"{scratch_dir}/raw", f"{scratch_dir}/q", f"{scratch_dir}/loaded")

    def seen():
        loads = delivered.finished_loads(spark, manifest)
        return (
            spark_rows(delivered.read_loaded_records(spark, raw, delivered.ENTITY_WIDTHS, loads).drop("carga")),
            spark_rows(delivered.read_quarantine(spark, quarantine, loads).drop("carga")),
        )

    def view(table, path, columns):
        return delivered.register_loaded_table(spark, "stopped_loads", table, path, manifest, columns)

    with pytest.raises(delivered.LoadStopped):
        delivered.load_delivered_lines(half, *places, stop_after=step)
    assert seen() == ([], []) and view("quarentena", quarantine, delivered.REJECTED_TYPES).count() == 0
    delivered.load_delivered_lines(half, *places, run="first")
    first = seen()
    with pytest.raises(delivered.LoadStopped):
        delivered.load_delivered_lines(lines, *places, stop_after=step)
    assert seen() == first
    delivered.load_delivered_lines(lines, *places, run="second")
    assert delivered.load_delivered_lines(lines, *places).count() == 0
    assert seen() == (spark_rows(delivered.ingest_delivered_lines(lines)), spark_rows(delivered.quarantine_malformed_lines(lines)))
    assert {r["execucao"] for r in delivered.finished_loads(spark, manifest).collect()} == {"first", "second"}
    companies = view("empresas", f"{raw}/empresas", {f"_c{i}": "string" for i in range(7)})
    assert companies.count() == delivered.ingest_delivered_lines(lines).where("entidade = 'empresas'").count()
