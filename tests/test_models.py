"""Size imputation on held-out rows and anomaly flags on a made-up series."""

from __future__ import annotations

import datetime as dt

from cadastra.functions import COMPANY_SIZE_DEFAULT, COMPANY_SIZE_LABELS
from cadastra.operators import models
from cadastra.plans import model_jobs
from cadastra.plans.tables import clean_companies_of


def test_size_model_not_worse_than_majority_on_held_out_rows(spark, sf001):
    acc, majority, n = model_jobs.company_size_model_accuracy(spark, sf001).first()
    assert n > 100
    assert acc >= majority - 0.02


def test_size_model_learns_a_planted_rule(spark):
    # Made-up companies whose size follows their legal form exactly.
    rows = []
    forms = {"2062": 1, "2135": 3, "2305": 5}
    for i in range(600):
        form = list(forms)[i % 3]
        label = COMPANY_SIZE_LABELS[forms[form]]
        rows.append((f"{i:08d}", "X", form, "49", float(i), label, None))
    for i in range(30):
        rows.append((f"9{i:07d}", "Y", "2135", "49", 1.0, COMPANY_SIZE_DEFAULT, None))
    schema = (
        "cnpj_basico string, razao_social_nome_empresarial string, natureza_juridica string, "
        "qualificacao_do_responsavel string, capital_social_da_empresa double, porte_da_empresa string, "
        "ente_federativo_responsavel string"
    )
    df = spark.createDataFrame(rows, schema)
    acc = models.size_model_accuracy(df).first()["acuracia"]
    assert acc > 0.95
    preds = models.predict_size(models.fit_size_model(df), df).collect()
    assert len(preds) == 30
    assert {p["porte_previsto"] for p in preds} == {COMPANY_SIZE_LABELS[3]}


def test_imputation_covers_every_unknown_size(spark, odd):
    companies = clean_companies_of(spark, odd)
    unknown = companies.where(companies.porte_da_empresa == COMPANY_SIZE_DEFAULT).count()
    out = model_jobs.impute_company_size(spark, odd)
    assert out.count() == unknown
    allowed = set(COMPANY_SIZE_LABELS.values())
    assert {r[0] for r in out.select("porte_previsto").distinct().collect()} <= allowed


def test_anomalies_flag_a_planted_drop(spark):
    # Made-up daily Completeness with small noise and one sudden drop.
    start = dt.date(2026, 1, 1)
    rows = []
    for i in range(40):
        value = 0.95 + (0.001 if i % 2 else -0.001)
        if i == 30:
            value = 0.60
        rows.append(("raw", "empresas", "Column", "_c1", "Completeness", start + dt.timedelta(days=i), value))
    daily = spark.createDataFrame(
        rows, "zona string, tabela string, entity string, instance string, name string, dia date, valor double"
    )
    flagged = [r["dia"] for r in models.metric_anomalies(daily).where("anomalia").collect()]
    assert flagged == [start + dt.timedelta(days=30)]


def test_anomaly_model_on_history_runs(spark, sf001):
    out = model_jobs.metric_anomaly_model(spark, sf001)
    assert out.where("anomalia").count() > 0
