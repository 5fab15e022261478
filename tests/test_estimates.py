"""Sketch-based estimates stay inside their stated error bounds."""

from __future__ import annotations

import os
import threading

import pandas as pd
from pyspark.sql import functions as F

from cadastra.operators import sketches
from cadastra.operators.metric_state import StateSpec, combined_metrics, save_state
from cadastra.operators.metrics import profile
from cadastra.operators.suites import raw_partners_suite
from cadastra.plans import estimate_jobs
from cadastra.plans.tables import clean_companies_of


def _raw(spark, d, t):
    return spark.read.parquet(os.path.join(d, f"{t}.parquet"))


def test_distinct_estimates_within_five_percent(spark, sf001):
    est = {(r[0], r[1]): r[2] for r in estimate_jobs.approx_distinct_ids(spark, sf001).collect()}
    for (t, c), value in est.items():
        exact = _raw(spark, sf001, t).where(F.col(c).isNotNull()).select(c).distinct().count()
        assert abs(value - exact) <= 0.05 * exact


def test_quantile_ranks_within_one_percent(spark, odd):
    values = sorted(
        v for (v,) in clean_companies_of(spark, odd).select("capital_social_da_empresa").collect()
        if v is not None and v == v
    )
    n = len(values)
    for p, v in estimate_jobs.approx_capital_quantiles(spark, odd).collect():
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert ranks, f"{v} is not an input value"
        assert min(abs(r - p * n) for r in ranks) <= 0.01 * n


def _check_heavy_hitters(found: dict, exact: pd.Series, n: int, share: float = 0.01):
    for key, count in exact.items():
        if count >= share * n:
            assert key in found
    for key, est in found.items():
        assert exact[key] >= 0.005 * n
        assert abs(est - exact[key]) <= 0.005 * n


def test_heavy_hitters_on_registry(spark, sf001):
    found = {r[0]: r[1] for r in estimate_jobs.heavy_hitter_companies(spark, sf001).collect()}
    pdf = pd.read_parquet(os.path.join(sf001, "socios.parquet"))
    exact = pdf["_c0"].dropna().value_counts()
    _check_heavy_hitters(found, exact, int(exact.sum()))
    assert "99000001" in found
    n = int(exact.sum())
    assert found == {key: int(c) for key, c in exact.items() if c >= 0.01 * n}


def test_heavy_hitters_with_a_hot_key_over_many_partitions(spark):
    # Made-up keys: one key holds a third of the rows, a few are warm, most are rare.
    rows = [("HOT",)] * 30000 + [(f"W{i}",) for i in range(5) for _ in range(1500)] + [(f"R{i}",) for i in range(52500)]
    df = spark.createDataFrame(rows, "k string").repartition(16)
    exact = pd.Series([r[0] for r in rows]).value_counts()
    n = len(rows)
    found = {r[0]: r[1] for r in sketches.heavy_hitters(df, "k", share=0.03, tracked=1000).collect()}
    assert found == {key: int(c) for key, c in exact.items() if c >= 0.03 * n}


def test_sampled_profile_estimates_size(spark, sf001):
    out = {(r["instance"], r["name"]): r["value"] for r in estimate_jobs.sampled_table_profile(spark, sf001).collect()}
    n = _raw(spark, sf001, "socios").count()
    assert abs(out[("*", "Size")] - n) <= 0.1 * n
    assert len(out) == 15


def test_sampled_uniqueness_is_near_the_truth(spark, sf001):
    socios = _raw(spark, sf001, "socios")
    exact = {r["instance"]: r["value"] for r in profile(socios, raw_partners_suite()).where("name = 'Uniqueness'").collect()}
    found = {r["instance"]: r["value"] for r in estimate_jobs.sampled_table_profile(spark, sf001).where("name = 'Uniqueness'").collect()}
    assert found.keys() == exact.keys() and all(abs(found[c] - exact[c]) < 0.03 for c in exact)


def test_parts_of_a_state_are_written_side_by_side(spark, scratch_dir, monkeypatch):
    all_writing = threading.Barrier(3, timeout=30)
    write = type(spark.range(1).write).parquet

    def parquet(self, *args, **kwargs):
        all_writing.wait()
        write(self, *args, **kwargs)

    monkeypatch.setattr(type(spark.range(1).write), "parquet", parquet)
    spec = StateSpec(completeness=("a", "b"), uniqueness=("a", "b"))
    save_state(spark.createDataFrame([("x", "1"), ("x", None)], "a string, b string"), spec, scratch_dir, "one")
    found = {(r["instance"], r["name"]): r["value"] for r in combined_metrics(spark, spec, scratch_dir).collect()}
    assert found["b", "Completeness"] == 0.5 and found["a", "Uniqueness"] == 0 and found["b", "Uniqueness"] == 1
