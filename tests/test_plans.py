"""Physical plans keep the properties that matter on large inputs."""

from __future__ import annotations

import re

import pytest

from cadastra.operators.metrics import Uniqueness, profile
from cadastra.plans import history_jobs, quality_jobs, registry_reports
from cadastra.sources import delivered


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _jobs():
    for module in (registry_reports, quality_jobs, history_jobs):
        for name in dir(module):
            if name.endswith("_SQL") and not name.startswith("_") and not name.endswith("_SQL_BODY"):
                func = name[: -len("_SQL")].lower()
                if hasattr(module, func):
                    yield pytest.param(module, func, id=func)


@pytest.mark.parametrize("module,func", list(_jobs()))
def test_no_python_evaluation(spark, sf001, module, func):
    plan = _plan(getattr(module, func)(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_first_deliveries_filter_lines_where_they_are_read(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/arquivo_linhas.parquet")
    plan = _plan(delivered.first_deliveries(lines))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_uniqueness_reads_only_its_key_columns(spark, sf001):
    socios = spark.read.parquet(f"{sf001}/socios.parquet")
    plan = _plan(profile(socios, [Uniqueness(["_c0", "_c3"])]))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas == ["struct<_c0:string,_c3:string>"]


def test_partner_counts_aggregate_before_joining(spark, sf001):
    plan = _plan(registry_reports.partners_per_company(spark, sf001))
    join_at = min(i for i in (plan.find("SortMergeJoin"), plan.find("BroadcastHashJoin")) if i >= 0)
    # the partner side reaches the join already aggregated per company id
    assert "HashAggregate" in plan[join_at:]
    assert plan[join_at:].count("FileScan parquet") == 2


def test_writes_shuffle_only_on_request(spark, sf001):
    from cadastra.sources.catalog import compact

    df = spark.read.parquet(f"{sf001}/empresas.parquet")
    plan = lambda x: x._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan(compact(df))
    assert "Exchange" in plan(compact(df, 3))
