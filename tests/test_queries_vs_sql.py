"""Every job whose result a SQL statement states returns exactly its rows, on the
regular tables and on the odd ones (NULLs, repeated rows and keys)."""

from __future__ import annotations

import pytest

from cadastra.plans import (
    delivery_jobs,
    estimate_jobs,
    graph_jobs,
    history_jobs,
    model_jobs,
    quality_jobs,
    registry_reports,
    storage_jobs,
)
from conftest import assert_same_as_sql


def _cases():
    for module in (
        registry_reports, quality_jobs, history_jobs, delivery_jobs, graph_jobs, estimate_jobs, storage_jobs, model_jobs
    ):
        for name in dir(module):
            if name.endswith("_SQL") and not name.startswith("_") and not name.endswith("_SQL_BODY"):
                func = name[: -len("_SQL")].lower()
                if hasattr(module, func):
                    yield pytest.param(module, func, name, id=f"{func}")


@pytest.mark.parametrize("module,func,sql_name", list(_cases()))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_query_matches_sql(spark, request, module, func, sql_name, which):
    data_dir = request.getfixturevalue(which)
    df = getattr(module, func)(spark, data_dir)
    assert_same_as_sql(df, data_dir, getattr(module, sql_name))
