"""Quality metrics on hand-made and degenerate inputs, and their laws."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Row
from pyspark.sql import functions as F

from cadastra.operators.clean import clean_raw_companies, clean_raw_partners
from cadastra.operators.metrics import (
    Completeness,
    Compliance,
    MaxLength,
    Maximum,
    Minimum,
    Size,
    Uniqueness,
    profile,
    profile_by,
    success_metrics,
)
from cadastra.operators.suites import (
    clean_companies_suite,
    clean_partners_suite,
    raw_companies_suite,
    raw_partners_suite,
)

RAW7 = ", ".join(f"_c{i} string" for i in range(7))
RAW11 = ", ".join(f"_c{i} string" for i in range(11))

# Made-up company and partner rows covering the edge cases of each metric.
EDGE_COMPANIES = [
    ("00000001", "AÇÃO LTDA", "2062", "49", "1000,50", "01", None),
    ("00000002", "BETA; FILHOS", "2046", "10", "9,00", "03", None),
    ("00000003", "GAMA", "1244", "05", "000000000,00", "05", "UNIAO"),
    ("00000003", "GAMA", "1244", "05", "1.234,56", "00", None),
    ("00000005", None, "2062", "49", "abc", "x", None),
    (None, "ZETA", None, None, None, None, None),
]

EDGE_PARTNERS = [
    ("00000001", "1", "HOLDING A", "00000009000100", "22", "20200229", None, "R1", "REP A", "05", "0"),
    ("00000001", "2", "PESSOA B", "***111111**", "49", "19991231", None, None, None, "00", "4"),
    ("00000002", "2", "PESSOA B", "***111111**", "49", "20230230", None, None, None, "00", "8"),
    ("00000003", "3", "FOREIGN C", None, "37", "0", "249", None, None, "00", "9"),
    ("00000003", "3", "FOREIGN D", None, "37", "2023011", "249", None, None, "00", "1"),
    (None, None, "PESSOA E", None, None, None, None, None, None, None, None),
]


def _metrics(df):
    return {(r["entity"], r["instance"], r["name"]): (r["value"], r["status"], r["reason"]) for r in df.collect()}


def test_edge_companies_clean_and_raw_suites(spark):
    raw = spark.createDataFrame(EDGE_COMPANIES, RAW7)
    clean = _metrics(profile(clean_raw_companies(raw), clean_companies_suite()))
    assert clean[("Dataset", "*", "Size")][0] == 6.0
    assert clean[("Column", "cnpj_basico", "Completeness")][0] == 5 / 6
    assert clean[("Column", "capital_social_da_empresa", "Completeness")][0] == 3 / 6
    assert clean[("Column", "porte_da_empresa", "Completeness")][0] == 1.0
    assert clean[("Column", "capital_social_da_empresa", "Maximum")][0] == 1000.5
    assert clean[("Column", "cnpj_basico", "Uniqueness")][0] == 3 / 5
    rules = [k for k in clean if k[2] == "Compliance"]
    assert len(rules) == 1 and clean[rules[0]][0] == 1.0
    raw_m = _metrics(profile(raw, raw_companies_suite()))
    assert raw_m[("Column", "_c4", "Maximum")] == (None, "failure", "wrong_type")
    assert raw_m[("Column", "_c4", "Minimum")] == (None, "failure", "wrong_type")
    assert success_metrics(profile(raw, raw_companies_suite())).count() == 9


def test_edge_partners_suites(spark):
    raw = spark.createDataFrame(EDGE_PARTNERS, RAW11)
    m = _metrics(profile(raw, raw_partners_suite()))
    assert m[("Column", "_c3", "MaxLength")][0] == 14
    assert m[("Column", "_c0", "Uniqueness")][0] == 1 / 5
    assert m[("Column", "_c3", "Uniqueness")][0] == 1 / 3
    assert m[("Column", "_c5", "Completeness")][0] == 5 / 6
    c = _metrics(profile(clean_raw_partners(raw), clean_partners_suite()))
    assert c[("Multicolumn", "cnpj_basico,cnpj_ou_cpf_do_socio", "Uniqueness")][0] == 3 / 5
    assert c[("Column", "data_de_entrada_sociedade", "Completeness")][0] == 2 / 6
    assert all(v[1] == "success" for v in c.values())


def test_zero_rows(spark):
    df = spark.createDataFrame([], "a string, b double")
    m = _metrics(profile(df, [Size(), Completeness("a"), Maximum("b"), MaxLength("a"), Uniqueness(["a"])]))
    assert m[("Dataset", "*", "Size")] == (0.0, "success", None)
    for key in [("Column", "a", "Completeness"), ("Column", "b", "Maximum"), ("Column", "a", "MaxLength"),
                ("Column", "a", "Uniqueness")]:
        assert m[key] == (None, "failure", "empty")


def test_all_null_column_and_absent_column(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 2.0)], "a string, b double")
    rule = Compliance("a in x", F.col("a").isNull() | F.col("a").isin(["x"]))
    m = _metrics(
        profile(df, [Completeness("a"), rule, MaxLength("a"), Uniqueness(["a"]), Minimum("b"), Completeness("zz"),
                     Compliance("bad", "no_such_column > 1")])
    )
    assert m[("Column", "a", "Completeness")][0] == 0.0
    assert m[("Column", "a in x", "Compliance")][0] == 1.0
    assert m[("Column", "a", "MaxLength")] == (None, "failure", "empty")
    assert m[("Column", "a", "Uniqueness")] == (None, "failure", "empty")
    assert m[("Column", "b", "Minimum")] == (1.0, "success", None)
    assert m[("Column", "zz", "Completeness")] == (None, "failure", "missing_column")
    assert m[("Column", "bad", "Compliance")][1:] == ("failure", "missing_column")


def test_appending_a_batch_twice_doubles_size_and_zeroes_uniqueness(spark):
    raw = spark.createDataFrame(EDGE_COMPANIES, RAW7).where(F.col("_c0").isNotNull())
    twice = raw.unionByName(raw)
    m = _metrics(profile(twice, [Size(), Uniqueness(["_c0"])]))
    assert m[("Dataset", "*", "Size")][0] == 10.0
    assert m[("Column", "_c0", "Uniqueness")][0] == 0.0


def test_profile_plans_no_python_and_one_scan_for_scalars(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/socios.parquet")
    plan = profile(clean_raw_partners(raw), clean_partners_suite())._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("FileScan parquet") == 2


values = st.lists(st.one_of(st.none(), st.sampled_from(["a", "b", "c", "", " a"])), max_size=40)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values)
def test_uniqueness_and_completeness_laws(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "a string")
    m = _metrics(profile(df.repartition(3), [Size(), Completeness("a"), Uniqueness(["a"])]))
    present = [x for x in xs if x is not None]
    assert m[("Dataset", "*", "Size")][0] == len(xs)
    if xs:
        assert m[("Column", "a", "Completeness")][0] == len(present) / len(xs)
    if present:
        once = sum(1 for x in set(present) if present.count(x) == 1)
        assert m[("Column", "a", "Uniqueness")][0] == once / len(present)
        assert 0.0 <= m[("Column", "a", "Uniqueness")][0] <= 1.0
    else:
        assert m[("Column", "a", "Uniqueness")][2] == "empty"


def test_fused_suite_equals_single_metrics(spark, odd):
    raw = spark.read.parquet(f"{odd}/empresas.parquet")
    suite = raw_companies_suite()
    fused = _metrics(profile(raw, suite))
    for metric in suite:
        single = _metrics(profile(raw, [metric]))
        assert single.items() <= fused.items()


def test_cleaning_keeps_row_count_and_adds_no_shuffle(spark, odd):
    raw = spark.read.parquet(f"{odd}/socios.parquet")
    clean = clean_raw_partners(raw)
    assert clean.count() == raw.count()
    assert "Exchange" not in clean._jdf.queryExecution().executedPlan().toString()


def test_rules_that_break_on_a_value_fail_alone(spark):
    df = spark.createDataFrame([("a", "1"), ("b", "x"), (None, "2"), ("b", None)], "a string, b string")
    rules = {
        "large": "cast(b as int) > 1", "known": "a in ('a', 'b')", "zero": "1 / (length(a) - 1) > 0",
        "raised": "if(a = 'b', raise_error('no'), true)", "absent": "c = 1",
    }
    suite = [Size(), Completeness("a"), Uniqueness("a"), *(Compliance(k, v) for k, v in rules.items())]
    got = {(r["instance"], r["name"]): (r["value"], r["reason"]) for r in profile(df, suite).collect()}
    assert got == {
        ("*", "Size"): (4.0, None), ("a", "Completeness"): (0.75, None), ("a", "Uniqueness"): (1 / 3, None),
        ("large", "Compliance"): (None, "runtime_error"), ("known", "Compliance"): (0.75, None), ("zero", "Compliance"): (None, "runtime_error"),
        ("raised", "Compliance"): (None, "runtime_error"), ("absent", "Compliance"): (None, "missing_column"),
    }


def test_groups_are_profiled_like_tables_of_their_own(spark):
    rows = [("a", "x", 1.0), ("a", "x", None), ("a", "y", 2.0), ("b", None, None), ("b", None, 3.0), (None, "x", float("nan"))]
    df = spark.createDataFrame(rows, "g string, k string, v double")
    suite = [Size(), Completeness("k"), Maximum("v"), Maximum("k"), MaxLength("k"), Uniqueness("k"), Uniqueness(["k", "v"]), Completeness("absent")]
    got = sorted(map(str, profile_by(df, ["g"], suite).collect()))
    alone = [(g, r) for g in ("a", "b", None) for r in profile(df.where(F.col("g").eqNullSafe(F.lit(g))), suite).collect()]
    assert got == sorted(str(Row(g=g, **r.asDict())) for g, r in alone)
