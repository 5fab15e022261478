"""Data-quality metrics computed as Spark aggregations.

A metric list (a *suite*) is turned into one lazy DataFrame in long format::

    entity string, instance string, name string, value double,
    status string, reason string

How it runs:

* every scalar metric (Size, Completeness, Minimum, Maximum, MaxLength,
  Compliance) becomes one aggregate expression of a single ``agg`` over the
  table: one scan, partial aggregation on every task, one tiny final merge;
* each Uniqueness key set is one ``groupBy(key).count()`` (a hash shuffle on
  the key with map-side combining, so a hot key costs one row per task)
  followed by a one-row aggregate;
* the branches are unioned.  Nothing is collected on the driver.

Metrics that cannot be computed fail on their own, with a reason, and never
stop the rest: ``missing_column`` (no such column), ``wrong_type`` (text is
never converted to rescue a numeric metric), ``invalid_predicate`` (a
compliance rule that does not resolve), ``runtime_error`` (a rule that a value
in the table breaks, such as a strict cast) and ``empty`` (no value to measure).
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadastra.sources.history_store import save_metrics, tag_metrics

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("entity", T.StringType()),
        T.StructField("instance", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)
SUCCESS_COLUMNS = ["entity", "instance", "name", "value"]

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


class MetricFailure(Exception):
    """Raised while planning a metric that cannot be computed."""

    def __init__(self, reason: str):
        super().__init__(reason)
        self.reason = reason


def _field(df: DataFrame, column: str) -> T.StructField:
    for f in df.schema.fields:
        if f.name == column:
            return f
    raise MetricFailure("missing_column")


@dataclass(frozen=True)
class Metric:
    """One metric over a table, a column or a column set."""

    @property
    def entity(self) -> str:
        return "Column"

    @property
    def instance(self) -> str:
        raise NotImplementedError

    @property
    def name(self) -> str:
        return type(self).__name__


@dataclass(frozen=True)
class ScalarMetric(Metric):
    """A metric that is one aggregate expression over the whole table."""

    def aggregate(self, df: DataFrame) -> Column:
        raise NotImplementedError


@dataclass(frozen=True)
class Size(ScalarMetric):
    @property
    def entity(self) -> str:
        return "Dataset"

    @property
    def instance(self) -> str:
        return "*"

    def aggregate(self, df: DataFrame) -> Column:
        return F.count(F.lit(1)).cast("double")


@dataclass(frozen=True)
class Completeness(ScalarMetric):
    """Non-NULL rows over all rows; an empty string counts as present."""

    column: str

    @property
    def instance(self) -> str:
        return self.column

    def aggregate(self, df: DataFrame) -> Column:
        _field(df, self.column)
        return F.try_divide(F.count(F.col(self.column)), F.count(F.lit(1))).cast("double")


@dataclass(frozen=True)
class _Extreme(ScalarMetric):
    column: str

    @property
    def instance(self) -> str:
        return self.column

    def _numeric(self, df: DataFrame) -> Column:
        f = _field(df, self.column)
        if not isinstance(f.dataType, _NUMERIC):
            raise MetricFailure("wrong_type")
        return F.col(self.column)


@dataclass(frozen=True)
class Minimum(_Extreme):
    """Least non-NULL value of a numeric column (NaN only if all are NaN)."""

    def aggregate(self, df: DataFrame) -> Column:
        c = self._numeric(df)
        return F.min(c).cast("double")


@dataclass(frozen=True)
class Maximum(_Extreme):
    """Greatest non-NULL value of a numeric column; NaN ranks above numbers."""

    def aggregate(self, df: DataFrame) -> Column:
        c = self._numeric(df)
        return F.max(c).cast("double")


@dataclass(frozen=True)
class MaxLength(ScalarMetric):
    """Most characters (not bytes) of any non-NULL value of a text column."""

    column: str

    @property
    def instance(self) -> str:
        return self.column

    def aggregate(self, df: DataFrame) -> Column:
        f = _field(df, self.column)
        if not isinstance(f.dataType, T.StringType):
            raise MetricFailure("wrong_type")
        return F.max(F.char_length(F.col(self.column))).cast("double")


@dataclass(frozen=True)
class Compliance(ScalarMetric):
    """Rows where a predicate holds, over all rows.  The predicate is a SQL
    expression or a Column; rows where it is NULL do not comply."""

    rule: str
    predicate: str | Column = field(compare=False)

    @property
    def instance(self) -> str:
        return self.rule

    def aggregate(self, df: DataFrame) -> Column:
        pred = F.expr(self.predicate) if isinstance(self.predicate, str) else self.predicate
        try:
            df.select(pred.cast("boolean")).schema
            df.agg(F.count_if(pred.cast("boolean"))).schema  # an aggregate is no predicate
        except AnalysisException as exc:
            missing = "UNRESOLVED_COLUMN" in str(exc) or "cannot be resolved" in str(exc)
            raise MetricFailure("missing_column" if missing else "invalid_predicate") from exc
        return F.try_divide(F.count_if(F.coalesce(pred.cast("boolean"), F.lit(False))), F.count(F.lit(1))).cast(
            "double"
        )


@dataclass(frozen=True)
class Uniqueness(Metric):
    """Rows whose key occurs in exactly one row, over rows whose key is not
    entirely NULL.  For ``a, a, b`` it is 1/3.  In a multi-column key, NULL
    equals NULL position by position."""

    columns: tuple[str, ...]

    def __init__(self, columns):
        object.__setattr__(self, "columns", (columns,) if isinstance(columns, str) else tuple(columns))

    @property
    def entity(self) -> str:
        return "Column" if len(self.columns) == 1 else "Multicolumn"

    @property
    def instance(self) -> str:
        return ",".join(self.columns)

    def frame(self, df: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
        """The value, for each group of ``by``; NULL where no row has a key."""
        types = {c: _field(df, c).dataType for c in self.columns}
        given = [F.col(c).isNotNull() & ~F.isnan(c) if isinstance(t, (T.FloatType, T.DoubleType)) else F.col(c).isNotNull() for c, t in types.items()]
        keyed = df.select(*by, *self.columns)
        if not by:  # a group without keys would vanish
            keyed = keyed.where(reduce(Column.__or__, given))
        counts = keyed.groupBy(*by, *self.columns).agg(F.count(F.lit(1)).alias("n"))
        counts = counts.withColumn("n", F.when(reduce(Column.__or__, given), F.col("n")))
        return counts.groupBy(*by).agg(F.try_divide(F.count_if(F.col("n") == 1), F.sum("n")).cast("double").alias("value"))


def _rows(metrics_values: list[tuple[Metric, Column]]) -> Column:
    return F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(m.entity).alias("entity"),
                    F.lit(m.instance).alias("instance"),
                    F.lit(m.name).alias("name"),
                    v.cast("double").alias("value"),
                )
                for m, v in metrics_values
            ]
        )
    )


def _with_status(df: DataFrame, by: tuple[str, ...]) -> DataFrame:
    return df.select(
        *by,
        *SUCCESS_COLUMNS,
        F.when(F.col("value").isNull(), F.lit("failure")).otherwise(F.lit("success")).alias("status"),
        F.when(F.col("value").isNull(), F.lit("empty")).otherwise(F.lit(None).cast("string")).alias("reason"),
    )


def profile(df: DataFrame, metrics: list[Metric]) -> DataFrame:
    """Compute a metric list over ``df`` as one long-format DataFrame.

    Scalar metrics share one scan; each Uniqueness key set adds one keyed
    aggregation.  Failures are rows with ``status = 'failure'`` and a reason.

    The result is lazy, unless a rule is written as SQL text.  Such a rule may
    break on a value, which shows only while it runs, so these suites run at
    once (see :func:`_measured`).  Rules given as Columns must not raise.
    """
    if any(isinstance(m, Compliance) and isinstance(m.predicate, str) for m in metrics):
        return df.sparkSession.createDataFrame(_measured(df, metrics), RESULT_SCHEMA)
    return _planned(df, metrics)


def _breaks_on_data(exc: PySparkException) -> bool:
    """Did a value cause the error, rather than the cluster or the storage?
    SQL states of class 22 are data exceptions; P0001 is ``raise_error``."""
    state = exc.getSqlState() or ""
    return state.startswith("22") or state == "P0001"


def _measured(df: DataFrame, metrics: list[Metric]) -> list[tuple]:
    """The result's rows, one for each metric.

    Usually all metrics run together.  If a value breaks one, the rules run
    apart from the rest, in halves, until those that break are alone.
    """
    try:
        return [tuple(r) for r in _planned(df, metrics).collect()]
    except PySparkException as exc:
        if not _breaks_on_data(exc):
            raise
    if len(metrics) == 1:
        m = metrics[0]
        return [(m.entity, m.instance, m.name, None, "failure", "runtime_error")]
    rules = [m for m in metrics if isinstance(m, Compliance)]
    others = [m for m in metrics if not isinstance(m, Compliance)]
    parts = [others, rules] if others and rules else [metrics[: len(metrics) // 2], metrics[len(metrics) // 2 :]]
    return [row for part in parts for row in _measured(df, part)]


def profile_by(df: DataFrame, by: list[str], metrics: list[Metric]) -> DataFrame:
    """:func:`profile` for each group of the columns ``by``, as if it were a
    table of its own, with these columns in front.  All groups share the scans
    of one profile.  Rules must not raise."""
    return _planned(df, metrics, tuple(by))


def _planned(df: DataFrame, metrics: list[Metric], by: tuple[str, ...] = ()) -> DataFrame:
    spark = df.sparkSession
    scalars: list[tuple[Metric, Column]] = []
    failures: list[tuple] = []
    parts: list[DataFrame] = []
    for m in metrics:
        try:
            if isinstance(m, ScalarMetric):
                scalars.append((m, m.aggregate(df)))
            elif isinstance(m, Uniqueness):
                named = [F.lit(x).alias(k) for k, x in (("entity", m.entity), ("instance", m.instance), ("name", m.name))]
                parts.append(_with_status(m.frame(df, by).select(*by, *named, "value"), by))
            else:
                raise MetricFailure("unsupported_metric")
        except MetricFailure as failure:
            failures.append((m.entity, m.instance, m.name, None, "failure", failure.reason))
    if scalars:
        aggregated = df.groupBy(*by).agg(*[v.alias(f"m{i}") for i, (_, v) in enumerate(scalars)])
        long = aggregated.select(*by, _rows([(m, F.col(f"m{i}")) for i, (m, _) in enumerate(scalars)]))
        parts.insert(0, _with_status(long, by))
    if failures and by:
        rows = [F.struct(*[F.lit(x).cast(f.dataType).alias(f.name) for x, f in zip(row, RESULT_SCHEMA)]) for row in failures]
        parts.append(df.select(*by).distinct().select(*by, F.inline(F.array(*rows))))
    elif failures:
        parts.append(spark.createDataFrame(failures, schema=RESULT_SCHEMA))
    if not parts:
        return spark.createDataFrame([], schema=T.StructType([*df.select(*by).schema, *RESULT_SCHEMA]))
    return reduce(DataFrame.unionByName, parts)


def success_metrics(result: DataFrame) -> DataFrame:
    """The metrics that succeeded, as the plain four-column table."""
    return result.where(F.col("status") == "success").select(*SUCCESS_COLUMNS)


class AnalysisRunner:
    """Fluent form of ``profile``: add metrics, optionally name a history
    repository and a run key, then ``run()``.

    ``run()`` returns the full result (with status and reason); with a
    repository it also stores the tagged result there first.
    """

    def __init__(self, df: DataFrame):
        self._df = df
        self._metrics: list[Metric] = []
        self._repository: tuple[str, str, str] | None = None
        self._key: tuple[str, object, dict[str, str]] | None = None

    @classmethod
    def on_data(cls, df: DataFrame) -> AnalysisRunner:
        return cls(df)

    def add_analyzer(self, metric: Metric) -> AnalysisRunner:
        self._metrics.append(metric)
        return self

    def use_repository(self, root: str, zone: str, table: str) -> AnalysisRunner:
        self._repository = (root, zone, table)
        return self

    def save_or_append_result(self, run_id: str, run_ts, tags: dict[str, str]) -> AnalysisRunner:
        self._key = (run_id, run_ts, tags)
        return self

    def run(self) -> DataFrame:
        result = profile(self._df, self._metrics)
        if self._repository and self._key:
            root, zone, table = self._repository
            run_id, run_ts, tags = self._key
            save_metrics(tag_metrics(result, run_id, run_ts, tags), root, zone, table)
        return result
