"""Zones as catalog namespaces: register, read and publish tables.

Raw tables are registered *over* their delivered files (no copy), as a
crawler would.  Processed tables are date-partitioned Parquet registered at
their storage path, with catalog-tracked partitions, so a new load date is
visible to catalog reads as soon as the write commits.
"""

from __future__ import annotations

import contextlib
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def ensure_namespace(spark: SparkSession, namespace: str) -> None:
    """Create the namespace (database) if it does not exist."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {_quote(namespace)}")


def table_exists(spark: SparkSession, namespace: str, table: str) -> bool:
    return spark.catalog.tableExists(f"{namespace}.{table}")


def register_files(
    spark: SparkSession,
    namespace: str,
    table: str,
    path: str,
    fmt: str = "parquet",
    replace: bool = False,
    schema=None,
    **options,
) -> DataFrame:
    """Register existing files as a table of ``namespace`` (data left in
    place) and return the table.  The schema is inferred from the files
    unless given; a given schema may expose only some of the files' columns.
    An existing entry stays as it is, unless ``replace`` is set: then it is
    read from ``path`` and takes in new columns (see :func:`follow_files`)."""
    ensure_namespace(spark, namespace)
    name = f"{namespace}.{table}"
    if not spark.catalog.tableExists(name):
        if schema is not None:
            spark.catalog.createTable(name, path=path, source=fmt, schema=schema, **options)
        else:
            spark.catalog.createTable(name, path=path, source=fmt, **options)
    elif replace:
        follow_files(spark, name, path, schema or spark.read.format(fmt).options(**options).load(path).schema)
    return spark.table(name)


def follow_files(spark: SparkSession, name: str, path: str, schema: T.StructType) -> TableChange:
    """Point a registered table at ``path`` and add the columns of ``schema``
    that it lacks.  Columns that the files no longer hold are kept, read as
    NULL, and reported.  A column whose type changed is an error."""
    columns = {f.name: f.dataType for f in spark.table(name).schema}
    for f in schema:
        if columns.get(f.name, f.dataType) != f.dataType:
            raise TypeError(f"column {f.name!r} changed type from {columns[f.name].simpleString()} to {f.dataType.simpleString()}")
    new, before = [f for f in schema if f.name not in columns], location_of(spark, name)
    if new:
        spark.sql(f"ALTER TABLE {_quote(name)} ADD COLUMNS ({_columns(new)})")
    spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{_escaped(path)}'")
    spark.catalog.refreshTable(name)
    after = location_of(spark, name)
    return TableChange(
        name.rpartition(".")[2], after, [f.name for f in new], [c for c in columns if c not in schema.fieldNames()], before if before != after else None
    )


@dataclass
class TableChange:
    """What became of a table's entry: where it is read from, the columns that
    were added, those that the files lack, and the earlier place if it moved."""

    table: str
    path: str
    added: list[str] = field(default_factory=list)
    vanished: list[str] = field(default_factory=list)
    moved_from: str | None = None


def location_of(spark: SparkSession, name: str) -> str:
    """The folder that a registered table is read from."""
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}")
    return details.where("col_name = 'Location'").head()["data_type"]


def _escaped(path: str) -> str:
    return path.replace("\\", "\\\\").replace("'", "\\'")


def read_table(spark: SparkSession, namespace: str, table: str) -> DataFrame:
    """The whole table, every row as stored, no filter."""
    return spark.table(f"{_quote(namespace)}.{_quote(table)}")


def publish(
    df: DataFrame,
    namespace: str,
    table: str,
    path: str,
    partition_keys: list[str],
    mode: str = "append",
    num_files: int | None = None,
    max_records_per_file: int | None = None,
) -> DataFrame:
    """Write ``df`` as partitioned Parquet at ``path`` and register it as
    ``namespace.table`` with its partitions; return the catalog table.

    ``mode='append'`` adds the load's rows beside earlier loads.
    ``mode='replace_partitions'`` replaces only the partitions present in
    ``df`` (a rerun of a load date), leaving other dates untouched; Spark's
    commit protocol keeps files of an interrupted write out of sight.
    Columns that the table lacks are added to it, and columns that ``df``
    lacks are NULL.  ``num_files`` bounds the files per partition folder (see
    ``compact``).
    """
    if mode not in ("append", "replace_partitions"):
        raise ValueError(f"unknown publish mode {mode!r}")
    spark = df.sparkSession
    ensure_namespace(spark, namespace)
    name = f"{_quote(namespace)}.{_quote(table)}"
    if not attach_published(spark, namespace, table, path, partition_keys):
        _create_partitioned(spark, name, df.schema, path, partition_keys)
    known = spark.table(name).columns
    if new := [f for f in df.schema if f.name not in known]:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({_columns(new)})")
    fields = {f.name: f for f in spark.table(name).schema}
    filled = [F.col(_quote_column(c)) if c in df.columns else F.lit(None).cast(f.dataType).alias(c) for c, f in fields.items()]
    writer = compact(df, num_files).select(*filled).write
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    with session_conf(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        writer.insertInto(name, overwrite=mode == "replace_partitions")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def _quote_column(name: str) -> str:
    return f"`{name}`"


def _columns(fields) -> str:
    return ", ".join(f"{_quote_column(f.name)} {f.dataType.simpleString()}" for f in fields)


def attach_published(spark: SparkSession, namespace: str, table: str, path: str, partition_keys: list[str]) -> bool:
    """Register a published table that lies at ``path`` by its stored files
    alone, with all its partitions and every column that any of them holds.
    False if nothing is stored there; an existing entry stays as it is."""
    if spark.catalog.tableExists(f"{namespace}.{table}"):
        return True
    ensure_namespace(spark, namespace)
    # Partition values such as month 03 are text, not numbers.
    with session_conf(spark, "spark.sql.sources.partitionColumnTypeInference.enabled", "false"):
        try:
            schema = spark.read.option("mergeSchema", "true").parquet(path).schema
        except AnalysisException as exc:
            if exc.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return False
    name = f"{_quote(namespace)}.{_quote(table)}"
    _create_partitioned(spark, name, schema, path, partition_keys)
    spark.catalog.recoverPartitions(name)
    return True


def _create_partitioned(spark: SparkSession, name: str, schema: T.StructType, path: str, partition_keys: list[str]) -> None:
    """An entry for the table at ``path``, without partitions; nothing is written."""
    ordered = [f for f in schema if f.name not in partition_keys] + [schema[k] for k in partition_keys]
    keys = ", ".join(map(_quote_column, partition_keys))
    spark.sql(f"CREATE TABLE {name} ({_columns(ordered)}) USING parquet PARTITIONED BY ({keys}) LOCATION '{_escaped(path)}'")


@contextlib.contextmanager
def session_conf(spark: SparkSession, key: str, value: str):
    """Set a session setting for one write and restore it afterwards."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def compact(df: DataFrame, num_files: int | None = None) -> DataFrame:
    """Bound the number of output files.

    ``num_files`` set: a round-robin shuffle into that many tasks, so each
    partition folder of a single-date load gets at most that many files
    (1 reproduces a one-file-per-table layout, at the cost of one writer task).
    Unset: the tasks that made the rows write them, without a shuffle.
    """
    if num_files:
        return df.repartition(int(num_files))
    return df
