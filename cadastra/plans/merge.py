"""Later deliveries: schema evolution of a raw table and upsert by key."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.sources.catalog import ensure_namespace


@dataclass
class SchemaChange:
    """Columns a delivery added to, or lacked from, a table."""

    added: list[str] = field(default_factory=list)
    removed: list[str] = field(default_factory=list)


def schema_change(current: DataFrame, batch: DataFrame) -> SchemaChange:
    """Compare a delivery with a table by column name; a changed type raises."""
    cur = {f.name: f.dataType for f in current.schema.fields}
    new = {f.name: f.dataType for f in batch.schema.fields}
    for name in cur.keys() & new.keys():
        if cur[name] != new[name]:
            raise TypeError(f"column {name!r} changed type from {cur[name].simpleString()} to {new[name].simpleString()}")
    return SchemaChange(
        added=[c for c in batch.columns if c not in cur],
        removed=[c for c in current.columns if c not in new],
    )


def change_report(spark: SparkSession, table: str, change: SchemaChange) -> DataFrame:
    """The change as a one-row table (table, added columns, removed columns),
    for a schema-change log."""
    return spark.createDataFrame(
        [(table, list(change.added), list(change.removed))],
        "tabela string, adicionadas array<string>, removidas array<string>",
    ).withColumn("registrado_em", F.current_timestamp())


def align_to(batch: DataFrame, columns: list[str], types: dict) -> DataFrame:
    """The batch with exactly ``columns``, missing ones as typed NULLs."""
    present = set(batch.columns)
    return batch.select(*[F.col(c) if c in present else F.lit(None).cast(types[c]).alias(c) for c in columns])


def evolve_table(
    spark: SparkSession, namespace: str, table: str, batch: DataFrame
) -> tuple[DataFrame, SchemaChange]:
    """Append a delivery whose columns changed to a catalog table.

    New columns are added to the table schema (``ALTER TABLE ADD COLUMNS``),
    so earlier files are neither rewritten nor moved and read NULL for them;
    columns the delivery lacks are kept and filled with NULL.  Matching is by
    name; a changed type is an error.  Returns the table and the change.
    """
    name = f"{namespace}.{table}"
    current = spark.table(name)
    change = schema_change(current, batch)
    if change.added:
        cols = ", ".join(f"`{c}` {batch.schema[c].dataType.simpleString()}" for c in change.added)
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({cols})")
        spark.catalog.refreshTable(name)
    target = spark.table(name)
    types = {f.name: f.dataType for f in target.schema.fields}
    align_to(batch, target.columns, types).write.insertInto(name, overwrite=False)
    spark.catalog.refreshTable(name)
    return spark.table(name), change


def upsert_by_key(base: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """One row per non-NULL key: the batch's row when the key is in the
    batch, else the base's.  Several rows for a key in one source give one
    whole row among them (the greatest, so the result is deterministic).
    Rows missing a column of the other side get NULL for it.

    One shuffle on the key over both inputs; a key repeated many times is
    reduced by partial aggregation before the shuffle.
    """
    columns = list(dict.fromkeys(base.columns + batch.columns))
    types = {f.name: f.dataType for f in list(base.schema.fields) + list(batch.schema.fields)}
    tagged = align_to(base, columns, types).withColumn("_rank", F.lit(0)).unionByName(
        align_to(batch, columns, types).withColumn("_rank", F.lit(1))
    )
    others = [c for c in columns if c != key]
    best = (
        tagged.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(F.struct("_rank", *others)).alias("_row"))
    )
    return best.select(key, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*columns)


def replace_version(spark: SparkSession, name: str, rows: DataFrame, path: str) -> None:
    """Write ``rows``, which may come from the table itself, to the new folder
    ``path``, and only then point the catalog table ``name`` at it."""
    rows.write.parquet(path)
    current = spark.table(name).columns
    added = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields if f.name not in current]
    if added:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({', '.join(added)})")
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    spark.catalog.refreshTable(name)


def upsert_into_table(
    spark: SparkSession, namespace: str, table: str, batch: DataFrame, key: str, root: str
) -> DataFrame:
    """Merge ``batch`` into a catalog table by ``key`` and switch the table
    to the merged version in one catalog change.

    The merged rows are written to a new folder under ``root``; only then is
    the table pointed at it (readers see the old or the new version, never a
    mix).  Merging the same batch again yields the same rows.
    """
    ensure_namespace(spark, namespace)
    name = f"{namespace}.{table}"
    path = f"{root}/{table}/v-{uuid.uuid4().hex[:12]}"
    if spark.catalog.tableExists(name):
        replace_version(spark, name, upsert_by_key(spark.table(name), batch, key), path)
    else:
        upsert_by_key(batch.limit(0), batch, key).write.parquet(path)
        spark.catalog.createTable(name, path=path, source="parquet")
    return spark.table(name)
