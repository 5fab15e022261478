"""Delivered raw file lines -> positional raw records and a quarantine.

Input rows are ``(arquivo, recebido_em, linha_num, linha)``: one row per line
of a delivered file.  The entity is the file name's prefix (``empresas`` or
``socios``); only the first delivery (earliest ``recebido_em``) of each file
name counts.  Lines are split into fields at ``;`` outside double quotes, all
in built-in expressions.

Scale: the first delivery per file is found by aggregating to one row per
file, then a semi join on (file, delivery): no window over a file's lines,
so a huge file is never one task's sort.  That table has one row per file
and is broadcast only after a count shows it small.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadastra.functions import drop_trailing_cr, ends_inside_quotes, split_delimited
from cadastra.operators.joins import broadcast_if_small
from cadastra.sources.catalog import ensure_namespace

# Fields per line of each entity's files.
ENTITY_WIDTHS = {"empresas": 7, "socios": 11}

ACCEPTED_COLUMNS = ["arquivo", "recebido_em", "linha_num", "entidade", "campos"]
REJECTED_TYPES = {"arquivo": "string", "recebido_em": "timestamp", "linha_num": "bigint", "linha": "string", "motivo": "string"}
REJECTED_COLUMNS = list(REJECTED_TYPES)


def entity_of(arquivo) -> F.Column:
    """File name prefix before the first underscore."""
    return F.substring_index(arquivo, "_", 1)


def reference_month_of(arquivo) -> F.Column:
    """The six digits after the first underscore of the file name (yyyyMM)."""
    return F.regexp_extract(arquivo, r"^[^_]*_([0-9]{6})", 1)


def first_deliveries(lines: DataFrame, seen: DataFrame | None = None) -> DataFrame:
    """Lines of each file name's earliest delivery only, without the files
    named in ``seen`` (column ``arquivo``).

    The first-delivery table has one row per file name; it is broadcast when
    a count shows it small, so the lines are filtered where they are read,
    without a shuffle.  Beyond that bound the semi join shuffles and adaptive
    execution splits the partitions of very large files.
    """
    first = lines.groupBy("arquivo").agg(F.min("recebido_em").alias("recebido_em"))
    if seen is not None:
        first = first.join(seen, "arquivo", "left_anti")
    return lines.join(broadcast_if_small(first), ["arquivo", "recebido_em"], "left_semi")


def parse_lines(lines: DataFrame, widths: dict[str, int] | None = None) -> DataFrame:
    """Every line with its entity, fields and, if rejected, the reason.

    ``motivo`` is ``blank`` (empty once one trailing carriage return is
    dropped), ``open_quote`` (ends inside a quoted field), ``field_count``
    (not the entity's width) or ``unknown_entity``; NULL when accepted.
    """
    widths = widths or ENTITY_WIDTHS
    width_map = F.create_map(*[F.lit(x) for kv in widths.items() for x in kv])
    body = drop_trailing_cr("linha")
    entidade = entity_of(F.col("arquivo"))
    parsed = lines.select(
        "arquivo", "recebido_em", "linha_num", "linha",
        entidade.alias("entidade"),
        body.alias("_body"),
    ).withColumns(
        {
            "_width": F.try_element_at(width_map, F.col("entidade")),
            "_open": ends_inside_quotes(F.col("_body")),
        }
    )
    campos = F.when((F.col("_body") != "") & ~F.col("_open"), split_delimited(F.col("_body")))
    parsed = parsed.withColumn("campos", campos)
    motivo = (
        F.when(F.col("_body") == "", F.lit("blank"))
        .when(F.col("_open"), F.lit("open_quote"))
        .when(F.col("_width").isNull(), F.lit("unknown_entity"))
        .when(F.size("campos") != F.col("_width"), F.lit("field_count"))
    )
    return parsed.withColumn("motivo", motivo).drop("_body", "_open", "_width")


def accepted_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("motivo").isNull()).select(*ACCEPTED_COLUMNS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("motivo").isNotNull()).select(*REJECTED_COLUMNS)


def ingest_delivered_lines(lines: DataFrame) -> DataFrame:
    """Accepted positional records of each file's first delivery."""
    return accepted_lines(parse_lines(first_deliveries(lines)))


def quarantine_malformed_lines(lines: DataFrame) -> DataFrame:
    """Rejected lines of each file's first delivery, with the reason."""
    return rejected_lines(parse_lines(first_deliveries(lines)))


def records_of(accepted: DataFrame, entity: str, width: int | None = None) -> DataFrame:
    """An entity's accepted lines as a positional raw table ``_c0.._cN``."""
    width = width or ENTITY_WIDTHS[entity]
    return accepted.where(F.col("entidade") == entity).select(
        *[F.col("campos")[i].alias(f"_c{i}") for i in range(width)]
    )


# The manifest: a row for each file that a finished load took in.  A load's
# rows count once the manifest names it.
LOADED_FILES_SCHEMA = T.StructType(
    [T.StructField("arquivo", T.StringType()), T.StructField("recebido_em", T.TimestampType()),
     T.StructField("carga", T.StringType()), T.StructField("execucao", T.StringType())]
)

# Provenance kept beside the positional fields of every raw record: the file,
# its arrival, the line and the load that wrote it.
PROVENANCE_COLUMNS = ["arquivo", "recebido_em", "linha_num", "carga"]


class LoadStopped(Exception):
    """Raised when a load is asked to stop after one of its writes."""


def load_delivered_lines(
    lines: DataFrame,
    raw_root: str,
    quarantine_path: str,
    loaded_files_path: str,
    widths: dict[str, int] | None = None,
    run: str | None = None,
    stop_after: str | None = None,
) -> DataFrame:
    """Batch ingest: add accepted records of files not loaded before to the
    raw folders ``raw_root/<entity>`` and rejected lines to the quarantine.
    Returns the accepted lines of this load, read back from what was written.

    Every load writes under an id of its own, and its files are entered in the
    manifest at ``loaded_files_path`` last, in one file.  Readers go by the
    manifest, so a load that ends early leaves nothing to be seen, and the next
    one takes the same files in again.  Without new files, nothing is written.
    ``run`` names the load in the manifest (default: its id).  ``stop_after``
    (an entity, or ``"quarantine"``) ends the load early, for controlled tests.
    Loads of one root must not run at the same time.

    The parsed lines are kept (memory, then local disk) only while the
    outputs are written: the lineage behind them is a scan, a semi join and
    a projection, cheap to recompute if an executor is lost, so no copy of
    the data goes to shared storage.
    """
    spark = lines.sparkSession
    widths = widths or ENTITY_WIDTHS
    load_id = f"load-{uuid.uuid4().hex}"
    loaded = finished_loads(spark, loaded_files_path).select("arquivo").distinct()
    parsed = parse_lines(first_deliveries(lines.join(broadcast_if_small(loaded), "arquivo", "left_anti")), widths)
    parsed = parsed.withColumn("carga", F.lit(load_id)).persist(StorageLevel.MEMORY_AND_DISK)

    def add(rows: DataFrame, path: str, step: str) -> None:
        rows.write.mode("append").partitionBy("carga").parquet(path)
        if stop_after == step:
            raise LoadStopped(step)

    try:
        if not parsed.isEmpty():
            accepted = parsed.where(F.col("motivo").isNull())
            for entity, width in widths.items():
                fields = [F.col("campos")[i].alias(f"_c{i}") for i in range(width)]
                add(accepted.where(F.col("entidade") == entity).select(*fields, *PROVENANCE_COLUMNS), f"{raw_root}/{entity}", entity)
            add(parsed.where(F.col("motivo").isNotNull()).select(*REJECTED_COLUMNS, "carga"), quarantine_path, "quarantine")
            files = parsed.select("arquivo", "recebido_em", "carga", F.lit(run or load_id).alias("execucao")).distinct()
            files.coalesce(1).write.mode("append").parquet(loaded_files_path)
    finally:
        parsed.unpersist()
    return read_loaded_records(spark, raw_root, widths, finished_loads(spark, loaded_files_path).where(F.col("carga") == load_id)).drop("carga")


def _stored_rows(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet files at ``path``, or None while there are none."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def finished_loads(spark: SparkSession, loaded_files_path: str) -> DataFrame:
    """The manifest of all loads that ended."""
    stored = _stored_rows(spark, loaded_files_path)
    return spark.createDataFrame([], LOADED_FILES_SCHEMA) if stored is None else stored


def _of_loads(rows: DataFrame, manifest: DataFrame) -> DataFrame:
    """``rows`` of the loads in ``manifest``, ``carga`` being the run's name."""
    runs = manifest.select("carga", "execucao").distinct()
    return rows.join(broadcast_if_small(runs), "carga").drop("carga").withColumnRenamed("execucao", "carga")


def read_loaded_records(spark: SparkSession, raw_root: str, widths: dict[str, int], manifest: DataFrame | None = None) -> DataFrame:
    """Accepted lines as stored in the raw folders, in the accepted-line
    shape: file, arrival, line, entity, fields; with a manifest (see
    :func:`finished_loads`), those of its loads, with the run's name as ``carga``."""
    parts = []
    for entity, width in widths.items():
        records = _stored_rows(spark, f"{raw_root}/{entity}")
        if records is None:
            continue
        if manifest is not None:
            records = _of_loads(records, manifest)
        parts.append(
            records.select(
                "arquivo", "recebido_em", "linha_num", F.lit(entity).alias("entidade"),
                F.array(*[F.col(f"_c{i}") for i in range(width)]).alias("campos"), *["carga"] * (manifest is not None),
            )
        )
    schema = "arquivo string, recebido_em timestamp, linha_num bigint, entidade string, campos array<string>"
    empty = spark.createDataFrame([], schema + ", carga string" * (manifest is not None))
    return reduce(DataFrame.unionByName, parts) if parts else empty


def read_quarantine(spark: SparkSession, quarantine_path: str, manifest: DataFrame) -> DataFrame:
    """Rejected lines of the loads in ``manifest``, with the run's name."""
    rejected = _stored_rows(spark, quarantine_path)
    if rejected is None:
        return spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in REJECTED_TYPES.items()) + ", carga string")
    return _of_loads(rejected, manifest).select(*REJECTED_COLUMNS, "carga")


def register_loaded_table(spark: SparkSession, namespace: str, table: str, path: str, loaded_files_path: str, columns: dict[str, str]) -> DataFrame:
    """Register a raw folder or the quarantine under a name of the catalog: a
    view on ``columns`` (names and types) of all finished loads, later ones
    included."""
    ensure_namespace(spark, namespace)
    names = ", ".join(f"`{c}`" for c in columns)
    if _stored_rows(spark, path) is None or _stored_rows(spark, loaded_files_path) is None:
        nothing = ", ".join(f"CAST(NULL AS {t})" for t in columns.values())
        source = f"VALUES ({nothing}) AS t({names}) WHERE false"
    else:
        source = f"parquet.`{path}` WHERE carga IN (SELECT carga FROM parquet.`{loaded_files_path}`)"
    spark.sql(f"CREATE OR REPLACE VIEW `{namespace}`.`{table}` AS SELECT {names} FROM {source}")
    return spark.table(f"{namespace}.{table}")
