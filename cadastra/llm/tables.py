"""Reading the corpus tables, and keeping a document's columns out of the way.

The operators know ``doc_id``, ``text``, ``source`` and ``lang``.  A user's
table may have any further columns, also ones named like a helper column of
an operator.  So an operator that returns whole rows packs each into one
struct, works beside it, and unpacks it at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def packed(documents: DataFrame, **beside: Column) -> DataFrame:
    """One column ``document`` with the whole row, and those in ``beside``;
    ``document.*`` unpacks it."""
    return documents.select(F.struct("*").alias("document"), *[column.alias(name) for name, column in beside.items()])


def whole_row_key(documents: DataFrame) -> dict[str, Column]:
    """``k0`` and ``k1``: 128 bits that tell rows apart by all their columns.
    Hashes skip NULLs, so where they stand counts too; a map, which has no
    hash, counts as JSON."""
    columns = [F.col("`" + field.name.replace("`", "``") + "`") for field in documents.schema]
    values = [F.to_json(F.struct(c)) if "map<" in field.dataType.simpleString() else c for c, field in zip(columns, documents.schema)]
    return {f"k{i}": F.xxhash64(F.lit(i), *values, F.array(*[c.isNull() for c in columns])) for i in (0, 1)}
