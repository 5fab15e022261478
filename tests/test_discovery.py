"""Tables are found, widened and followed by their files alone."""

from __future__ import annotations

import os
import subprocess
import sys
import uuid

import pytest
from pyspark.sql import functions as F
from cadastra.sources.catalog import publish, register_files

KEYS = ["year", "month", "day"]


def put(path, *lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + "\n" for line in lines).encode())


def rows(spark, name):
    spark.catalog.refreshTable(name)
    return sorted(map(tuple, spark.table(name).collect()), key=str)


@pytest.mark.parametrize("wide_first", [True, False])
def test_a_new_catalog_shows_every_stored_column(spark, scratch_dir, wide_first):
    narrow = spark.createDataFrame([("a", "2026", "03")], "id string, year string, month string")
    wide = narrow.select("id", F.lit("new").alias("_c7"), "year", F.lit("04").alias("month"))
    for df in [wide, narrow] if wide_first else [narrow, wide]:
        zone = f"publish_{uuid.uuid4().hex}"  # an application with an empty catalog
        publish(df, zone, "t", f"{scratch_dir}/t", ["year", "month"])
    assert set(spark.table(f"{zone}.t").columns) == {"id", "_c7", "year", "month"}
    got = {tuple(r) for r in spark.table(f"{zone}.t").select("id", "_c7", "month").collect()}
    assert got == {("a", None, "03"), ("a", "new", "04")}


def test_registering_again_keeps_columns_and_follows_the_path(spark, scratch_dir):
    name = f"t{uuid.uuid4().hex}"
    spark.createDataFrame([("1", "x")], "_c0 string, _c1 string").write.parquet(f"{scratch_dir}/a")
    spark.createDataFrame([("2",)], "_c0 string").write.parquet(f"{scratch_dir}/b")
    spark.createDataFrame([(2,)], "_c0 int").write.parquet(f"{scratch_dir}/c")
    register_files(spark, "zone_test", name, f"{scratch_dir}/a")
    table = register_files(spark, "zone_test", name, f"{scratch_dir}/b", replace=True)
    assert [tuple(r) for r in table.collect()] == [("2", None)]
    with pytest.raises(TypeError):
        register_files(spark, "zone_test", name, f"{scratch_dir}/c", replace=True)
