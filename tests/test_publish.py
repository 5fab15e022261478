"""Publishing keeps what was published before, whatever the catalog knows."""

from __future__ import annotations

import uuid

import pytest
from cadastra.sources.catalog import publish


def load(spark, day, **more):
    row = {"id": f"r{day}", **more, "year": "2026", "month": "03", "day": day}
    return spark.createDataFrame([tuple(row.values())], ", ".join(f"{k} string" for k in row))


@pytest.mark.parametrize("overwrite", ["static", "dynamic"])
@pytest.mark.parametrize("mode", ["append", "replace_partitions"])
def test_earlier_dates_survive_a_lost_catalog_entry(spark, scratch_dir, overwrite, mode):
    name = f"t{uuid.uuid4().hex}"
    keys = ["year", "month", "day"]
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", overwrite)
    try:
        publish(load(spark, "07"), "zone_test", name, f"{scratch_dir}/t", keys, mode)
        spark.sql(f"DROP TABLE zone_test.{name}")
        publish(load(spark, "08"), "zone_test", name, f"{scratch_dir}/t", keys, mode)
        table = publish(load(spark, "08", extra="new"), "zone_test", name, f"{scratch_dir}/t", keys, mode)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)
    got = sorted((r["id"], r["extra"] or "", r["day"]) for r in table.collect())
    assert got == [("r07", "", "07")] + [("r08", "", "08")] * (mode == "append") + [("r08", "new", "08")]
