"""Jobs that store their result: reruns, other inputs, and the rows as read back."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from airgrid.operators.readings import REVISION_COLUMNS, latest_revisions
from airgrid.sources.sinks import write_parquet
from support import assert_same_rows, duck_frame


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_a_rerun_replaces_all_partitions(spark, tmp_path, mode):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
    try:
        for n in (5, 2):
            write_parquet(spark.range(n).withColumn("part", F.col("id")), str(tmp_path / "t"), partition_by=["part"])
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert spark.read.parquet(str(tmp_path / "t")).count() == 2
