"""Streaming jobs: stops and resumes, replayed and unfinished batches, and merged tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from airgrid.plans import readings
from airgrid.streaming import jobs, published
from support import assert_same_rows, duck_frame


def _land(spark, small_dir, landing, part, parts=4):
    """Write one part of the readings, chosen by source file, as newly arrived files."""
    rows = spark.read.parquet(f"{small_dir}/hourly_readings.parquet")
    rows.where(F.crc32("source_file") % parts == part).coalesce(1).write.mode("append").parquet(landing)


@pytest.mark.parametrize("run,read,sql", [
    (jobs.run_latest_revisions, jobs.published_revisions, readings.LATEST_READING_REVISIONS_SQL),
    (jobs.run_sensor_month_sums, jobs.published_sensor_month_sums, readings.SENSOR_MONTH_SUMS),
], ids=["revisions", "sums"])
def test_a_stream_that_fails_resumes_and_merges(spark, small_dir, tmp_path, monkeypatch, run, read, sql):
    landing, table, checkpoint = (str(tmp_path / name) for name in ("landing", "table", "checkpoint"))
    monkeypatch.setattr(jobs.merge_batches, "__defaults__", (2,))
    for part in (0, 1):
        _land(spark, small_dir, landing, part)
    run(spark, landing, table, checkpoint, 1)
    _land(spark, small_dir, landing, 2)

    def fail(*args):
        raise OSError("no space left")

    with monkeypatch.context() as broken:
        broken.setattr(jobs, "merge_batches", fail)  # the batch is written, but never committed
        with pytest.raises(Exception):
            run(spark, landing, table, checkpoint, 1)
    _land(spark, small_dir, landing, 3)
    run(spark, landing, table, checkpoint, 1)
    assert published.finished_batches(spark, table) == [0, 1, 2, 3]
    assert published.finished_batches(spark, f"{table}/merged") == [1, 3]
    assert_same_rows(read(spark, table), duck_frame(small_dir, sql))
    # After a merge the stored table itself holds one row per key.
    assert spark.read.parquet(f"{table}/merged/batch_id=3").count() == read(spark, table).count()


def test_merged_exposure_keeps_only_the_last_rows_of_each_zip(spark, tmp_path):
    root = str(tmp_path / "table")

    def publish(batch_id, *rows):
        """Made-up rows (zip, toxin, retired) of one batch."""
        df = spark.createDataFrame(rows, "zip string, toxin string, retired boolean")
        others = [F.lit(None).cast(f.dataType).alias(f.name) for f in jobs.EXPOSURE_SCHEMA if f.name not in df.columns]
        published.publish_batch(df.select("*", *others).select(*jobs.EXPOSURE_SCHEMA.fieldNames()), root, batch_id)
        published.merge_batches(spark, root, jobs.EXPOSURE_SCHEMA, batch_id, jobs._latest_exposure, 2)

    def shown():
        return sorted((r["zip"], r["toxin"]) for r in jobs.published_exposure_table(spark, root).collect())

    publish(0, ("a", "Ozone", False), ("a", "Benzene", False), ("b", "Ozone", False), ("c", "Ozone", False))
    publish(1, ("a", "Ozone", False), ("a", None, True), ("b", None, True))
    assert published.finished_batches(spark, f"{root}/merged") == [1]
    assert shown() == [("a", "Ozone"), ("c", "Ozone")]
    publish(2, ("b", "Toluene", False))
    assert shown() == [("a", "Ozone"), ("b", "Toluene"), ("c", "Ozone")]


def test_unfinished_batches_are_invisible(spark, tmp_path):
    root, schema = str(tmp_path / "table"), spark.range(1).schema
    assert published.read_log(spark, root, schema).count() == 0
    published.publish_batch(spark.range(3), root, 0)
    published.publish_batch(spark.range(5), root, 1)
    (tmp_path / "table" / "batch_id=1" / "_SUCCESS").unlink()
    assert published.read_log(spark, root, schema).count() == 3
    published.publish_batch(spark.range(4), root, 1)
    assert published.read_log(spark, root, schema).count() == 7
