"""Splitting readings into failing and typed rows types each row once, with the same result."""

from __future__ import annotations

from airgrid.operators import readings


def test_split_rows_equal_those_of_the_separate_steps(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/hourly_readings.parquet").limit(3000).localCheckpoint()
    bad, good = readings.quarantine_split(raw)
    found_bad, found_good = readings.typed_split(raw)
    for found, expected in ((found_bad, bad), (found_good, readings.typed_with_source(good))):
        assert found.columns == expected.columns
        assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()


def test_each_text_is_parsed_once_per_row(spark, small_dir, capsys):
    readings.typed_readings(spark.read.parquet(f"{small_dir}/hourly_readings.parquet")).explain()
    plan = capsys.readouterr().out
    assert plan.count("regexp_extract(time_local") == 1 and plan.count("RLIKE(") == 1
