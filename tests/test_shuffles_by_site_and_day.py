"""Jobs on single readings shuffle them once, by site and day, and sort nothing before that."""

from __future__ import annotations

import pytest

from airgrid.operators import hourly, readings
from airgrid.sources.readings import RAW_READING_TYPES


@pytest.fixture
def raw(spark):
    return spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in RAW_READING_TYPES.items()))


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_latest_revisions_are_sorted_after_the_shuffle_only(raw, capsys):
    plan = plan_of(readings.latest_revisions(raw), capsys)
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Sort [" not in plan.split("Exchange hashpartitioning")[1]



def test_daily_summaries_use_the_same_shuffle(raw, capsys):
    assert plan_of(readings.daily_summaries(readings.latest_revisions(raw)), capsys).count("Exchange hashpartitioning") == 1


def test_copies_are_sorted_once_and_after_the_shuffle(raw, capsys):
    plan = plan_of(readings.drop_overlapping_copies(raw), capsys)
    assert plan.count("Exchange hashpartitioning") == 1 and plan.count("Sort [") == 1
    assert "Sort [" not in plan.split("Exchange hashpartitioning")[1]


def test_zeros_of_either_sign_are_copies(spark, raw):
    # Made up for the test.
    rows = spark.createDataFrame([(-0.0, "b.csv"), (0.0, "a.csv")], "sample_measurement double, source_file string")
    found = readings.drop_overlapping_copies(raw.unionByName(rows, allowMissingColumns=True)).collect()
    assert [(str(r["sample_measurement"]), r["source_file"]) for r in found] == [("0.0", "a.csv")]
    found = readings.drop_overlapping_copies(raw.unionByName(rows.limit(1), allowMissingColumns=True)).collect()
    assert str(found[0]["sample_measurement"]) == "0.0"


def test_eight_hour_peaks_exchange_days_and_not_hours(raw, capsys):
    plan = plan_of(hourly.eight_hour_peaks(readings.latest_revisions(raw), 6), capsys)
    assert plan.count("Exchange hashpartitioning") == 2


def test_eight_hour_peaks_hold_a_row_per_day_and_no_lists(raw, capsys):
    plan = plan_of(hourly.eight_hour_peaks(readings.latest_revisions(raw), 6), capsys)
    keys = [line.split("keys=[")[1].split("]")[0] for line in plan.splitlines() if "Aggregate(keys=[" in line]
    assert len(keys) == 4 and not any("hour#" in k for k in keys)
    assert "collect_list" not in plan


def test_wind_directions_meet_readings_without_another_shuffle(spark, raw, capsys):
    codes = spark.createDataFrame([(1,)], "parameter_code int")
    plan = plan_of(hourly.by_wind_direction(readings.latest_revisions(raw), codes), capsys)
    assert sum("date_local" in part.split(")")[0] for part in plan.split("Exchange hashpartitioning(")[1:]) == 1
