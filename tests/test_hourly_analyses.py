"""Wind sectors and eight-hour peaks on small made-up readings."""

from __future__ import annotations

from pyspark.sql import functions as F

from airgrid.operators import hourly

WIND, OZONE = 1, 2


def _latest(spark, *rows):
    """Made-up readings (parameter_code, poc, date, time, value) of one site."""
    return (spark.createDataFrame(rows, "parameter_code int, poc int, date_local string, time_local string, sample_measurement double")
            .select("*", F.lit("01").alias("state_code"), F.lit("001").alias("county_code"), F.lit("0001").alias("site_num"),
                    F.lit("ppm").alias("units_of_measure")))


def test_readings_meet_every_wind_of_their_hour(spark):
    rows = _latest(
        spark, (WIND, 1, "2018-01-01", "01:00", 337.5), (WIND, 2, "2018-01-01", "01:00", 22.5), (WIND, 3, "2018-01-01", "01:00", 10.0),
        (WIND, 1, "2018-01-01", "02:00", 360.0), (WIND, 1, "2018-01-01", "03:00", 361.0), (WIND, 1, "2018-01-01", "04:00", 337.4),
        (OZONE, 1, "2018-01-01", "01:00", 1.0), (OZONE, 2, "2018-01-01", "1:00", 3.0), (OZONE, 1, "2018-01-01", "02:00", 7.0),
        (OZONE, 1, "2018-01-01", "03:00", 50.0), (OZONE, 1, "2018-01-01", "04:00", 9.0), (OZONE, 1, "2018-01-02", "01:00", 50.0))
    codes = spark.createDataFrame([(WIND,)], "parameter_code int")
    found = {r["sector"]: (r["average"], r["pairs"]) for r in hourly.by_wind_direction(rows, codes).collect()}
    # North: both ozone values of 01:00 with two winds each, and the one of 02:00.
    assert found == {"N": (3.0, 5), "NE": (2.0, 2), "NW": (9.0, 1)}


def test_windows_run_past_midnight_and_start_in_empty_hours(spark):
    night = [(OZONE, 1, "2018-02-01", f"{h}:00", 1.0) for h in (22, 23)] + [(OZONE, 1, "2018-02-02", f"{h}:00", 4.0) for h in range(4)]
    found = hourly.eight_hour_peaks(_latest(spark, *night), 4).collect()
    # The window from 18:00 ends at 01:59 and is the first with four values; those from 18 to 23 all count.
    by_day = {r["date_local"]: (r["peak"], r["peak_hour"], r["windows"]) for r in found}
    assert by_day == {"2018-02-01": ((1 + 4 * 4) / 5, 23, 6), "2018-02-02": (4.0, 0, 1)}


def test_readings_of_an_hour_are_averaged_and_null_keys_are_a_series(spark):
    rows = _latest(spark, (OZONE, None, "2018-02-01", "1:00", 1.0), (OZONE, None, "2018-02-01", "01:00", 3.0),
                   (OZONE, None, "2018-02-01", "01:30", 5.0), (OZONE, None, "2018-02-01", "02:00", 5.0),
                   (OZONE, 1, "2018-02-01", "02:00", float("nan")), (OZONE, 1, "2018-02-30", "02:00", 9.0), (OZONE, 1, None, "02:00", 9.0))
    found = hourly.eight_hour_peaks(rows, 2).collect()
    # Windows from 18:00 on the day before to 01:00 hold one hour or two.
    by_day = {(r["poc"], r["date_local"]): (r["peak"], r["peak_hour"], r["windows"]) for r in found}
    assert by_day == {(None, "2018-01-31"): (4.0, 19, 5), (None, "2018-02-01"): (4.0, 0, 2)}
