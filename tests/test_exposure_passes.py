"""Exposure jobs read the readings once and keep the hand-out to ZIPs parallel."""

from __future__ import annotations

from airgrid.operators import tiers
from airgrid.plans import spatial


def test_missed_zips_type_the_readings_once(spark, small_dir):
    left = spatial.zips_missed_across_edge(spark, small_dir).inputFiles()
    assert not [f for f in left if "hourly_readings" in f]


def test_either_side_of_the_hand_out_may_be_broadcast(spark, capsys):
    cells = spark.createDataFrame([("z00001", "dr5regw3")], "zip string, zipgeohash string")
    sums = spark.createDataFrame([("dr5regw3", 2015, 1, True, "Ozone", "ppm", 3.0, 2)],
                                 "cell string, year int, month int, dayornight boolean, toxin string, unit string, sum double, counts long")
    rows = tiers.build_exposure(cells, sums)
    rows.explain()
    assert capsys.readouterr().out.count("REPARTITION_BY_NUM") == 2
    assert [tuple(r) for r in rows.collect()] == [("z00001", 2015, 1, True, "Ozone", 1.5, "ppm", 2, "610m")]
