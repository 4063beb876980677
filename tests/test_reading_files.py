"""Reading files as they arrive: headers, source files, runs of the served table, and repeated merges."""

from __future__ import annotations

import duckdb
import pytest

from airgrid.plans import exposure
from airgrid.sources import runs
from support import assert_same_rows

# Made up for the tests.
READING = {"state_code": "01", "county_code": "003", "site_num": "0010", "parameter_code": "44201", "poc": "1",
           "latitude": "30.5", "longitude": "-87.9", "parameter_name": "Ozone", "date_local": "2015-03-01",
           "time_local": "09:00", "sample_measurement": "0.5", "units_of_measure": "ppm", "date_of_last_change": "",
           "source_file": "a/x.csv"}


def write_csv(path, names, rows, title=False):
    quote = lambda v: '"' + v.replace('"', '""') + '"'
    header = [n.replace("_", " ").title() if title else n for n in names]
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([",".join(header), *(",".join(quote(r[n]) for n in names) for r in rows)]) + "\n")


def test_a_stopped_run_is_never_seen(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "served")
    assert runs.published_runs(spark, root) == []
    runs.append_run(spark.range(3), root)
    with monkeypatch.context() as patch:
        patch.setattr(runs, "publish", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            runs.append_run(spark.range(50), root)
    runs.append_run(spark.range(4), root)
    assert runs.read_runs(spark, root).count() == 7


def test_hidden_toxins(spark, odd_dir, tmp_path):
    """On few ZIPs, since the reference query compares every ZIP with every sensor."""
    con = duckdb.connect()
    for name, keep in (("hourly_readings", ""), ("zip_gazetteer", "WHERE hash(zip) % 200 = 0")):
        con.execute(f"COPY (SELECT * FROM '{odd_dir}/{name}.parquet' {keep}) TO '{tmp_path}/{name}.parquet'")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{tmp_path}/{name}.parquet'")
    want = con.execute(exposure.BUILD_HIDDEN_TOXIN_EXPOSURE_SQL).df()
    assert len(want)
    assert_same_rows(exposure.build_hidden_toxin_exposure(spark, str(tmp_path)), want)
    assert_same_rows(exposure.build_exposure_table(spark, str(tmp_path)), con.execute(exposure.BUILD_EXPOSURE_TABLE_SQL).df())
