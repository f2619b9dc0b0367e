"""The command-line runner lists the jobs and writes a job's result."""

from __future__ import annotations

import tempfile

from tractflow import __main__ as cli


def test_lists_every_job(capsys):
    assert cli.main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "abt_panel" in listed and "complaints_by_tract_label_stream" in listed


def test_runs_a_job(spark, sf0001):
    out = tempfile.mkdtemp(prefix="cli-") + "/result"
    assert cli.main(["evictions_by_borough_year", sf0001, out]) == 0
    assert spark.read.parquet(out).columns == ["borough", "relative_data_year",
                                               "annual_evictions_x_borough"]
