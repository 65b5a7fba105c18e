"""The command line lists the jobs and runs one into a Parquet folder."""

from __future__ import annotations

from quarry.__main__ import JOBS, main


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    listed = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert listed == sorted(JOBS)


def test_run_writes_the_result(spark, data_dir, tmp_path):
    out = f"{tmp_path}/top"
    assert main(["run", "top_orders", f"{data_dir}/sf0.01", out]) == 0
    assert spark.read.parquet(out).count() == 10
