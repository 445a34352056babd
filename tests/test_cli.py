"""The command-line runner lists every job and writes a job's result."""

from __future__ import annotations

import tempfile

from wakeline import cli


def test_runs_a_job_to_parquet(spark, sf001):
    out = tempfile.mkdtemp(prefix="cli-") + "/lane_win_rates"
    assert cli.main(["run", "lane_win_rates", "--data", sf001, "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.count() == cli.available_jobs()["lane_win_rates"](spark, sf001).count()
