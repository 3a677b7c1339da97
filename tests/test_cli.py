"""The command line runs a job and stores its result."""

from __future__ import annotations

import os
import tempfile

from citelake import jobs
from citelake.__main__ import available_jobs, main


def test_list_covers_jobs(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out
    assert "top_spenders" in listed and "stream_monthly_counts" in listed
    assert {"refresh_all", "owner_plate_components", "stream_owner_fees"} <= set(available_jobs())


def test_run_writes_output(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "top_months")
    assert main(["top_months", sf001, "--output", out]) == 0
    written = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert written == sorted(tuple(r) for r in jobs.top_months(spark, sf001).collect())
