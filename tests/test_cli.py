"""The command line runs a job and writes its result."""

from __future__ import annotations

import os
import subprocess
import sys

from carepay.__main__ import job_names

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_job_names_cover_queries():
    names = job_names()
    assert "top_drg_by_count" in names and "provider_report" in names and "late_messages" in names
    assert "read_charges_table" not in names


def test_cli_writes_result(sf0001, workdir):
    out = os.path.join(workdir, "top")
    # The web UI stays off in tests.
    env = dict(os.environ, PYTHONPATH=REPO, PYSPARK_SUBMIT_ARGS="--conf spark.ui.enabled=false pyspark-shell")
    done = subprocess.run(
        [sys.executable, "-m", "carepay", "top_drg_by_count", sf0001, "--out", out],
        env=env,
        cwd=workdir,
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    assert any(name.endswith(".parquet") for name in os.listdir(out))
