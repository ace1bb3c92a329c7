"""The command-line runner lists jobs and writes a job's result."""

import os
import tempfile

import pyarrow.parquet as pq

from motocat.__main__ import available_jobs, main


def test_lists_every_job_with_a_description(capsys):
    main(["--list"])
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(available_jobs()) > 70
    assert all(len(line.split(None, 1)) == 2 for line in lines)


def test_runs_a_job_into_parquet(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "top")
    main(["top_captured_urls", sf001, "--out", out])
    assert pq.read_table(out).num_rows == 10
