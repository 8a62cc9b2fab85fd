"""The command line: job discovery and one run writing Parquet."""

import os
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq

from callscore.__main__ import available_jobs, main

from conftest import data_dir

ROOT = Path(__file__).resolve().parents[1]


def test_jobs_are_found_by_signature(capsys):
    jobs = available_jobs()
    assert {"assemble_transcripts", "review_queue", "stream_transcripts", "segment_gap_profile"} <= set(jobs)
    assert not any(name.startswith("_") for name in jobs)
    assert "whole_submissions" not in jobs
    assert main(["--list"]) == 0
    assert "ingest_summary" in capsys.readouterr().out.split()


def test_run_writes_parquet(tmp_path):
    out = tmp_path / "summary"
    done = subprocess.run(
        [sys.executable, "-m", "callscore", "ingest_summary", data_dir("sf0.001"), "--out", str(out), "--master", "local[2]"],
        cwd=ROOT,
        env=dict(os.environ),
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    table = pq.read_table(str(out))
    assert table.num_rows == 1
    assert table.column_names == ["n_segments", "n_empty", "n_null", "n_calls", "n_calls_with_text"]
