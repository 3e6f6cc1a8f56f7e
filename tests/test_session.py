"""Jobs run on a plain local Spark, without a checkpoint folder in its settings."""

from __future__ import annotations

import subprocess
import sys


def test_a_job_in_a_fresh_process_without_settings(data_dir):
    command = [sys.executable, "-m", "cellweights", "string_index_desc", data_dir, "--master", "local[2]"]
    done = subprocess.run(command, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    assert "idx" in done.stdout
