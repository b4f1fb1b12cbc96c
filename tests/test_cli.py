"""The command line runs a job end to end in its own Spark process."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile


def test_cli_runs_a_job(small_dir):
    out = tempfile.mkdtemp(prefix="cli-")
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    proc = subprocess.run(
        [sys.executable, "-m", "immolens", "dept_price_summary", small_dir, "--master", "local[2]",
         "--output", os.path.join(out, "o"), "--checkpoint", os.path.join(out, "c"), "--show", "3"],
        capture_output=True, text=True, timeout=300, cwd=repo)
    assert proc.returncode == 0, proc.stderr[-2000:]
    assert "dept_price_summary:" in proc.stdout
    assert os.path.isdir(os.path.join(out, "o", "tables", "spark_dept_analysis"))
