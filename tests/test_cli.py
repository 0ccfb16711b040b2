"""The command-line entry point lists the jobs and runs one."""

import os
import subprocess
import sys
import tempfile

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _run(*args):
    return subprocess.run([sys.executable, "-m", "cargoflow", *args], cwd=ROOT, capture_output=True, text=True,
                          timeout=600)


def test_list_names_every_job():
    out = _run("--list")
    assert out.returncode == 0
    names = out.stdout.split()
    assert "monthly_on_time_delivery" in names and "scan_counts_hourly_stream" in names and len(names) >= 70


def test_runs_a_job_and_stores_the_result(sf0001):
    target = os.path.join(tempfile.mkdtemp(prefix="cli-"), "payment")
    out = _run("payment_performance", sf0001, "--output", target)
    assert out.returncode == 0, out.stderr[-2000:]
    assert any(name.endswith(".parquet") for name in os.listdir(target))
