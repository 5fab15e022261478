"""The command line runs the whole registry job end to end."""

from __future__ import annotations

import json
import os
import subprocess
import sys


def test_cli_run_stores_54_records(sf001, tmp_path):
    data = os.path.join(os.path.dirname(sf001), "sf0.001")
    out = tmp_path / "run"
    cmd = [
        sys.executable, "-m", "cadastra", "run",
        "--payload", json.dumps({"RAW_DB": "registro_raw_cli", "PROCESSED_DB": "registro_processed_cli"}),
        "--raw", f"empresas={data}/empresas.parquet",
        "--raw", f"socios={data}/socios.parquet",
        "--processed-root", str(out / "processed"),
        "--history-root", str(out / "history"),
        "--run-id", "cli-test",
        "--run-ts", "2026-03-07 02:10:00",
        "--checkpoint-dir", str(out / "checkpoints"),
    ]
    env = {**os.environ, "PYTHONPATH": os.path.dirname(os.path.dirname(os.path.abspath(__file__)))}
    done = subprocess.run(cmd, capture_output=True, text=True, timeout=600, env=env, cwd=str(tmp_path))
    assert done.returncode == 0, done.stderr[-2000:]
    assert (out / "processed" / "empresas" / "year=2026" / "month=03" / "day=07").is_dir()
    assert (out / "history" / "zone=raw").is_dir() and (out / "history" / "zone=processed").is_dir()
    table_rows = [line for line in done.stdout.splitlines() if line.startswith("|") and "cli-test" in line]
    assert len(table_rows) == 54
