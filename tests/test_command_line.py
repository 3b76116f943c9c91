"""The daily command as its own process, started as the README says."""

from __future__ import annotations

import os
import shutil
import subprocess
from pathlib import Path

import pyspark
from cuadra.schemas import LEDGER_LAYOUT, SWITCH_LOG_LAYOUT
from tests.helpers import ledger_row, switch_row

ROOT = Path(__file__).resolve().parent.parent


def fixed(row: tuple, layout) -> str:
    return "".join(f"{value:<{width}}" for value, (_, _, width) in zip(row, layout, strict=False)) + "\n"


def submit(folder: str, *more: str) -> subprocess.CompletedProcess:
    """Run the command in an empty folder, with nothing but the archive on the path."""
    archive = shutil.make_archive(f"{folder}/cuadra", "zip", ROOT, "cuadra")
    command = [f"{os.path.dirname(pyspark.__file__)}/bin/spark-submit", "--master", "local[2]", "--conf", "spark.ui.enabled=false",
               "--conf", f"spark.checkpoint.dir={folder}/checkpoints", "--conf", "spark.sql.shuffle.partitions=2", "--py-files", archive, str(ROOT / "run_daily.py"),
               "--landing", f"{folder}/landing", "--warehouse", f"{folder}/warehouse", "--reports", f"{folder}/reports", *more]
    environment = {k: v for k, v in os.environ.items() if k != "PYTHONPATH" and not k.startswith("PYSPARK_GATEWAY")}
    return subprocess.run(command, cwd=folder, env=environment, capture_output=True, text=True, timeout=600)


def test_one_day_from_files_to_reports(scratch):
    original, ledger = fixed(switch_row(), SWITCH_LOG_LAYOUT), fixed(ledger_row(), LEDGER_LAYOUT)
    files = {"EBRA/EBRA_C1": original, "EBRA/EBRA_C2": "", "EBRA/EBRV_C1": "", "EBRA/EBRV_C2": "", "RDAP/RDAP1172": ledger, "RDAP/RDAP1178": ledger}
    for name, text in files.items():
        path = Path(f"{scratch}/landing/{name}_2025-10-01.txt")
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text or "\n", encoding="utf-8")
    days = ("--start", "2025-10-01", "--end", "2025-10-01")
    refused = submit(scratch, *days)
    assert refused.returncode != 0 and "SCTEF" in refused.stderr  # the processor file is missing
    (Path(scratch) / "landing/SCTEF").mkdir()
    (Path(scratch) / "landing/SCTEF/SCTEF_2025-10-01.csv").write_text("RRN;TXN AMT;PROC_CODE;FROM_ACC;PURGE DATE;TRANSDTIME\n123;15000;222123;1;;\n", encoding="utf-8")
    done = submit(scratch, *days)
    assert done.returncode == 0, done.stderr[-3000:]
    assert "SCTEF MATCHED EBRA" in Path(f"{scratch}/reports/DETAIL_INCOMING_EFT_2025-10-01.csv").read_text(encoding="utf-8-sig")
