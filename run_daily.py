"""The daily job as a command, for spark-submit.

    zip -r cuadra.zip cuadra
    spark-submit --py-files cuadra.zip run_daily.py --landing <folder> --warehouse <folder> --reports <folder> \\
        --start 2025-10-30 --end 2025-11-02 [--stages load reconcile report] [--malformed quarantine]

It ends with an error status when a stage fails, as when a date lacks a landed file.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from cuadra.plans.pipeline import STAGES, run_date_range
from cuadra.session import build_session
from cuadra.sinks.store import Warehouse
from cuadra.sources.landed import read_landed_files


def main(arguments: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Load landed files, reconcile all flows and write the reports of a date range.")
    for name, what in (("landing", "folder with the landed files in EBRA/, RDAP/ and SCTEF/"),
                       ("warehouse", "folder of the staged tables and results"), ("reports", "folder for the CSV reports"),
                       ("start", "first business date"), ("end", "last business date")):
        parser.add_argument(f"--{name}", required=True, help=what)
    parser.add_argument("--stages", nargs="+", choices=STAGES, default=list(STAGES), help="stages to run (all)")
    parser.add_argument("--malformed", choices=("keep", "quarantine"), default="keep",
                        help="whether malformed amounts fail the run (keep) or are set aside")
    options = parser.parse_args(arguments)
    spark = build_session(app_name="cuadra-daily")
    lines = read_landed_files(spark, options.landing) if "load" in options.stages else None
    run_date_range(spark, Warehouse(spark, options.warehouse), options.reports, options.start, options.end,
                   lines=lines, stages=options.stages, malformed=options.malformed)


if __name__ == "__main__":
    main()
