"""Command line: run one report over a dataset folder.

    python -m rollrate arrears_transition_matrix /data/book --show 20
    python -m rollrate vintage_report /data/book --csv /data/out/vintage
    python -m rollrate --list
"""

from __future__ import annotations

import argparse

from rollrate.plans.catalog import REPORTS
from rollrate.session import job_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rollrate", description=__doc__.splitlines()[0])
    parser.add_argument("report", nargs="?", choices=sorted(REPORTS), metavar="REPORT")
    parser.add_argument("folder", nargs="?", help="dataset folder with one Parquet table per input")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--csv", help="write the report as CSV files with a header into this new folder")
    parser.add_argument("--parquet", help="write the report as Parquet into this new folder")
    parser.add_argument("--list", action="store_true", help="list the reports")
    args = parser.parse_args(argv)
    if args.list or not args.report:
        print("\n".join(sorted(REPORTS)))
        return
    spark = job_session()
    df = REPORTS[args.report](spark, args.folder)
    if args.csv:
        df.write.mode("errorifexists").option("header", True).csv(args.csv)
    if args.parquet:
        df.write.mode("errorifexists").parquet(args.parquet)
    if not args.csv and not args.parquet:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
