"""Command line: run a job over a folder of input tables, or build the line
tables from a folder tree of raw export files.

    python -m orderlake stage --exports /data/exports --out /data/tables
    python -m orderlake run company_product_pairs --data /data/tables --out /data/pairs
    python -m orderlake list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from orderlake import jobs, session
from orderlake.sources.lines import path_in, read_export_files

# Folders of an export tree and the line table each one feeds.
EXPORT_FOLDERS = {
    "order_files": "orders/",
    "ledger_files": "ledger/",
    "survey_files": "survey/",
    "complaint_files": "complaint/",
}


def job_names() -> list[str]:
    return sorted(
        name for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
    )


def stage(spark, exports: str, out: str) -> None:
    """Write one line table per export folder; store_cells is copied as is if present."""
    lines = read_export_files(spark, exports)
    for table, folder in EXPORT_FOLDERS.items():
        lines.where(path_in([folder])).write.mode("errorifexists").parquet(f"{out.rstrip('/')}/{table}.parquet")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="orderlake")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result as Parquet")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--out", help="where to write the result; omit to print a sample")
    st = sub.add_parser("stage", help="build line tables from a folder tree of export files")
    st.add_argument("--exports", required=True)
    st.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return 0
    spark = session.build_session()
    if args.command == "stage":
        stage(spark, args.exports, args.out)
        return 0
    if args.job not in job_names():
        parser.error(f"unknown job {args.job}; see `python -m orderlake list`")
    result = getattr(jobs, args.job)(spark, args.data)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
