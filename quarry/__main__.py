"""Run a named job over a folder of input tables and write its result.

    python -m quarry --list
    python -m quarry log_404_top_endpoints --root /data/tables --out /data/out/top404

Under ``spark-submit`` the submitted session is used; otherwise a session is built with
adaptive execution on. The result is written as Parquet (or JSON or CSV) to a new folder.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from quarry.jobs import JOBS
from quarry.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m quarry", description="Run a named job and write its result.")
    parser.add_argument("job", nargs="?", help="job name; see --list")
    parser.add_argument("--root", help="folder holding one Parquet table per input")
    parser.add_argument("--out", help="new folder for the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.root or not args.out:
        parser.error("give a known job, --root and --out (see --list)")
    spark = SparkSession.getActiveSession() or build_session(app_name=f"quarry-{args.job}")
    result = JOBS[args.job](spark, args.root)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer = writer.option("header", "true")
    getattr(writer, args.format)(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
