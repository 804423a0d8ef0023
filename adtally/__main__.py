"""Command line: run one job over a folder of stored tables.

    python -m adtally list
    python -m adtally run JOB ROOT [--out PATH] [--show N] [--master local[8]]

``--out`` writes the result as Parquet; otherwise the first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import sys

from adtally.catalog import JOBS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="adtally")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("root", help="folder holding the stored tables ({root}/{table}.parquet)")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    run.add_argument("--master", default=None, help="Spark master; the platform's session when omitted")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    from pyspark.sql import SparkSession

    from adtally.session import build_session

    spark = build_session(args.master) if args.master else SparkSession.builder.getOrCreate()
    result = JOBS[args.job](spark, args.root)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
