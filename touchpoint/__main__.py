"""Run one job over a folder of landed tables and write its result as Parquet.

    python -m touchpoint JOB TABLES_DIR OUTPUT [--master local[*]] [--list]
"""

from __future__ import annotations

import argparse
import sys

from touchpoint.jobs import catalogue
from touchpoint.session import build_session


def main(argv=None) -> int:
    jobs = catalogue()
    parser = argparse.ArgumentParser(prog="python -m touchpoint", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("output", nargs="?", help="where to write the result (Parquet)")
    parser.add_argument("--master", default=None, help="Spark master; the environment's by default")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name, fn in sorted(jobs.items()):
            print(f"{name:40s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in jobs or not args.tables_dir or not args.output:
        parser.error("need a known JOB, TABLES_DIR and OUTPUT")
    spark = build_session(args.master)
    jobs[args.job](spark, args.tables_dir).write.mode("overwrite").parquet(args.output)
    print(f"wrote {args.job} to {args.output}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
