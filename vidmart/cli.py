"""Run a batch job by name: ``python -m vidmart.cli JOB DATA_DIR [--show N | --out PATH]``.

``DATA_DIR`` holds the project's Parquet tables. ``--show`` prints the first
rows; ``--out`` writes the result as Parquet; without either the row count is
printed. ``--list`` lists the jobs.
"""

from __future__ import annotations

import argparse
import sys

from vidmart.plans import analytics, channels, checks, ingest, models, reports
from vidmart.session import build_session

MODULES = (models, analytics, checks, ingest, channels, reports)


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and getattr(job, "__module__", "") == module.__name__ and not name.startswith("_"):
            return job
    return None


def job_names() -> list[str]:
    names = []
    for module in MODULES:
        for name, obj in vars(module).items():
            if callable(obj) and getattr(obj, "__module__", "") == module.__name__ and not name.startswith("_"):
                code = getattr(obj, "__code__", None)
                returns = getattr(obj, "__annotations__", {}).get("return")
                if code is not None and code.co_varnames[:2] == ("spark", "data_dir") and returns == "DataFrame":
                    names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="vidmart", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--show", type=int)
    parser.add_argument("--out")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    job = find_job(args.job) if args.job in job_names() else None
    if job is None or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing DATA_DIR; see --list")
    spark = build_session(args.master, app_name=f"vidmart-{args.job}")
    df = job(spark, args.data_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    elif args.show:
        df.show(args.show, truncate=False)
    else:
        print(df.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
