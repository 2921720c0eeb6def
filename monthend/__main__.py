"""Run one job from the command line and write its result.

    python -m monthend <job> <tables_dir> <output_dir> [--as-of YYYY-MM-DD] [--format parquet|csv]

The result is committed under ``<output_dir>/<job>``; ``python -m monthend --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect

from monthend import jobs
from monthend.plans.export import export_report
from monthend.session import build_session


def job_names() -> list[str]:
    return sorted(
        name for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="monthend", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--as-of", dest="as_of")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv"))
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    if args.job not in job_names() or not args.tables_dir or not args.output_dir:
        parser.error("give a job from --list, the tables folder and the output folder")
    spark = build_session(args.master) if args.master else build_session()
    if args.as_of:
        spark.conf.set(jobs.AS_OF_SETTING, args.as_of)
    result = getattr(jobs, args.job)(spark, args.tables_dir)
    commit = export_report(result, args.output_dir, args.job, args.format)
    print(f"{args.job}: {commit.meta['rows']} rows -> {commit.data_path(args.output_dir + '/' + args.job)}")


if __name__ == "__main__":
    main()
