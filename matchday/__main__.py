"""Command line: ``python -m matchday JOB LEAGUE [--out PATH] [--show N] [--as-of DATE]``.

Runs one job of :mod:`matchday.jobs` against a league folder and either
shows the first rows or writes the result as Parquet to ``--out``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from matchday import jobs
from matchday.session import build_session


def job_names() -> list[str]:
    return sorted(
        name for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m matchday", description=__doc__)
    parser.add_argument("job", choices=job_names())
    parser.add_argument("league", help="folder with one Parquet table per name")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, help="the day taken as today")
    parser.add_argument("--target", help="folder for the tables a job publishes")
    parser.add_argument("--master", help="Spark master, for example local[8]")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    job = getattr(jobs, args.job)
    accepted = inspect.signature(job).parameters
    options = {}
    if args.as_of is not None and "as_of" in accepted:
        options["as_of"] = args.as_of
    if args.target is not None and "target" in accepted:
        options["target"] = args.target
    result = job(spark, args.league, **options)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
