"""Command line: run one job over a table folder.

    python -m feedyard <job> <tables> [--out PATH] [--show N]
    spark-submit --py-files feedyard.zip feedyard/__main__.py <job> <tables> [--out PATH]

Without ``--out`` the result is shown; with it the result is written there
as Parquet (the folder must not exist yet).  Job names are the functions of
:mod:`feedyard.plans.jobs`, for example ``batch_reports_run``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from feedyard.plans import jobs


def _runnable(fn) -> bool:
    params = list(inspect.signature(fn).parameters.values())
    return ([p.name for p in params[:2]] == ["spark", "tables"]
            and all(p.default is not inspect.Parameter.empty for p in params[2:]))


def job_names() -> list[str]:
    """Jobs that run from a session and a table folder alone."""
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and fn.__module__ == jobs.__name__
                  and not name.startswith("_") and _runnable(fn))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="feedyard", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables", help="folder holding the source, topic and stream tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --out")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"feedyard-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.tables)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
