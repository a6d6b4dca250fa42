"""Run one job from the command line.

    spark-submit --py-files pedalflow.zip pedalflow/__main__.py JOB INPUT_FOLDER [--out PATH] [--show N]
    python -m pedalflow JOB INPUT_FOLDER [--out PATH] [--show N]
    python -m pedalflow dashboard_page INPUT_FOLDER --serving PATH --from 2021-01-01 --system NYC

``JOB`` is the name of a function in ``pedalflow.plans.jobs`` (for example
``full_refresh`` or ``dashboard_findings``); ``INPUT_FOLDER`` holds the input
tables.  With ``--out`` the result is written there as Parquet (replacing what
was there); otherwise the first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from pedalflow.plans import jobs


def available_jobs() -> list[str]:
    return sorted(
        name for name, fn in vars(jobs).items()
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == jobs.__name__
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="pedalflow", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=available_jobs())
    parser.add_argument("folder", help="folder holding the input tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    slices = parser.add_argument_group("jobs over a slice of the serving table")
    slices.add_argument("--serving", dest="serving_path", help="stored serving table to read instead of the trips")
    slices.add_argument("--from", dest="start_date", help="first date, as 2020-01-31")
    slices.add_argument("--to", dest="end_date", help="last date")
    slices.add_argument("--system", dest="systems", action="append", help="may be given several times")
    slices.add_argument("--rider-type", dest="rider_types", action="append", help="may be given several times")
    args = parser.parse_args(argv)
    chosen = {a.dest: getattr(args, a.dest) for a in slices._group_actions if getattr(args, a.dest) is not None}

    spark = SparkSession.builder.appName(f"pedalflow {args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.folder, **chosen)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
