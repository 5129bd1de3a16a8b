"""Run one analysis from the command line.

    python -m epiframe <analysis> <tables_dir> [--output PATH] [--format parquet|csv]
                       [--pattern NAME] [--state-dir PATH]

or with spark-submit on a cluster (the package shipped as a zip):

    spark-submit --py-files epiframe.zip epiframe/__main__.py <analysis> <tables_dir> --output PATH

Without ``--output`` the first rows are shown; the output folder must be
new.  ``--pattern`` sets the name pattern of the reports that take one;
``--state-dir`` lets a streaming job go on where its last run stopped.
``--list`` prints the available analyses.
"""

from __future__ import annotations

import argparse
import inspect

from epiframe import jobs, session
from epiframe.plans.suite import CSV_OPTIONS, csv_text


def analyses() -> dict:
    """Public job functions of ``epiframe.jobs`` taking (spark, tables_dir)."""
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == jobs.__name__}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="epiframe", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("analysis", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--output")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--pattern")
    parser.add_argument("--state-dir")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = analyses()
    if args.list or not args.analysis:
        print("\n".join(f"{n}: {(f.__doc__ or '').strip().splitlines()[0]}"
                        for n, f in sorted(available.items())))
        return
    if args.analysis not in available or not args.tables_dir:
        parser.error(f"unknown analysis {args.analysis!r} or missing tables_dir")
    job = available[args.analysis]
    options = {name: value for name, value in (("pattern", args.pattern), ("state_dir", args.state_dir))
               if value is not None}
    if unknown := options.keys() - inspect.signature(job).parameters:
        parser.error(f"{args.analysis} takes no {', '.join(sorted(unknown))}")
    spark = session.build_session()
    result = job(spark, args.tables_dir, **options)
    if not args.output:
        result.show(20, truncate=False)
    elif args.format == "csv":
        csv_text(result).write.options(**CSV_OPTIONS).csv(args.output)
    else:
        result.write.parquet(args.output)


if __name__ == "__main__":
    main()
