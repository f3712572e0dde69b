"""Run one job over a data folder and write its result as Parquet.

    python -m citypulse level_by_type /data/listings /data/out/level_by_type

The output folder must not exist yet.  ``python -m citypulse --list`` prints
the job names.
"""

import argparse
import inspect
import sys

from citypulse.plans import analysis, crawl, extraction, stages, store

MODULES = (analysis, extraction, crawl, store, stages)


def jobs() -> dict:
    """Every ``job(spark, data_dir)`` of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"] and not name.startswith("load_"):
                found.setdefault(name, fn)
    return found


def main(argv=None, spark=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m citypulse", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="print the job names")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        print("\n".join(sorted(available)))
        return 0
    if not (args.job and args.data_dir and args.out_dir) or args.job not in available:
        parser.error("give a known job, a data folder and a new output folder (see --list)")
    if spark is None:
        from pyspark.sql import SparkSession

        spark = SparkSession.builder.appName(f"citypulse {args.job}").getOrCreate()
    available[args.job](spark, args.data_dir).write.parquet(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
