"""Run one job by name: ``python -m stationlab JOB DATA_DIR [--rows N] [--out PATH]``.

Under ``spark-submit`` the session comes from the submit configuration; run directly,
a local session is created. ``--out`` writes the job's result as Parquet (replacing the
path), otherwise the first ``--rows`` rows are shown. ``--shared`` names the folder for
exports and checkpoints when the configuration has none. ``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from stationlab.plans import archive, climate, daily_checks, deliveries, geo, rainfall, station_records, stations

MODULES = (archive, climate, daily_checks, deliveries, geo, rainfall, station_records, stations)


def jobs() -> dict:
    """Every public function of the plan modules that takes ``(spark, data_dir)``."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m stationlab", description=__doc__)
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--out")
    parser.add_argument("--list", action="store_true")
    parser.add_argument(
        "--shared", help="folder for exports and checkpoints (spark.checkpoint.dir) if unset"
    )
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; see --list")
    builder = SparkSession.builder.appName(f"stationlab-{args.job}")
    if args.shared:
        builder = builder.config("spark.checkpoint.dir", args.shared)
    spark = builder.getOrCreate()
    df = registry[args.job](spark, args.data_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
