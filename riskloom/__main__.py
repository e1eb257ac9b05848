"""Run one job from the command line.

    python -m riskloom features.gold_features /data/raw --out /data/gold --format parquet
    python -m riskloom drift.column_drift /data/raw --show 20

The job is named as ``<plan module>.<function>`` from ``riskloom.plans``; it
receives the session and the folder holding the raw tables (one
``<table>.parquet`` each). Without ``--out`` the first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="riskloom", description="Run a riskloom job over a folder of raw tables.")
    parser.add_argument("job", help="plan module and function, e.g. features.gold_features")
    parser.add_argument("root", help="folder holding the raw tables")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", help="output data source (default parquet)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"riskloom.plans.{module_name}"), function_name)
    spark = SparkSession.builder.appName(f"riskloom {args.job}").getOrCreate()
    result = job(spark, args.root)
    if args.out:
        result.write.format(args.format).mode("overwrite").save(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
