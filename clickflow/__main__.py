"""Run one job from the command line.

    python -m clickflow <job> <tables_root> [--out DIR] [--show N]
    spark-submit --py-files clickflow.zip clickflow/__main__.py <job> <tables_root> ...

``job`` is the name of a function in ``clickflow.plans.clicks``, ``profiles``,
``streams`` or ``topics``. The result is written as Parquet to ``--out`` or
printed.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from clickflow.plans import clicks, profiles, streams, topics

MODULES = (clicks, profiles, topics, streams)


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="clickflow")
    parser.add_argument("job")
    parser.add_argument("tables_root")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"clickflow-{args.job}").getOrCreate()
    result = find_job(args.job)(spark, args.tables_root)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
