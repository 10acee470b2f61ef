"""Command line: ``python -m lakeshore build --source DIR`` or ``python -m lakeshore run JOB --source DIR``.

``build`` writes and checks the five models, or those named with ``--model``, and
exits with status 1 if any of them failed or was skipped. ``run`` runs one job and prints its first rows.
"""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lakeshore")
    sub = parser.add_subparsers(dest="command", required=True)
    b = sub.add_parser("build", help="build and check the five models")
    b.add_argument("--source", required=True, help="landing folder of the raw tables")
    b.add_argument("--lakehouse", help="root folder of stored tables")
    b.add_argument("--model", action="append", help="build only this model, from its stored upstream tables; may be repeated")
    r = sub.add_parser("run", help="run one job and show its result")
    r.add_argument("job")
    r.add_argument("--source", required=True)
    r.add_argument("--lakehouse")
    r.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"lakeshore-{args.command}").getOrCreate()
    if args.lakehouse:
        spark.conf.set("lakeshore.lakehouse.dir", args.lakehouse)
    if args.command == "build":
        from lakeshore.plans.build import BUILD_ORDER, build_models

        run = build_models(spark, args.source, names=args.model or BUILD_ORDER)
        run.report.show(truncate=False)
        return 1 if run.failed else 0
    from lakeshore.jobs import JOBS

    JOBS[args.job](spark, args.source).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
