"""Command line: run a crashlens job against a feed folder.

    python -m crashlens refresh FEED_FOLDER TARGET   # load, reports, chart data, models
    python -m crashlens load FEED_FOLDER TARGET      # store the star schema only
    python -m crashlens report NAME FEED_FOLDER      # print one report as JSON records

The same module runs under ``spark-submit``; the session takes its master,
resources and ``spark.checkpoint.dir`` from the submit configuration.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="crashlens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("refresh", "load"):
        p = sub.add_parser(name)
        p.add_argument("feed_folder")
        p.add_argument("target")
    p = sub.add_parser("report")
    p.add_argument("name")
    p.add_argument("feed_folder")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"crashlens-{args.command}").getOrCreate()
    from crashlens.plans import load, refresh, reports

    if args.command == "refresh":
        result = refresh.refresh_all_outputs(spark, args.feed_folder, args.target)
    elif args.command == "load":
        result = load.build_star_schema(spark, args.feed_folder, args.target)
    else:
        result = reports.report_by_name(spark, args.feed_folder, args.name).orderBy("position")
    for row in result.toLocalIterator():
        print("\t".join("" if v is None else str(v) for v in row))
    return 0


if __name__ == "__main__":
    sys.exit(main())
