"""Command line for the runs: ``python -m placeloom.cli restaurant|school|compact ...``.

The session comes from ``SparkSession.builder.getOrCreate()``, so master,
resources and ``spark.checkpoint.dir`` are whatever the launcher configures.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from placeloom.plans import capture_log, restaurant, school


def main(argv: list[str] | None = None) -> dict[str, str]:
    parser = argparse.ArgumentParser(prog="placeloom")
    sub = parser.add_subparsers(dest="run", required=True)

    r = sub.add_parser("restaurant", help="places, ordering links, menus and the missing-shop report")
    r.add_argument("--exports", required=True, help="folder holding the zipped place exports")
    r.add_argument("--captures", required=True, help="Parquet table of captured web responses, or a compacted log")
    r.add_argument("--output", required=True, help="output folder; the missing-shop report goes to its parent")
    r.add_argument("--rules", help="Parquet table of override rules (optional)")
    r.add_argument("--format", default="parquet", choices=["parquet", "csv"])

    s = sub.add_parser("school", help="Schools directory and Missing Data Report")
    s.add_argument("--locations", required=True, help="Parquet table of locations to search (loc_ord, location)")
    s.add_argument("--captures", required=True, help="Parquet table of captured web responses, or a compacted log")
    source = s.add_mutually_exclusive_group(required=True)
    source.add_argument("--elements", help="Parquet table of tagged map elements")
    source.add_argument("--map-captures", help="Parquet table of captured map-service answers, in place of --elements")
    s.add_argument("--prior", help="folder holding the prior Schools and Missing Data Report datasets")
    s.add_argument("--output", required=True, help="output folder")
    s.add_argument("--format", default="parquet", choices=["parquet", "csv"])

    c = sub.add_parser("compact", help="a smaller capture log: no superseded captures, and each body once")
    c.add_argument("--captures", required=True, help="Parquet table of captured web responses, or a compacted log")
    c.add_argument("--output", required=True, help="folder of the compacted log")
    c.add_argument("--keep-days", type=int, default=30, help="days for which every capture is kept")

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"placeloom-{args.run}").getOrCreate()
    if args.run == "restaurant":
        paths = restaurant.run_folder(spark, args.exports, args.captures, args.output, args.rules, args.format)
    elif args.run == "compact":
        paths = capture_log.compact(spark, args.captures, args.output, args.keep_days)
    else:
        flow = school.run if args.elements else school.run_from_captures
        paths = flow(spark, spark.read.parquet(args.locations), capture_log.read_captures(spark, args.captures),
                     spark.read.parquet(args.elements or args.map_captures), args.prior, args.output, args.format)
    print(json.dumps(paths))
    return paths


if __name__ == "__main__":
    main()
