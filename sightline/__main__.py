"""Command line: run a job that persists its results.

    python -m sightline collect --tables DIR --out DIR (--all | --source NAME ...)
    python -m sightline ingest  --tables DIR --out DIR
    python -m sightline replay  --tables DIR --out DIR [--store-file]
    python -m sightline merge   --tables DIR --out DIR

Uses the active Spark configuration (spark-submit) or a local session.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from sightline.plans import jobs


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="sightline")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("collect", "ingest", "replay", "merge"):
        p = sub.add_parser(name)
        p.add_argument("--tables", required=True, help="folder holding the input tables")
        p.add_argument("--out", required=True, help="folder receiving a new output version")
        if name == "collect":
            p.add_argument("--all", action="store_true", help="run all three review sources")
            p.add_argument("--source", action="append", default=[], choices=["diningcode", "kakaomap", "navermap"])
        if name == "replay":
            p.add_argument("--store-file", action="store_true", help="also write the account service's users.json")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"sightline-{args.command}").getOrCreate()
    if args.command == "collect":
        version = jobs.collect_and_export(spark, args.tables, args.out, args.source, args.all)
    elif args.command == "ingest":
        version = jobs.ingest(spark, args.tables, args.out)
    elif args.command == "replay":
        version = jobs.replay_and_save(spark, args.tables, args.out, args.store_file)
    else:
        version = jobs.merge_exports(spark, args.tables, args.out)
    print(version)


if __name__ == "__main__":
    main()
