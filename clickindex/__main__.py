"""Command line for the file-to-file jobs, for use with spark-submit.

    python -m clickindex click-rate IMPRESSIONS CLICKS OUTPUT
    python -m clickindex index CORPUS OUTPUT
    python -m clickindex offsets INPUT OUTPUT
    spark-submit --py-files clickindex.zip clickindex/__main__.py index CORPUS OUTPUT

Each job refuses an output folder that already exists.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from clickindex.plans.jobs import run_click_rate, run_inverted_index, run_offset_keyed_lines


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="clickindex", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="job", required=True)
    rate = sub.add_parser("click-rate", help="click rate per placement from impression and click logs")
    rate.add_argument("first")
    rate.add_argument("second")
    rate.add_argument("output")
    index = sub.add_parser("index", help="inverted index of a folder of text files")
    index.add_argument("input")
    index.add_argument("output")
    offsets = sub.add_parser("offsets", help="every line keyed by its byte offset")
    offsets.add_argument("input")
    offsets.add_argument("output")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"clickindex-{args.job}").getOrCreate()
    try:
        if args.job == "click-rate":
            run_click_rate(spark, args.first, args.second, args.output)
        elif args.job == "index":
            run_inverted_index(spark, args.input, args.output)
        else:
            run_offset_keyed_lines(spark, args.input, args.output)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
