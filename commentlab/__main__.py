"""Command line: ``python -m commentlab compare-models INPUT OUTPUT [--format csv|parquet]``.

Runs the full model comparison (six tuned models, text report) as one Spark
application; works under ``spark-submit`` as well.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _master_configured() -> bool:
    """Whether a master is already chosen (spark-submit passes it as a Spark setting)."""
    from pyspark import SparkConf
    return SparkConf().contains("spark.master")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="commentlab")
    sub = parser.add_subparsers(dest="command", required=True)
    cmp_ = sub.add_parser("compare-models", help="tune and evaluate LR and RF for all three labels")
    cmp_.add_argument("input", help="comment table: Parquet folder or headered CSV file(s)")
    cmp_.add_argument("output", help="new folder for the text report")
    cmp_.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    cmp_.add_argument("--master", default=None,
                      help="Spark master when none is configured (spark-submit sets it); default local[*]")
    cmp_.add_argument("--parallelism", type=int, default=None,
                      help="model fits run at the same time (default: one per setting)")
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName("commentlab-compare-models")
    if args.master:
        builder = builder.master(args.master)
    elif not _master_configured():
        builder = builder.master("local[*]")
    spark = builder.getOrCreate()
    from commentlab.plans.comparison import compare_models
    result = compare_models(spark, args.input, args.output, fmt=args.format, parallelism=args.parallelism)
    result.metrics.show(truncate=False)
    print(f"report written to {result.report_path}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
