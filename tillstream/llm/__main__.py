"""Run one corpus operator over a folder of stored tables, and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillstream.llm import queries

RUNS = {
    "toxicity": queries.toxicity,
    "quality": queries.quality,
    "language-id": queries.language_id,
    "license-scan": queries.license_scan,
    "exact-dedup": queries.exact_dedup,
    "near-dedup": queries.near_dedup,
    "line-dedup": queries.line_dedup,
    "fingerprint": queries.fingerprint,
    "source-mix": queries.source_mix,
    "packing": queries.packing,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser("python -m tillstream.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="name", metavar="RUN", required=True)
    for name, query_fn in RUNS.items():
        subparser = subparsers.add_parser(name, help=inspect.getdoc(query_fn))
        subparser.add_argument(
            "--data", required=True, help="folder with documents.parquet"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName(f"tillstream.llm {args.name}")
    spark = builder.config("spark.ui.enabled", "false").getOrCreate()
    RUNS[args.name](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
