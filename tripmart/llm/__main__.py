"""Command-line entry point that runs a predefined corpus query and writes the result to Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tripmart.llm import queries
from tripmart.session import build_session

QUERIES = (
    queries.rule_verdicts,
    queries.quality_scores,
    queries.url_verdicts,
    queries.repeated_line_chunks,
    queries.near_duplicates,
    queries.earlier_strings,
    queries.repeated_passages,
    queries.benchmark_contamination,
    queries.mixing_rates,
    queries.archived_pages,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the query named in ``argv``, creating a Spark session if none is given."""
    parser = argparse.ArgumentParser(
        prog="tripmart.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--data-dir", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new Parquet folder for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = spark or build_session(f"tripmart {args.query.__name__}")
    args.query(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
