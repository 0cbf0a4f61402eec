"""Prepare training data from a folder of Parquet tables or of web archives."""

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import SparkSession

from cardmart.llm import queries
from cardmart.llm.arc_conversion import convert_arc_to_warc
from cardmart.session import build_session

JOBS = (
    queries.quality_verdicts,
    queries.quality_rule_ablations,
    queries.toxicity_grades,
    queries.language_model_scores,
    queries.simhash_duplicates,
    queries.embedding_duplicates,
    queries.chat_perspectives,
    queries.token_round_trip,
    queries.packed_pieces,
    queries.balanced_shards,
)
EXIT_CORRUPT_ARCHIVES = 3


def run_job(spark: SparkSession, options: Namespace) -> int:
    options.job(spark, options.folder).write.parquet(options.output)
    return 0


def convert_archives(spark: SparkSession, options: Namespace) -> int:
    """Convert the ARC files in or below a folder to WARC, and show any that are damaged."""
    corrupt_df = convert_arc_to_warc(spark, options.folder, options.output).filter(
        "damage IS NOT NULL"
    )
    if corrupt_df.isEmpty():
        return 0
    corrupt_df.select("arc_file", "records", "damage").show(truncate=False)
    return EXIT_CORRUPT_ARCHIVES


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m cardmart.llm", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in (*JOBS, convert_archives):
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("folder", help="the folder to read")
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(job=job, action=run_job if job in JOBS else job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    options = _build_parser().parse_args(argv)
    return options.action(build_session(options.master), options)
