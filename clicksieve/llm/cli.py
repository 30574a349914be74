"""Command-line interface for text corpora: run one operator on a folder of tables and write the result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from clicksieve.llm import queries
from clicksieve.sources import files
from clicksieve.sources.scratch import scratch_scope

JOBS = {
    job.__name__.replace("_", "-"): job
    for job in (
        queries.deduplicate_substrings,
        queries.deduplicate_lines,
        queries.group_near_duplicates,
        queries.find_benchmark_overlap,
        queries.score_toxicity,
        queries.scan_personal_data,
        queries.scan_secrets,
        queries.judge_urls,
        queries.mix_sources,
        queries.find_nearest_neighbours,
    )
}


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse the ``job`` name and its ``input`` and ``output`` folders."""
    parser = argparse.ArgumentParser(
        prog="python -m clicksieve.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(job).splitlines()[0], description=job.__doc__
        )
        subparser.add_argument(
            "--input", required=True, help="the folder that holds the corpus tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
    return parser.parse_args(argv)


def run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a job and clean up its intermediate results. Fail fast if the output path already exists."""
    if files.exists(spark, arguments.output):
        raise FileExistsError(f"{arguments.output} exists already")
    with scratch_scope():
        JOBS[arguments.job](spark, arguments.input).write.parquet(arguments.output)
