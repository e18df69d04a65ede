"""Command-line entry point for the corpus jobs: ``python -m panelspark.llm JOB --source CORPUS --output OUT``."""

import argparse
import inspect
from collections.abc import Sequence

from panelspark.llm import jobs
from panelspark.session import build_session
from panelspark.sources.scratch import scratch_scope

JOBS = (
    jobs.archived_pages,
    jobs.url_verdicts,
    jobs.quality_scores,
    jobs.toxicity_scores,
    jobs.simhash_groups,
    jobs.embedding_groups,
    jobs.repeated_passages,
    jobs.benchmark_overlap,
    jobs.token_counts,
    jobs.source_mix,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its result as Parquet. The output folder must not already exist."""
    parser = argparse.ArgumentParser(prog="panelspark.llm")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--source", required=True, help="folder of the corpus tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)

    spark = build_session()
    with scratch_scope(spark):
        args.job(spark, args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
