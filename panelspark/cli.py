"""Command-line interface: ``python -m panelspark {list,run,study,prepare,ingest,stream}``."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from panelspark.errors import InvalidInputError, PanelsparkError
from panelspark.plans.firms.files import ingest_registry, ingest_sites
from panelspark.plans.index import all_jobs
from panelspark.plans.municipalities.homicides import ingest_homicides
from panelspark.plans.payments.months import ingest_month_folders
from panelspark.plans.study import run_study, study_from_files
from panelspark.plans.workspace import Workspace
from panelspark.session import build_session
from panelspark.sources.scratch import scratch_scope
from panelspark.streaming import payments, registries
from panelspark.streaming.feed import Feed

# Maps each stream name to its function and the raw tables it needs in addition to the landing directory.
STREAMS = {
    "firm_flows": (registries.track_firm_flows, ["firm_registry"]),
    "jobs_by_sector": (registries.track_jobs_by_sector, ["municipalities"]),
    "annual_payments": (payments.track_annual_payments, []),
    "regional_payments": (payments.track_regional_payments, []),
    "early_intensity": (payments.track_early_intensity, []),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, show the first rows of its result, and return the exit code."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, job in all_jobs().items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("panelspark").setLevel(logging.INFO)
    spark = build_session()
    try:
        with scratch_scope(spark):
            arguments.action(spark, arguments).show(truncate=False)
    except PanelsparkError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--output", required=True, help="folder for the tables that are written"
    )
    source = argparse.ArgumentParser(add_help=False)
    source.add_argument(
        "--source",
        help="folder of the raw Parquet tables; by default they come from the catalog",
    )

    parser = argparse.ArgumentParser(prog="panelspark")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="describe the jobs")

    run = commands.add_parser(
        "run", parents=[source, output], help="run one job and store its result"
    )
    run.add_argument("job", choices=all_jobs(), metavar="job")
    run.add_argument(
        "--set",
        type=_parse_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job parameter",
    )
    run.set_defaults(action=_run_job)

    study = commands.add_parser(
        "study",
        parents=[source, output],
        help="run or resume the ten stages of the study",
    )
    study.add_argument("--stop-after", type=int, metavar="STAGE_NO")
    study.set_defaults(action=_run_study)

    prepare = commands.add_parser(
        "prepare",
        parents=[source, output],
        help="from landed files to the analysis panel",
    )
    prepare.add_argument(
        "landed",
        help="folder of the landed files, and by default of the other raw tables",
    )
    prepare.set_defaults(action=_run_prepare)

    csv_options = argparse.ArgumentParser(add_help=False)
    csv_options.add_argument(
        "--multi-line", action="store_true", help="allow line breaks inside quotes"
    )
    csv_options.add_argument(
        "--strict",
        action="store_true",
        help="fail on a damaged record instead of setting it aside",
    )
    csv_options.add_argument(
        "--expect-damage",
        action="store_true",
        help="parse once even if some records are damaged",
    )
    ingest = commands.add_parser("ingest", help="load published files into a raw table")
    datasets = ingest.add_subparsers(dest="kind", required=True)
    datasets.add_parser(
        "registry", parents=[output, csv_options], help="the tax-regime CSV"
    ).add_argument("path")
    datasets.add_parser(
        "months", parents=[output], help="a folder of anomes=YYYYMM folders of JSON"
    ).add_argument("path")
    datasets.add_parser(
        "homicides", parents=[output], help="the spreadsheet export"
    ).add_argument("path")
    sites = datasets.add_parser(
        "sites", parents=[output, csv_options], help="the establishment CSV shards"
    )
    sites.add_argument("paths", nargs="+")
    sites.add_argument(
        "--allow-missing", action="store_true", help="skip absent shards"
    )
    ingest.set_defaults(action=_run_ingest)

    stream = commands.add_parser(
        "stream", parents=[source, output], help="keep a table current as files land"
    )
    stream.add_argument("table", choices=STREAMS)
    stream.add_argument(
        "--landing", required=True, help="folder in which Parquet files arrive"
    )
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep polling, such as '5 minutes'; else stop once current",
    )
    stream.set_defaults(action=_run_stream)
    return parser


def _parse_option(text: str) -> tuple[str, object]:
    """Parse ``NAME=VALUE``, decoding the value as JSON and falling back to a plain string."""
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    job = all_jobs()[arguments.job]
    options = dict(arguments.set)
    parameters = list(inspect.signature(job).parameters)
    allowed_options = [
        name for name in parameters if name not in ("spark", "source_dir", "output_dir")
    ]
    if unknown := sorted(set(options) - set(allowed_options)):
        raise InvalidInputError(
            f"{arguments.job} has no parameter {', '.join(unknown)}; it takes {allowed_options}"
        )

    if "output_dir" in parameters:
        return job(spark, arguments.source, output_dir=arguments.output, **options)
    workspace = Workspace(spark, arguments.source, arguments.output)
    return workspace.store(arguments.job, job(spark, arguments.source, **options))


def _run_study(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return run_study(spark, arguments.source, arguments.output, arguments.stop_after)


def _run_prepare(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return study_from_files(spark, arguments.landed, arguments.output, arguments.source)


def _run_ingest(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    if arguments.kind in ("months", "homicides"):
        ingest_fn = (
            ingest_month_folders if arguments.kind == "months" else ingest_homicides
        )
        return ingest_fn(spark, arguments.path, arguments.output)
    options = {
        "multi_line": arguments.multi_line,
        "strict": arguments.strict,
        "expect_damage": arguments.expect_damage,
    }
    if arguments.kind == "sites":
        return ingest_sites(
            spark, arguments.paths, arguments.output, arguments.allow_missing, **options
        )
    return ingest_registry(spark, arguments.path, arguments.output, **options)


def _run_stream(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    stream_fn, input_tables = STREAMS[arguments.table]
    feed = Feed(
        spark,
        arguments.landing,
        arguments.output,
        arguments.files_per_batch,
        arguments.every,
    )
    return stream_fn(feed, *map(Workspace(spark, arguments.source).raw, input_tables))
