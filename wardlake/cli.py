"""Command-line interface: ``wardlake refresh | run | stream | rules | show | superseded``."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import fields
from datetime import UTC, date, datetime, time

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from wardlake.gold.error_detection import RULE_COLUMNS
from wardlake.gold.followup import VISIT_KEY
from wardlake.jobs import JOBS, STREAMS
from wardlake.plans.med_errors import contraindication_rules
from wardlake.plans.origins import RawFileSource, ParquetSource
from wardlake.plans.run import InputFolder, Run
from wardlake.plans.settings import Settings
from wardlake.plans.warehouse import refresh_warehouse
from wardlake.session import build_session
from wardlake.sources.inputs import InputError
from wardlake.sources.scratch import Scratch
from wardlake.sources.store import TableStore
from wardlake.streaming import arrivals, ingest

_FILE_ARRIVALS = {
    "hl7_lines": arrivals.hl7_file_arrivals,
    "ccda_docs": arrivals.ccda_file_arrivals,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("wardlake").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        args.command(TableStore(spark, args.output), args)
    except (InputError, FileNotFoundError) as error:
        parser.exit(1, f"wardlake: {error}\n")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        parser.exit(
            1, f"wardlake: {error.getMessageParameters()['path']} does not exist\n"
        )


def _refresh(store: TableStore, args: argparse.Namespace) -> None:
    """Rebuild bronze, silver and gold; continues a refresh that was stopped."""
    report = refresh_warehouse(
        store.spark, _get_input_source(args), args.output, _build_settings(args)
    )
    report.orderBy("layer", "table_name").show(100, truncate=False)


def _run(store: TableStore, args: argparse.Namespace) -> None:
    """Run jobs in the given order; each reads what those before it stored."""
    with Scratch(store.spark) as scratch:
        run = Run(_get_input_source(args), store, scratch, _build_settings(args))
        for name in args.jobs:
            JOBS[name](run)


def _stream(store: TableStore, args: argparse.Namespace) -> None:
    """Start or resume a stream."""
    job, spark = STREAMS[args.job], store.spark
    sources = {name: arrivals.bronze_source(store, name) for name in args.bronze}
    for name, folder in args.parquet:
        sources[name] = arrivals.parquet_source(spark, folder, name, args.max_files)
    if args.watch and job in (ingest.HL7_INGEST, ingest.CCDA_INGEST):
        sources[job.feeds[0]] = _FILE_ARRIVALS[job.feeds[0]](
            spark, args.watch, args.max_files
        )
    static_source = _get_input_source(args) if args.input else None
    job.start(
        sources, store, _build_settings(args), static_source, args.every
    ).awaitTermination()


def _rules(store: TableStore, args: argparse.Namespace) -> None:
    """Replace the contraindication rules by those of a CSV file."""
    rules = store.spark.read.csv(args.file, header=True, escape='"')
    if missing := [name for name in RULE_COLUMNS if name not in rules.columns]:
        raise InputError(f"{args.file} lacks the columns {', '.join(missing)}")
    store.replace(contraindication_rules.path, rules)


def _show(store: TableStore, args: argparse.Namespace) -> None:
    """Print a table's first rows and the folders that it consists of."""
    store.read(args.table).show(args.rows)
    print("\n".join(store.folders_in_use(args.table)))


def _superseded(store: TableStore, args: argparse.Namespace) -> None:
    """Print the folders that a table no longer needs. Nothing is deleted."""
    store.read(args.table)
    print("\n".join(store.superseded_folders(args.table)))


def _get_input_source(args: argparse.Namespace) -> InputFolder:
    if args.files:
        return RawFileSource(args.input, entity_folders=args.entity_folders)
    return ParquetSource(args.input)


def _build_settings(args: argparse.Namespace) -> Settings:
    overrides = {
        setting.name: getattr(args, setting.name) for setting in fields(Settings)
    }
    return Settings(
        **{name: value for name, value in overrides.items() if value is not None}
    )


def _utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _add_run_options(parser: argparse.ArgumentParser, needs_input: bool) -> None:
    today = datetime.combine(datetime.now(UTC).date(), time())
    parser.add_argument(
        "--input", required=needs_input, help="folder of landed input tables"
    )
    parser.add_argument(
        "--files",
        action="store_true",
        help="the input folder holds delivered files instead",
    )
    parser.add_argument(
        "--entity-folders",
        action="store_true",
        help="extracts lie in one folder per entity",
    )
    parser.add_argument(
        "--as-of",
        type=_utc_time,
        default=today,
        help="reporting time in UTC (default: today)",
    )
    for name in (
        "--readmission-days",
        "--followup-hours",
        "--recent-days",
        "--link-hours",
    ):
        parser.add_argument(name, type=int, metavar="N")
    parser.add_argument("--patient-cutover", type=date.fromisoformat, metavar="DATE")
    parser.add_argument("--whole-text-keywords", action=argparse.BooleanOptionalAction)
    parser.add_argument("--csv-severity-column", metavar="NAME")
    parser.add_argument(
        "--contact-keys",
        nargs="*",
        choices=VISIT_KEY,
        help="what a contact shares with a discharge",
    )
    parser.add_argument(
        "--hl7-field",
        dest="hl7_fields",
        action="append",
        metavar="SEGMENT.COLUMN=FIELD",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wardlake", description="Clinical feeds to quality measures on Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    commands = {}
    for handler in (_refresh, _run, _stream, _rules, _show, _superseded):
        command = subparsers.add_parser(
            handler.__name__.lstrip("_"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        command.add_argument(
            "--output", required=True, help="folder of the warehouse's tables"
        )
        command.set_defaults(command=handler)
        commands[handler] = command

    for handler in (_refresh, _run, _stream):
        _add_run_options(commands[handler], needs_input=handler is not _stream)
    commands[_run].add_argument(
        "jobs", nargs="+", choices=JOBS, metavar="JOB", help=", ".join(JOBS)
    )

    stream = commands[_stream]
    stream.add_argument(
        "job", choices=STREAMS, metavar="STREAM", help=", ".join(STREAMS)
    )
    stream.add_argument(
        "--watch", metavar="FOLDER", help="where the files of an ingest stream arrive"
    )
    stream.add_argument(
        "--bronze",
        action="append",
        default=[],
        metavar="INPUT",
        help="follow an ingest stream",
    )
    stream.add_argument(
        "--parquet",
        action="append",
        default=[],
        nargs=2,
        metavar=("INPUT", "FOLDER"),
        help="follow Parquet files",
    )
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch every e.g. '5 minutes'",
    )
    stream.add_argument(
        "--max-files",
        type=int,
        metavar="N",
        help="most files per batch; the rest wait for the next",
    )

    commands[_rules].add_argument(
        "file", help=f"CSV file with the header {','.join(RULE_COLUMNS)}"
    )
    for handler in (_show, _superseded):
        commands[handler].add_argument("table", help="such as gold/readmission_fact")
    commands[_show].add_argument("--rows", type=int, default=20)
    return parser
