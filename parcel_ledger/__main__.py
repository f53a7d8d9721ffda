"""The command line: `python -m parcel_ledger JOB --source-dir ... --target-dir ...`.

Every job is a command, and each of its parameters is an option of the same name.
"""

import argparse
import inspect
import json
import logging
import os
import sys
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime
from types import UnionType

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from parcel_ledger.plans import (
    deliveries,
    exports,
    feeds,
    invoice_loads,
    invoice_quality,
    invoice_reports,
    label_only,
    load_audits,
    load_monitor,
    nightly,
    orders,
    tracking,
    voiding,
)
from parcel_ledger.sources import database, saved_files, tracking_service
from parcel_ledger.sources.jdbc import Database
from parcel_ledger.streaming import closeout, standings, windows
from parcel_ledger.streaming import jobs as streaming_jobs

JOB_MODULES = (
    nightly,
    invoice_loads,
    exports,
    label_only,
    tracking,
    deliveries,
    voiding,
    invoice_reports,
    invoice_quality,
    load_audits,
    load_monitor,
    orders,
    feeds,
    streaming_jobs,
    windows,
    closeout,
    standings,
    saved_files,
    database,
    tracking_service,
)

# A job is a public function that takes the SparkSession first. `read_archive` is only exposed in the Python API.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in JOB_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
    and member is not nightly.read_archive
    and "spark" in inspect.signature(member).parameters
}

# Read secrets from environment variables so they don't appear in process listings.
JDBC_OPTIONS_ENV_VAR = "PARCEL_LEDGER_JDBC_OPTIONS"
CARRIER_CREDENTIALS_ENV_VAR = "PARCEL_LEDGER_CARRIER_CREDENTIALS"

# These settings don't affect results: every job also runs on an externally created session.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression costs more than planning most of these jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def age_band(text: str) -> tracking.AgeBand:
    """Parse an age band in NAME:MIN_DAYS:MAX_DAYS format."""
    name, min_days, max_days = text.split(":")
    return tracking.AgeBand(name, int(min_days), int(max_days))


def add_job_options(
    subparser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    """Add a CLI option for each job parameter, using the parameter's type annotation."""
    now = datetime.now(UTC).replace(tzinfo=None)
    defaults = {"as_of": now.date(), "run_time": now}
    converters = {
        date: date.fromisoformat,
        datetime: datetime.fromisoformat,
        tracking.AgeBand: age_band,
    }
    for name, parameter in inspect.signature(job).parameters.items():
        flag = f"--{name.replace('_', '-')}"
        annotation = parameter.annotation
        if name == "service":
            subparser.add_argument(
                "--token-url", required=parameter.default is parameter.empty
            )
            subparser.add_argument(
                "--tracking-url", required=parameter.default is parameter.empty
            )
            subparser.add_argument(
                "--calls-per-second",
                type=float,
                default=2.0,
                help="default: %(default)s",
            )
        elif name == "database":
            subparser.add_argument(
                "--database-url",
                help="the JDBC URL of a database to fetch the invoice lines from",
            )
            subparser.add_argument(
                "--database-table",
                default=Database.invoice_table,
                help="default: %(default)s",
            )
            subparser.add_argument(
                "--connections",
                type=int,
                default=Database.connections,
                help="default: %(default)s",
            )
            subparser.add_argument(
                "--quote", default=Database.quote, help="default: %(default)s"
            )
        elif annotation is bool:
            subparser.add_argument(flag, action="store_true")
        elif name not in ("spark", "jdbc_options"):
            origin = typing.get_origin(annotation)
            value_type = (
                typing.get_args(annotation)[0]
                if origin in (Sequence, UnionType)
                else annotation
            )
            default = defaults.get(name, parameter.default)
            display_default = (
                " ".join(map(str, default)) if origin is Sequence else default
            )
            subparser.add_argument(
                flag,
                type=converters.get(value_type, value_type),
                nargs="*" if origin is Sequence else None,
                required=default is parameter.empty,
                default=default,
                help=(
                    None
                    if default in (parameter.empty, None, ())
                    else f"default: {display_default}"
                ),
            )


def resolve_connection_options(options: dict[str, typing.Any]) -> None:
    """Convert database and tracking service options to job arguments in place, adding secrets from the environment."""
    if "url" in options:
        options["jdbc_options"] = json.loads(os.environ.get(JDBC_OPTIONS_ENV_VAR, "{}"))
    if "database_url" in options:
        url, *settings = (
            options.pop(name)
            for name in ("database_url", "connections", "quote", "database_table")
        )
        options["database"] = url and Database(
            url, json.loads(os.environ.get(JDBC_OPTIONS_ENV_VAR, "{}")), *settings
        )
    if "token_url" in options:
        *urls, calls_per_second = (
            options.pop(name)
            for name in ("token_url", "tracking_url", "calls_per_second")
        )
        if not any(urls):
            return
        pairs = [
            pair.partition(":")
            for pair in os.environ.get(CARRIER_CREDENTIALS_ENV_VAR, "").split()
        ]
        if not all(urls) or not pairs:
            raise ValueError(
                f"Give both URLs, and set {CARRIER_CREDENTIALS_ENV_VAR} to id:secret pairs, separated by spaces"
            )
        credentials = [
            tracking_service.Credentials(client_id, secret)
            for client_id, _, secret in pairs
        ]
        transport = tracking_service.HttpTransport(*urls)
        options["service"] = tracking_service.TrackingService(
            transport, credentials, calls_per_second
        )


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable[..., DataFrame]] = JOBS,
) -> int:
    """Run the selected job, log its report, and print the result or write it as Parquet."""
    parser = argparse.ArgumentParser(
        prog="parcel-ledger",
        description="Audit a parcel carrier's invoices with Spark.",
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        formatter = argparse.RawDescriptionHelpFormatter
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(
            name, help=summary, description=description, formatter_class=formatter
        )
        add_job_options(subparser, job)
        subparser.add_argument(
            "--output", help="a new folder for the returned rows, as Parquet"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            help="rows to print without --output; default: 20",
        )
    options = vars(parser.parse_args(argv))
    name = options.pop("job")
    output = options.pop("output")
    rows_to_show = options.pop("show")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("parcel_ledger").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName(f"parcel-ledger {name}")
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )
    try:
        resolve_connection_options(options)
        result_df = jobs[name](spark, **options)
        if output:
            result_df.write.parquet(output)
        else:
            result_df.show(rows_to_show, truncate=60)
    except (ValueError, AnalysisException, nightly.StepFailedError) as error:
        print(f"{name}: {error}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
