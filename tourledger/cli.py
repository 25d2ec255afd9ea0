"""Command-line interface: ``python -m tourledger JOB SOURCE [options]``.

A job's keyword arguments are exposed as options. The exit status is 1 if a job rejects its input in
strict mode or any step fails, even if the job continues with its remaining steps.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tourledger.errors import RejectedInput
from tourledger.jobs import JOBS_BY_AREA
from tourledger.plans.migration.loads import load_export
from tourledger.plans.reports.views import register_views
from tourledger.plans.storage.copies import create_store
from tourledger.session import build_session
from tourledger.sources.export_folder import RoutedFolder
from tourledger.streaming.runner import Feed

log = logging.getLogger("tourledger")


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _rule(text: str) -> tuple[str, str]:
    pattern, kind = text.rsplit("=", 1)
    return pattern, kind


# Type converters by option name; unlisted options remain strings.
_CONVERTERS = {
    **dict.fromkeys(("today", "start", "end", "cutoff"), date.fromisoformat),
    **dict.fromkeys(("now", "moment"), _instant),
    **dict.fromkeys(("agent_id", "client_id", "traveler_id", "user_id"), int),
    **dict.fromkeys(("days", "pause_minutes", "files_per_batch", "accuracy"), int),
    "guests_per_page": int,
    **dict.fromkeys(("kinds", "last_names", "types"), lambda text: text.split(",")),
    "confidence": float,
}
# Secrets are read from files, to keep them out of process lists and shell history.
_FILE_LOADERS = {
    "key": lambda path: Path(path).read_bytes(),
    "properties": lambda path: json.loads(Path(path).read_bytes()),
}
_HELP = {
    "source": "folder of the store",
    "output": "folder for what the job writes: the source itself, or else only the changes",
    "exports": "folder of CSV files, read in place of the table export_records",
    "route": "PATTERN=KIND, such as 'Crew*.csv=travelers'; repeat it, and the first match wins",
    "arrivals": "folder in which new Parquet files land",
    "every": "keep running, with a batch every so often, such as '1 minute'",
    "kinds": "kinds of export, separated by commas",
    "strict": "write nothing if any record is bad",
    "trust_kind": "load files even if their header suggests another kind of data",
}
_PYTHON_ONLY_PARAMS = ("templates", "decisions")
# The callable that each area's jobs forward their ``**options`` to.
_DELEGATES = {"migration": load_export, "streaming": Feed}


def sql(spark: SparkSession, source: str, statement: str, *, today: date) -> DataFrame:
    """Run a Spark SQL statement against the tables and report views of a store."""
    register_views(spark, source, today=today)
    return spark.sql(statement)


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the command-line arguments, run the selected job and return the exit status."""
    options = vars(_build_parser().parse_args(argv))
    job, master, result_path, file_format = map(
        options.pop, ("job", "master", "result", "format")
    )
    if rules := options.pop("route", None):
        name = "exports" if "exports" in options else "folder"
        options[name] = options[name] and RoutedFolder(options[name], dict(rules))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    failures = _FailureCounter(logging.ERROR)
    log.addHandler(failures)
    try:
        result = job(build_session(master), **options)
        if isinstance(result, DataFrame) and result_path:
            result.write.option("header", True).save(result_path, file_format)
        elif isinstance(result, DataFrame):
            result.show(truncate=40)
    except (RejectedInput, FileNotFoundError) as exc:
        log.error("%s", exc)
    finally:
        log.removeHandler(failures)
    return int(failures.count > 0)


class _FailureCounter(logging.Handler):
    count = 0

    def emit(self, record: logging.LogRecord) -> None:
        self.count += 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tourledger", description="Run a job on a store of bookings."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for area, jobs in {**JOBS_BY_AREA, "tools": (create_store, sql)}.items():
        for job in jobs:
            description = inspect.getdoc(job)
            summary = description.splitlines()[0].replace("%", "%%")
            subparser = subparsers.add_parser(
                job.__name__, help=summary, description=description
            )
            subparser.set_defaults(job=job)
            for parameter in _get_cli_parameters(job, area):
                _add_option(subparser, parameter)
                if parameter.name == "exports" or (parameter.name, area) == (
                    "folder",
                    "exports",
                ):
                    subparser.add_argument(
                        "--route", type=_rule, action="append", help=_HELP["route"]
                    )
            subparser.add_argument(
                "--master", help="Spark master, unless spark-submit sets it"
            )
            subparser.add_argument(
                "--result", help="new folder for all rows; else the first are shown"
            )
            subparser.add_argument(
                "--format", default="parquet", choices=("parquet", "csv", "json")
            )
    return parser


def _get_cli_parameters(job: Callable, area: str) -> list[inspect.Parameter]:
    _, *job_params = inspect.signature(job).parameters.values()
    if job_params[-1].kind is inspect.Parameter.VAR_KEYWORD:
        delegate_params = inspect.signature(_DELEGATES[area]).parameters.values()
        job_params[-1:] = [
            p for p in delegate_params if p.kind is inspect.Parameter.KEYWORD_ONLY
        ]
    return [
        parameter
        for parameter in job_params
        if parameter.name not in _PYTHON_ONLY_PARAMS
    ]


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    name, now = parameter.name, datetime.now(UTC)
    flag = "--" + name.replace("_", "-")
    default = {"today": now.date(), "now": now}.get(name, parameter.default)
    help_text = _HELP.get(
        name, None if default in (None, parameter.empty) else "default: %(default)s"
    )
    converter = _CONVERTERS.get(name)
    if parameter.kind is not parameter.KEYWORD_ONLY:
        parser.add_argument(name, type=converter, help=help_text)
    elif name in _FILE_LOADERS:
        parser.add_argument(
            f"{flag}-file", dest=name, type=_FILE_LOADERS[name], metavar="PATH"
        )
    elif default is False:
        parser.add_argument(flag, action="store_true", help=help_text)
    else:
        is_required = default is parameter.empty
        parser.add_argument(
            flag, type=converter, default=default, required=is_required, help=help_text
        )
