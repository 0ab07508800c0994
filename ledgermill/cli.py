"""Command-line interface. Exits with 0 on success, 1 if a run or check fails, and 2 on a usage error."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from ledgermill.catalog import discover_jobs, get_job_summary
from ledgermill.config import JobConfig, LogConfig
from ledgermill.operators.compare import CheckFailed
from ledgermill.plans.reports.job import check_sources, run_report_job
from ledgermill.sources.datasets import RunFailed
from ledgermill.sources.formats import SAVE_MODES, TABLE_FORMATS, write_table
from ledgermill.sources.versioned import TableExists
from ledgermill.streaming.runner import TriggerConfig

logger = logging.getLogger("ledgermill")


def main(argv: Sequence[str] | None = None) -> int:
    """Run the command in ``argv`` and return the exit code."""
    arguments = _build_parser().parse_args(argv)
    log_config = arguments.config.logging if "config" in arguments else None
    _configure_logging(arguments.log_dir or log_config)
    try:
        arguments.command(arguments)
    except (
        RunFailed,
        CheckFailed,
        TableExists,
        FileNotFoundError,
        AnalysisException,
    ) as error:
        logger.error("the run failed: %s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ledgermill", description="Bank ledger analytics on Apache Spark."
    )
    parser.add_argument(
        "--log-dir",
        type=LogConfig,
        help="also write the log to a new file in this folder",
    )
    subparsers = parser.add_subparsers(required=True)

    report_parser = subparsers.add_parser("report", help="run the monthly report job")
    report_parser.add_argument(
        "config",
        type=_load_config,
        help="a JSON file that names the source and the target",
    )
    report_parser.set_defaults(command=_run_report)

    check_parser = subparsers.add_parser(
        "check", help="check that the report job's sources can be read"
    )
    check_parser.add_argument(
        "config", type=_load_config, help="the report job's JSON file"
    )
    check_parser.set_defaults(command=_run_check)

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)

    run_parser = subparsers.add_parser(
        "run", help="run one job on a folder of the bank's Parquet tables"
    )
    run_parser.add_argument(
        "job",
        choices=discover_jobs(),
        metavar="job",
        help="one of the names that 'jobs' lists",
    )
    run_parser.add_argument(
        "data_dir",
        help="the folder that holds bank_transactions.parquet and the other tables",
    )
    run_parser.add_argument(
        "--target-dir", help="where a job that keeps tables of its own keeps them"
    )
    run_parser.add_argument(
        "--every",
        type=TriggerConfig,
        metavar="INTERVAL",
        help="keep a stream job running, such as '1 minute'",
    )
    run_parser.add_argument(
        "--output",
        help="write the result to this path instead of showing its first rows",
    )
    run_parser.add_argument(
        "--format",
        choices=TABLE_FORMATS,
        default="parquet",
        help="the format of --output",
    )
    run_parser.add_argument(
        "--mode",
        choices=SAVE_MODES,
        default="errorifexists",
        help="the save mode of --output",
    )
    run_parser.set_defaults(command=_run_job, usage_error=run_parser.error)
    return parser


def _load_config(path: str) -> JobConfig:
    try:
        return JobConfig.from_file(path)
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _configure_logging(log_config: LogConfig | None) -> None:
    handlers: list[logging.Handler] = [logging.StreamHandler()]
    if log_config:
        log_dir = Path(log_config.folder)
        log_dir.mkdir(parents=True, exist_ok=True)
        handlers.append(
            logging.FileHandler(
                log_dir / f"{log_config.name}-{datetime.now():%Y%m%dT%H%M%S.%f}.log"
            )
        )
    for handler in handlers:
        handler.setFormatter(logging.Formatter("%(asctime)s %(levelname)s %(message)s"))
    logger.handlers = handlers
    logger.setLevel(logging.INFO)


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("ledgermill").getOrCreate()


def _run_report(arguments: argparse.Namespace) -> None:
    run_report_job(_get_spark_session(), arguments.config).control_totals().show(
        truncate=False
    )


def _run_check(arguments: argparse.Namespace) -> None:
    status_df = check_sources(_get_spark_session(), arguments.config.source)
    status_df.show(truncate=False)
    if failed_datasets := [
        row.dataset for row in status_df.filter("status = 'failed'").collect()
    ]:
        raise CheckFailed(f"can't read {', '.join(failed_datasets)}")


def _list_jobs(_arguments: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name:37} {get_job_summary(job)}")


def _run_job(arguments: argparse.Namespace) -> None:
    job = discover_jobs()[arguments.job]
    parameters = inspect.signature(job).parameters
    if arguments.target_dir and "target_dir" not in parameters:
        arguments.usage_error(
            f"{arguments.job} keeps no tables; use --output to store its result"
        )
    if arguments.every and "pace" not in parameters:
        arguments.usage_error(f"{arguments.job} isn't a stream job")
    options = {"target_dir": arguments.target_dir, "pace": arguments.every}
    result_df = job(
        _get_spark_session(),
        arguments.data_dir,
        **{name: value for name, value in options.items() if value},
    )
    if arguments.output:
        write_table(result_df, arguments.output, arguments.format, arguments.mode)
        logger.info("wrote %s", arguments.output)
    else:
        result_df.show()
