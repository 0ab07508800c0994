"""Read a job's sources or write its reports, collecting all failures instead of stopping at the first."""

import logging
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ledgermill import schemas
from ledgermill.config import SourceConfig, TargetConfig
from ledgermill.operators.compare import require_rows
from ledgermill.sources.filesystem import FileSystem
from ledgermill.sources.formats import publish, read_table, validate_stored_columns
from ledgermill.workspace import run_concurrently

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Outcome:
    """The result or error from reading or writing one table."""

    name: str
    result: Any = None
    error: str | None = None


class RunFailed(Exception):
    """Raised when any table fails to be read or written. ``outcomes`` holds the outcome of every table."""

    def __init__(self, outcomes: list[Outcome]):
        super().__init__(
            "; ".join(outcome.error for outcome in outcomes if outcome.error)
        )
        self.outcomes = outcomes


def run_per_table(
    spark: SparkSession,
    action_name: str,
    names: Iterable[str],
    action: Callable[[str], Any],
    max_workers: int = 8,
) -> list[Outcome]:
    """Run ``action`` on every table, then raise `RunFailed` if any of them failed."""

    def run_action(name: str) -> Outcome:
        try:
            return Outcome(name, result=action(name))
        except Exception as error:
            outcome = Outcome(
                name, error=f"could not {action_name} {name}: {_summarize_error(error)}"
            )
            logger.error("%s", outcome.error)
            logger.debug("the failure in full", exc_info=True)
            return outcome

    outcomes = run_concurrently(
        spark, [partial(run_action, name) for name in names], max_workers
    )
    if any(outcome.error for outcome in outcomes):
        raise RunFailed(outcomes)
    return outcomes


def _summarize_error(error: Exception) -> str:
    """Return the messages of an error and its causes, without JVM stack frames."""
    ignored_prefixes = ("\t", "An error occurred while calling")
    lines = [
        line.removeprefix(": ")
        for line in str(error).splitlines()
        if line and not line.startswith(ignored_prefixes)
    ]
    return " ".join(dict.fromkeys(lines)) or type(error).__name__


def read_dataset(spark: SparkSession, source: SourceConfig, name: str) -> DataFrame:
    """Read ``transactions``, ``accounts`` or ``customers`` from the source folder, validating the stored columns."""
    base_path = f"{source.folder.rstrip('/')}/{name}"
    schema = schemas.DATASETS[name]
    path = next(
        filter(
            FileSystem(spark, base_path).exists,
            (f"{base_path}.{source.format}", base_path),
        ),
        None,
    )
    if path is None:
        raise FileNotFoundError(
            f"neither {base_path}.{source.format} nor {base_path} exists"
        )
    validate_stored_columns(spark, path, source.format, schema)
    df = read_table(
        spark, path, source.format, schema, max_record_lines=source.max_record_lines
    )
    if source.refuse_empty:
        require_rows(df, path)
    return df


def write_reports(
    spark: SparkSession, reports: Mapping[str, DataFrame], target: TargetConfig
) -> list[Outcome]:
    """Write each report to the table of the same name. Each outcome's result is the table read back from storage.

    All writes are attempted even if one fails; `RunFailed` is raised afterwards if any did.
    """

    def write_report(name: str) -> DataFrame:
        return publish(reports[name], target.path(name), target.format, target.mode)

    return run_per_table(spark, "write", reports, write_report, target.parallel_writes)
