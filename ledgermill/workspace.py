"""Utilities for materializing intermediate results and running independent Spark actions concurrently."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from functools import cache
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from ledgermill.sources.filesystem import ScratchFolder

T = TypeVar("T")

# Several copies of each Arrow batch sent to Python are held off-heap, where Spark can't spill them.
ARROW_BATCH_BYTES = 4 << 20

_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(ARROW_BATCH_BYTES),
}


def shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a scratch folder in its warehouse.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _warehouse_scratch(spark)


@cache
def _warehouse_scratch(spark: SparkSession) -> str:
    scratch = ScratchFolder(
        spark, spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    )
    scratch.remove_on_exit()
    return scratch.path


def create_isolated_session(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Create a session with the caller's configuration plus ``settings``, without affecting the caller's session."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # Application-level settings can't be set on a session, though a session builder may have added them to its config.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_root(spark)}/ledgermill/{label}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, target_dir: str | None) -> str:
    """Return a job's output directory: ``target_dir`` if given, otherwise a new path under the shared directory."""
    return (
        str(target_dir).rstrip("/") if target_dir else new_scratch_path(spark, "output")
    )


def materialize(frame: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``frame`` to a scratch table and read it back, so it is computed only once.

    The result has no lineage, survives executor loss, and has a known size. The scratch table is
    written eagerly and removed when the application exits. ``compression`` overrides the session's
    Parquet codec.
    """
    scratch = ScratchFolder(frame.sparkSession, shared_root(frame.sparkSession))
    materialized = _write_and_reload(frame, scratch.path, compression)
    scratch.remove_on_exit()
    return materialized


def materialize_step(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` and delete its shuffle files immediately, so they don't accumulate across large steps.

    Spark otherwise keeps them until garbage collection finds them unused. Python code in the step receives
    Arrow batches capped at roughly `ARROW_BATCH_BYTES`.
    """
    spark = frame.sparkSession
    view = f"step_{uuid.uuid4().hex}"
    scratch = ScratchFolder(spark, shared_root(spark))
    frame.createGlobalTempView(view)
    try:
        database = spark.conf.get("spark.sql.globalTempDatabase")
        create_isolated_session(spark, _STEP_SETTINGS).table(
            f"{database}.{view}"
        ).write.parquet(scratch.path)
    finally:
        spark.catalog.dropGlobalTempView(view)
    scratch.remove_on_exit()
    return spark.read.schema(frame.schema).parquet(scratch.path)


def materialize_with_row_id(frame: DataFrame, name: str) -> DataFrame:
    """Materialize ``frame`` with a stable row ID in column ``name``, unique even across duplicate rows."""
    return materialize_step(frame.withColumn(name, monotonically_increasing_id()))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a `materialize` function whose tables are removed when the block exits, for long-running applications."""
    scratch = ScratchFolder(spark, shared_root(spark))
    try:
        yield lambda frame: _write_and_reload(
            frame, f"{scratch.path}/{uuid.uuid4().hex}"
        )
    finally:
        scratch.remove()


def _write_and_reload(
    frame: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    frame.write.parquet(path, compression=compression)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], at_once: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    Executors that would sit idle during one action's straggler tasks can run tasks from another. Each action
    inherits the caller's job group and scheduler pool.
    """
    with ThreadPoolExecutor(max_workers=at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
