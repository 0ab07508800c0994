"""Versioned Parquet tables with atomic commits.

Spark writes each commit's rows, by partition, to a new folder under ``data/``. They become visible only when a small
commit record listing the active folders is published under ``_commits/``. Files are never modified or deleted, so
reading a version is a plain scan, earlier versions stay readable, and readers never see a partial write.
Concurrent writers are not supported.
"""

import bisect
import json
import uuid
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, expr
from pyspark.sql.types import AtomicType, StructType

from ledgermill.functions.columns import quoted
from ledgermill.operators.frames import literal_table
from ledgermill.operators.pruning import anti_join_by_keys
from ledgermill.sources.filesystem import FileSystem
from ledgermill.workspace import scratch_tables

_PARTITION_COLUMN = "part"


class TableExists(Exception):
    """Raised when writing to an existing table in ``errorifexists`` mode."""

    def __init__(self, path: str):
        super().__init__(f"{path} already exists")


@dataclass(frozen=True)
class Commit:
    """Metadata for one table version. ``row_count`` and ``columns`` describe the rows written by this commit.

    ``folders`` maps each active data folder to its partition value.
    """

    version: int
    mode: str
    schema: dict[str, Any]
    row_count: int
    columns: dict[str, dict[str, Any]]
    layout: str | None
    folders: dict[str, str]
    progress: Any


class VersionedTable:
    """A versioned Parquet table stored at ``path``.

    ``layout`` is a SQL expression that computes each row's partition value: a number, a date or a month. It cannot
    change after the first commit. With ``statistics``, each commit also records every column's minimum, maximum and
    null count. That slows a write by about a third, so it is off by default.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        layout: str | None = None,
        statistics: bool = False,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self._statistics = statistics
        self._files = FileSystem(spark, path)
        self.layout = self.commit(0).layout if self.exists() else layout

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._has_version(0)

    def commit(self, version: int | None = None) -> Commit | None:
        """Return the commit record for a version (the latest by default), or None if it doesn't exist."""
        if version is None:
            version = self._version_count() - 1
        if not self._has_version(version):
            return None
        return Commit(**json.loads(self._files.read_text(self._record_path(version))))

    def history(self) -> list[Commit]:
        """Return all commit records, oldest first."""
        return [self.commit(version) for version in range(self._version_count())]

    def has_reached(self, progress: int) -> bool:
        """Return whether the latest commit's checkpoint is at or past ``progress``."""
        latest = self.commit()
        return (
            latest is not None
            and latest.progress is not None
            and latest.progress >= progress
        )

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values of ``rows``."""
        return {row[0] for row in rows.select(self._partition()).distinct().collect()}

    def read(
        self, version: int | None = None, *, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read an immutable snapshot of a version (the latest by default), optionally pruned to ``partitions``."""
        commit = self.commit(version)
        if commit is None:
            raise FileNotFoundError(
                f"{self.path} has no "
                + ("commit" if version is None else f"version {version}")
            )
        schema = StructType.fromJson(commit.schema)
        folders = [
            folder
            for folder, partition in commit.folders.items()
            if partitions is None or partition in partitions
        ]
        if not folders:
            return literal_table(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/data/{folder}" for folder in folders)
        )

    def write(
        self,
        rows: DataFrame,
        mode: str = "overwrite",
        progress: Any = None,
        *,
        in_order: bool = False,
    ) -> None:
        """Commit ``rows`` with save mode ``overwrite``, ``append``, ``ignore`` or ``errorifexists``.

        ``progress`` is a JSON-serializable checkpoint of the writer's input position, such as a micro-batch ID.
        It is committed atomically with the rows, so a restarted writer knows where to resume. Set ``in_order``
        if the rows are already roughly sorted by partition, to skip the shuffle that limits small files.
        """
        previous = self.commit()
        clustered = rows if in_order else self._clustered(rows)
        if previous is None or mode == "overwrite":
            self._commit(clustered, mode, {}, progress)
        elif mode == "append":
            self._commit(self._conform(clustered), mode, previous.folders, progress)
        elif mode == "errorifexists":
            raise TableExists(self.path)
        elif mode != "ignore":
            raise ValueError(f"unknown save mode {mode!r}")

    def replace(
        self, partitions: Collection[str], rows: DataFrame, progress: Any = None
    ) -> None:
        """Overwrite ``partitions`` with the matching subset of ``rows``. Commit nothing if ``partitions`` is empty."""
        if partitions:
            retained_folders = {
                folder: partition
                for folder, partition in self.commit().folders.items()
                if partition not in partitions
            }
            self._commit(
                self._conform(rows).filter(self._partition().isin(*partitions)),
                "replace",
                retained_folders,
                progress,
            )

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        delete_where: str = "false",
        progress: Any = None,
    ) -> None:
        """Upsert ``rows`` in one commit, replacing all stored rows with a matching key and inserting the rest.

        A row that meets the SQL condition ``delete_where`` deletes the matching stored rows and is not inserted.
        Key matching is null-safe. The partition value must be determined by the keys. Only affected partitions
        are read and rewritten, and empty input adds no commit to an existing table.
        """
        is_upsert = expr(f"({delete_where}) IS NOT TRUE")
        if not self.exists():
            self.write(rows.filter(is_upsert), progress=progress)
            return
        with scratch_tables(self.spark) as materialize:
            changes = materialize(self._conform(rows))
            if affected_partitions := self.partitions_of(changes):
                unchanged = anti_join_by_keys(
                    self.read(partitions=affected_partitions), changes, keys
                )
                self.replace(
                    affected_partitions,
                    unchanged.unionByName(self._clustered(changes.filter(is_upsert))),
                    progress,
                )

    def _partition(self) -> Column:
        return expr(f"coalesce(CAST({self.layout or 'NULL'} AS string), 'none')")

    def _clustered(self, rows: DataFrame) -> DataFrame:
        if not self.layout:
            return rows
        return (
            rows.withColumn(_PARTITION_COLUMN, self._partition())
            .hint("rebalance", _PARTITION_COLUMN)
            .drop(_PARTITION_COLUMN)
        )

    def _record_path(self, version: int) -> str:
        return f"{self.path}/_commits/{version:010d}.json"

    def _has_version(self, version: int) -> bool:
        return self._files.exists(self._record_path(version))

    def _version_count(self) -> int:
        """Count versions by binary search, since frequent streaming commits make listing the commit log slow."""
        upper_bound = 1
        while self._has_version(upper_bound - 1):
            upper_bound *= 2
        return bisect.bisect_left(
            range(upper_bound - 1),
            True,
            lo=upper_bound // 2,
            key=lambda version: not self._has_version(version),
        )

    def _conform(self, rows: DataFrame) -> DataFrame:
        expected_dtypes = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromJson(self.commit().schema)
        }
        if dict(rows.dtypes) != expected_dtypes:
            raise ValueError(
                f"{self.path} has columns {expected_dtypes}, not {dict(rows.dtypes)}"
            )
        return rows.select(*map(quoted, expected_dtypes))

    def _commit(
        self,
        rows: DataFrame,
        mode: str,
        retained_folders: dict[str, str],
        progress: Any,
    ) -> None:
        """Write the rows, collecting their count and any statistics in the same pass, then publish the commit."""
        previous = self.commit()
        folder = str(uuid.uuid4())
        observation = Observation()
        stats_columns = [
            field.name
            for field in rows.schema
            if self._statistics and isinstance(field.dataType, AtomicType)
        ]
        stats_exprs = [
            expr(
                f"named_struct('min', min({c}), 'max', max({c}), 'null_count', count_if({c} IS NULL)) AS {c}"
            )
            for c in map(quoted, stats_columns)
        ]
        observed = rows.observe(observation, count("*").alias("_rows"), *stats_exprs)
        target_path = f"{self.path}/data/{folder}"
        if self.layout:
            observed.withColumn(_PARTITION_COLUMN, self._partition()).write.partitionBy(
                _PARTITION_COLUMN
            ).parquet(target_path)
            new_folders = {
                f"{folder}/{name}": name.partition("=")[2]
                for name in self._files.subfolders(target_path)
            }
        else:
            observed.write.parquet(target_path)
            new_folders = {folder: "none"}

        metrics = observation.get if new_folders else {"_rows": 0}
        commit = Commit(
            version=previous.version + 1 if previous else 0,
            mode=mode,
            schema=rows.schema.jsonValue(),
            row_count=metrics["_rows"],
            columns={
                name: metrics[name].asDict()
                for name in stats_columns
                if name in metrics
            },
            layout=self.layout,
            folders=retained_folders | new_folders,
            progress=previous.progress if progress is None and previous else progress,
        )
        self._files.publish_text(
            self._record_path(commit.version), json.dumps(asdict(commit), default=str)
        )
