"""A versioned, date-partitioned log whose partitions can be rewritten atomically.

Each write goes to a new ``version=<name>/date=<day>`` directory and becomes visible once its
commit marker exists. An append adds rows to its partitions; a rewrite supersedes all their earlier
versions. Partition values are handled as strings, as they appear in directory names.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Mapping
from functools import lru_cache, reduce
from typing import ClassVar, NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from daybeat.functions.times import day_of
from daybeat.sinks.folders import HadoopFolder
from daybeat.sinks.partitions import by_day
from daybeat.sources.schemas import TableSchema
from daybeat.workspace import empty_dataframe

# The partition value that Spark uses for rows with a null date.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class RewriteMismatchError(RuntimeError):
    """Raised when rewritten partitions don't contain the expected rows."""


class Version(NamedTuple):
    """Identifies a write by the latest appended ``batch`` and the number of rewrites since."""

    batch: int
    rewrites: int
    attempt: str

    @classmethod
    def named(cls, name: str) -> Version:
        batch, rewrites, attempt = name.removeprefix("version=").split("_")
        return cls(int(batch), int(rewrites), attempt)

    @property
    def name(self) -> str:
        return f"version={self.batch}_{self.rewrites}_{self.attempt}"


def date_partition_value() -> Column:
    """Return a row's ``date`` partition value as it appears in the directory name."""
    return F.coalesce(F.col("date").cast("string"), F.lit(NULL_PARTITION))


class VersionedLog:
    """One app's log in ``path``. Supports one rewrite at a time, concurrent with newer appends.

    A process only deletes directories that it wrote itself. Superseded directories from earlier
    runs are no longer read, and ``leftovers`` lists them for the storage owner to delete.
    """

    _written_here: ClassVar[set[Version]] = set()

    def __init__(self, spark: SparkSession, table_schema: TableSchema, path: str):
        self.spark, self.layout = spark, table_schema
        self._folder = HadoopFolder(spark, path)
        self._commits = HadoopFolder(spark, f"{self._folder.path}/_commits")
        # Cache the listing: with many directories it takes a Spark job, and they are immutable.
        self._listed = lru_cache(maxsize=1)(self._list)

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch unless it is already committed. Suitable for ``foreachBatch``."""
        committed = self._committed()
        if any(version[:2] == (batch_id, 0) for version in committed):
            return
        if any(version.rewrites and version.batch >= batch_id for version in committed):
            raise ValueError(
                f"batch {batch_id} is older than a rewrite, which would hide its rows"
            )
        version = self._begin(batch_id, 0)
        dated_df = self.layout.conform(rows).withColumn("date", day_of("time"))
        by_day(dated_df).save(self._path(version.name))
        self._commits.mark(version.name)

    def exists(self) -> bool:
        """Return whether any batch has been committed, even an empty one."""
        return bool(self._committed())

    def days(self) -> set[str]:
        """Return the committed date partitions, including any that a rewrite has emptied."""
        return set(self._current(self._committed()))

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read the given date partitions (all by default), including the ``date`` column."""
        return self._snapshot(self._committed(), days)

    def rewrite(
        self,
        days: Collection[str],
        transform: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        writer: Callable[[DataFrame], DataFrameWriter] = by_day,
    ) -> None:
        """Atomically replace the partitions in ``days`` with the result of applying ``transform``.

        The new files are verified before the commit. Any earlier failure leaves the log unchanged.
        """
        if not days:
            return
        committed = self._committed()
        rows = transform(self._snapshot(committed, days))
        version = self._begin(committed[-1].batch, committed[-1].rewrites + 1)
        # A custom writer may filter by day, and filters can't be pushed down past an observation.
        observation = Observation() if writer is by_day else None
        observed_df = (
            rows.observe(observation, *self._checksum()) if observation else rows
        )
        writer(observed_df).save(self._path(version.name))
        partition_dirs = [f"{version.name}/date={day}" for day in days]
        # An emptied partition still needs a directory to supersede its older versions.
        for partition_dir in partition_dirs:
            self._folder.make(partition_dir)
        self._verify(self._read(partition_dirs), rows, observation)
        self._commits.mark(version.name)
        self.tidy()

    def tidy(self) -> None:
        """Delete the superseded and orphaned directories that this process wrote."""
        for version, directory in self._unread():
            if version in self._written_here:
                self._folder.remove(directory)

    def leftovers(self) -> list[str]:
        """Return the paths of the superseded and orphaned directories that still exist."""
        return [self._path(directory) for _, directory in self._unread()]

    def _begin(self, batch_id: int, rewrite_count: int) -> Version:
        version = Version(batch_id, rewrite_count, uuid.uuid4().hex)
        self._written_here.add(version)
        return version

    def _committed(self) -> list[Version]:
        return sorted(map(Version.named, self._commits.names("version=*")))

    def _days_of(self, version: Version) -> list[str]:
        return [
            name.removeprefix("date=")
            for name in self._folder.names(f"{version.name}/date=*")
        ]

    def _current(self, committed: list[Version]) -> dict[str, list[Version]]:
        """Map each day to its active versions: the latest rewrite and any subsequent appends."""
        active_versions: dict[str, list[Version]] = {}
        for version in committed:
            for day in self._days_of(version):
                active_versions[day] = (
                    [version]
                    if version.rewrites
                    else [*active_versions.get(day, []), version]
                )
        return active_versions

    def _unread(self) -> list[tuple[Version, str]]:
        """Return the superseded and orphaned directories with their versions.

        An uncommitted write is only considered orphaned once an equal or later version commits.
        """
        committed = self._committed()
        active_versions = self._current(committed)
        obsolete_dirs = []
        for version in map(Version.named, self._folder.names("version=*")):
            if version in committed:
                superseded_days = (
                    day
                    for day in self._days_of(version)
                    if version not in active_versions[day]
                )
                obsolete_dirs += [
                    (version, f"{version.name}/date={day}") for day in superseded_days
                ]
            elif committed and version[:2] <= committed[-1][:2]:
                obsolete_dirs.append((version, version.name))
        return obsolete_dirs

    def _snapshot(
        self, committed: list[Version], days: Collection[str] | None
    ) -> DataFrame:
        active_versions = self._current(committed)
        selected_days = [day for day in active_versions if days is None or day in days]
        return self._read(
            [
                f"{version.name}/date={day}"
                for day in selected_days
                for version in active_versions[day]
            ]
        )

    def _read(self, partition_dirs: list[str]) -> DataFrame:
        return self._listed(*sorted(partition_dirs)).drop("version")

    def _list(self, *partition_dirs: str) -> DataFrame:
        schema = f"{self.layout.schema}, date date"
        if not partition_dirs:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self._folder.path)
        return reader.parquet(*map(self._path, partition_dirs))

    def _verify(
        self, written_df: DataFrame, rows: DataFrame, observation: Observation | None
    ) -> None:
        """Raise ``RewriteMismatchError`` unless ``written_df`` matches ``rows`` by checksum.

        If the checksum observed during the write matches, ``rows`` need not be recomputed.
        A mismatch there is inconclusive, because a retried Spark task may be observed twice.
        """
        if observation:
            written_checksum = written_df.agg(*self._checksum()).first()
            # Spark can drop the observation from a plan that turns out to have no rows.
            if written_checksum.rows and written_checksum.asDict() == observation.get:
                return
        if differences := self._checksums(rows) ^ self._checksums(written_df):
            mismatched_days = sorted({day for day, *_ in differences})
            raise RewriteMismatchError(
                f"{self._folder.path} keeps its old files of {mismatched_days}"
            )

    def _checksums(self, rows: DataFrame) -> set[tuple]:
        return set(
            rows.groupBy(date_partition_value()).agg(*self._checksum()).collect()
        )

    def _checksum(self) -> list[Column]:
        """Return order-independent checksum aggregates: the row count and the sum of row hashes."""
        columns = self.layout.columns
        # xxhash64 skips nulls, so also hash a null indicator for each column.
        row_hash = F.xxhash64(*columns, *map(F.isnull, columns), "date").cast(
            "decimal(28, 0)"
        )
        return [F.count("*").alias("rows"), F.sum(row_hash).alias("hashes")]

    def _path(self, directory: str) -> str:
        return f"{self._folder.path}/{directory}"


def read_all_logs(logs: Mapping[str, VersionedLog]) -> DataFrame:
    """Union all logs, tagging each row with its ``app``."""
    app_dfs = [log.read().withColumn("app", F.lit(app)) for app, log in logs.items()]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), app_dfs
    )
