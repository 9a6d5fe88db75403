"""Versioned Parquet tables with atomic commits.

Overwriting Parquet in place loses rows if the job fails midway. Instead, every write goes to a new
directory, and a small version manifest lists the directories that make up the table::

    <table>/data/<write_id>/period=2025-06-30/part-....parquet
    <table>/versions/0000000007.json

Nothing is ever deleted, which keeps concurrent readers safe. ``Store.retired_paths`` lists the
paths that can be cleaned up externally. A table supports one writer at a time; a concurrent writer
fails on commit.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Collection, Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import date, timedelta
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quotemill.schemas import TableSpec
from quotemill.sources.files import Location

logger = logging.getLogger(__name__)

# Partition for rows without a timestamp. It sorts after every real date.
UNDATED_PARTITION = date.max


def partition_column(spec: TableSpec) -> Column:
    """Return the partition expression for ``spec``: the start date of each row's period."""
    if spec.time_column is None:
        return F.lit(UNDATED_PARTITION)
    day = F.to_date(spec.time_column)
    return F.coalesce(
        day if spec.period == "day" else F.trunc(day, spec.period),
        F.lit(UNDATED_PARTITION),
    )


def partition_for_day(spec: TableSpec, day: date) -> date:
    """Return the start date of the partition that contains ``day``."""
    period_starts = {
        "day": day,
        "week": day - timedelta(days=day.weekday()),
        "month": day.replace(day=1),
        "year": day.replace(month=1, day=1),
    }
    return period_starts[spec.period]


def in_partitions(spec: TableSpec, periods: Iterable[date | str]) -> Column:
    """Return a predicate matching rows whose partition value is in ``periods``."""
    return partition_column(spec).isin(list(map(str, periods)))


def on_days(spec: TableSpec, days: Iterable[date]) -> Column:
    """Return a null-safe predicate matching rows whose date is in ``days``."""
    return F.coalesce(F.to_date(spec.time_column), F.lit(UNDATED_PARTITION)).isin(
        list(map(str, days))
    )


def on_or_after(spec: TableSpec, day: date) -> Column:
    """Return a predicate matching rows dated on or after ``day``."""
    return F.col(spec.time_column) >= F.lit(day.isoformat()).cast("date")


def distinct_partitions(df: DataFrame, spec: TableSpec) -> list[date]:
    """Collect the distinct partition values of ``df``; the date range bounds the result size."""
    if spec.time_column is None:
        return [UNDATED_PARTITION]
    return sorted(
        row[0] for row in df.select(partition_column(spec)).distinct().collect()
    )


@dataclass(frozen=True)
class Version:
    """The manifest for one table version.

    Attributes:
        writes: Maps each partition to the IDs of the writes that hold its rows.
        changed_in: Maps each partition to the number of the version that last wrote to it.
        history: Path to the read-only historical data that seeded the table, if any.
        replaced: Partitions whose historical rows have been superseded.
        progress: A derived table's high-water mark: a micro-batch ID, version or timestamp.
    """

    number: int = 0
    writes: Mapping[str, list[str]] = field(default_factory=dict)
    changed_in: Mapping[str, int] = field(default_factory=dict)
    history: str | None = None
    replaced: list[str] = field(default_factory=list)
    progress: int = -1


class Table:
    """A snapshot of a stored table, as of when it was opened or last committed by this instance."""

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        folder: Location,
        history: str | None,
    ):
        self.spark = spark
        self.spec = spec
        self.folder = folder
        versions_dir = folder / "versions"
        if latest_manifest := versions_dir.last_name():
            self.version = Version(
                **json.loads((versions_dir / latest_manifest).read_text())
            )
        else:
            self.version = Version(history=history)

    @property
    def is_blank(self) -> bool:
        """Whether the table is known to be empty from its metadata alone."""
        return not (self.version.history or self.version.writes)

    def read(self, periods: Collection[date] | None = None) -> DataFrame:
        """Read the table, pruning to the partitions in ``periods`` if given."""
        predicate = (
            F.lit(True) if periods is None else in_partitions(self.spec, periods)
        )
        return self._with_history(self.read_folders(self.folders(periods)), predicate)

    def read_days(self, days: Collection[date]) -> DataFrame:
        """Read the rows for ``days``, excluding other dates in the same partitions."""
        periods = {partition_for_day(self.spec, day) for day in days}
        return self.read(periods).filter(on_days(self.spec, days))

    def read_since(self, day: date) -> DataFrame:
        """Read the rows dated on or after ``day``."""
        periods = [
            period
            for period in self.own_periods()
            if period >= partition_for_day(self.spec, day)
        ]
        predicate = on_or_after(self.spec, day)
        return self._with_history(
            self.read_folders(self.folders(periods)).filter(predicate), predicate
        )

    def read_folders(self, paths: Collection[str]) -> DataFrame:
        """Read the given data directories, or return an empty DataFrame if there are none."""
        if paths:
            return self.spark.read.schema(self.spec.schema).parquet(*paths)
        null_exprs = [f"NULL AS {name}" for name in self.spec.columns]
        return self.spark.range(1).limit(0).selectExpr(*null_exprs).to(self.spec.schema)

    def own_periods(self) -> list[date]:
        """List the partitions with data in the store itself, ignoring external history."""
        return sorted(map(date.fromisoformat, self.version.writes))

    def periods(self, since: date = date.min) -> list[date]:
        """List the non-empty partitions, starting from the one that contains ``since``."""
        periods = (
            distinct_partitions(self.read(), self.spec)
            if self.version.history
            else self.own_periods()
        )
        return [
            period
            for period in periods
            if period >= partition_for_day(self.spec, since)
        ]

    def changed_after(self, version: int) -> list[date]:
        """List the partitions written to after ``version``."""
        changed_in = self.version.changed_in
        return [
            period
            for period in self.own_periods()
            if changed_in[period.isoformat()] > version
        ]

    def pending(self, source: Table) -> list[date] | None:
        """List ``source`` partitions this derived table has yet to process; ``None`` means all."""
        return (
            None
            if self.version.progress < 0
            else source.changed_after(self.version.progress)
        )

    def folders(self, periods: Iterable[date] | None = None) -> list[str]:
        """List the table's data directories, limited to ``periods`` if given."""
        return [
            self.data_folder(write_id, period)
            for period in (
                self.own_periods() if periods is None else sorted(set(periods))
            )
            for write_id in self.version.writes.get(period.isoformat(), ())
        ]

    def files(self, periods: Iterable[date] | None = None) -> DataFrame:
        """Return the ``write``, ``period`` and ``bytes`` of each data file, excluding history."""
        files_df = self.spark.read.format("binaryFile").load(self.folders(periods))
        path_pattern = r"/(\w+)/period=([\d-]+)/[^/]+$"
        return files_df.select(
            F.regexp_extract("path", path_pattern, 1).alias("write"),
            F.regexp_extract("path", path_pattern, 2).cast("date").alias("period"),
            F.col("length").alias("bytes"),
        )

    def retired_paths(self) -> list[str]:
        """List old manifests, and data directories that were replaced or never committed."""
        data = self.folder / "data"
        versions = self.folder / "versions"
        data_dirs = {
            f"{data}/{w}/{name}" for w in data.names() for name in (data / w).names()
        }
        old_manifests = [f"{versions}/{name}" for name in versions.names()[:-1]]
        return sorted(data_dirs.difference(self.folders())) + old_manifests

    def data_folder(self, write_id: str, period: date) -> str:
        """Return the data directory for one partition of a write."""
        return f"{self.folder}/data/{write_id}/period={period}"

    def stage(
        self, df: DataFrame, replacing: Collection[date] = (), rebalance: bool = True
    ) -> Change:
        """Write ``df`` without committing. On commit, it overwrites the ``replacing`` partitions.

        Rebalancing splits a large partition across tasks and keeps a small one in one file, at the
        cost of a shuffle. Without it, each task writes one file per table partition it holds, which
        suits data that is already evenly distributed by a shuffle and spans few partitions.
        """
        write_id = uuid4().hex
        target = self.folder / f"data/{write_id}"
        observation = Observation()
        df = df.to(self.spec.schema).withColumn("period", partition_column(self.spec))
        if rebalance:
            df = df.hint("rebalance", *(["period"] if self.spec.time_column else []))
        (
            df.observe(observation, F.count("*").alias("rows"))
            .write.partitionBy("period")
            .parquet(str(target), compression="zstd")
        )
        periods = [
            date.fromisoformat(name.removeprefix("period=")) for name in target.names()
        ]
        return Change(
            self,
            write_id,
            periods,
            list(replacing),
            observation.get["rows"] if periods else 0,
        )

    def append(self, df: DataFrame) -> Change:
        """Append ``df`` to the table and commit."""
        return self.stage(df).commit()

    def rewrite(self, parts: Collection[tuple[str, date]]) -> None:
        """Compact the given ``(write_id, period)`` pairs into one write without changing rows."""
        compacted = self.stage(
            self.read_folders([self.data_folder(*part) for part in parts])
        )
        writes = {day: list(ids) for day, ids in self.version.writes.items()}
        for write_id, period in parts:
            writes[period.isoformat()].remove(write_id)
        for period in compacted.periods:
            writes[period.isoformat()].append(compacted.write)
        self.publish(writes=writes)

    def publish(self, **changes: object) -> None:
        """Commit a new version with ``changes`` applied; fails if another job committed first."""
        version = replace(self.version, number=self.version.number + 1, **changes)
        manifest = self.folder / f"versions/{version.number:010d}.json"
        manifest.create_text(json.dumps(asdict(version), sort_keys=True))
        self.version = version

    def _with_history(self, df: DataFrame, predicate: Column) -> DataFrame:
        if not self.version.history:
            return df
        history_df = self.spark.read.schema(self.spec.schema).parquet(
            self.version.history
        )
        not_replaced = ~in_partitions(self.spec, self.version.replaced)
        return df.unionByName(history_df.filter(predicate & not_replaced))


@dataclass(frozen=True)
class Change:
    """Data written for a table, which becomes visible to readers on ``commit``."""

    table: Table
    write: str
    periods: list[date]
    replacing: list[date]
    row_count: int

    def rows(self) -> DataFrame:
        """Read the staged rows back from storage."""
        return self.table.read_folders(
            [self.table.data_folder(self.write, period) for period in self.periods]
        )

    def commit(self, progress: int | None = None) -> Change:
        """Atomically commit the staged data, along with the new ``progress`` if given."""
        previous = self.table.version
        replaced = {period.isoformat() for period in self.replacing}
        writes = {
            day: ids for day, ids in previous.writes.items() if day not in replaced
        }
        changed_in = {day: previous.changed_in[day] for day in writes}
        for day in map(date.isoformat, self.periods):
            writes[day] = [*writes.get(day, ()), self.write]
            changed_in[day] = previous.number + 1
        self.table.publish(
            writes=writes,
            changed_in=changed_in,
            replaced=(
                sorted(replaced.union(previous.replaced)) if previous.history else []
            ),
            progress=previous.progress if progress is None else progress,
        )
        logger.info("%s: %d rows written", self.table.spec.name, self.row_count)
        return self


class Store:
    """A directory of versioned tables.

    ``history`` is a read-only directory of ``<table>.parquet`` data that seeds new tables.
    Each table records the path and reads the data in place, so a large history is never copied.
    """

    def __init__(self, spark: SparkSession, folder: str, history: str | None = None):
        self.spark = spark
        self.folder = Location(spark, folder)
        self.history = Location(spark, history) if history else None

    def table(self, spec: TableSpec) -> Table:
        """Open a table at its latest version; an unwritten table holds only its history, if any."""
        history_path = self.history / f"{spec.name}.parquet" if self.history else None
        history = (
            history_path.absolute() if history_path and history_path.exists() else None
        )
        return Table(self.spark, spec, self.folder / spec.name, history)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read all rows of a table."""
        return self.table(spec).read()

    def create_missing(self, specs: Iterable[TableSpec]) -> None:
        """Commit an initial, empty version for each table that does not exist yet."""
        existing = self.folder.names()
        for spec in specs:
            if spec.name not in existing:
                self.table(spec).publish()

    def retired_paths(self) -> list[str]:
        """List the paths that are no longer referenced by any table.

        Call this only while no job is running, or in-progress writes will be listed too.
        """
        tables = (self.table(TableSpec(name, {})) for name in self.folder.names())
        return [path for table in tables for path in table.retired_paths()]
