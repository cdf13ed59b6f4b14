"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet directory deletes the old rows before the new ones are committed, and cannot be done
from a plan that reads them. Instead, each write goes to a new directory and is committed by publishing a
small manifest that lists the table's directories and files, relative to its layer::

    mart/booking_enriched/
        _versions/0000000002.json
        data-<id>/in_period=2026-03/part-*.parquet

A failed or interrupted write leaves the previous version current, and a reader's snapshot stays valid
for :data:`RETAINED_VERSIONS` further writes. Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

import dataclasses
import json
import math
import posixpath
from collections import defaultdict, deque
from collections.abc import Collection, Iterable
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    date_format,
    date_trunc,
    isnull,
    lit,
    regexp_extract,
    substring_index,
    to_date,
)
from pyspark.sql.types import StructType

from farehouse.errors import FarehouseError, MissingInputError
from farehouse.operators.joins import semi_join, anti_join
from farehouse.operators.merge import find_changed_keys
from farehouse.operators.places import (
    FILE,
    PLACE,
    ROW,
    RowPositionBitmap,
    with_row_position,
)
from farehouse.operators.reuse import is_small, materialise, scratch_scope
from farehouse.session import configure, create_summary_df
from farehouse.sources.buckets import BucketSpec
from farehouse.sources.files import FileSystem

# Partition value for rows with a null timestamp.
UNDATED_PARTITION = "undated"

RETAINED_VERSIONS = 4
COMPACTION_INTERVAL = 8
SMALL_FILE_BYTES = 32 << 20

_MIN_ROWS_PER_FILE = 15_000
_PARTITION_COLUMN = "in_period"
_PARTITION_FORMATS = {"hour": "yyyy-MM-dd-HH", "day": "yyyy-MM-dd", "month": "yyyy-MM"}
# Paths superseded by each of this application's recent commits, keyed by table path.
_SUPERSEDED_PATHS: defaultdict[str, deque[list[str]]] = defaultdict(deque)


@dataclass(frozen=True)
class TimePartitionSpec:
    """Partitions a table by the hour, day or month of a time column to allow partition pruning."""

    column: str
    grain: str = "day"

    def label(self) -> Column:
        """Return the expression for a row's partition value."""
        return coalesce(
            date_format(self.column, _PARTITION_FORMATS[self.grain]),
            lit(UNDATED_PARTITION),
        )

    def of(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition values of ``df``. The result size is bounded by the time range."""
        return {
            partition for (partition,) in df.select(self.label()).distinct().collect()
        }

    def between(self, df: DataFrame, start: Column, end: Column) -> set[str]:
        """Return the partitions that overlap any row's ``start`` to ``end`` range."""
        ranges_df = df.select(
            date_trunc(self.grain, start).alias("first"),
            date_trunc(self.grain, end).alias("last"),
        )
        explode_expr = (
            f"explode(sequence(first, last, INTERVAL 1 {self.grain})) AS {self.column}"
        )
        return self.of(ranges_df.distinct().selectExpr(explode_expr))


@dataclass(frozen=True)
class StagedWrite:
    """The schema and per-partition paths of data that is written but not yet committed."""

    schema: StructType
    paths: dict[str, list[str]]


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: dict | None = None
    periods: dict | None = None
    paths: dict[str, list[str]] = field(default_factory=dict)
    written_by: str | None = None
    buckets: dict | None = None


class Table:
    """A table at ``path``: unpartitioned, time-partitioned for updates (:class:`TimePartitionSpec`), or bucketed for joins.

    Each write can be tagged with a write ID, ``written_by``, such as a run ID or batch number. A
    restarted job uses it to detect work that it has already committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: TimePartitionSpec | BucketSpec | None = None,
    ):
        self.spark = configure(spark)
        self.path = path
        self.periods = layout if isinstance(layout, TimePartitionSpec) else None
        self.buckets = layout if isinstance(layout, BucketSpec) else None
        self._layer = posixpath.dirname(path) or "."
        self._files = FileSystem(spark)
        self._seen = _Version()

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._current().number > 0

    def written_by(self) -> str | None:
        """Return the write ID of the latest commit."""
        return self._current().written_by

    def as_stored(self) -> Table:
        """Return this table with the layout recorded in its latest version."""
        version = self._existing()
        layout = (
            TimePartitionSpec(**version.periods)
            if version.periods
            else version.buckets and BucketSpec(**version.buckets)
        )
        return Table(self.spark, self.path, layout)

    def locations(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the current data paths. A fully overwritten, unpartitioned table has a single Parquet directory."""
        paths = self._existing().paths
        selected = paths if partitions is None else paths.keys() & partitions
        return [
            f"{self._layer}/{path}"
            for partition in sorted(selected)
            for path in paths[partition]
        ]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current version, optionally limited to the given partitions."""
        locations = self.locations(partitions)
        buckets = self._seen.buckets
        if locations and buckets:
            return BucketSpec(**buckets).read(
                self.spark, StructType.fromJson(self._seen.schema), *locations
            )
        return self._scan(locations).drop(FILE)

    def read_with_files(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the same rows as :meth:`read`, adding the :data:`FILE` column."""
        return self._scan(self.locations(partitions))

    def read_files(self, files: Iterable[str]) -> DataFrame:
        """Read the given data files, adding the :data:`FILE` column."""
        return self._scan([f"{self._layer}/{path}" for path in self._paths_of(files)])

    def read_placed(self, files: Iterable[str] | None = None) -> DataFrame:
        """Read the table, or only the given files, adding the :data:`FILE` and :data:`ROW` position columns."""
        if files is None:
            return self._placed_scan(self.locations())
        return self._placed_scan(
            [f"{self._layer}/{path}" for path in self._paths_of(files)]
        )

    def own_files(self, files: Iterable[str]) -> set[str]:
        """Return the subset of ``files`` that belongs to the current version."""
        current_paths = {
            path.partition("/")[2]
            for paths in self._existing().paths.values()
            for path in paths
        }
        return {
            file
            for file in files
            if file in current_paths or posixpath.dirname(file) in current_paths
        }

    def files_holding(
        self, keys_df: DataFrame, partitions: Collection[str] | None = None
    ) -> set[str]:
        """Return the files containing rows that match ``keys_df``, scanning only the key columns."""
        if not self.locations(partitions):
            return set()
        return {
            file
            for (file,) in semi_join(self.read_with_files(partitions), keys_df)
            .select(FILE)
            .distinct()
            .collect()
        }

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Read the rows that match ``keys_df`` on all of its columns, using null-safe equality."""
        if is_small(keys_df):
            return semi_join(
                self.read_files(self.files_holding(keys_df)).drop(FILE), keys_df
            )
        positions = RowPositionBitmap.of(semi_join(self.read_placed(), keys_df))
        return positions.pick(self.read_placed(positions.files())).drop(*PLACE)

    def create_if_absent(self, schema: StructType) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists():
            self._publish(
                _Version(
                    schema=schema.toNullable().jsonValue(),
                    periods=_stored(self.periods),
                )
            )

    def draft(self, df: DataFrame, rows_per_file: int = 0) -> StagedWrite:
        """Stage ``df`` without repartitioning or committing it, optionally capping the rows per file."""
        return self._draft_in(df.schema, self._write(df, rows_per_file=rows_per_file))

    def replace(
        self, data: DataFrame | StagedWrite, written_by: str | None = None
    ) -> None:
        """Overwrite the schema and rows, creating the table if needed. ``data`` may read from this table."""
        previous = self._current()
        staged = (
            data if isinstance(data, StagedWrite) else self.draft(self.clustered(data))
        )
        schema = staged.schema.toNullable().jsonValue()
        partition_spec = _stored(self.periods)
        self._publish(
            _Version(
                previous.number,
                schema,
                partition_spec,
                staged.paths,
                written_by,
                _stored(self.buckets),
            )
        )
        self._retire(path for paths in previous.paths.values() for path in paths)

    def append(self, data: DataFrame | StagedWrite, written_by: str) -> None:
        """Append ``data`` idempotently, skipping the write if the latest commit has the same write ID."""
        if self.written_by() != written_by:
            self.replace_files((), data, written_by)

    def replace_files(
        self,
        files: Collection[str],
        data: DataFrame | StagedWrite,
        written_by: str | None = None,
    ) -> None:
        """Replace the rows in ``files`` with ``data``, which must match the table's column names and types."""
        self.create_if_absent(data.schema)
        version = self._existing()
        if version.periods != _stored(self.periods):
            raise FarehouseError(
                f"{self.path} is partitioned by {version.periods}, not by {_stored(self.periods)}"
            )
        if schema_diff := _column_signatures(
            StructType.fromJson(version.schema)
        ) ^ _column_signatures(data.schema):
            raise FarehouseError(
                f"{self.path} and the rows to add differ in: "
                + ", ".join(sorted(schema_diff))
            )
        staged = data if isinstance(data, StagedWrite) else self.draft(data)
        removed_paths = set(self._paths_of(files))
        paths = {
            partition: self._without(existing, removed_paths)
            for partition, existing in version.paths.items()
        }
        for partition, added_paths in staged.paths.items():
            paths[partition] = paths.get(partition, []) + added_paths
        self._publish(
            dataclasses.replace(
                version, paths=paths, written_by=written_by, buckets=None
            )
        )
        self._retire(removed_paths)
        if self._seen.number % COMPACTION_INTERVAL == 0:
            self.compact()

    @scratch_scope()
    def replace_keys(
        self,
        keys_df: DataFrame,
        df: DataFrame,
        written_by: str | None = None,
        files: Collection[str] | None = None,
    ) -> None:
        """Delete the rows that match ``keys_df`` on all of its columns, and insert ``df``.

        Only files with deleted rows are rewritten (copy-on-write). Pass ``files`` if they are already known.
        """
        self.create_if_absent(df.schema)
        files = self.files_holding(keys_df) if files is None else files
        existing_df = self.read_placed(files)
        if is_small(keys_df) or not files:
            retained_df = anti_join(existing_df, keys_df)
        else:
            retained_df = RowPositionBitmap.of(semi_join(existing_df, keys_df)).omit(
                existing_df
            )
        self.replace_files(
            files, retained_df.drop(*PLACE).unionByName(self.clustered(df)), written_by
        )

    def sync_keys(
        self,
        keys_df: DataFrame,
        df: DataFrame,
        partitions: Collection[str] | None = None,
    ) -> None:
        """Apply :meth:`replace_keys` to changed keys only. All existing matches must be within ``partitions``."""
        self.create_if_absent(df.schema)
        files = self.files_holding(keys_df, partitions)
        if files:
            df = materialise(df)
            existing_df = self.read_files(files)
            keys_df = materialise(
                find_changed_keys(
                    semi_join(existing_df, keys_df).drop(FILE), df, keys_df.columns
                )
            )
            df = semi_join(df, keys_df)
            files = {
                file
                for (file,) in semi_join(existing_df, keys_df)
                .select(FILE)
                .distinct()
                .collect()
            }
        self.replace_keys(keys_df, df, files=files)

    def clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` by day so that updates, which cluster in time, touch few files. Small days are coalesced."""
        if self.periods is None:
            return df
        return (
            df.withColumn(_PARTITION_COLUMN, to_date(self.periods.column))
            .hint("rebalance", _PARTITION_COLUMN)
            .drop(_PARTITION_COLUMN)
        )

    def compact(self) -> None:
        """Compact each partition that has multiple small files. Runs every :data:`COMPACTION_INTERVAL` updates."""
        version = self._existing()
        fragmented_paths = self.locations(
            [partition for partition, paths in version.paths.items() if len(paths) > 1]
        )
        if not fragmented_paths:
            return
        small_files_df = self.spark.read.load(fragmented_paths, "binaryFile").filter(
            col("length") < SMALL_FILE_BYTES
        )
        by_partition = small_files_df.groupBy(
            regexp_extract("path", f"{_PARTITION_COLUMN}=([^/]*)/[^/]*$", 1)
        )
        file_groups = by_partition.agg(collect_list(_file_name(col("path")))).collect()
        if files := [
            file for _, group in file_groups if len(group) > 1 for file in group
        ]:
            self.replace_files(
                files,
                self.clustered(self.read_files(files).drop(FILE)),
                version.written_by,
            )

    def _version_file(self, number: int) -> str:
        return f"{self.path}/_versions/{number:010d}.json"

    def _current(self) -> _Version:
        """Find the latest version by exponential search. Numbers are contiguous, so no directory listing is needed."""
        number, stride = self._seen.number, 1
        while stride:
            if self._files.exists(self._version_file(number + stride)):
                number, stride = number + stride, stride * 2
            else:
                stride //= 2
        if number > self._seen.number:
            self._seen = _Version(
                **json.loads(self._files.read_text(self._version_file(number)))
            )
        return self._seen

    def _existing(self) -> _Version:
        version = self._current()
        if not version.number:
            raise MissingInputError(f"there is no table at {self.path}")
        return version

    def _scan(self, locations: list[str]) -> DataFrame:
        return self._placed_scan(locations).drop(ROW)

    def _placed_scan(self, locations: list[str]) -> DataFrame:
        schema = StructType.fromJson(self._seen.schema)
        if not locations:
            return create_summary_df(
                self.spark, [], schema.add(FILE, "string").add(ROW, "long")
            )
        df = with_row_position(self.spark.read.schema(schema).parquet(*locations))
        return df.withColumn(FILE, _file_name(col(FILE)))

    def _paths_of(self, files: Iterable[str]) -> list[str]:
        """Prefix each file name, which starts at its unique data directory, with the table that wrote it."""
        table_by_data_dir = dict(
            path.split("/")[1::-1]
            for paths in self._existing().paths.values()
            for path in paths
        )
        return [
            f"{table_by_data_dir[file.partition('/')[0]]}/{file}"
            for file in sorted(files)
        ]

    def _without(self, paths: list[str], removed_paths: set[str]) -> list[str]:
        """Exclude ``removed_paths`` from ``paths``, expanding each affected directory into its remaining files."""
        affected_dirs = {
            posixpath.dirname(path) for path in removed_paths
        }.intersection(paths)
        file_paths = [
            f"{path}/{name}"
            for path in affected_dirs
            for name in self._files.names(f"{self._layer}/{path}")
        ]
        return [
            path
            for path in paths + sorted(file_paths)
            if path not in affected_dirs and path not in removed_paths
        ]

    def _write(self, df: DataFrame, *partition_by: str, rows_per_file: int = 0) -> str:
        path = self._files.new_folder(self.path, "data")
        if self.periods is not None:
            df = df.withColumn(_PARTITION_COLUMN, self.periods.label())
            partition_by = (*partition_by, _PARTITION_COLUMN)
        writer = df.write.partitionBy(*partition_by)
        if rows_per_file:
            writer = writer.option("maxRecordsPerFile", rows_per_file)
        if self.buckets is None:
            writer.parquet(path)
        else:
            self.buckets.write(df.sparkSession, writer, path)
        if not self._files.names(path):
            self._files.remove_own(path)
        return "/".join(path.split("/")[-2:])

    def _draft_in(self, schema: StructType, data_dir: str) -> StagedWrite:
        if self.periods is None:
            return StagedWrite(
                schema,
                (
                    {"all": [data_dir]}
                    if self._files.exists(f"{self._layer}/{data_dir}")
                    else {}
                ),
            )
        partition_dirs = self._files.names(f"{self._layer}/{data_dir}")
        return StagedWrite(
            schema,
            {name.partition("=")[2]: [f"{data_dir}/{name}"] for name in partition_dirs},
        )

    def _publish(self, pending: _Version) -> None:
        version = dataclasses.replace(pending, number=pending.number + 1)
        self._files.publish_text(
            self._version_file(version.number), json.dumps(asdict(version))
        )
        self._seen = version

    def _retire(self, paths: Iterable[str]) -> None:
        superseded = _SUPERSEDED_PATHS[self.path]
        superseded.append(list(paths))
        while len(superseded) > RETAINED_VERSIONS:
            for path in superseded.popleft():
                self._files.remove_own(f"{self._layer}/{path}")


def write_split(
    df: DataFrame, target: Table, reason_col: str, *detail_cols: str
) -> tuple[StagedWrite, StagedWrite]:
    """Stage valid and rejected rows in a single pass to avoid caching or recomputing ``df``.

    The first staged write is for ``target``: rows with a null ``reason_col``, without that column or ``detail_cols``.
    The second holds the rejected rows. Any table with the same layer and partitioning can commit it in place.
    """
    data_dir = target._write(df.withColumn("kept", isnull(reason_col)), "kept")
    valid_schema = df.drop(reason_col, *detail_cols).schema
    return target._draft_in(valid_schema, f"{data_dir}/kept=true"), target._draft_in(
        df.schema, f"{data_dir}/kept=false"
    )


def unused_paths(spark: SparkSession, layer: str) -> list[str]:
    """List the superseded or uncommitted data paths under ``layer`` that no current table version references."""
    fs = FileSystem(spark)
    tables = [Table(spark, f"{layer}/{name}") for name in fs.names(layer)]
    referenced = {
        location for table in tables if table.exists() for location in table.locations()
    }
    ancestor_dirs = {
        location.rsplit("/", levels)[0]
        for location in referenced
        for levels in (1, 2, 3)
    }
    pending = [table.path for table in tables]
    unused = []
    for directory in pending:
        for path in {
            f"{directory}/{name}" for name in fs.names(directory)
        } - referenced:
            (pending if path in ancestor_dirs else unused).append(path)
    return sorted(unused)


def remove_unused(spark: SparkSession, layer: str) -> list[str]:
    """Immediately delete the :func:`unused_paths` written by this application, and return those written by others."""
    fs = FileSystem(spark)
    return [path for path in unused_paths(spark, layer) if not fs.remove_own(path)]


def target_rows_per_file(spark: SparkSession, row_count: int) -> int:
    """Return the rows per file that give each core a file to read, since Spark cannot split a Parquet row group."""
    return max(
        math.ceil(row_count / spark.sparkContext.defaultParallelism), _MIN_ROWS_PER_FILE
    )


def _file_name(uri: Column) -> Column:
    return concat(lit("data-"), substring_index(uri, "/data-", -1))


def _stored(layout: TimePartitionSpec | BucketSpec | None) -> dict | None:
    return layout and asdict(layout)


def _column_signatures(schema: StructType) -> set[str]:
    return {column.simpleString() for column in schema}
