"""Parquet tables with atomic commits.

Spark writes each change to a new folder. A small commit file then lists the folders that make up
the table, and readers use only the latest commit. Each commit also carries metadata (``marks``),
such as a cursor, batch number or load name, so a job's progress is always consistent with its data.

Files are never overwritten or removed. Updates are merge-on-read: they write tombstones
(``retired``) that record the old rows' positions and append the replacement rows, and compaction
later merges both. Concurrency is optimistic: of two writers that start from the same commit, only
the first succeeds.
"""

from __future__ import annotations

import copy
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import bool_or, coalesce, col, isnull, lit, substring_index
from pyspark.sql.types import StructType

from clickledger import schemas
from clickledger.sources.declared import create_empty_df
from clickledger.sources.files import SharedPath

CommitMetadata = Mapping[str, Any]
Dates = Collection[date | None]
Transform = Callable[[DataFrame], DataFrame]
_PartitionFolders = dict[str, list[str]]

# A write auto-compacts any partition it touches that has more folders than this.
MAX_FOLDERS = 24

_PARTITION_COLUMN = "stored_date"
_NULL_PARTITION = "none"
_ROW_POSITION_SCHEMA = schemas.build_schema(
    stored_file=schemas.STRING, stored_row=schemas.BIGINT
)

_SMALL_FOLDER_BYTES = 1 << 30
_MAX_DELETED_FRACTION = 0.25


@dataclass(frozen=True)
class _Commit:
    version: int = 0
    columns: str = ""
    folders: _PartitionFolders = field(default_factory=dict)
    retired: _PartitionFolders = field(default_factory=dict)
    marks: dict[str, Any] = field(default_factory=dict)
    is_dated: bool = False


@dataclass(frozen=True)
class ChangeSet:
    """The rows added and deleted by one commit, and the partition dates of the deleted rows."""

    added: DataFrame
    retired: DataFrame
    retired_dates: set[date | None]


class StoredTable:
    """A versioned table at ``path``, optionally partitioned by the date expression ``by_date``.

    Rows with a null date go to a separate partition, selected with ``None``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        by_date: Column | str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self._date = col(by_date) if isinstance(by_date, str) else by_date
        self._seen = _Commit()
        self._is_pinned = False

    def pinned(self, version: int | None = None) -> StoredTable:
        """Return a snapshot at the current commit or ``version``, advanced only by its own writes.

        Use it for read-modify-write operations. If another writer has committed since the snapshot,
        the write raises ``FileExistsError`` and leaves the table unchanged.
        """
        if self._is_pinned and version is None:
            return self
        snapshot = copy.copy(self)
        snapshot._seen = (
            _read_commit(self.spark, self.path, version) if version else self._newest()
        )
        snapshot._is_pinned = True
        return snapshot

    @property
    def version(self) -> int:
        return self._newest().version

    def dates(self) -> set[date | None]:
        """Return the table's partition dates."""
        return _parse_partition_dates(self._newest().folders)

    def read(
        self, dates: Dates | None = None, pick: Transform | None = None
    ) -> DataFrame:
        """Read the current rows. With ``dates``, other partitions are pruned before file listing.

        ``pick`` filters rows at scan time and must preserve all of its input columns.
        """
        return self._current(dates, pick).select(*self.schema.names)

    def last_revision(self) -> ChangeSet | None:
        """Return the latest commit's changes, reading only the folders it wrote.

        Returns None if the commit also superseded folders, as compaction does.
        """
        latest = self._newest()
        previous = (
            _read_commit(self.spark, self.path, latest.version - 1)
            if latest.version > 1
            else _Commit()
        )
        if _diff_folders(previous.folders, latest.folders) or _diff_folders(
            previous.retired, latest.retired
        ):
            return None
        added = _diff_folders(latest.folders, previous.folders)
        deleted = _diff_folders(latest.retired, previous.retired)
        return ChangeSet(
            self._rows_in(_flatten_folders(added)),
            self._rows_in(_flatten_folders(deleted)),
            _parse_partition_dates(deleted),
        )

    def mark(self, name: str, default: Any = None) -> Any:
        """Return the latest commit metadata value for ``name``."""
        return self._newest().marks.get(name, default)

    def rows_per_date(self, df: DataFrame) -> dict[date | None, int]:
        """Count the rows of ``df`` per partition. Only one row per date is collected."""
        return dict(df.groupBy(self._date).count().collect())

    def outside_dates(self, df: DataFrame, dates: Dates) -> DataFrame:
        """Return the rows of ``df`` whose partition date is not in ``dates``."""
        return (
            df.filter(~self._part().isin(sorted(_partition_names(dates))))
            if dates
            else df
        )

    def create_if_absent(self) -> None:
        table = self.pinned()
        if not table.version:
            table._commit({}, {}, None)

    def append(self, df: DataFrame, marks: CommitMetadata | None = None) -> None:
        self.replace_dates(df, (), marks)

    def replace(self, df: DataFrame, marks: CommitMetadata | None = None) -> None:
        table = self.pinned()
        table._commit(table._write(df), {}, marks)

    def replace_dates(
        self, df: DataFrame, dates: Dates, marks: CommitMetadata | None = None
    ) -> None:
        """Drop the partitions for ``dates`` and append ``df``. Other partitions keep their files."""
        table = self.pinned()
        table._change(table._write(df), {}, marks, dropped=_partition_names(dates))

    def revise(
        self,
        dates: Dates,
        pick: Transform,
        transform: Transform,
        marks: CommitMetadata | None = None,
    ) -> None:
        """Replace the rows in ``dates`` selected by ``pick`` with the output of ``transform``.

        Only their tombstones and replacements are written. See :meth:`read` for ``pick``.
        """
        table = self.pinned()
        has_rows = table._seen.folders.keys() & _partition_names(dates)
        tombstones = (
            table._write(table._current(dates, pick), _ROW_POSITION_SCHEMA)
            if has_rows
            else {}
        )
        table._change(
            table._write(transform(table._rows_in(_flatten_folders(tombstones)))),
            tombstones,
            marks,
        )

    def compact(self, small_bytes: int = _SMALL_FOLDER_BYTES) -> None:
        """Merge each partition's small folders and purge deleted rows. Live rows are unchanged."""
        table = self.pinned()
        table._compact(list(table._seen.folders), small_bytes, retired_share=0)

    def superseded_folders(self) -> list[str]:
        """List unreferenced data folders for a retention job to delete.

        Folders of an in-progress write are also unreferenced, so call this only between writes.
        """
        commit = self._newest()
        referenced = {
            *_flatten_folders(commit.folders),
            *_flatten_folders(commit.retired),
        }
        write_roots = [f"data/{name}" for name in self._at("data").child_names()]
        written = {
            folder
            for root in write_roots
            for folder in _flatten_folders(self._parts_in(root)) or [root]
        }
        return sorted(f"{self.path}/{folder}" for folder in written - referenced)

    def _at(self, folder: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.path}/{folder}")

    def _part(self) -> Column:
        return coalesce(self._date.cast("string"), lit(_NULL_PARTITION))

    def _current(self, dates: Dates | None, pick: Transform | None) -> DataFrame:
        """Read live rows with their positions. ``pick`` may be expensive, so it is applied once."""
        commit = self._newest()
        partitions = set(commit.folders)
        if dates is not None:
            self._require_parts(is_dated=True)
            partitions &= _partition_names(dates)
        dirty_partitions = partitions & commit.retired.keys()
        if not dirty_partitions:
            df = self._placed(_flatten_folders(commit.folders, partitions))
            return pick(df) if pick else df
        tombstones_df = self._rows_in(
            _flatten_folders(commit.retired, dirty_partitions), _ROW_POSITION_SCHEMA
        )
        if pick:
            return _filter_live_rows(
                self._placed(_flatten_folders(commit.folders, partitions)),
                tombstones_df,
                pick,
            )
        # Only partitions with tombstones need a join.
        clean_df = self._placed(
            _flatten_folders(commit.folders, partitions - dirty_partitions)
        )
        df = self._placed(_flatten_folders(commit.folders, dirty_partitions))
        return clean_df.unionByName(_exclude_deleted_rows(df, tombstones_df))

    def _rows_in(self, folders: list[str], *extra_schemas: StructType) -> DataFrame:
        schema = schemas.build_schema(self.schema, *extra_schemas)
        if not folders:
            return create_empty_df(self.spark, schema)
        paths = [f"{self.path}/{folder}" for folder in folders]
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _placed(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self._rows_in(folders, _ROW_POSITION_SCHEMA)
        file_expr = "concat('data/', substring_index(_metadata.file_path, '/', -3)) AS stored_file"
        return self._rows_in(folders).selectExpr(
            "*", file_expr, "_metadata.row_index AS stored_row"
        )

    def _write(self, df: DataFrame, *extra_schemas: StructType) -> _PartitionFolders:
        """Write ``df`` to new, uncommitted folders, one per non-empty partition."""
        df = df.select(*schemas.build_schema(self.schema, *extra_schemas).names)
        self._require_columns(df.schema[: len(self.schema)].simpleString())
        self._require_parts(is_dated=self._date is not None)
        if self._date is None:
            df = df.withColumn(_PARTITION_COLUMN, lit(_NULL_PARTITION))
        else:
            # Rebalance so small partitions get one file and skewed ones are split across tasks.
            df = df.withColumn(_PARTITION_COLUMN, self._part()).hint(
                "rebalance", _PARTITION_COLUMN
            )
        folder = _new_data_folder()
        df.write.partitionBy(_PARTITION_COLUMN).parquet(f"{self.path}/{folder}")
        return self._parts_in(folder)

    def _parts_in(self, folder: str) -> _PartitionFolders:
        return {
            name.removeprefix(f"{_PARTITION_COLUMN}="): [f"{folder}/{name}"]
            for name in self._at(folder).child_names()
            if name.startswith(_PARTITION_COLUMN)
        }

    def _change(
        self,
        added: _PartitionFolders,
        retired: _PartitionFolders,
        marks: CommitMetadata | None,
        dropped: Collection[str] = (),
    ) -> None:
        def merge_folders(
            old: _PartitionFolders, new: _PartitionFolders
        ) -> _PartitionFolders:
            retained = {
                partition: folders
                for partition, folders in old.items()
                if partition not in dropped
            }
            return retained | {
                partition: retained.get(partition, []) + folders
                for partition, folders in new.items()
            }

        base = self._seen
        self._commit(
            merge_folders(base.folders, added),
            merge_folders(base.retired, retired),
            marks,
        )
        partition_folders = [*self._seen.folders.items(), *self._seen.retired.items()]
        fragmented = {
            partition
            for partition, folders in partition_folders
            if len(folders) > MAX_FOLDERS
        }
        self._compact(
            fragmented & {*added, *retired}, _SMALL_FOLDER_BYTES, _MAX_DELETED_FRACTION
        )

    def _compact(
        self, partitions: Iterable[str], small_bytes: int, retired_share: float
    ) -> None:
        """Compact the small folders of each partition.

        Large folders are also rewritten if the tombstone-to-data size ratio exceeds ``retired_share``.
        """
        folders = dict(self._seen.folders)
        tombstones = dict(self._seen.retired)
        for partition in partitions:
            sizes = {
                folder: self._at(folder).total_bytes() for folder in folders[partition]
            }
            tombstone_folders = tombstones.pop(partition, [])
            tombstone_bytes = sum(
                self._at(folder).total_bytes() for folder in tombstone_folders
            )
            rewrite_all = tombstone_bytes > retired_share * sum(sizes.values())
            to_keep = [
                folder
                for folder in sizes
                if sizes[folder] >= small_bytes and not rewrite_all
            ]
            to_rewrite = [folder for folder in sizes if folder not in to_keep]
            if len(to_rewrite) > 1 or (to_rewrite and tombstone_folders):
                live_df = _exclude_deleted_rows(
                    self._placed(to_rewrite),
                    self._rows_in(tombstone_folders, _ROW_POSITION_SCHEMA),
                )
                folders[partition] = [
                    *to_keep,
                    self._fold(live_df.select(*self.schema.names), partition),
                ]
            if to_keep and tombstone_folders:
                source_folder = substring_index("stored_file", "/", 3)
                remaining_df = self._rows_in(
                    tombstone_folders, _ROW_POSITION_SCHEMA
                ).filter(source_folder.isin(to_keep))
                tombstones[partition] = [self._fold(remaining_df, partition)]
        if (folders, tombstones) != (self._seen.folders, self._seen.retired):
            self._commit(folders, tombstones, None)

    def _fold(self, df: DataFrame, partition: str) -> str:
        folder = f"{_new_data_folder()}/{_PARTITION_COLUMN}={partition}"
        df.hint("rebalance").write.parquet(self._at(folder).uri)
        return folder

    def _commit(
        self,
        folders: _PartitionFolders,
        retired: _PartitionFolders,
        marks: CommitMetadata | None,
    ) -> None:
        base = self._seen
        commit = _Commit(
            version=base.version + 1,
            columns=self.schema.simpleString(),
            folders=folders,
            retired=retired,
            marks={**base.marks, **(marks or {})},
            is_dated=base.is_dated if base.version else self._date is not None,
        )
        _commit_file(self.spark, self.path, commit.version).publish_json(asdict(commit))
        self._seen = commit

    def _newest(self) -> _Commit:
        if self._is_pinned:
            return self._seen
        commit = _find_latest_commit(self.spark, self.path, self._seen)
        if commit.version:
            self._require_columns(commit.columns)
        elif any(
            name.endswith(".parquet") or "=" in name
            for name in self._at("").child_names()
        ):
            raise ValueError(
                f"{self.path} holds plain Parquet, which a stored table would hide"
            )
        self._seen = commit
        return commit

    def _require_columns(self, columns: str) -> None:
        if columns != self.schema.simpleString():
            raise ValueError(
                f"{self.path}: expected {self.schema.simpleString()}, got {columns}"
            )

    def _require_parts(self, *, is_dated: bool) -> None:
        if self._seen.version and self._seen.is_dated != is_dated:
            raise ValueError(
                f"{self.path} is {'not ' if is_dated else ''}stored by date"
            )


def is_stored_table(spark: SparkSession, path: str) -> bool:
    folder = SharedPath(spark, path)
    return folder.is_folder() and _commit_file(spark, folder.uri, 1).exists()


def read_stored_table(
    spark: SparkSession, path: str, dates: Dates | None = None
) -> DataFrame:
    """Read the current rows of a stored table using its committed schema."""
    return _open_with_stored_schema(spark, path).read(dates)


def compact_stored_table(spark: SparkSession, path: str) -> list[str]:
    """Compact a stored table and return its unreferenced folders. Call only between writes."""
    table = _open_with_stored_schema(spark, path)
    table.compact()
    return table.superseded_folders()


def _open_with_stored_schema(spark: SparkSession, path: str) -> StoredTable:
    commit = _find_latest_commit(spark, path, _Commit())
    if not commit.version:
        raise FileNotFoundError(f"There is no stored table at {path}")
    return StoredTable(spark, path, StructType.fromDDL(commit.columns))


def _new_data_folder() -> str:
    return f"data/{uuid.uuid4().hex}"


def _find_latest_commit(spark: SparkSession, path: str, known: _Commit) -> _Commit:
    """Find the latest commit by exponential search from ``known``.

    Versions are contiguous, so there is no need to list all commits.
    """
    version, step = known.version, 1
    while step:
        if _commit_file(spark, path, version + step).exists():
            version, step = version + step, step * 2
        else:
            step //= 2
    return known if version == known.version else _read_commit(spark, path, version)


def _read_commit(spark: SparkSession, path: str, version: int) -> _Commit:
    return _Commit(**_commit_file(spark, path, version).read_json())


def _commit_file(spark: SparkSession, path: str, version: int) -> SharedPath:
    return SharedPath(spark, f"{path}/commits/{version:010d}.json")


def _exclude_deleted_rows(df: DataFrame, retired: DataFrame) -> DataFrame:
    """Drop rows whose position matches a tombstone in ``retired``.

    Uses a left outer join because the optimizer would push an anti join below the row selection.
    """
    positions = retired.select(*_ROW_POSITION_SCHEMA.names, lit(True).alias("retired"))
    return (
        df.join(positions, _ROW_POSITION_SCHEMA.names, "left")
        .filter(isnull("retired"))
        .drop("retired")
    )


def _filter_live_rows(df: DataFrame, retired: DataFrame, pick: Transform) -> DataFrame:
    """Apply ``pick`` to rows and tombstones together, then drop the deleted rows.

    A tombstone is a full copy of the row it deletes, so ``pick`` keeps it whenever it keeps the row.
    """
    combined_df = df.withColumn("retired", lit(False)).unionByName(
        retired.withColumn("retired", lit(True))
    )
    is_deleted = bool_or("retired").over(
        Window.partitionBy(*_ROW_POSITION_SCHEMA.names)
    )
    return (
        pick(combined_df)
        .withColumn("retired", is_deleted)
        .filter(~col("retired"))
        .drop("retired")
    )


def _diff_folders(
    folders: _PartitionFolders, others: _PartitionFolders
) -> _PartitionFolders:
    """Return the ``folders`` that are not in ``others``, omitting empty partitions."""
    excluded = set(_flatten_folders(others))
    diff = {
        partition: [name for name in names if name not in excluded]
        for partition, names in folders.items()
    }
    return {partition: names for partition, names in diff.items() if names}


def _flatten_folders(
    folders: _PartitionFolders, partitions: Iterable[str] | None = None
) -> list[str]:
    return [
        name
        for partition in sorted(folders if partitions is None else partitions)
        for name in folders[partition]
    ]


def _partition_names(dates: Dates) -> set[str]:
    return {_NULL_PARTITION if day is None else day.isoformat() for day in dates}


def _parse_partition_dates(partitions: Iterable[str]) -> set[date | None]:
    return {
        None if partition == _NULL_PARTITION else date.fromisoformat(partition)
        for partition in partitions
    }
