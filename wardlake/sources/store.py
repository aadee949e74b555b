"""Parquet tables with atomic commits.

Overwriting a Parquet directory deletes the old table before the new one exists. Instead, each write goes to a
new directory and then adds a small commit file listing the plain Parquet directories in the new table version::

    silver/patient_dim/000002-5f1c9a3e/part-....parquet
    silver/patient_dim/_commits/000002.json

A job that fails before committing leaves the table unchanged. Files are never deleted, so previously read
DataFrames stay valid. Each table supports only one writer at a time.
"""

import copy
import json
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardlake.operators.frames import (
    hash_bucket,
    find_candidate_buckets,
    clustered,
    union_by_name,
)
from wardlake.operators.lookup import anti_join
from wardlake.sources.filesystem import Folder

FOLDER_BYTES = 256 * 2**20
MAX_SMALL_FOLDERS = 8

# Streaming scratch data is mostly hex IDs. Snappy does not compress them; Zstandard's fastest level halves their size.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


@dataclass(frozen=True)
class _Commit:
    """A table snapshot: ``folders`` with byte sizes (one per bucket if ``key`` is set) and each writer's last batch."""

    number: int = 0
    schema: dict = field(default_factory=dict)
    folders: dict[str, int] = field(default_factory=dict)
    batches: dict[str, str] = field(default_factory=dict)
    key: str | None = None
    added: str | None = None


class TableStore:
    """Versioned tables under a root directory. Every write returns the updated table."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, root)
        self._batch: dict[str, str] = {}
        self._seen: dict[str, _Commit] = {}

    def for_batch(self, writer: str, batch_id: int | str) -> Self:
        """Return a view of the store that writes each table at most once for this batch, making retries idempotent."""
        store = copy.copy(self)
        store._batch = {writer: str(batch_id)}
        return store

    def has_batch(self, table: str) -> bool:
        """Return whether the batch set by ``for_batch`` is already committed to the table."""
        return (
            bool(self._batch)
            and self._batch.items() <= self._latest(table).batches.items()
        )

    def writers(self, table: str) -> list[str]:
        """Return the names of the writers that have committed batches to the table."""
        return list(self._latest(table).batches)

    def version(self, table: str) -> int:
        """Return the table's latest commit number, or 0 if it has never been written."""
        return self._latest(table).number

    def find(self, table: str, near: DataFrame | None = None) -> DataFrame | None:
        """Return the table, or None if missing. If ``near`` has the bucket key column, prune to matching buckets."""
        last = self._latest(table)
        names = list(last.folders)
        if near is not None and last.key in near.columns:
            names = [
                names[bucket]
                for bucket in find_candidate_buckets(near, last.key, len(names))
            ]
        return self._rows(table, last.schema, names) if last.number else None

    def read(self, table: str) -> DataFrame:
        """Read the table, raising ``FileNotFoundError`` if it does not exist."""
        if not self.version(table):
            raise FileNotFoundError(f"No table at {self.folder.path(table)}")
        return self.find(table)

    def folders_in_use(self, table: str) -> list[str]:
        """Return the data directories referenced by the latest commit."""
        return self._paths(table, self._latest(table).folders)

    def superseded_folders(self, table: str) -> list[str]:
        """Return directories from superseded or failed writes for retention cleanup, excluding in-progress writes."""
        last = self._latest(table)
        candidates = {
            name
            for name in self.folder.names_in(table)
            if "0" < name < f"{last.number + 1:06d}"
        }
        return self._paths(
            table,
            sorted(candidates - {name.partition("/")[0] for name in last.folders}),
        )

    def replace(
        self,
        table: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite the table with ``rows``, written to a single directory."""
        if not self.has_batch(table):
            self._commit(
                table,
                rows,
                [self._write(table, clustered(rows, cluster_by), partition_by)],
            )
        return self.read(table)

    def append(
        self,
        table: str,
        rows: DataFrame,
        clearing: DataFrame | None = None,
        key: str | None = None,
    ) -> DataFrame:
        """Append ``rows``, deleting existing rows that match ``clearing`` on all its columns (null-safe).

        With a ``key`` (default: the first column of ``clearing``), the table is hash-bucketed on that column and the
        bucket count grows with the table. Only affected buckets are rewritten. Without a key, small directories are
        periodically compacted. Either way, the directory count scales with table size rather than write count.
        """
        if not self.has_batch(table):
            last = self._latest(table)
            _check_columns(table, last, rows)
            if key or clearing is not None:
                self._rewrite_buckets(
                    table, last, rows, clearing, key or clearing.columns[0]
                )
            else:
                names = list(last.folders)
                small_dirs = [
                    name for name, size in last.folders.items() if size < FOLDER_BYTES
                ]
                if len(small_dirs) >= MAX_SMALL_FOLDERS:
                    names = [
                        *sorted({*names} - {*small_dirs}),
                        self._write(table, self._rows(table, last.schema, small_dirs)),
                    ]
                added_dir = self._write(table, rows)
                self._commit(table, rows, [*names, added_dir], added=added_dir)
        return self.read(table)

    def _rewrite_buckets(
        self,
        table: str,
        last: _Commit,
        rows: DataFrame,
        clearing: DataFrame | None,
        key: str,
    ) -> None:
        names = list(last.folders)
        total_bytes = sum(last.folders.values())
        changes = [rows] if clearing is None else [rows, clearing]
        if (
            last.key == key
            and key in changes[-1].columns
            and total_bytes <= len(names) * FOLDER_BYTES
        ):
            num_buckets, affected_buckets = len(names), find_candidate_buckets(
                union_by_name(*(df.select(key) for df in changes)), key, len(names)
            )
            dirs_to_rewrite = [names[bucket] for bucket in affected_buckets]
        else:
            num_buckets = 2 * total_bytes // FOLDER_BYTES + 1
            affected_buckets, dirs_to_rewrite = range(num_buckets), names
        if dirs_to_rewrite:
            existing_df = self._rows(table, last.schema, dirs_to_rewrite)
            rows = rows.unionByName(
                existing_df if clearing is None else anti_join(existing_df, clearing)
            )
        bucketed_df = rows.withColumn("key_bucket", hash_bucket(key, num_buckets))
        name = self._write(
            table,
            (
                bucketed_df.hint("rebalance", "key_bucket")
                if num_buckets > 1
                else bucketed_df
            ),
            ["key_bucket"],
        )
        bucket_dirs = [
            (
                f"{name}/key_bucket={bucket}"
                if bucket in affected_buckets
                else names[bucket]
            )
            for bucket in range(num_buckets)
        ]
        self._commit(table, rows, bucket_dirs, key=key)

    def _rows(self, table: str, schema_json: dict, names: Sequence[str]) -> DataFrame:
        # Scan the first directory separately: if it is partitioned, it cannot share a scan with the others.
        schema = StructType.fromJson(schema_json)
        scans = [names[:1], names[1:]] if len(names) > 1 else [names]
        df = union_by_name(
            *(
                self.spark.read.schema(schema).parquet(*self._paths(table, scan))
                for scan in scans
            )
        )
        return df if df.columns == schema.names else df.select(*schema.names)

    def _paths(self, table: str, names: Iterable[str]) -> list[str]:
        return [self.folder.path(f"{table}/{name}") for name in names]

    def _write(
        self, table: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> str:
        name = f"{self.version(table) + 1:06d}-{uuid4().hex[:8]}"
        rows.write.parquet(
            self.folder.path(f"{table}/{name}"), partitionBy=list(partition_by) or None
        )
        return name

    def _commit(
        self, table: str, rows: DataFrame, names: Sequence[str], **metadata: str
    ) -> None:
        last = self._latest(table)
        dir_sizes = {
            name: last.folders.get(name)
            or self.folder.make_and_measure(f"{table}/{name}")
            for name in names
        }
        commit = _Commit(
            last.number + 1,
            rows.schema.jsonValue(),
            dir_sizes,
            last.batches | self._batch,
            **metadata,
        )
        self.folder.add_text(
            _commit_file(table, commit.number), json.dumps(asdict(commit))
        )

    def _latest(self, table: str) -> _Commit:
        cached = self._seen.get(table, _Commit())
        number, step = cached.number, 1
        while step:
            exists = self.folder.has(_commit_file(table, number + step))
            number, step = (number + step, 2 * step) if exists else (number, step // 2)
        if number != cached.number:
            cached = self._seen[table] = _Commit(
                **json.loads(self.folder.read_text(_commit_file(table, number)))
            )
        return cached


def _commit_file(table: str, number: int) -> str:
    return f"{table}/_commits/{number:06d}.json"


def _check_columns(table: str, last: _Commit, rows: DataFrame) -> None:
    if last.number:
        stored_dtypes = {
            column.name: column.dataType.simpleString()
            for column in StructType.fromJson(last.schema)
        }
        if dict(rows.dtypes) != stored_dtypes:
            raise ValueError(
                f"{table} has the columns {stored_dtypes}, not {dict(rows.dtypes)}"
            )
