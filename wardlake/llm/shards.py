"""Shuffle arrays to shards, and store each shard's arrays in a file that workers memory-map.

A corpus has hundreds of hashes per document, so one Spark row per hash would be mostly overhead. Instead, a task sends
each shard one *payload*: a row that holds that shard's portion of several arrays.

Shard size is bounded, so the shard count grows with the corpus, and per-shard payloads would shrink to single values.
Many shards therefore share a *lane*, which is one shuffle partition. The receiving task splits its input into
per-shard payloads, and Spark sorts these, spilling to disk if needed, so that the task holds one shard at a time.
"""

import math
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.llm.arrays import lengths_to_offsets, groups

PAYLOAD_SCHEMA = "shard int, arrays binary"

# Payloads are still large with this many lanes, so shards only need to share lanes above this count.
_MIN_LANES = 64

Arrays = Sequence[np.ndarray]
# Partitions arrays into payloads for the given number of lanes. A shard's lane is its ID modulo that number.
RouteFn = Callable[[int, Arrays], pa.RecordBatch]


class ShardLayout(NamedTuple):
    """The number of ``shards``, and the number of ``lanes`` (shuffle partitions) they are routed through."""

    shards: int
    lanes: int


def plan_shard_layout(
    spark: SparkSession, total_size: int | None, per_shard: int
) -> ShardLayout:
    """Choose enough shards to keep each within ``per_shard``, and enough lanes to keep all cores busy.

    A lane never has more shards than there are lanes. ``spark.default.parallelism`` overrides the number of cores.
    """
    num_cores = spark.sparkContext.defaultParallelism
    num_shards = max(math.ceil((total_size or 0) / per_shard), num_cores)
    return ShardLayout(
        num_shards,
        min(
            num_shards, max(_MIN_LANES, 2 * num_cores, math.ceil(math.sqrt(num_shards)))
        ),
    )


def assign_shards(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Return the shard ID of each hash. Shards cover equal ranges of hash values."""
    return ((hashes >> 32) * np.uint64(shards)) >> 32


def shard_hash_range(shard: int, shards: int) -> tuple[np.uint64, np.uint64]:
    """Return the minimum and maximum hash that ``assign_shards`` maps to a shard."""
    start, stop = (
        -(-(shard_id << 32) // shards) << 32 for shard_id in (shard, shard + 1)
    )
    return np.uint64(start), np.uint64(stop - 1)


def pack_payloads(shard_arrays: Iterable[tuple[int, Arrays]]) -> pa.RecordBatch:
    """Serialize each ``(shard, arrays)`` pair into a payload row. A lane is addressed by its first shard."""
    rows = [(shard, _encode_buffers(arrays)) for shard, arrays in shard_arrays]
    offsets = pa.array(
        lengths_to_offsets([sum(map(len, buffers)) for _, buffers in rows]), pa.int32()
    )
    data = pa.py_buffer(b"".join(buffer for _, buffers in rows for buffer in buffers))
    packed = pa.Array.from_buffers(
        pa.binary(), len(rows), [None, offsets.buffers()[1], data]
    )
    return pa.record_batch(
        {"shard": pa.array([shard for shard, _ in rows], pa.int32()), "arrays": packed}
    )


def group_by_lane(
    shard_ids: np.ndarray, num_lanes: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Group ``shard_ids`` by lane, yielding each non-empty lane with its indices in ascending order."""
    return groups(shard_ids.astype(np.uint32) % np.uint32(num_lanes))


def partition_by_lane(
    num_lanes: int, *tables: tuple[np.ndarray, Arrays]
) -> pa.RecordBatch:
    """Build one payload per lane with its rows from every table. A table is a ``(shard_ids, columns)`` pair."""
    indices_by_table = [
        dict(group_by_lane(shard_ids, num_lanes)) for shard_ids, _ in tables
    ]

    def select_lane(lane: int) -> Arrays:
        return [
            column[indices.get(lane, slice(0))]
            for indices, (_, columns) in zip(indices_by_table, tables)
            for column in columns
        ]

    return pack_payloads(
        (lane, select_lane(lane)) for lane in set().union(*indices_by_table)
    )


def map_shards(
    payloads_df: DataFrame,
    layout: ShardLayout,
    num_arrays: int,
    route_fn: RouteFn,
    process_fn: Callable[[int, Arrays], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Shuffle the payloads of ``num_arrays`` arrays built by ``route_fn``, and call ``process_fn`` for each shard.

    ``process_fn`` receives the shard ID and its concatenated arrays, even if the shard received no data.
    """
    empty_arrays = [np.empty(0, np.uint64)] * num_arrays

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pack_payloads(
            (shard, empty_arrays)
            for shard in range(
                TaskContext.get().partitionId(), layout.shards, layout.lanes
            )
        )
        for arrays in (_concat_payloads(batch["arrays"]) for batch in batches):
            if any(map(len, arrays)):
                yield route_fn(layout.shards, arrays)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["shard"].to_pylist(), batch["arrays"])
        )
        for shard, shard_rows in groupby(rows, itemgetter(0)):
            yield process_fn(
                shard, _concat_payloads(payload for _, payload in shard_rows)
            )

    lanes_df = payloads_df.sparkSession.range(layout.lanes).select(
        F.col("id").cast("int").alias("shard")
    )
    shuffled_df = payloads_df.unionByName(
        lanes_df.withColumn("arrays", F.lit(_pack(empty_arrays)))
    ).repartitionById(layout.lanes, "shard")
    if layout.lanes < layout.shards:
        shuffled_df = shuffled_df.mapInArrow(
            route_to_shards, PAYLOAD_SCHEMA
        ).sortWithinPartitions("shard")
    return shuffled_df.mapInArrow(process_partition, schema)


def run_and_release_shuffle(df: DataFrame) -> None:
    """Run a job that returns no rows, then delete its shuffle files without waiting for garbage collection."""
    df.collect()
    df.rdd.cleanShuffleDependencies(blocking=True)


class ShardFiles:
    """One file of arrays per shard, in a directory shared by all executors.

    Files on a mounted filesystem are memory-mapped: a probe touches only the pages it needs, and workers on the same
    machine share them. On any other filesystem that PyArrow supports, shards are read in full, and each task keeps
    them in a size-bounded cache. That is only fast while they all fit in the cache.
    """

    _MAX_OPEN = 8192
    _MAX_LOADED_BYTES = 256 * 2**20

    def __init__(self, folder: str, shards: int) -> None:
        self.folder, self.shards = folder, shards
        self._open: dict[int, Arrays] = {}
        self._loaded_bytes = 0

    def fill(
        self,
        payloads_df: DataFrame,
        num_lanes: int,
        num_arrays: int,
        route_fn: RouteFn,
        build_fn: Callable[[Arrays], Arrays],
    ) -> None:
        """Apply ``build_fn`` to the arrays that ``route_fn`` routed to each shard, and write the result."""

        def write_shard(shard: int, arrays: Arrays) -> pa.RecordBatch:
            self.write(shard, build_fn(arrays))
            return pack_payloads([])

        run_and_release_shuffle(
            map_shards(
                payloads_df,
                ShardLayout(self.shards, num_lanes),
                num_arrays,
                route_fn,
                write_shard,
                PAYLOAD_SCHEMA,
            )
        )

    def write(self, shard: int, arrays: Arrays) -> None:
        """Write a shard atomically, so that a task can safely fail or run twice."""
        filesystem, folder = self._location()
        filesystem.create_dir(folder)
        temp_path = f"{folder}/draft-{uuid4().hex}"
        with filesystem.open_output_stream(temp_path) as stream:
            stream.write(_pack(arrays))
        filesystem.move(temp_path, f"{folder}/shard-{shard}")

    def read(self, shard: int) -> Arrays:
        """Return a shard's arrays as read-only views."""
        if shard in self._open:
            return self._open[shard]
        filesystem, folder = self._location()
        is_mounted = isinstance(filesystem, fs.LocalFileSystem)
        with (pa.memory_map if is_mounted else filesystem.open_input_file)(
            f"{folder}/shard-{shard}"
        ) as file:
            content = file.read_buffer()
        arrays = _unpack(content)
        loaded_bytes = self._loaded_bytes + (0 if is_mounted else len(content))
        if len(self._open) < self._MAX_OPEN and loaded_bytes <= self._MAX_LOADED_BYTES:
            self._open[shard], self._loaded_bytes = arrays, loaded_bytes
        return arrays

    def _location(self) -> tuple[fs.FileSystem, str]:
        if self.folder.startswith("file:"):
            return fs.LocalFileSystem(), re.sub("^file:/+", "/", self.folder)
        return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", self.folder))


def _concat_payloads(payloads: Iterable[pa.BinaryScalar]) -> Arrays:
    """Concatenate the corresponding arrays of several payloads. Empty arrays do not affect the result's dtype."""
    unpacked = (_unpack(payload.as_buffer()) for payload in payloads)
    return [
        np.concatenate([part for part in parts if len(part)] or parts[:1])
        for parts in zip(*unpacked)
    ]


def _pack(arrays: Arrays) -> bytes:
    return b"".join(_encode_buffers(arrays))


def _encode_buffers(arrays: Arrays) -> list[bytes | np.ndarray]:
    """Encode each array as its dtype code, a seven-byte length, and its data padded to a multiple of eight bytes."""
    buffers = []
    for array in arrays:
        data = np.ascontiguousarray(array).view(np.uint8)
        buffers += [
            array.dtype.char.encode(),
            len(array).to_bytes(7),
            data,
            bytes(-array.nbytes % 8),
        ]
    return buffers


def _unpack(packed: pa.Buffer) -> Arrays:
    arrays, offset = [], 0
    while offset < len(packed):
        header = packed[offset : offset + 8].to_pybytes()
        array = np.frombuffer(
            packed, chr(header[0]), int.from_bytes(header[1:]), offset + 8
        )
        arrays.append(array)
        offset += 8 + array.nbytes + -array.nbytes % 8
    return arrays
