"""Input sources for streaming jobs."""

from collections.abc import Callable
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from wardlake.functions.times import wall_clock_literal
from wardlake.plans import inputs
from wardlake.plans.run import Run
from wardlake.sources import landing
from wardlake.sources.filesystem import Folder, escape_glob
from wardlake.sources.inputs import InputError, empty_input
from wardlake.sources.schemas import INPUT_SCHEMAS
from wardlake.sources.store import TableStore
from wardlake.sources.watched import WatchedFolder, read_documents, read_lines

_COMMITS_PER_BATCH = 1000

# Optional delivery timestamp in a file name, e.g. "summary@20240105T103000.xml".
_DELIVERY_TIMESTAMP_PATTERN = (
    r"@(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d(?:\.\d+)?)(?=\.xml\z)"
)


class StreamSource(NamedTuple):
    """A streaming DataFrame and a function that converts each micro-batch to input rows.

    If ``watched`` is set, the stream only triggers polling and ``to_rows`` receives the batch's file listing instead.
    """

    stream: DataFrame
    to_rows: Callable[[DataFrame, Run], DataFrame]
    watched: WatchedFolder | None = None


def parquet_source(
    spark: SparkSession, folder: str, input_name: str, max_files: int | None = None
) -> StreamSource:
    """Stream Parquet files for ``input_name``. All lines of an HL7 file must arrive in the same micro-batch.

    The stream emits only file paths. Each batch reads the files in place, so every step benefits from column pruning.
    """
    partition_options = {"basePath": folder} if escape_glob(folder) == folder else {}

    def to_rows(files_df: DataFrame, run: Run) -> DataFrame:
        paths = sorted(
            {escape_glob(unquote(row.file_path)) for row in files_df.collect()}
        )
        reader = run.spark.read.schema(INPUT_SCHEMAS[input_name]).options(
            **partition_options
        )
        return reader.parquet(*paths) if paths else empty_input(run.spark, input_name)

    stream_df = (
        _build_stream_reader(spark, max_files)
        .schema(INPUT_SCHEMAS[input_name])
        .parquet(folder)
    )
    return StreamSource(
        stream_df.filter("_metadata.row_index = 0").select("_metadata.file_path"),
        to_rows,
    )


def bronze_source(store: TableStore, input_name: str) -> StreamSource:
    """Stream the rows that an ingest stream appends to an input's bronze table, never splitting a commit."""
    table_path = inputs.INPUTS[input_name].path

    def to_rows(commits_df: DataFrame, run: Run) -> DataFrame:
        paths = [
            store.folder.path(f"{table_path}/{commit.added}")
            for commit in commits_df.dropna().collect()
        ]
        return (
            run.spark.read.schema(INPUT_SCHEMAS[input_name]).parquet(*paths)
            if paths
            else empty_input(run.spark, input_name)
        )

    reader = _build_stream_reader(store.spark, _COMMITS_PER_BATCH).schema(
        "added string"
    )
    return StreamSource(
        reader.json(store.folder.make(f"{table_path}/_commits")), to_rows
    )


def hl7_file_arrivals(
    spark: SparkSession, folder: str, max_files: int | None = None
) -> StreamSource:
    """Stream new ``.hl7`` and ``.txt`` files anywhere under ``folder`` as numbered lines."""
    root = Folder(spark, folder)

    def to_rows(files_df: DataFrame, run: Run) -> DataFrame:
        return landing.to_raw_hl7_lines(
            read_lines(files_df, root, run.scratch), run.started_at
        )

    return _polling_source(
        spark, WatchedFolder(root, landing.HL7_GLOB, max_files), to_rows
    )


def ccda_file_arrivals(
    spark: SparkSession, folder: str, max_files: int | None = None
) -> StreamSource:
    """Stream new ``.xml`` files anywhere under ``folder`` as rows for the bronze document table.

    Each path is read only once. To redeliver a file, a sender adds a delivery timestamp to its name. For example,
    ``summary@20240105T103000.xml`` is ingested as ``summary.xml`` with that timestamp as ``load_ts``.
    """
    root = Folder(spark, folder)

    def to_rows(files_df: DataFrame, run: Run) -> DataFrame:
        iso_timestamp = F.regexp_replace(
            "file_name", rf"(?s).*{_DELIVERY_TIMESTAMP_PATTERN}.*", "$1-$2-$3 $4:$5:$6"
        )
        delivery_ts = F.when(
            F.col("file_name").rlike(_DELIVERY_TIMESTAMP_PATTERN),
            iso_timestamp.try_cast("timestamp_ntz"),
        )
        return read_documents(files_df, root).select(
            F.regexp_replace("file_name", _DELIVERY_TIMESTAMP_PATTERN, "").alias(
                "file_name"
            ),
            "doc",
            F.coalesce(delivery_ts, wall_clock_literal(run.started_at)).alias(
                "load_ts"
            ),
            F.col("file_name").alias("source_file"),
            F.octet_length("doc").cast("long").alias("doc_bytes"),
        )

    return _polling_source(
        spark, WatchedFolder(root, landing.CCDA_GLOB, max_files), to_rows
    )


def _polling_source(
    spark: SparkSession,
    folder: WatchedFolder,
    to_rows: Callable[[DataFrame, Run], DataFrame],
) -> StreamSource:
    if not folder.root.has("."):
        raise InputError(f"{folder.root.uri} does not exist")
    trigger_df = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return StreamSource(trigger_df, to_rows, folder)


def _build_stream_reader(
    spark: SparkSession, max_files: int | None
) -> DataStreamReader:
    # By default, Spark ignores files more than a week older than the newest one, which could skip backfills.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader
