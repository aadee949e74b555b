"""Apply table updates to each micro-batch with exactly-once semantics."""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardlake.operators.frames import union_by_name
from wardlake.plans.inputs import INPUTS
from wardlake.plans.run import Job, Origin, Run, Table
from wardlake.plans.settings import Settings
from wardlake.sources.inputs import InputError, empty_input
from wardlake.sources.schemas import MANUAL_INPUTS
from wardlake.sources.scratch import Scratch
from wardlake.sources.store import PARQUET_OPTIONS, TableStore
from wardlake.sources.watched import filter_unprocessed_files
from wardlake.streaming.arrivals import StreamSource


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that updates stored tables with new rows from the inputs in ``feeds``.

    ``update`` receives a run whose inputs contain only the current micro-batch, and may write each table once.
    After a partial failure, it is retried with the same rows and already committed tables are skipped.

    If ``owns`` is set, the job must be that table's sole writer and refuses to start on another job's table.
    """

    name: str
    feeds: tuple[str, ...]
    update: Job
    owns: Table | None = None

    def start(
        self,
        sources: Mapping[str, StreamSource],
        store: TableStore,
        settings: Settings,
        static_source: Origin | None = None,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the query, checkpointing to the store alongside its tables.

        Inputs missing from ``sources`` are loaded from ``static_source`` in the first batch. The query processes
        all available data and stops, unless ``every`` sets a trigger interval such as ``"5 minutes"``.
        """
        if not sources or not set(sources) <= set(self.feeds):
            raise InputError(
                f"{self.name} streams some of {', '.join(self.feeds)}; got {sorted(sources)}"
            )
        if (
            self.owns
            and store.version(self.owns.path)
            and self.name not in store.writers(self.owns.path)
        ):
            raise InputError(
                f"Another job wrote {self.owns.path}; give {self.name} an output folder of its own"
            )

        watched_folders = {
            name: source.watched for name, source in sources.items() if source.watched
        }
        ledger_tables = {
            name: f"_streams/{self.name}-files/{name}" for name in watched_folders
        }

        def process_sub_batch(
            batch_df: DataFrame, sub_batch_id: str, listings: Mapping[str, DataFrame]
        ) -> bool:
            """Run the update on the batch and the next pending files. Return False if there is nothing to process."""
            batch_store = store.for_batch(self.name, sub_batch_id)
            is_first = sub_batch_id == "0"
            with Scratch(store.spark, PARQUET_OPTIONS) as scratch:
                pending_files = {
                    name: scratch.hold(
                        filter_unprocessed_files(
                            listings[name], store, ledger_tables[name]
                        )
                    )
                    for name in watched_folders
                }
                must_run = (
                    is_first
                    or not watched_folders
                    or any(map(batch_store.has_batch, ledger_tables.values()))
                )
                streamed_dfs = (
                    batch_df.filter(F.isnotnull(name))
                    for name in sources
                    if name not in watched_folders
                )
                if not must_run and all(
                    df.isEmpty() for df in (*pending_files.values(), *streamed_dfs)
                ):
                    return False
                batch_files = {
                    name: folder.take(
                        pending_files[name], batch_store, ledger_tables[name]
                    )
                    for name, folder in watched_folders.items()
                }
                run = Run(
                    _StaticInputs(static_source, is_first),
                    batch_store,
                    scratch,
                    settings,
                )
                _provide_batch_inputs(run, batch_df, batch_files, sources)
                self.update(run)
                return True

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with Scratch(store.spark) as scratch:
                listings = {
                    name: folder.files(scratch)
                    for name, folder in watched_folders.items()
                }
                # With an availableNow trigger, drain the file backlog in extra sub-batches before stopping.
                for index in count():
                    sub_batch_id = f"{batch_id}.{index}" if index else str(batch_id)
                    completion_marker = f"_streams/{self.name}-parts/{sub_batch_id}"
                    if store.folder.has(completion_marker):
                        continue
                    if (
                        not process_sub_batch(
                            batch_df.limit(0) if index else batch_df,
                            sub_batch_id,
                            listings,
                        )
                        or every
                        or not watched_folders
                    ):
                        return
                    store.folder.add_text(completion_marker, "finished")

        # Union all feeds into one query so each table has a single writer and a consistent batch order.
        union_df = union_by_name(
            *(
                source.stream.select(F.struct("*").alias(name))
                for name, source in sorted(sources.items())
            )
        )
        writer = union_df.writeStream.foreachBatch(process_batch)
        writer_with_trigger = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return writer_with_trigger.option(
            "checkpointLocation", store.folder.path(f"_streams/{self.name}")
        ).start()


@dataclass(frozen=True)
class _StaticInputs:
    """Supply static inputs in the first batch only, except manual reference tables, which every batch reads in full."""

    static: Origin | None
    is_first: bool

    @property
    def has_files(self) -> bool:
        return bool(self.static and self.static.has_files)

    def read(self, run: Run, name: str) -> DataFrame:
        if self.static and (self.is_first or name in MANUAL_INPUTS):
            return self.static.read(run, name)
        return empty_input(run.spark, name)


def _provide_batch_inputs(
    run: Run,
    batch_df: DataFrame,
    batch_files: Mapping[str, DataFrame],
    sources: Mapping[str, StreamSource],
) -> None:
    def provide_input(name: str) -> None:
        source_df = (
            batch_files[name]
            if name in batch_files
            else batch_df.filter(F.isnotnull(name)).select(f"{name}.*")
        )
        run.provide(INPUTS[name], sources[name].to_rows(source_df, run))

    if len(sources) > 1:
        batch_df.persist()
    try:
        run.for_each(list(sources), provide_input)
    finally:
        batch_df.unpersist()
