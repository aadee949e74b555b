"""Table definitions and the run context that computes them.

A table is a function from a run to a DataFrame, and gets its inputs by calling other tables::

    @table(GOLD)
    def readmission_fact(run):
        return readmission.readmission_fact(encounter_classes(run), run.settings.readmission_days)

Calling a table returns a lazy plan with lineage back to the source feeds. Once the run has materialized a table,
calling it returns the stored rows instead. The same definitions therefore serve ad hoc queries, jobs and streams.
"""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import UTC, datetime
from threading import Lock
from typing import Protocol, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from wardlake.operators.upsert import upsert
from wardlake.plans.settings import Settings
from wardlake.sources.scratch import Scratch
from wardlake.sources.store import TableStore

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"

Item = TypeVar("Item")
Result = TypeVar("Result")


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: its name, build function and storage layout."""

    layer: str
    name: str
    build: Callable[["Run"], DataFrame]
    partition_by: Sequence[str] = ()
    cluster_by: Sequence[str] = ()

    @property
    def path(self) -> str:
        """The table's relative path in a store."""
        return f"{self.layer}/{self.name}"

    def __call__(self, run: "Run") -> DataFrame:
        return run.rows(self)


def table(
    layer: str, partition_by: Sequence[str] = (), cluster_by: Sequence[str] = ()
) -> Callable[[Callable[["Run"], DataFrame]], Table]:
    """Declare a table named after the decorated function."""
    return lambda build: Table(layer, build.__name__, build, partition_by, cluster_by)


class Origin(Protocol):
    """A source of run inputs. Sources with ``has_files`` set also provide ``extract_records``."""

    has_files: bool

    def read(self, run: "Run", name: str) -> DataFrame:
        """Read the named input."""


class InputFolder(Origin, Protocol):
    """An input source that can be validated and listed before a run."""

    def check(self, spark: SparkSession, names: Iterable[str]) -> None:
        """Raise ``InputError`` unless all the named inputs are readable."""

    def listing(self, scratch: Scratch, names: Iterable[str]) -> DataFrame:
        """List the name, size and modification time of every file in the named inputs."""


@dataclass
class Run:
    """One execution of a job or query.

    Tables passed to a single ``hold``, ``publish`` or ``append`` call are written concurrently. A table that
    depends on another in the same call blocks until it is written, then reads its stored rows.

    With ``from_empty``, appends and merges ignore existing data in the store, as required for a full refresh.
    """

    origin: Origin
    store: TableStore
    scratch: Scratch
    settings: Settings
    started_at: datetime = field(
        default_factory=lambda: datetime.now(UTC).replace(tzinfo=None)
    )
    from_empty: bool = False
    _settled: dict[Table, Future[DataFrame]] = field(default_factory=dict, init=False)
    _written: set[Table] = field(default_factory=set, init=False)
    _facts: dict[str, object] = field(default_factory=dict, init=False)
    _lock: Lock = field(default_factory=Lock, init=False)

    @property
    def spark(self) -> SparkSession:
        """The run's Spark session."""
        return self.store.spark

    def rows(self, target: Table) -> DataFrame:
        """Return the table's materialized rows if available, otherwise a lazy plan that computes them."""
        return (
            self._settled[target].result() if self.has(target) else target.build(self)
        )

    def has(self, target: Table) -> bool:
        """Return whether the table is materialized or being written, so reading it will not recompute it."""
        return target in self._settled

    def provide(self, target: Table, rows: DataFrame) -> None:
        """Register ``rows`` as the table's materialized result."""
        future: Future[DataFrame] = Future()
        future.set_result(rows)
        self._settled[target] = future

    def remembered(self, name: str, compute: Callable[[], Result]) -> Result:
        """Return a small value derived from the inputs, memoized by name for this run."""
        if name not in self._facts:
            self._facts[name] = compute()
        return self._facts[name]

    def stored(self, target: Table) -> DataFrame | None:
        """Return the stored table, or ``None`` if it does not exist or ``from_empty`` is set."""
        return None if self.from_empty else self.store.find(target.path)

    def hold(self, *tables: Table) -> None:
        """Materialize the tables in scratch space so that repeated scans do not recompute them."""
        self._settle(
            tables, lambda _table, rows: self.scratch.hold(rows), in_store=False
        )

    def held(self, target: Table) -> DataFrame:
        """Materialize one table with ``hold`` and return its rows."""
        self.hold(target)
        return target(self)

    def publish(self, *tables: Table) -> None:
        """Overwrite the tables in the store. A run writes each table at most once."""
        self._settle(tables, self._replace, in_store=True)

    def publish_once(self, *tables: Table) -> None:
        """Publish the tables that are missing from the store, and reuse the stored versions of the rest."""
        self.publish(
            *(target for target in tables if not self.store.version(target.path))
        )
        for target in tables:
            self.provide(target, self.store.read(target.path))

    def append(
        self, *tables: Table, clearing: DataFrame | None = None, key: str | None = None
    ) -> None:
        """Append this run's rows to the stored tables, replacing existing rows that match ``clearing``."""
        if self.from_empty:
            self.publish(*tables)
        else:
            self._settle(
                tables,
                lambda target, rows: self.store.append(
                    target.path, rows, clearing, key
                ),
                in_store=True,
            )

    def merge(self, target_table: Table, key: str) -> None:
        """Upsert this run's rows into the stored table."""

        def write(target: Table, rows: DataFrame) -> DataFrame:
            return self._replace(
                target, upsert(self.stored(target), rows, [key], self.started_at)
            )

        self._settle([target_table], write, in_store=True)

    def for_each(
        self, items: Sequence[Item], action: Callable[[Item], Result]
    ) -> list[Result]:
        """Apply the action to a few items concurrently, so one Spark job's stragglers do not leave the cluster idle."""
        if len(items) < 2:
            return [action(item) for item in items]
        with ThreadPoolExecutor(len(items)) as pool:
            futures = [
                pool.submit(inheritable_thread_target(self.spark)(action), item)
                for item in items
            ]
            return [future.result() for future in futures]

    def _replace(self, target: Table, rows: DataFrame) -> DataFrame:
        return self.store.replace(
            target.path, rows, target.partition_by, target.cluster_by
        )

    def _settle(
        self,
        tables: Sequence[Table],
        write: Callable[[Table, DataFrame], DataFrame],
        in_store: bool,
    ) -> None:
        with self._lock:
            tables_to_skip = self._written if in_store else self._settled
            previous_futures = {
                target: self._settled.get(target)
                for target in tables
                if target not in tables_to_skip
            }
            pending: dict[Table, Future[DataFrame]] = {
                target: Future() for target in previous_futures
            }
            self._settled.update(pending)
            self._written.update(pending if in_store else ())

        def materialize(target: Table) -> DataFrame:
            if in_store and self.store.has_batch(target.path):
                return self.store.read(target.path)
            return write(
                target,
                (
                    previous_futures[target].result()
                    if previous_futures[target]
                    else target.build(self)
                ),
            )

        def resolve_future(target: Table) -> None:
            try:
                pending[target].set_result(materialize(target))
            except BaseException as error:
                pending[target].set_exception(error)
                raise

        self.for_each(list(pending), resolve_future)
        for target in tables:
            self._settled[target].result()


Job = Callable[[Run], None]


def make_publish_job(*tables: Table) -> Job:
    """Create a job that only publishes the given tables."""
    return lambda run: run.publish(*tables)
