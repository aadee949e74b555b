"""Input sources for a run: a folder of Parquet tables or a folder of raw files."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wardlake.plans.csv_feed import extract, extract_records
from wardlake.plans.run import Run
from wardlake.sources import landing
from wardlake.sources.extracts import read_extract_records
from wardlake.sources.filesystem import Folder
from wardlake.sources.inputs import InputError, check_inputs, input_path, read_input
from wardlake.sources.listing import list_files
from wardlake.sources.schemas import CLINICAL_EXTRACTS, MANUAL_INPUTS
from wardlake.sources.scratch import Scratch


@dataclass(frozen=True)
class ParquetSource:
    """A folder containing each input as ``<name>.parquet``."""

    folder: str
    has_files = False

    def read(self, run: Run, name: str) -> DataFrame:
        """Read the named input."""
        return read_input(run.spark, self.folder, name)

    def check(self, spark: SparkSession, names: Iterable[str]) -> None:
        """Raise ``InputError`` unless the named inputs exist and have their declared columns."""
        check_inputs(spark, self.folder, names)

    def listing(self, scratch: Scratch, names: Iterable[str]) -> DataFrame:
        """List the path, size and modification time of every file in the named inputs."""
        reader = scratch.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        return reader.load([input_path(self.folder, name) for name in names]).drop(
            "content"
        )


@dataclass(frozen=True)
class RawFileSource:
    """A folder tree of raw extracts and ``.hl7``, ``.txt`` and ``.xml`` files, as delivered by the source systems.

    The two manually maintained tables, ``patient_xref.parquet`` and ``allergen_map.parquet``, are at its root.
    ``csv_pattern`` is the glob for files to ingest as CSV lines. ``entity_folders`` selects the naming convention
    for extracts; see ``read_extract_records``.
    """

    folder: str
    csv_pattern: str = landing.CSV_GLOB
    entity_folders: bool = False
    has_files = True

    def read(self, run: Run, name: str) -> DataFrame:
        """Read the named input, ingesting its files only once per run."""
        return run.remembered(name, lambda: self._land(run, name))

    def _land(self, run: Run, name: str) -> DataFrame:
        if name == "csv_lines":
            return landing.land_csv_files(self.folder, run.scratch, self.csv_pattern)
        if name == "hl7_lines":
            return landing.land_hl7_files(self.folder, run.scratch, run.started_at)
        if name == "ccda_docs":
            return landing.land_ccda_files(self.folder, run.scratch, run.started_at)
        if name == extract_records.name:
            return read_extract_records(self.folder, run.scratch, self.entity_folders)
        if name in CLINICAL_EXTRACTS:
            return extract(run, name)
        return read_input(run.spark, self.folder, name)

    def check(self, spark: SparkSession, names: Iterable[str]) -> None:
        """Raise ``InputError`` unless the folder exists and contains the manually maintained tables in ``names``."""
        if not Folder(spark, self.folder).has("."):
            raise InputError(f"{self.folder} does not exist")
        check_inputs(
            spark, self.folder, [name for name in names if name in MANUAL_INPUTS]
        )

    def listing(self, scratch: Scratch, names: Iterable[str]) -> DataFrame:
        """List the name, size and modification time of every file in the folder."""
        return list_files(Folder(scratch.spark, self.folder), scratch)
