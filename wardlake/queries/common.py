"""Shared run setup for ad hoc queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardlake.plans.origins import ParquetSource
from wardlake.plans.run import Job, Run, Table, make_publish_job
from wardlake.plans.settings import Settings
from wardlake.sources.scratch import Scratch
from wardlake.sources.store import TableStore

# Ad hoc queries report as of the end of 2024.
DEFAULT_SETTINGS = Settings(as_of=datetime(2025, 1, 1))


def create_run(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> Run:
    """Create a run over landed tables with an empty store.

    Its files are kept until the process exits because the returned DataFrames read them lazily.
    """
    store = TableStore(spark, Scratch(spark).until_exit().new_path("tables"))
    return Run(ParquetSource(data_dir), store, Scratch(spark).until_exit(), settings)


def run_and_read_table(
    spark: SparkSession, data_dir: str, result_table: Table, job: Job | None = None
) -> DataFrame:
    """Run a job and return the stored ``result_table``. The default job publishes only that table."""
    run = create_run(spark, data_dir)
    with run.scratch:
        (job or make_publish_job(result_table))(run)
    return result_table(run)
