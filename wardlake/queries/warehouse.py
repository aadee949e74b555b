"""Warehouse-wide queries."""

from pyspark.sql import DataFrame, SparkSession

from wardlake.plans import scorecard
from wardlake.plans.origins import ParquetSource
from wardlake.plans.warehouse import refresh_warehouse
from wardlake.queries.common import DEFAULT_SETTINGS, create_run
from wardlake.sources.scratch import Scratch


def warehouse_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the bronze, silver and gold layers and return the number of rows written to each main table."""
    output_dir = Scratch(spark).until_exit().new_path("warehouse")
    return refresh_warehouse(
        spark, ParquetSource(data_dir), output_dir, DEFAULT_SETTINGS
    )


def kpi_scorecard_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all five KPIs in one row per month."""
    return scorecard.kpi_scorecard_monthly(create_run(spark, data_dir))
