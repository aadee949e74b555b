"""Read and validate landed input tables, each stored as ``<name>.parquet`` in the input folder."""

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.sources.schemas import INPUT_SCHEMAS


class InputError(ValueError):
    """Raised when an input is missing or does not match its declared schema."""


def input_path(folder: str, name: str) -> str:
    """Return the path of an input, which may be a single Parquet file or a folder of them."""
    return f"{folder}/{name}.parquet"


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input with its declared schema. Declared columns missing from the files are null."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(input_path(folder, name))


def empty_input(spark: SparkSession, name: str) -> DataFrame:
    """Return an empty DataFrame with the input's schema. Spark prunes the parts of a plan that depend on it."""
    columns = [
        F.lit(None).cast(column.dataType).alias(column.name)
        for column in INPUT_SCHEMAS[name]
    ]
    return spark.range(1).select(*columns).limit(0)


def check_inputs(spark: SparkSession, folder: str, names: Iterable[str]) -> None:
    """Validate inputs, raising one ``InputError`` that lists every missing input, missing column and type mismatch."""
    errors = [
        error for name in names for error in _find_input_errors(spark, folder, name)
    ]
    if errors:
        raise InputError("; ".join(errors))


def _find_input_errors(spark: SparkSession, folder: str, name: str) -> list[str]:
    path = input_path(folder, name)
    try:
        actual_types = dict(spark.read.parquet(path).dtypes)
    except AnalysisException as error:
        return [f"{path} cannot be read ({error.getCondition()})"]
    return [
        f"{name}.{column.name} is {actual_types.get(column.name, 'missing')}, expected {column.dataType.simpleString()}"
        for column in INPUT_SCHEMAS[name]
        if actual_types.get(column.name) != column.dataType.simpleString()
    ]
