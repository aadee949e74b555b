"""Read extract files directly into a declared schema, without landing their raw lines first."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from wardlake.functions.csv import split_values
from wardlake.functions.text import clean, lookup_value, trim
from wardlake.operators.frames import union_by_name
from wardlake.sources import listing
from wardlake.sources.csv_records import read_records
from wardlake.sources.filesystem import Folder
from wardlake.sources.inputs import InputError
from wardlake.sources.landing import number_lines, scan_files, scan_lines
from wardlake.sources.schemas import EXTRACT_COLUMNS, extract_schema
from wardlake.sources.scratch import Scratch

# The literal that represents null in delimited extracts.
NULL_MARKER = "NULL"

FILE_FORMATS = ("json", "parquet", "pipe")


def read_csv_extract(
    folder: str, entity: str, scratch: Scratch, file_pattern: str | None = None
) -> DataFrame:
    """Recursively read an entity's CSV files under ``folder``, mapping values to columns by position.

    Reads files matching the glob ``file_pattern``, which defaults to ``<entity>.csv``. Each file must start
    with a header. Values are trimmed; blank values and the literal ``NULL`` become null.
    """
    column_names = extract_schema(entity).names
    root = Folder(scratch.spark, folder)
    pattern = file_pattern or f"{entity}.csv"
    records = _read_csv_values(root, pattern, scratch)
    _reject_hidden_files(root, listing.matches_glob(pattern), scratch)
    return records.select(
        *(F.get("values", index).alias(name) for index, name in enumerate(column_names))
    )


def read_extract(
    spark: SparkSession, folder: str, file_format: str, schema: StructType
) -> DataFrame:
    """Read a folder of ``json`` lines, ``parquet`` files or ``pipe``-delimited text.

    Pipe-delimited text has no header or quoting, and its empty values and ``NULL`` literals become null.
    Values are not trimmed.
    """
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"Unknown file format {file_format!r}; expected one of {', '.join(FILE_FORMATS)}"
        )
    reader = spark.read.schema(schema).option("recursiveFileLookup", True)
    if file_format != "pipe":
        return reader.format(file_format).load(folder)
    string_columns = [
        column.name for column in schema if column.dataType == StringType()
    ]
    df = reader.csv(folder, sep="|", quote="")
    return df.withColumns(
        {name: F.nullif(F.col(name), F.lit(NULL_MARKER)) for name in string_columns}
    )


def read_extract_records(
    folder: str, scratch: Scratch, entity_folders: bool = False
) -> DataFrame:
    """Read all extracts under a folder, in any mix of CSV, JSON lines, Parquet and pipe-delimited text.

    Files are named ``<entity>.<format>``, where the format is ``csv`` or one of ``FILE_FORMATS``. With
    ``entity_folders``, the layout is ``<entity>/<delivery>.<format>`` and ``src_filename`` holds only the delivery.
    ``src_row_number`` is the 1-based record number within a file, and ``field_values`` has one cleaned value per
    entity column. Parquet columns must be strings. A JSON line that is not an object yields an all-null record.
    """
    spark = scratch.spark
    root = Folder(scratch.spark, folder)
    file = F.col("file")
    stem = "*" if entity_folders else "{" + ",".join(EXTRACT_COLUMNS) + "}"
    entity = F.regexp_extract(
        file, r"\A([^/]*)/" if entity_folders else r"([^/.]*)\.\w+\z", 1
    )
    is_extract = entity.isin(*EXTRACT_COLUMNS)
    scanned = union_by_name(
        _scan_json(spark, root, f"{stem}.json", entity),
        _scan_parquet(spark, root, f"{stem}.parquet", entity),
        _scan_pipes(spark, root, f"{stem}.pipe"),
    )
    _reject_hidden_files(
        root,
        listing.matches_glob(stem + ".{" + ",".join(["csv", *FILE_FORMATS]) + "}")
        & is_extract,
        scratch,
    )

    records = union_by_name(
        _read_csv_values(root, f"{stem}.csv", scratch), number_lines(scanned, scratch)
    ).filter(is_extract)
    column_count = lookup_value(
        entity, {name: len(columns) for name, columns in EXTRACT_COLUMNS.items()}
    )
    padded_values = F.concat(
        "values", F.array_repeat(F.lit(None).cast("string"), column_count)
    )
    return records.select(
        entity.alias("entity"),
        (
            F.regexp_replace(file, r"\A[^/]*/|\.\w+\z", "") if entity_folders else file
        ).alias("src_filename"),
        F.col("number").alias("src_row_number"),
        F.substring_index(file, ".", -1).alias("file_format"),
        F.transform(F.slice(padded_values, 1, column_count), clean).alias(
            "field_values"
        ),
    )


def _reject_hidden_files(root: Folder, is_extract: Column, scratch: Scratch) -> None:
    if (
        hidden_files := listing.list_files(root, scratch)
        .filter(is_extract & listing.is_hidden())
        .take(10)
    ):
        raise InputError(
            f"Extracts cannot be read under names that start with _ or . : {[row.file for row in hidden_files]}"
        )


def _read_csv_values(root: Folder, pattern: str, scratch: Scratch) -> DataFrame:
    records = read_records(root, pattern, scratch)
    return records.select(
        "file",
        "number",
        _replace_null_markers(split_values(F.col("text"))).alias("values"),
    )


def _replace_null_markers(values: Column) -> Column:
    return F.transform(values, lambda value: F.when(value != NULL_MARKER, value))


def _with_values(scanned: DataFrame, values: Column) -> DataFrame:
    return scanned.select("file", "split", values.alias("values"))


def _scan_pipes(spark: SparkSession, root: Folder, pattern: str) -> DataFrame:
    lines = scan_lines(spark.read, root, pattern).filter(trim("text") != "")
    return _with_values(lines, _replace_null_markers(F.split("text", r"\|")))


def _scan_json(
    spark: SparkSession, root: Folder, pattern: str, entity: Column
) -> DataFrame:
    lines = scan_lines(spark.read, root, pattern).filter(trim("text") != "")
    parsed = lines.withColumn(
        "object", F.explode(F.array(F.from_json("text", "map<string, string>")))
    )
    column_names = F.split(
        lookup_value(
            entity,
            {name: " ".join(columns) for name, columns in EXTRACT_COLUMNS.items()},
        ),
        " ",
    )
    return _with_values(
        parsed, F.transform(column_names, lambda name: F.try_element_at("object", name))
    )


def _scan_parquet(
    spark: SparkSession, root: Folder, pattern: str, entity: Column
) -> DataFrame:
    column_names = sorted(
        {name for columns in EXTRACT_COLUMNS.values() for name in columns}
    )
    scanned = scan_files(
        spark.read.schema(", ".join(f"`{name}` string" for name in column_names)),
        root,
        pattern,
        "parquet",
    )
    entity_values = (
        F.when(entity == name, F.array(*columns))
        for name, columns in EXTRACT_COLUMNS.items()
    )
    return _with_values(scanned, F.coalesce(*entity_values))
