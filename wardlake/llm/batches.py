"""Helpers for applying vectorized functions to documents in size-limited Arrow batches."""

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from wardlake.llm.frames import text_or_empty, with_struct_fields
from wardlake.llm.words import SPLIT_BYTES, slice_by_text_bytes


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty. Using binary keeps malformed text from failing a batch."""
    return text_or_empty().cast("binary").alias("text")


def annotate(
    docs: DataFrame,
    batch_fn: Callable[..., Iterable[tuple]],
    schema_ddl: str,
    *extra_cols: Column,
    portion_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Add the columns declared in ``schema_ddl`` using an Arrow UDF, overwriting any with the same names.

    ``batch_fn`` takes a list of whole texts totaling about ``portion_bytes``, plus one list per column in
    ``extra_cols``. It returns one tuple per text. Other columns never leave the JVM.
    """
    result_type = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(result_type)

    def annotate_batch(rows: pa.Array) -> pa.Array:
        batches = slice_by_text_bytes(
            pa.RecordBatch.from_struct_array(rows), portion_bytes
        )
        return pa.array(
            [row for batch in batches for row in batch_fn(*batch.to_pydict().values())],
            arrow_type,
        )

    # Mark the UDF as nondeterministic so that filtering on its output does not make Spark evaluate it twice.
    annotate_udf = F.arrow_udf(annotate_batch, result_type).asNondeterministic()
    return with_struct_fields(docs, annotate_udf(F.struct(text_bytes(), *extra_cols)))
