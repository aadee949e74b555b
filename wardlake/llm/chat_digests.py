"""Parse formatted conversations and compute digests of their turns and of the text in their loss spans.

Matching digests computed from the raw turns verify that formatting is lossless and the loss mask is correctly aligned.
"""

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from wardlake.llm.chat_templates import parse_tagged, unescape

DIGEST_SCHEMA = (
    StructType()
    .add("conv_id", "long")
    .add("n_turns", "long")
    .add("turns_sha256", "string")
    .add("loss_chars", "long")
    .add("loss_sha256", "string")
    .add("formatted_chars", "long")
    .add("rewrites_history", "boolean")
)

_CONVERSATIONS_PER_BATCH = 1000


def digest_conversations(examples: DataFrame) -> DataFrame:
    """Return one ``DIGEST_SCHEMA`` row per conversation, given examples formatted with ``TAGGED_TEMPLATE``.

    Long conversations are hashed incrementally, one part at a time, so they are never fully loaded into memory.
    """
    sorted_df = (
        digest_whole_conversations(examples)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part", "piece")
    )
    return sorted_df.mapInArrow(_digest_parts, DIGEST_SCHEMA)


def digest_whole_conversations(examples: DataFrame) -> DataFrame:
    """Compute ``digests`` for unsplit conversations. Only split conversations keep their text, in ``pending``."""

    def digest_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [example and _compute_digests([example]) for example in batch.to_pylist()],
            to_arrow_type(DIGEST_SCHEMA),
        )

    content = F.struct("conv_id", "text", "loss_spans", "first_rewrite")
    is_whole = F.col("is_whole")
    digests = F.arrow_udf(digest_batch, DIGEST_SCHEMA)(F.when(is_whole, content))
    pending = F.when(~is_whole, content)
    return examples.select(
        "conv_id", "part", "piece", digests.alias("digests"), pending.alias("pending")
    )


def _digest_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def get_or_compute_digests(rows: Iterator[dict]) -> dict:
        first = next(rows)
        return first["digests"] or _compute_digests(
            row["pending"] for row in chain([first], rows)
        )

    conversations = groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("conv_id")
    )
    for digests in batched(
        (get_or_compute_digests(rows) for _, rows in conversations),
        _CONVERSATIONS_PER_BATCH,
    ):
        yield pa.RecordBatch.from_struct_array(
            pa.array(digests, to_arrow_type(DIGEST_SCHEMA))
        )


def _compute_digests(parts: Iterable[dict]) -> dict:
    conv_id = None
    turns_hash = sha256()
    loss_hash = sha256()
    n_turns = 0
    loss_chars = 0
    total_chars = 0
    has_rewrite = False
    for part in parts:
        conv_id, text = part["conv_id"], part["text"]
        turns = parse_tagged(text)
        loss_text = "".join(
            unescape(text[span["start"] : span["end"]]) for span in part["loss_spans"]
        )
        turns_hash.update(
            "".join(f"{turn.role}\n{turn.text}\n" for turn in turns).encode()
        )
        loss_hash.update(loss_text.encode())
        n_turns = n_turns + len(turns)
        loss_chars = loss_chars + len(loss_text)
        total_chars = total_chars + len(text)
        has_rewrite |= part["first_rewrite"] is not None
    values = (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        total_chars,
        has_rewrite,
    )
    return dict(zip(DIGEST_SCHEMA.names, values))
