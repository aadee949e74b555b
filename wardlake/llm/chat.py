"""Format conversations for training, with per-turn spans and a loss mask.

The template is treated as a black box. It is applied to successively longer prefixes of a conversation, and the text
each output appends to the previous one is that turn's span. The turn's content is located by replacing it with a
probe character and diffing the outputs. If an output does not start with the previous one, the template rewrites
history, for example by dropping earlier reasoning or moving the system prompt. The rewrite is reported, and the turns
are located by probing the final output instead.
"""

from collections.abc import Collection, Iterator, Sequence
from functools import partial
from itertools import batched, groupby, starmap
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from wardlake.llm.chat_templates import TAGGED_TEMPLATE, ChatTemplate, RenderFn, Turn
from wardlake.operators.lookup import lookup

EXAMPLE_SCHEMA = """conv_id long, part long, piece long, is_whole boolean, text string, first_rewrite int,
    turns array<struct<role: string, start: long, end: long, text_start: long, text_end: long>>,
    loss_spans array<struct<start: long, end: long>>"""

# Two private-use characters, so at least one differs from whatever the template emits next to a turn's text.
_PROBE_CHARS = chr(0xE000), chr(0xE001)
_EXAMPLES_PER_BATCH = 64
# Sentinel ``part`` for a marker row with no turn. It sorts just before part 0 and flags the conversation as split.
_LONG_CONVERSATION_MARKER = -1


class TurnSpan(NamedTuple):
    """Offsets of a turn in the rendered output, with and without its template markers."""

    start: int
    end: int
    text_start: int
    text_end: int


class Rendering(NamedTuple):
    """Rendered text and turn spans. ``first_rewrite`` is the 0-based index of the first turn to alter earlier output."""

    text: str
    spans: list[TurnSpan]
    first_rewrite: int | None


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = TAGGED_TEMPLATE,
    trained_roles: Collection[str] = ("assistant",),
    turns_per_part: int = 512,
) -> DataFrame:
    """Build one training example per conversation from ``conv_id, turn, role, text`` rows, ignoring other columns.

    Each example contains the formatted ``text``, its ``turns``, the ``loss_spans`` covering the text of
    ``trained_roles``, and ``first_rewrite``, which is null unless the template rewrote history. Spans are 0-based,
    end-exclusive code point offsets. A conversation longer than ``turns_per_part`` turns is split into parts of
    roughly that size, each a separate example, so no task has to hold the entire conversation. A part that is still
    too long, because of duplicate or clustered turn numbers, is split further into pieces. ``is_whole`` is true for
    examples that contain a complete conversation.

    Turn numbers are used only for ordering and may have gaps. A null role or text is treated as empty. Null turn
    numbers sort last. Rows with duplicate turn numbers are all kept, ordered by role and text. Rows with a null
    ``conv_id`` are grouped into one conversation.
    """
    schema = StructType.fromDDL(EXAMPLE_SCHEMA)
    normalized_df = turns.select(
        F.col("conv_id").cast("long"),
        "turn",
        *(
            F.coalesce(F.col(name), F.lit("")).cast("binary").alias(name)
            for name in Turn._fields
        ),
    )
    sort_cols = map(F.asc_nulls_last, ("conv_id", "part", "turn", *Turn._fields))
    parts_df = _with_parts(normalized_df, turns_per_part).repartition(
        "conv_id", F.greatest("part", F.lit(0))
    )
    build_examples = partial(
        _build_example_batches,
        template,
        trained_roles,
        turns_per_part,
        to_arrow_type(schema),
    )
    return parts_df.sortWithinPartitions(*sort_cols).mapInArrow(build_examples, schema)


def locate_turns(render: RenderFn, turns: Sequence[Turn]) -> Rendering:
    """Render the turns and find each one's span. Any template preamble is included in the first turn's span."""
    previous, spans = "", []
    for index in range(len(turns)):
        prefix = turns[: index + 1]
        output = render(prefix)
        if not output.startswith(previous):
            return _locate_in_final_output(render, turns, first_rewrite=index)
        spans.append(
            TurnSpan(
                len(previous),
                len(output),
                *_find_text_span(render, prefix, index, output, len(previous)),
            )
        )
        previous = output
    return Rendering(previous, spans, None)


def _with_parts(df: DataFrame, turns_per_part: int) -> DataFrame:
    """Add ``part`` by bucketing turn numbers into equal-width ranges, plus a marker row per long conversation.

    Turn numbers below ``turns_per_part`` always go to part 0, so most rows skip the join with per-conversation stats.
    """
    keyed_df = df.withColumn("conversation", F.struct("conv_id"))
    turn = F.col("turn").cast("double")
    stats_df = keyed_df.groupBy("conversation").agg(
        F.min(turn).alias("first"),
        F.max(turn).alias("last"),
        F.count(turn).alias("turns"),
        F.count("*").alias("rows"),
    )
    relative_position = F.try_divide(
        F.coalesce(turn, "last") - F.col("first"), F.col("last") - F.col("first")
    )
    part = F.zeroifnull(
        F.floor(F.round(relative_position * (F.col("turns") - 1)) / turns_per_part)
    )
    is_early = (turn < turns_per_part).eqNullSafe(True)
    later_df = lookup(
        keyed_df.where(~is_early), stats_df, ["conversation"], "inner"
    ).select(*df.columns, part.alias("part"))
    markers_df = stats_df.where(F.col("rows") > turns_per_part).select(
        "conversation.conv_id", F.lit(_LONG_CONVERSATION_MARKER).alias("part")
    )
    assigned_df = df.where(is_early).withColumn("part", F.lit(0)).unionByName(later_df)
    return assigned_df.unionByName(markers_df, allowMissingColumns=True)


def _locate_in_final_output(
    render: RenderFn, turns: Sequence[Turn], first_rewrite: int
) -> Rendering:
    """Locate turns in the final output. Spans cover only the text, as moved markers cannot be attributed to a turn."""
    output = render(turns)
    text_spans = [
        _find_text_span(render, turns, index, output, 0) for index in range(len(turns))
    ]
    return Rendering(
        output, [TurnSpan(*span, *span) for span in text_spans], first_rewrite
    )


def _find_text_span(
    render: RenderFn, turns: Sequence[Turn], index: int, output: str, offset: int
) -> tuple[int, int]:
    """Return the span of ``output`` after ``offset`` that depends on one turn's text (empty if the text was omitted)."""
    tail = output[offset:]
    probed_outputs = [
        render([*turns[:index], Turn(turns[index].role, probe), *turns[index + 1 :]])
        for probe in _PROBE_CHARS
    ]
    start = min(
        _common_prefix_length(tail, probed[offset:]) for probed in probed_outputs
    )
    suffix_length = min(
        _common_prefix_length(tail[start:][::-1], probed[offset + start :][::-1])
        for probed in probed_outputs
    )
    return offset + start, len(output) - suffix_length


def _common_prefix_length(left: str, right: str) -> int:
    """Return the common prefix length, using binary search over slices so characters are compared in C."""
    low, high = 0, min(len(left), len(right))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (
            (middle, high)
            if left[low:middle] == right[low:middle]
            else (low, middle - 1)
        )
    return low


def _split_into_pieces(
    rows: Iterator[dict], max_turns: int
) -> Iterator[tuple[tuple, Sequence[dict]]]:
    """Yield ``((conv_id, part, piece, is_whole), rows)`` for each example, with at most ``max_turns`` rows each."""
    for conv_id, conv_rows in groupby(rows, itemgetter("conv_id")):
        is_whole = True
        for part, turns in groupby(conv_rows, itemgetter("part")):
            is_whole &= part == 0
            if part != _LONG_CONVERSATION_MARKER:
                for piece_index, piece in enumerate(batched(turns, max_turns)):
                    yield (conv_id, part, piece_index, is_whole), piece


def _build_example_batches(
    template: ChatTemplate,
    trained_roles: Collection[str],
    max_turns: int,
    row_type: pa.DataType,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def build_example(key: tuple, rows: Sequence[dict]) -> tuple:
        turns = [
            Turn(*(row[name].decode(errors="replace") for name in Turn._fields))
            for row in rows
        ]
        escaped = [Turn(*map(template.escape, turn)) for turn in turns]
        text, spans, first_rewrite = locate_turns(template.render, escaped)
        loss_spans = [
            (span.text_start, span.text_end)
            for turn, span in zip(turns, spans)
            if turn.role in trained_roles
        ]
        return (
            *key,
            text,
            first_rewrite,
            [(turn.role, *span) for turn, span in zip(turns, spans)],
            loss_spans,
        )

    pieces = _split_into_pieces(
        (row for batch in batches for row in batch.to_pylist()), max_turns
    )
    for examples in batched(starmap(build_example, pieces), _EXAMPLES_PER_BATCH):
        yield pa.RecordBatch.from_struct_array(pa.array(examples, row_type))
