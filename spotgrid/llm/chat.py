"""Format conversations with any chat template, and locate each turn without knowing the template's syntax.

A template is a function from a list of turns to a string. It is applied to successive prefixes of a
conversation, and the text appended at each step is the latest turn's span. If a rendered prefix does not
start with the previous one, the template rewrites history.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lead,
    lit,
    make_valid_utf8,
    struct,
)

from spotgrid.llm.batches import map_records
from spotgrid.llm.corpus import MAX_DOC_ID
from spotgrid.plans.lookup import Lookup
from spotgrid.settings import get_shuffle_partitions

TURNS_PER_PART = 128
_PARTS_SCHEMA = """conv_id long, segment long, part long, is_whole boolean, text string, rewrites_history boolean,
    turns array<struct<role: string, start: int, end: int, text_start: int, text_end: int, loss: boolean>>"""
# Row types in a segment: a marker that another segment follows, the preceding turn, or one of the segment's turns.
_NOTICE, _CONTEXT, _OWN = range(3)


class Turn(NamedTuple):
    role: str
    text: str


Template = Callable[[Sequence[Turn]], str]


def format_conversations(
    rows: DataFrame,
    template: Template,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render ``rows`` (``conv_id``, ``turn``, ``role``, ``text``) as ``text`` with the spans of its ``turns``.

    Spans are end-exclusive code point offsets. ``start`` to ``end`` covers the full rendered turn, and
    ``text_start`` to ``text_end`` covers its text, which is in the loss mask if ``loss`` is true. If the template
    ``rewrites_history``, ``start`` and ``end`` are null, and turn texts are located in the final string.

    A conversation produces one row per ``turns_per_part`` turn numbers, so a very long one is distributed
    across tasks. Concatenate the rows in ``segment`` and ``part`` order to reassemble it. Each later part
    is rendered with the preceding turn as context, which is exact for templates that look back at most one
    turn; for others, increase ``turns_per_part``. ``is_whole`` is true if the conversation fits in one row.

    Null roles and texts are treated as empty, and null turn numbers sort last. Ties are broken by role
    and text, and duplicate rows are all rendered. Rows with a null ``conv_id`` form one conversation.
    """
    turn = coalesce(col("turn").cast("long"), lit(MAX_DOC_ID)).alias("turn")
    text_cols = [
        make_valid_utf8(coalesce(name, lit(""))).alias(name)
        for name in ("role", "text")
    ]
    turns = rows.select(col("conv_id").cast("long"), turn, *text_cols)
    # Use a struct as the join key so that null conversation ids match each other.
    turns = turns.withColumn(
        "place",
        struct("conv_id", expr(f"turn div {turns_per_part:d}").alias("segment")),
    )

    segment_rows = turns.withColumn("use", lit(_OWN)).unionByName(
        _build_segment_boundary_rows(turns), allowMissingColumns=True
    )
    segment_rows = segment_rows.select("place.*", "use", "turn", "role", "text")
    # Rendering is expensive relative to the input size, so Spark must not coalesce these partitions.
    segment_rows = segment_rows.repartition(
        get_shuffle_partitions(rows.sparkSession), "conv_id", "segment"
    )
    render = partial(_render_segments, template, frozenset(loss_roles), turns_per_part)
    return map_records(
        segment_rows.sortWithinPartitions(*segment_rows.columns), render, _PARTS_SCHEMA
    )


def _build_segment_boundary_rows(turns: DataFrame) -> DataFrame:
    """Build a continuation marker and a context row for each pair of consecutive segments.

    The marker belongs to the first segment. Its last turn is the only text copied to the second.
    """
    next_segment = lead("place").over(
        Window.partitionBy("place.conv_id").orderBy("place.segment")
    )
    segments = turns.select("place").distinct().withColumn("following", next_segment)
    next_lookup = Lookup.computed(segments.filter(col("following").isNotNull()))
    last_turn_col = F.max(struct("turn", "role", "text")).alias("last")
    last_turns = (
        next_lookup.join(turns, ["place"])
        .groupBy(col("following").alias("place"))
        .agg(last_turn_col)
    )
    context = last_turns.select("place", "last.*", lit(_CONTEXT).alias("use"))
    return context.unionByName(
        next_lookup.table.select("place", lit(_NOTICE).alias("use")),
        allowMissingColumns=True,
    )


def _render_segments(
    template: Template, loss_roles: frozenset, turns_per_part: int, rows: Iterator[dict]
) -> Iterator[dict]:
    for (conv_id, segment), segment_rows in groupby(
        rows, itemgetter("conv_id", "segment")
    ):
        context, is_whole = [], True
        for row_type, group in groupby(segment_rows, itemgetter("use")):
            for part, (turns, next_turns) in enumerate(
                pairwise(chain(_chunk_turns(group, turns_per_part), [[]]))
            ):
                is_whole = is_whole and row_type == _OWN and not next_turns
                if row_type == _OWN:
                    rendered = render_incrementally(
                        template, context, turns, loss_roles
                    )
                    yield {
                        "conv_id": conv_id,
                        "segment": segment,
                        "part": part,
                        "is_whole": is_whole,
                    } | rendered
                if row_type != _NOTICE:
                    context = turns[-1:]


def _chunk_turns(rows: Iterator[dict], chunk_size: int) -> Iterator[list[Turn]]:
    while turns := [Turn(row["role"], row["text"]) for row in islice(rows, chunk_size)]:
        yield turns


def render_incrementally(
    template: Template, context: list[Turn], turns: list[Turn], loss_roles: frozenset
) -> dict:
    """Render ``turns`` after ``context`` and return the added ``text``, turn spans and ``rewrites_history`` flag."""
    history = [*context, *turns]
    turn_indices = range(len(context), len(context) + len(turns))
    context_text = rendered = template(context) if context else ""
    ends, text_spans, rewrites_history = [len(rendered)], [], False
    for index in turn_indices:
        previous, rendered = rendered, template(history[: index + 1])
        rewrites_history = rewrites_history or not rendered.startswith(previous)
        ends.append(len(rendered))
        text_spans.append(_locate_text(template, history[: index + 1], index, rendered))

    offset = _common_prefix_length(context_text, rendered)
    spans = [(start - offset, end - offset) for start, end in pairwise(ends)]
    if rewrites_history:
        spans = [(None, None)] * len(turns)
        text_spans = [
            _locate_text(template, history, index, rendered) for index in turn_indices
        ]
    turn_records = [
        (
            turn.role,
            *span,
            max(text_start - offset, 0),
            max(text_end - offset, 0),
            turn.role in loss_roles,
        )
        for turn, span, (text_start, text_end) in zip(turns, spans, text_spans)
    ]
    return {
        "text": rendered[offset:],
        "rewrites_history": rewrites_history,
        "turns": turn_records,
    }


def _locate_text(
    template: Template, turns: list[Turn], index: int, rendered: str
) -> tuple[int, int]:
    """Find a turn's text span by diffing two probe renderings. The span is empty if the template omits the text."""
    probe_a, probe_b = (
        template([*turns[:index], Turn(turns[index].role, probe), *turns[index + 1 :]])
        for probe in "ab"
    )
    if probe_a == probe_b:
        return len(rendered), len(rendered)
    start = min(
        _common_prefix_length(probe_a, probe_b),
        _common_prefix_length(probe_a, rendered),
    )
    reversed_a, *reversed_others = (
        text[start:][::-1] for text in (probe_a, probe_b, rendered)
    )
    return start, len(rendered) - min(
        _common_prefix_length(reversed_a, text) for text in reversed_others
    )


def _common_prefix_length(left: str, right: str) -> int:
    low, high = 0, min(len(left), len(right))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (
            (middle, high)
            if left.startswith(right[low:middle], low)
            else (low, middle - 1)
        )
    return low
