"""Format conversations with a chat template that is treated as a black box.

Templates are called, never inspected. Rendering one more turn at a time and diffing the outputs
gives each turn's span and detects templates that rewrite their earlier output, which would
otherwise silently misalign the loss mask.
"""

import hashlib
from collections.abc import Collection, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    explode,
    floor,
    lit,
)
from pyspark.sql.pandas.types import from_arrow_schema

from groundstop.llm.chat_templates import Template, Turn, parse_tagged, tagged, unescape
from groundstop.llm.frames import checkpoint, with_row_index
from groundstop.operators.tuning import broadcast_if_small

REWRITES_HISTORY = "rewrites_history"
NEEDS_WHOLE_HISTORY = "needs_whole_history"
HIDES_TEXT = "hides_text"

_BATCH_CHARACTERS = 4 * 2**20
_SPAN_TYPE = pa.struct(
    {"role": pa.string(), "is_trained": pa.bool_()}
    | dict.fromkeys(("start", "text_start", "text_end", "end"), pa.int64())
)
_PARTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "text": pa.string(),
        "turns": pa.list_(_SPAN_TYPE),
        "fault": pa.string(),
    }
)
_DIGESTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


class TemplateError(Exception):
    """Raised when a template's output cannot be split into turns. The argument is the reason."""


def format_chats(
    conversations: DataFrame,
    template: Template = tagged,
    trained_roles: Collection[str] = ("assistant",),
    part_turns: int = 256,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text``, and compute each turn's span.

    Output rows have ``conv_id``, ``part``, ``is_split``, the formatted ``text`` and its ``turns``.
    Each turn has code-point spans for the whole turn and for its text, and ``is_trained`` if that
    text counts toward the loss. If the spans cannot be derived from the template, ``turns`` is
    null and ``fault`` gives the reason. Conversations longer than ``part_turns`` turns are split
    into parts, one row each. Each part is rendered separately with the previous part as history,
    and their texts concatenate to the full conversation.

    Null texts and roles become empty strings. Null turn numbers sort last, and ties are broken by
    role and text. Duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one
    conversation. Long texts are not truncated, and other columns are ignored.
    """
    if part_turns < 2 or part_turns % 2:
        raise ValueError(
            "part_turns must be even, so that every part starts with the same speaker"
        )
    filled_cols = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    rows = conversations.select(col("conv_id").cast("long"), "turn", *filled_cols)
    rows = rows.toDF("conv_id", "turn", "role", "text")
    order = [asc_nulls_last("turn"), asc("role"), asc("text")]

    counts = rows.groupBy(col("conv_id").alias("long_id")).count()
    long_ids = broadcast_if_small(
        checkpoint(counts.where(col("count") > part_turns).drop("count"))
    )
    is_long = col("conv_id").eqNullSafe(col("long_id"))
    render = partial(_render, template, frozenset(trained_roles))

    def render_parts(turns: DataFrame, is_split: bool) -> DataFrame:
        partitioned = turns.repartition("conv_id", "part")
        partitioned = partitioned.sortWithinPartitions(
            "conv_id", "part", desc("is_history"), *order
        )
        partitioned = partitioned.select(
            "conv_id", "part", "is_history", "role", "text"
        )
        parts = partitioned.mapInArrow(render, from_arrow_schema(_PARTS_SCHEMA))
        return parts.withColumn("is_split", lit(is_split))

    unsplit = rows.withColumns({"part": lit(0), "is_history": lit(False)})
    if long_ids.isEmpty():
        return render_parts(unsplit, False)
    indexed = with_row_index(
        rows.join(long_ids, is_long, "left_semi"), "conv_id", order, "position"
    )
    split = indexed.withColumn("is_history", explode(lit([False, True]))).withColumn(
        "part", floor(col("position") / part_turns) + col("is_history").cast("int")
    )
    return render_parts(unsplit.join(long_ids, is_long, "left_anti"), False).union(
        render_parts(split, True)
    )


def digest_formatted_chats(parts: DataFrame) -> DataFrame:
    """Compute checksums for validating conversations formatted with ``tagged``.

    Returns, per ``conv_id``: ``n_turns`` and ``turns_sha256`` (over newline-terminated roles and
    texts) as parsed from the formatted text; ``loss_chars`` and ``loss_sha256`` of the unescaped
    text that counts toward the loss; and ``formatted_chars``. Parts are hashed incrementally.
    """
    split = (
        parts.where("is_split")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    digests = [
        df.select("conv_id", "text", "turns").mapInArrow(
            _digest, from_arrow_schema(_DIGESTS_SCHEMA)
        )
        for df in (parts.where("NOT is_split"), split)
    ]
    return digests[0].union(digests[1])


def locate_turns(
    template: Template, history: Sequence[Turn], turns: Sequence[Turn]
) -> list[tuple[int, int, int, int]]:
    """Return each turn's ``(start, text_start, text_end, end)``, relative to the history's end.

    The text is located by rendering the turn with two different placeholders and diffing them.
    """
    context, spans = list(history), []
    before = template(context) if context else ""
    base_offset = len(before)
    for turn in turns:
        after = template([*context, turn])
        if not after.startswith(before):
            raise TemplateError(REWRITES_HISTORY)
        rendered_turn = after[len(before) :]
        probe_a, probe_b = (
            template([*context, Turn(turn.role, placeholder)])[len(before) :]
            for placeholder in "AB"
        )
        diff_indices = [
            i for i, (a, b) in enumerate(zip(probe_a, probe_b, strict=False)) if a != b
        ]
        if len(diff_indices) != 1:
            raise TemplateError(HIDES_TEXT)
        prefix = probe_a[: diff_indices[0]]
        suffix = probe_a[diff_indices[0] + 1 :]
        if not (
            rendered_turn.startswith(prefix)
            and rendered_turn[len(prefix) :].endswith(suffix)
        ):
            raise TemplateError(HIDES_TEXT)
        start = len(before) - base_offset
        end = len(after) - base_offset
        spans.append((start, start + len(prefix), end - len(suffix), end))
        context.append(turn)
        before = after
    return spans


def _render(
    template: Template, trained_roles: frozenset[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def render_continuation(history: list[Turn], turns: list[Turn]) -> str:
        return template(history + turns).removeprefix(
            template(history) if history else ""
        )

    def iter_parts() -> Iterator[tuple[int, tuple]]:
        for (conv_id, part), rows in groupby(_rows(batches), itemgetter(0, 1)):
            history, turns = [], []
            for _, _, is_history, role, text in rows:
                (history if is_history else turns).append(Turn(role, text))
            if not turns:
                continue
            text = render_continuation(history, turns)
            spans = None
            fault = None
            try:
                turn_spans = zip(
                    turns, locate_turns(template, history, turns), strict=True
                )
                if (
                    part > 1
                    and render_continuation(history[2:] or history * 2, turns) != text
                ):
                    raise TemplateError(NEEDS_WHOLE_HISTORY)
                spans = [
                    (role, role in trained_roles, *span)
                    for (role, _), span in turn_spans
                ]
            except TemplateError as error:
                fault = str(error)
            yield len(text), (conv_id, part, text, spans, fault)

    return _to_record_batches(iter_parts(), _PARTS_SCHEMA)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[tuple[int, tuple]]:
        for conv_id, parts in groupby(_rows(batches), itemgetter(0)):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for _, text, spans in parts:
                turns = parse_tagged(text)
                trained_texts = (
                    text[s["text_start"] : s["text_end"]]
                    for s in spans
                    if s["is_trained"]
                )
                loss_text = "".join(map(unescape, trained_texts))
                turns_hash.update(
                    "".join(f"{turn.role}\n{turn.text}\n" for turn in turns).encode()
                )
                loss_hash.update(loss_text.encode())
                n_turns += len(turns)
                loss_chars += len(loss_text)
                formatted_chars += len(text)
            row = (
                conv_id,
                n_turns,
                turns_hash.hexdigest(),
                loss_chars,
                loss_hash.hexdigest(),
                formatted_chars,
            )
            yield formatted_chars, row

    return _to_record_batches(iter_digests(), _DIGESTS_SCHEMA)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            columns = batch.slice(start, 256).columns
            yield from zip(*(column.to_pylist() for column in columns), strict=True)


def _to_record_batches(
    sized_rows: Iterable[tuple[int, tuple]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group ``(size in characters, row)`` pairs into Arrow record batches of bounded size."""
    rows, buffered_chars = [], 0
    for size, row in sized_rows:
        rows.append(row)
        buffered_chars += size + 64
        if buffered_chars >= _BATCH_CHARACTERS:
            yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))
            rows, buffered_chars = [], 0
    if rows:
        yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))
