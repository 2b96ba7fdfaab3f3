"""Convert a table of chat turns into training examples with loss masks, and audit them by round-trip parsing."""

import hashlib
from collections.abc import Collection, Iterator
from itertools import groupby, islice
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, floor

from txrisk.llm.chat.spans import locate_turns
from txrisk.llm.chat.template import (
    Template,
    Turn,
    parse_tagged,
    render_tagged,
    unescape,
)
from txrisk.llm.rows import quoted_col, map_rows, text_or_empty

_EXAMPLE_FIELDS = """
    first_turn bigint, part bigint, formatted string,
    spans array<struct<role: string, start: int, end: int, text_start: int, text_end: int>>,
    loss_spans array<struct<start: int, end: int>>, rewritten_at int
"""
_AUDIT_FIELDS = """
    n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint,
    rewrites_history boolean
"""


def format_conversations(
    turns: DataFrame,
    template: Template = render_tagged,
    *,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    loss_roles: Collection[str] = ("assistant",),
    turns_per_example: int = 256,
) -> DataFrame:
    """Render conversations as examples (conv_id, first_turn, part, formatted, spans, loss_spans, rewritten_at).

    ``spans`` holds each turn's offsets in ``formatted``, and ``loss_spans`` holds the text offsets for
    ``loss_roles``. ``rewritten_at`` is the index, within the example, of the first turn that made the template
    change earlier output, or null if there is none. Spans are valid in both cases.

    Rendering every prefix is quadratic, so each range of ``turns_per_example`` turn numbers becomes a separate
    example, which also distributes very long conversations across tasks. Order by (first_turn, part), nulls last,
    to reassemble a conversation. No turns are dropped and no text is truncated.

    Every row is a turn, including duplicates. Null turn numbers sort last, and ties are broken by role and text.
    Null roles and texts become empty strings, and rows with a null id form one conversation. Other columns are
    ignored. Empty input produces no examples.
    """
    turn = quoted_col(turn_col).cast("bigint")
    normalized_df = turns.select(
        quoted_col(id_col).alias("conv_id"),
        floor(turn / turns_per_example).alias("stretch"),
        turn.alias("turn"),
        text_or_empty(role_col).alias("role"),
        text_or_empty(text_col).alias("text"),
    )

    def format_partition(sorted_rows: Iterator[tuple]) -> Iterator[tuple]:
        for (conv_id, _), group in groupby(sorted_rows, itemgetter(0, 1)):
            for part, chunk in enumerate(
                iter(lambda: list(islice(group, turns_per_example)), [])
            ):
                formatted, spans, rewritten_at = locate_turns(
                    [Turn(*row[3:]) for row in chunk], template
                )
                loss_spans = [
                    (span.text_start, span.text_end)
                    for span in spans
                    if span.role in loss_roles
                ]
                yield conv_id, chunk[0][
                    2
                ], part, formatted, spans, loss_spans, rewritten_at

    sort_cols = ("conv_id", asc_nulls_last("turn"), "role", "text")
    sorted_df = normalized_df.repartition("conv_id", "stretch").sortWithinPartitions(
        *sort_cols
    )
    return map_rows(
        sorted_df,
        format_partition,
        _schema_with_conv_id(normalized_df, _EXAMPLE_FIELDS),
    )


def audit_examples(examples: DataFrame) -> DataFrame:
    """Parse examples rendered with the default template and hash each conversation for comparison with its source.

    ``turns_sha256`` hashes the role and text of each parsed turn, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text in the loss spans. Hashes are updated incrementally, one example at a
    time, in conversation order.
    """

    def audit_partition(sorted_rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, conv_examples in groupby(sorted_rows, itemgetter(0)):
            yield conv_id, *_audit_conversation(conv_examples)

    sorted_df = examples.repartition("conv_id").sortWithinPartitions(
        "conv_id", asc_nulls_last("first_turn"), "part"
    )
    sorted_df = sorted_df.select("conv_id", "formatted", "loss_spans", "rewritten_at")
    return map_rows(
        sorted_df, audit_partition, _schema_with_conv_id(examples, _AUDIT_FIELDS)
    )


def _audit_conversation(examples: Iterator[tuple]) -> tuple:
    turns_digest = hashlib.sha256()
    loss_digest = hashlib.sha256()
    n_turns = 0
    loss_chars = 0
    formatted_chars = 0
    rewrites_history = False
    for _, formatted, loss_spans, rewritten_at in examples:
        turns = parse_tagged(formatted)
        loss_text = "".join(
            unescape(formatted[span["start"] : span["end"]]) for span in loss_spans
        )
        turns_digest.update(
            "".join(f"{role}\n{text}\n" for role, text in turns).encode()
        )
        loss_digest.update(loss_text.encode())
        n_turns += len(turns)
        loss_chars += len(loss_text)
        formatted_chars += len(formatted)
        rewrites_history |= rewritten_at is not None
    return (
        n_turns,
        turns_digest.hexdigest(),
        loss_chars,
        loss_digest.hexdigest(),
        formatted_chars,
        rewrites_history,
    )


def _schema_with_conv_id(df: DataFrame, fields: str) -> str:
    return f"conv_id {dict(df.dtypes)['conv_id']}, {fields}"
