"""Locate turns in the output of a black-box chat template.

The conversation is rendered incrementally, and each new turn is the difference between consecutive outputs.
Rendering that turn with two different probe strings then separates its markup from its text, regardless of how
the template transforms the text. If a new turn changes any output before the end of the previous turn's text,
the template rewrites history, and offsets computed from a prefix are not valid for the full conversation.
"""

from collections.abc import Sequence
from typing import NamedTuple

from txrisk.llm.chat.template import Template, Turn

_PROBE_TEXTS = ("a", "b")


class TurnSpan(NamedTuple):
    """Code point offsets of a turn, with and without its markup. End offsets are exclusive."""

    role: str
    start: int
    end: int
    text_start: int
    text_end: int


class Rendering(NamedTuple):
    """A rendered conversation and its turn spans.

    ``rewritten_at`` is the zero-based index of the first turn that changed the output of earlier turns, or None.
    """

    formatted: str
    spans: list[TurnSpan]
    rewritten_at: int | None


def locate_turns(turns: Sequence[Turn], template: Template) -> Rendering:
    """Render a conversation and locate its turns. An end marker appended to every output is not treated as a rewrite."""
    previous, spans = "", []
    for turn_index, turn in enumerate(turns):
        prefix = turns[: turn_index + 1]
        current = template(prefix)
        common_length = _common_prefix_length(previous, current)
        text_start, text_end = _find_text_span(
            prefix, turn_index, current, template
        ) or (len(current), len(current))
        start = min(common_length, text_start)
        if spans:
            if start < spans[-1].text_end:
                return _locate_turns_by_probing(turns, template, turn_index)
            spans[-1] = spans[-1]._replace(end=start)
        spans.append(TurnSpan(turn.role, start, len(current), text_start, text_end))
        previous = current
    return Rendering(previous, spans, None)


def _locate_turns_by_probing(
    turns: Sequence[Turn], template: Template, rewritten_at: int
) -> Rendering:
    """Probe each turn in the final output. Spans exclude markup, and text dropped by the template gets an empty span."""
    formatted, spans = template(turns), []
    for turn_index, turn in enumerate(turns):
        position = spans[-1].end if spans else 0
        start, end = _find_text_span(turns, turn_index, formatted, template) or (
            position,
            position,
        )
        spans.append(TurnSpan(turn.role, start, end, start, end))
    return Rendering(formatted, spans, rewritten_at)


def _find_text_span(
    turns: Sequence[Turn], turn_index: int, formatted: str, template: Template
) -> tuple[int, int] | None:
    """Return the span of ``formatted`` that depends on the given turn's text, or None if there is no such span."""
    probes = (Turn(turns[turn_index].role, text) for text in _PROBE_TEXTS)
    output_a, output_b = (
        template([*turns[:turn_index], probe, *turns[turn_index + 1 :]])
        for probe in probes
    )
    if output_a == output_b:
        return None
    start = _common_prefix_length(
        output_a[: _common_prefix_length(output_a, output_b)], formatted
    )
    reversed_a, reversed_b, reversed_formatted = (
        text[start:][::-1] for text in (output_a, output_b, formatted)
    )
    return start, len(formatted) - _common_prefix_length(
        reversed_a[: _common_prefix_length(reversed_a, reversed_b)], reversed_formatted
    )


def _common_prefix_length(left: str, right: str) -> int:
    """Return the length of the longest common prefix, using binary search with substring comparisons."""
    if right.startswith(left):
        return len(left)
    low, high = 0, min(len(left), len(right))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (
            (middle, high)
            if right.startswith(left[low:middle], low)
            else (low, middle - 1)
        )
    return low
