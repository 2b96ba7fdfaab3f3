"""The default chat template, which wraps turns in tags and can be parsed back losslessly."""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple


class Turn(NamedTuple):
    role: str
    text: str


# A chat template is any function that renders a conversation's turns as a string.
Template = Callable[[Sequence[Turn]], str]

_TAGGED_TURN = re.compile(r"<turn>([^<\n]*)\n([^<]*)</turn>\n")


def render_tagged(turns: Sequence[Turn]) -> str:
    """Render each turn as ``<turn>role``, a newline, its text and ``</turn>``. Escaping prevents tag injection."""
    roles = (escape(turn.role).replace("\n", "&#10;") for turn in turns)
    return "".join(
        f"<turn>{role}\n{escape(turn.text)}</turn>\n"
        for role, turn in zip(roles, turns)
    )


def parse_tagged(formatted: str) -> list[Turn]:
    """Parse the output of ``render_tagged`` back into the original turns."""
    return [
        Turn(unescape(role), unescape(text))
        for role, text in _TAGGED_TURN.findall(formatted)
    ]


def escape(text: str) -> str:
    return text.replace("&", "&amp;").replace("<", "&lt;")


def unescape(text: str) -> str:
    return text.replace("&#10;", "\n").replace("&lt;", "<").replace("&amp;", "&")
