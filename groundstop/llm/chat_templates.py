"""Chat templates. A template is any function that renders a list of turns as a string."""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple


class Turn(NamedTuple):
    role: str
    text: str


Template = Callable[[Sequence[Turn]], str]

_TAGGED_TURN = re.compile(r"<turn ([^<>]*)>([^<>]*)</turn>\n")


def tagged(turns: Sequence[Turn]) -> str:
    """Render each turn as a ``<turn role>text</turn>`` line, escaped to prevent tag injection."""
    return "".join(
        f"<turn {escape(role)}>{escape(text)}</turn>\n" for role, text in turns
    )


def parse_tagged(formatted: str) -> list[Turn]:
    """Parse the output of ``tagged`` back into turns. Raises ``ValueError`` on malformed input."""
    turns, pos = [], 0
    while match := _TAGGED_TURN.match(formatted, pos):
        turns.append(Turn(*map(unescape, match.groups())))
        pos = match.end()
    if pos < len(formatted):
        raise ValueError(f"no turn starts at character {pos}")
    return turns


def escape(text: str) -> str:
    return text.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")


def unescape(text: str) -> str:
    return text.replace("&gt;", ">").replace("&lt;", "<").replace("&amp;", "&")
