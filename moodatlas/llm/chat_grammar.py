r"""Grammar for rendered chats, with a parser and a renderer that validates its own output.

    chat    = { turn }
    turn    = start role "\n" content end "\n"
    escape  = "\u{" hexadecimal code point "}"

Roles and content may contain any characters and escape sequences, but no special tokens. Roles also
cannot contain line feeds.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

Turn = tuple[str, str]

_ESCAPE = re.compile(
    r"\\u\{(?!d[89a-f][0-9a-f]{2}\})(0|[1-9a-f][0-9a-f]{0,4}|10[0-9a-f]{4})\}"
)
_ESCAPE_ALPHABET = frozenset("\\u{}0123456789abcdef")


class ChatSyntaxError(ValueError):
    """Raised when text is not a valid sequence of turns."""


class ParsedTurn(NamedTuple):
    """A turn's role and text, with the code point offsets of its escaped text in the chat."""

    role: str
    text: str
    start: int
    end: int


def unescape(text: str) -> str:
    """Decode all escape sequences in ``text``."""
    return _ESCAPE.sub(lambda match: chr(int(match[1], 16)), text)


@dataclass(frozen=True)
class ChatTemplate:
    """The special tokens that delimit a turn, plus any others reserved by the tokenizer."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>",)

    def __post_init__(self) -> None:
        for token in self._controls:
            if not token or "\n" in token or {token[0], token[-1]} & _ESCAPE_ALPHABET:
                raise ValueError(
                    f"{token!r} could be confused with an escape or a line end"
                )

    @property
    def _controls(self) -> tuple[str, ...]:
        return (self.start, self.end, *self.reserved)

    @cached_property
    def _control(self) -> re.Pattern:
        return re.compile("|".join(map(re.escape, self._controls)))

    @cached_property
    def _conflicts(self) -> tuple[str, ...]:
        """Patterns to escape at each level, from nothing to all potential syntax characters."""
        token_start = f"(?={self._control.pattern})."
        escape_start = f"(?={_ESCAPE.pattern})."
        first_chars = re.escape("".join(token[0] for token in self._controls))
        return (
            "(?!)",
            token_start,
            f"{token_start}|{escape_start}",
            rf"[\\{first_chars}]",
        )

    def parse(self, chat: str) -> list[ParsedTurn]:
        """Parse a rendered chat into turns, raising ``ChatSyntaxError`` if it is malformed."""
        turns, position = [], 0
        while position < len(chat):
            role_start = position + len(self.start)
            role_end = chat.find("\n", role_start)
            end = chat.find(self.end, role_end + 1)
            if not chat.startswith(self.start, position) or role_end < 0 or end < 0:
                raise ChatSyntaxError(f"no whole turn at {position}")
            role = chat[role_start:role_end]
            content = chat[role_end + 1 : end]
            has_special_token = self._control.search(role) or self._control.search(
                content
            )
            if has_special_token or not chat.startswith("\n", end + len(self.end)):
                raise ChatSyntaxError(f"a control string inside the turn at {position}")
            turns.append(
                ParsedTurn(unescape(role), unescape(content), role_end + 1, end)
            )
            position = end + len(self.end) + 1
        return turns

    def render(self, turns: Sequence[Turn]) -> tuple[str, int]:
        """Render ``(role, text)`` turns, returning the chat and the number of escaped turns.

        Turns are first rendered unescaped. Until the whole chat round-trips through the parser,
        turns that fail to round-trip individually are re-rendered at the next escaping level.
        """
        rendered_turns = [self._write(turn, 0) for turn in turns]
        escaped_indices, level = set(), 0
        while not self._parses_as(chat := "".join(rendered_turns), turns):
            level += 1
            if level == len(self._conflicts):
                raise ChatSyntaxError(
                    "the template's control strings cannot be told apart"
                )
            for index, turn in enumerate(turns):
                if not self._parses_as(rendered_turns[index], [turn]):
                    rendered_turns[index] = self._write(turn, level)
                    escaped_indices.add(index)
        return chat, len(escaped_indices)

    def _parses_as(self, chat: str, turns: Sequence[Turn]) -> bool:
        try:
            return [(turn.role, turn.text) for turn in self.parse(chat)] == list(turns)
        except ChatSyntaxError:
            return False

    def _write(self, turn: Turn, level: int) -> str:
        role, text = turn
        if level:
            pattern = self._conflicts[level]
            role = _escape(role, f"\n|{pattern}")
            text = _escape(text, pattern)
        return f"{self.start}{role}\n{text}{self.end}\n"


def _escape(text: str, pattern: str) -> str:
    return re.sub(pattern, lambda match: f"\\u{{{ord(match[0]):x}}}", text)
