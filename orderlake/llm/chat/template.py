"""Chat template that escapes control tokens, so message content cannot inject turn boundaries."""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, replace

_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


@dataclass(frozen=True)
class ChatTemplate:
    """Serializes a turn as ``turn_start``, the role, ``text_start``, the text and ``turn_end``.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first character of each
    control token. The ``reserved`` tokens are escaped too, since other templates and tokenizers treat them as special.
    """

    turn_start: str = "<|turn|>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = (
        "<s>",
        "[INST]",
        "[/INST]",
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
    )

    def __post_init__(self) -> None:
        all_distinct = len(set(self.controls)) == len(self.controls)
        if not all_distinct or not all(
            re.fullmatch(r"[<\[][^<>\[\]\\]+[>\]]", token) for token in self.controls
        ):
            raise ValueError(
                "Control strings must differ, and be in <> or [] with no bracket or backslash inside."
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.text_start, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        text = replace(text, lit("\\"), lit("\\\\"))
        for token in self.controls:
            text = replace(text, lit(token), lit(f"{token[0]}\\{token[1:]}"))
        return text

    def header(self, role: Column) -> Column:
        """Return the prefix that precedes a turn's text."""
        return concat(lit(self.turn_start), self.escape(role), lit(self.text_start))

    def render(self, role: Column, text: Column) -> Column:
        return concat(self.header(role), self.escape(text), lit(self.turn_end))

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the original, unescaped role and text of each turn."""
        *turns, remainder = formatted.split(self.turn_end)
        for turn in turns:
            header, separator, text = turn.partition(self.text_start)
            if remainder or not separator or not header.startswith(self.turn_start):
                raise ValueError(f"Not written with this template: {formatted[:80]!r}")
            yield unescape(header.removeprefix(self.turn_start)), unescape(text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)
