"""Render chat turns as training text with a loss mask, and parse that text back into turns."""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

from coppice.llm.chat_layouts import ASSISTANT, Turn


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``start + role + separator + text + end``.

    Roles and texts are escaped to prevent turn injection. A backslash is inserted after the first character of each
    marker or ``reserved`` string, and existing backslashes are doubled, so escaping is always reversible.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    # Special tokens used by other common templates and vocabularies.
    reserved: Sequence[str] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "<|endoftext|>",
    )

    def __post_init__(self):
        if any(len(token) < 2 or "\\" in token for token in self.control_strings):
            raise ValueError(
                "A control string needs two or more characters and no backslash"
            )

    @property
    def control_strings(self) -> list[str]:
        return [self.start, self.separator, self.end, *self.reserved]

    def escape(self, text: str) -> str:
        return self._opens_control_string.sub(r"\g<0>\\", text.replace("\\", "\\\\"))

    def unescape(self, text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def render(self, turns: Iterable[Turn]) -> tuple[str, list[tuple[int, int]]]:
        """Return the rendered text and its loss spans: the start and end code point offsets of each assistant text."""
        segments, loss_spans, offset = [], [], 0
        for role, text in turns:
            header = self.start + self.escape(role) + self.separator
            body = self.escape(text)
            if role == ASSISTANT:
                loss_spans.append(
                    (offset + len(header), offset + len(header) + len(body))
                )
            segments.append(header + body + self.end)
            offset += len(segments[-1])
        return "".join(segments), loss_spans

    def parse(self, formatted: str) -> list[Turn]:
        pairs = (
            segment.removesuffix(self.end).split(self.separator)
            for segment in formatted.split(self.start)[1:]
        )
        return [Turn(self.unescape(role), self.unescape(text)) for role, text in pairs]

    @cached_property
    def _opens_control_string(self) -> re.Pattern:
        return re.compile(
            "|".join(
                f"{re.escape(token[0])}(?={re.escape(token[1:])})"
                for token in self.control_strings
            )
        )
