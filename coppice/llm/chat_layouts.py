"""Normalize chat records with mixed layouts into canonical turns using schema fingerprinting.

A record's fingerprint is a hash of its nested field paths, such as ``messages[].role``. It selects a layout, which
declares the role and text paths. Supporting a new source only requires a new ``Layout`` definition.
"""

import hashlib
import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations
from typing import NamedTuple

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"


class Turn(NamedTuple):
    role: str
    text: str


@dataclass(frozen=True)
class SingleTurnSpec:
    """Extracts one fixed-role turn by joining the texts at ``paths`` with blank lines, or none if all are missing."""

    role: str
    paths: Sequence[str]

    def read(self, record) -> list[Turn]:
        texts = [text for path in self.paths for text in _texts_at(record, path)]
        return [Turn(self.role, "\n\n".join(filter(None, texts)))] if texts else []


@dataclass(frozen=True)
class TurnListSpec:
    """Extracts one turn per list item. The ``role`` and ``text`` paths are relative to the item."""

    items: str
    role: str
    text: str
    role_names: Mapping[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> list[str]:
        return [f"{self.items}.{self.role}", f"{self.items}.{self.text}"]

    def read(self, record) -> list[Turn]:
        items = _values_at(record, self.items)
        raw_turns = (
            ("".join(_texts_at(item, self.role)), "".join(_texts_at(item, self.text)))
            for item in items
        )
        return [Turn(self.role_names.get(role, role), text) for role, text in raw_turns]


@dataclass(frozen=True)
class Layout:
    """The ordered turn specs for a record format. All paths are required unless listed in ``optional``."""

    name: str
    sources: Sequence[SingleTurnSpec | TurnListSpec]
    optional: Sequence[str] = ()

    @property
    def paths(self) -> set[str]:
        return {path for source in self.sources for path in source.paths}

    def fingerprints(self) -> Iterator[str]:
        for n_absent in range(len(self.optional) + 1):
            for absent in combinations(self.optional, n_absent):
                yield fingerprint(self.paths - set(absent))


_SYSTEM_FIELD = SingleTurnSpec(SYSTEM, ["system"])
LAYOUTS = (
    Layout(
        "messages",
        [_SYSTEM_FIELD, TurnListSpec("messages[]", "role", "content")],
        ["system"],
    ),
    Layout(
        "content_blocks",
        [_SYSTEM_FIELD, TurnListSpec("messages[]", "role", "content[].text")],
        ["system"],
    ),
    Layout(
        "content_parts",
        [TurnListSpec("contents[]", "role", "parts[].text", {"model": ASSISTANT})],
    ),
    Layout(
        "speakers",
        [
            _SYSTEM_FIELD,
            TurnListSpec(
                "conversations[]", "from", "value", {"human": USER, "gpt": ASSISTANT}
            ),
        ],
        ["system"],
    ),
    Layout(
        "instruction",
        [
            _SYSTEM_FIELD,
            SingleTurnSpec(USER, ["instruction", "input"]),
            SingleTurnSpec(ASSISTANT, ["output"]),
        ],
        ["system", "input"],
    ),
    Layout(
        "completion",
        [
            _SYSTEM_FIELD,
            SingleTurnSpec(USER, ["prompt"]),
            SingleTurnSpec(ASSISTANT, ["completion"]),
        ],
        ["system"],
    ),
    Layout(
        "question",
        [SingleTurnSpec(USER, ["question"]), SingleTurnSpec(ASSISTANT, ["answer"])],
    ),
)


class LayoutReader:
    """Detects a JSON record's layout from its fingerprint. Paths not used by any layout are ignored as metadata."""

    def __init__(self, layouts: Sequence[Layout] = LAYOUTS):
        self._known_paths = {path for layout in layouts for path in layout.paths}
        self._layouts: dict[str, Layout] = {}
        for layout in layouts:
            for key in layout.fingerprints():
                if self._layouts.setdefault(key, layout) is not layout:
                    raise ValueError(
                        f"The layouts {self._layouts[key].name} and {layout.name} fit the same records"
                    )

    def read(
        self, document: str | None
    ) -> tuple[str | None, str | None, list[Turn] | None]:
        """Parse a record and return its fingerprint, layout name and turns.

        For an unknown layout, only the fingerprint is set, computed over all paths. Invalid JSON gives all ``None``.
        """
        try:
            record = json.loads(document or "")
            paths = set(field_paths(record))
        except (ValueError, RecursionError):
            return None, None, None
        key = fingerprint(paths & self._known_paths)
        if key not in self._layouts:
            return fingerprint(paths), None, None
        layout = self._layouts[key]
        return (
            key,
            layout.name,
            [turn for source in layout.sources for turn in source.read(record)],
        )


def field_paths(value, path: str = "") -> Iterator[str]:
    """Yield the path of every scalar value."""
    if isinstance(value, dict):
        for name, child in value.items():
            yield from field_paths(child, f"{path}.{name}" if path else name)
    elif isinstance(value, list):
        for item in value:
            yield from field_paths(item, f"{path}[]")
    else:
        yield path


def fingerprint(paths: Iterable[str]) -> str:
    return hashlib.blake2b(
        json.dumps(sorted(paths)).encode(), digest_size=8
    ).hexdigest()


def _values_at(record, path: str) -> list:
    values = [record]
    for segment in path.split("."):
        values = [
            value.get(segment.removesuffix("[]"))
            for value in values
            if isinstance(value, dict)
        ]
        if segment.endswith("[]"):
            values = [
                item for value in values if isinstance(value, list) for item in value
            ]
    return [value for value in values if value is not None]


def _texts_at(record, path: str) -> list[str]:
    """Return the values at a path as strings. Unpaired surrogates, valid in JSON but not in UTF-8, become ``?``."""
    texts = (
        value if isinstance(value, str) else json.dumps(value)
        for value in _values_at(record, path)
    )
    return [text.encode(errors="replace").decode() for text in texts]
