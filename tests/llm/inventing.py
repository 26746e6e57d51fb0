"""Made-up texts for the tests. None of it is real prose."""

import random

DOCS_SCHEMA = "doc_id bigint, text string"
SYLLABLES = "ba de ki lo mu na pe ri so tu vä zé".split()

# Names that the operators use for their own columns, and one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "key_id key_hash row node bucket size digest leads count chunk shard others position term rank ticket piece "
    "_lane _bucket kept score a.b"
).split()


def words(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices(SYLLABLES, k=draw.randint(2, 4))) for _ in range(n)]


def generate_text(seed: int, n: int) -> str:
    return " ".join(words(seed, n))


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """The text with some words replaced by new ones."""
    changed = text.split()
    for place in random.Random(seed).sample(range(len(changed)), n_edits):
        changed[place] = f"edit{seed}x{place}"
    return " ".join(changed)


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Null, empty, blank, short and very long texts; null, negative and shared ids; repeated rows."""
    return [
        (9001, None),
        (9002, None),
        (9003, ""),
        (9004, " \t\r\n\x0b\x0c "),
        (9005, "one"),
        (9006, " ONE\n"),
        (9007, "É é İ 漢字 😀\x00x \x1c\x85"),
        (9008, generate_text(9008, 60_000)),
        (9009, generate_text(9009, 40)),
        (9009, generate_text(9009, 40)),
        (9010, generate_text(9010, 40)),
        (9010, generate_text(9011, 40)),
        (9012, generate_text(9011, 40).replace(" ", "\n\t ")),
        (None, generate_text(9010, 40)),
        (None, generate_text(9013, 40)),
        (None, generate_text(9013, 40)),
        (None, None),
        (-5, generate_text(9014, 30)),
        (0, generate_text(9014, 30)),
    ]


def with_conflicting_columns(docs):
    """Add those names, and a map, which can be neither hashed nor compared."""
    return docs.selectExpr(
        "*",
        "map('a', 1) AS tags",
        *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES),
    )
