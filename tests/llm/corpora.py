"""Synthetic test texts and Python reference implementations of shared operator logic."""

import random
import re
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

CONFLICTING_COLUMN_NAMES = [
    "row",
    "id",
    "rank",
    "host",
    "words",
    "lines",
    "size",
    "count",
    "_slice",
    "a.b",
]

# Synthetic texts that exercise edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c\n",
    "one",
    "  two  words ",
    "no break em\u0085next\x1cfile line",
    "\x00 nul � \U0001f600 \U0001fae8\U000e0041 漢字 é J̌ İß ΟΔΟΣ",
    "▁marks▁ ▁▁ <s> </s> <unk> <|endoftext|> <|ENDOFTEXT|>",
    "It's we'll 'd 12,345.60 a.b@c.example!!",
    "x" * 3000 + " " * 700 + "ab" * 400 + "\U0001fae8" + "=" * 333,
]


def words(text: str | None, lower: bool = True) -> list[str]:
    case_map = str.maketrans(ascii_uppercase, ascii_lowercase) if lower else {}
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(case_map))


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    """Generate text from synthetic words with a skewed, Zipf-like frequency distribution."""
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(num_words))


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Replace up to ``num_edits`` randomly chosen words with new ones."""
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), min(num_edits, len(tokens))):
        tokens[index] = f"new{rng.randrange(10**9)}"
    return " ".join(tokens)


def smallest_reachable(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def assert_extra_columns_preserved(rows: Iterable) -> None:
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMN_NAMES)
