"""Fingerprints for grouping pages by layout and detecting duplicate articles."""

import math
import re
from collections import Counter, defaultdict

from xxhash import xxh3_64_intdigest

from sparestock.llm.html_tokens import HEADINGS, PROSE_ELEMENTS, Element, Token
from sparestock.llm.page_templates import non_boilerplate_blocks

# DOM depth limits for layout fingerprints, from 0 (identical for all pages) to unlimited.
DEPTHS = (0, 1, 2, 4, 8, math.inf)
TITLE = re.compile(r"<title[^<>]*+>([^<]*+)", re.IGNORECASE)

Frame = list[tuple[int, int, str, int]]


def layouts(frame: Frame) -> list[int]:
    """Return the page's layout fingerprint at each of the ``DEPTHS``."""
    return [
        digest(depth, [entry for entry in frame if entry[0] <= depth])
        for depth in DEPTHS
    ]


def outline(tokens: list[Token], frame: Frame) -> int:
    """Hash the page's layout and tag roles. Pages with equal hashes share token classes."""
    return digest(frame, sorted({token.role for token in tokens if not token.text}))


def story(html: str | None, tokens: list[Token]) -> int:
    """Fingerprint an article by title, headings and longest paragraph, falling back to all text."""
    title = TITLE.search(html or "")
    main_element = _find_main_text_element(tokens)
    text_tokens = [token for token in tokens if token.text]
    key_parts = [
        t.text
        for t in text_tokens
        if t.element.name in (("h1",) if title else HEADINGS)
    ]
    paragraphs = (
        t.text
        for t in text_tokens
        if t.element.name == "p" and t.element.parent is main_element
    )
    key_parts += [max(paragraphs, key=len, default=""), title[1] if title else ""]
    return digest(
        key_parts
        if any(key_parts)
        else [token.role for token in non_boilerplate_blocks(tokens) or text_tokens]
    )


def content(tokens: list[Token]) -> int:
    """Hash the page's text, ignoring blocks marked as boilerplate, such as rotating adverts."""
    return digest([token.role for token in non_boilerplate_blocks(tokens)])


def digest(*values: object) -> int:
    """Hash the ``repr`` of the values to an integer that fits a signed 64-bit column."""
    return xxh3_64_intdigest(repr(values).encode()) >> 1


def _find_main_text_element(tokens: list[Token]) -> Element | None:
    """Return the element with the most paragraphs as direct children."""
    counts = Counter(
        t.element.parent for t in tokens if t.text and t.element.name == "p"
    )
    return max(counts, key=counts.get, default=None)


def extract_frame(tokens: list[Token]) -> Frame:
    """Return the page structure as (depth, parent path, kind, parent occurrence) entries.

    Each kind of container, headline and prose is listed with the occurrence of its parent path
    where it first appears. Author-controlled details are ignored: repeat counts, the tags used
    for prose, and containers embedded in the body text, such as tables.
    """
    main_element = _find_main_text_element(tokens)
    in_text = False
    depths = {}
    path_counts = defaultdict(int)
    first_occurrences = {}
    position = 0
    while position < len(tokens):
        element = tokens[position].element
        if element.start == position and element.name not in ("", "html", "body"):
            parent = element.parent
            is_prose = element.name in PROSE_ELEMENTS
            depth = depths[element] = depths.get(parent, 0) + 1
            in_text = in_text or (is_prose and parent is main_element)
            is_embedded = in_text and parent is main_element and not is_prose
            if not is_embedded:
                kind = (
                    ("h1" if element.name == "h1" else "p")
                    if is_prose
                    else element.label
                )
                first_occurrences.setdefault(
                    (depth, parent.path, kind), path_counts[parent.path]
                )
                path_counts[element.path] += 1
            if is_prose or is_embedded:
                position = element.end
        position += 1
    return [(*key, occurrence) for key, occurrence in first_occurrences.items()]
