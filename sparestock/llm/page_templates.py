"""Match a page against its layout template and extract the article text from the slots."""

import json
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

from sparestock.llm.html_tokens import (
    BOILERPLATE_ELEMENTS,
    HEADINGS,
    PROSE_ELEMENTS,
    Element,
    Token,
)

# Minimum tag count for a repeated class to be a record (e.g. a comment) rather than a paragraph.
RECORD_TAGS = 4

# Weight divisors for text in a record, and for text outside the article element if there is one.
RECORD_DISCOUNT, OUTSIDE_DISCOUNT = 4, 10

# Weight divisor for text marked as boilerplate. Its slot can still be selected as the article.
BOILERPLATE_DISCOUNT = 10

# Markers that only a template can override. Forms and CSS class keywords are excluded because
# they also appear on whole-page wrappers.
STRONG_BOILERPLATE_MARKERS = BOILERPLATE_ELEMENTS - {"form"}


class TokenClass(NamedTuple):
    """Tokens with the same occurrence vector. ``times`` is the count per page, 0 if it varies."""

    vector: int
    times: int
    tags: list[int]
    texts: list[int]


class TemplatePosition(NamedTuple):
    """The template slot that contains a token, and whether the token is inside a record."""

    slot: str = ""
    in_record: bool = False


@dataclass(slots=True)
class _Occurrence:
    """An open occurrence of a token class on a page, with the index of its next expected tag."""

    number: int
    expected: int = 0
    around: TemplatePosition = TemplatePosition()
    place: TemplatePosition = TemplatePosition()


class Template:
    """The equivalence classes of a layout, each with its tags in their usual order."""

    def __init__(self, classes: list[TokenClass]):
        self.classes = classes
        self._columns = {
            class_id
            for class_id, token_class in enumerate(classes)
            if token_class.times > 1
        }
        self._members = {
            role: (class_id, tag_idx)
            for class_id, token_class in enumerate(classes)
            for tag_idx, role in enumerate(token_class.tags)
        }

    @staticmethod
    @lru_cache(maxsize=256)
    def parse(template_json: str | None) -> "Template":
        """Parse a template from a JSON list of classes. Null input gives an empty template."""
        return Template(
            [TokenClass(**fields) for fields in json.loads(template_json or "[]")]
        )

    def match(self, roles: Sequence[int]) -> tuple[list[TemplatePosition], set[int]]:
        """Return each token's position among the page's valid classes, and their static text roles.

        A class is valid if its tags always appear in order and entirely within one slot of any
        enclosing class. Elements repeated a fixed number of times, such as three columns, count
        as distinct parts of the enclosing class and may contain its tags.
        """
        invalid_ids: set[int] = set()
        while True:
            positions, mismatched_ids = self._nest(roles, invalid_ids)
            if not mismatched_ids:
                valid_classes = (
                    token_class
                    for i, token_class in enumerate(self.classes)
                    if i not in invalid_ids
                )
                return positions, {
                    role for token_class in valid_classes for role in token_class.texts
                }
            invalid_ids |= mismatched_ids

    def _nest(
        self, roles: Sequence[int], invalid_ids: set[int]
    ) -> tuple[list[TemplatePosition], set[int]]:
        stack = [_Occurrence(-1)]
        open_classes = {}
        occurrence_counts = defaultdict(int)
        positions, mismatched_ids = [], set()
        for role in roles:
            class_id, tag_idx = self._members.get(role, (None, 0))
            if class_id is not None and class_id not in invalid_ids:
                if class_id not in open_classes:
                    stack.append(
                        open_classes.setdefault(
                            class_id, _Occurrence(class_id, 0, stack[-1].place)
                        )
                    )
                    occurrence_counts[class_id] += 1
                token_class = self.classes[class_id]
                current = open_classes[class_id]
                if tag_idx != current.expected:
                    mismatched_ids.add(class_id)
                current.expected = tag_idx + 1
                is_last_tag = current.expected == len(token_class.tags)
                while stack[-1] is not current and (
                    is_last_tag or stack[-1].number not in self._columns
                ):
                    mismatched_ids.add(open_classes.pop(stack.pop().number).number)
                stack[-1].place = _resolve_position(
                    token_class, occurrence_counts[class_id], tag_idx, current.around
                )
                if is_last_tag:
                    del open_classes[stack.pop().number]
            positions.append(stack[-1].place)
        return positions, mismatched_ids.union(open_classes)


def _resolve_position(
    token_class: TokenClass, occurrence: int, tag_idx: int, enclosing: TemplatePosition
) -> TemplatePosition:
    """Return a dedicated slot for a fixed-count class, or the enclosing slot if the count varies."""
    if token_class.times:
        return TemplatePosition(
            f"{token_class.tags[tag_idx]}/{occurrence}", enclosing.in_record
        )
    return (
        TemplatePosition(enclosing.slot, True)
        if len(token_class.tags) >= RECORD_TAGS
        else enclosing
    )


def text_weights(tokens: list[Token]) -> list[int]:
    """Score each token as article content by its non-link character count. Tags score -1."""
    headline_container = _find_headline_container(tokens)
    content_elements = {token.element for token in non_boilerplate_blocks(tokens)}
    has_article = any(element.article for element in content_elements)

    def compute_weight(token: Token) -> int:
        element = token.element
        chars = len(token.text) - token.link_chars
        if element not in content_elements:
            # Comments must never outweigh an article element that contains the headline.
            chars = (
                0
                if headline_container and headline_container.article
                else chars // BOILERPLATE_DISCOUNT
            )
        return chars // (OUTSIDE_DISCOUNT if has_article and not element.article else 1)

    return [compute_weight(token) if token.text else -1 for token in tokens]


def non_boilerplate_blocks(tokens: list[Token]) -> list[Token]:
    """Return non-boilerplate text tokens, ignoring markers that enclose the headline container."""
    headline_container = _find_headline_container(tokens)
    return [
        token
        for token in tokens
        if token.text and not _is_boilerplate(token.element, headline_container)
    ]


def _find_headline_container(tokens: list[Token]) -> Element | None:
    """Return the article or container with a headline and the fewest boilerplate markers."""
    headlines = (
        token.element for token in tokens if token.text and token.element.name == "h1"
    )
    containers = (
        headline.article or _find_container(headline) for headline in headlines
    )
    containers = (
        container
        for container in containers
        if not container.furniture & STRONG_BOILERPLATE_MARKERS
    )
    return min(containers, key=lambda container: len(container.furniture), default=None)


def _is_boilerplate(element: Element, body: Element | None) -> bool:
    """Return whether the element has a boilerplate marker that does not also enclose the body."""
    marker = element.marker
    if marker is None or (
        body and marker.start <= body.start and body.end <= marker.end
    ):
        return False
    body_markers = body.furniture - {"header"} if body else frozenset()
    is_headline = element.article and element.name in HEADINGS
    return not (is_headline and element.furniture - body_markers == {"header"})


def slot_weights(template: Template, roles: list[int], weights: list[int]) -> Counter:
    """Sum a page's text weights per template slot."""
    positions, static_roles = template.match(roles)
    totals = Counter()
    for role, weight, position in zip(roles, weights, positions):
        if weight > 0 and role not in static_roles:
            totals[position.slot] += weight * (
                1 if position.in_record else RECORD_DISCOUNT
            )
    return totals


def extract_article_text(
    tokens: list[Token], template: Template, main_slot: str | None
) -> str:
    """Extract the headline and the text of the main slot's container, excluding template text.

    If the page lacks that slot, fall back to the container with the most text. Boilerplate markers
    filter out blocks inside the container, but never the container itself.
    """
    positions, static_roles = template.match([token.role for token in tokens])
    opening_token = next(
        (t for t, position in zip(tokens, positions) if position.slot == main_slot),
        None,
    )
    body = (
        _find_container(opening_token.element)
        if opening_token and main_slot
        else _find_main_container(tokens)
    )
    if body is None:
        return ""
    scope = body.article or body
    # Keep the byline out of the article even if a long headline gets its header chosen as the body.
    content_root = scope if "header" in body.furniture - scope.furniture else body

    def is_article_block(token: Token, position: TemplatePosition) -> bool:
        element = token.element
        if _is_boilerplate(element, content_root):
            return False
        if (
            not body.article
            and element.name != "p"
            and 2 * token.link_chars > len(token.text)
        ):
            return element.name == "h1"
        if (
            not opening_token
            or position.slot == main_slot
            or _find_container(element) is body
        ):
            return True
        return not position.in_record and (
            element.name in PROSE_ELEMENTS or body.article is not None
        )

    candidates = zip(
        tokens[scope.start : scope.end], positions[scope.start : scope.end]
    )
    blocks = [
        token
        for token, position in candidates
        if token.text and is_article_block(token, position)
    ]
    content_blocks = [block for block in blocks if block.role not in static_roles]
    headlines = [block for block in blocks if block.element.name == "h1"]
    # If all of a host's pages contain the same article, do not treat it as template text.
    if (
        body.article
        and headlines
        and all(block.role in static_roles for block in headlines)
    ):
        content_blocks = blocks
    if not headlines:
        prior_headlines = (
            t for t in tokens[: scope.start] if t.text and t.element.name == "h1"
        )
        prior_headlines = (
            token
            for token in prior_headlines
            if not _is_boilerplate(token.element, content_root)
        )
        content_blocks = [
            token for token in prior_headlines if token.role not in static_roles
        ][-1:] + content_blocks
    return "\n".join(block.text for block in content_blocks)


def _find_container(element: Element) -> Element:
    while element.name in PROSE_ELEMENTS:
        element = element.parent
    return element


def _find_main_container(tokens: list[Token]) -> Element | None:
    """Return the container with the most text, or its parent if it has siblings with the same path.

    Bare ``div`` and ``td`` elements can share a path by coincidence, so they only count as sibling
    sections when they act as single paragraphs inside another container. Text marked as
    boilerplate is considered only if the page has no other text.
    """
    eligible = {token.element for token in non_boilerplate_blocks(tokens)}
    eligible = eligible or {
        t.element
        for t in tokens
        if not t.element.furniture & STRONG_BOILERPLATE_MARKERS
    }
    totals = Counter()
    for token, weight in zip(tokens, text_weights(tokens)):
        if token.text and token.element in eligible:
            totals[_find_container(token.element)] += weight
    best = max(totals, key=totals.get, default=None)
    if best is None or best.name == "article":
        return best
    if best.label in ("div", "td"):
        is_paragraph = all(
            token.element is best for token in tokens[best.start : best.end]
        )
        if not is_paragraph or best.parent.name in ("", "body", "html", "tr"):
            return best
    siblings = [
        other
        for other in totals
        if other.parent is best.parent and other.path == best.path
    ]
    return best.parent if len(siblings) > 1 else best
