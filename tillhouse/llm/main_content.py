"""Main content extraction: select the wrapper slots that contain a page's article."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace

from tillhouse.llm.html_tokens import ARTICLE, FURNITURE, HEADER, HEADINGS, MAIN
from tillhouse.llm.wrappers import TEXT, Term, align, checksum

_PROSE_TAGS = HEADINGS | {"p", "pre", "blockquote"}
_CONTAINER_TAGS = frozenset({"div", "form", "section"})
_MENU_LINK_DENSITY = 0.5
# Fraction of a page's variable text an article element, or other subtree, needs to be main content.
_ARTICLE_SHARE = 0.25
_DOMINANT_SHARE = 0.7
# Minimum number of pages that must have the same text before it is treated as template text.
_MIN_TEMPLATE_PAGES = 2
_MIN_TEMPLATE_PAGES_IN_CONTENT = 5
# That count must also exceed this fraction of the pages whose body is in the same slot.
_TEMPLATE_SHARE = 0.5


@dataclass(frozen=True, slots=True)
class _Slot:
    """The text blocks at one DOM position, their ancestors and the matching wrapper term."""

    path: tuple[Term, ...]
    blocks: list[tuple[int, str]]
    evidence: Term

    def within(self, role: str) -> bool:
        return any(element.role == role for element in self.path)

    @property
    def tag(self) -> str:
        return self.path[-1].tag if self.path else ""

    @property
    def articles(self) -> list[Term]:
        return [element for element in self.path if element.tag == "article"]

    @property
    def start(self) -> int:
        return min(self.blocks)[0]

    @property
    def is_menu(self) -> bool:
        is_link_dense = (
            self.evidence.link_chars > _MENU_LINK_DENSITY * self.evidence.chars
        )
        return is_link_dense and self.tag not in _PROSE_TAGS

    @property
    def is_changing_body(self) -> bool:
        is_variable = self.evidence.varies or self.evidence.pages < _MIN_TEMPLATE_PAGES
        return is_variable and self.tag not in HEADINGS

    @property
    def usual_chars(self) -> float:
        return self.evidence.chars / self.evidence.pages


def extract_main_blocks(page: Term, wrapper: Term) -> list[str]:
    """Return a page's article blocks in document order, using its site wrapper's statistics.

    Boilerplate is removed based on markup. The wrapper is used to filter out link lists and static
    text, and to locate the bulk of the variable text. Subtrees missing from the wrapper fall back
    to the page's own statistics.
    """
    slots = [slot for slot in _iter_slots(page, wrapper) if not slot.is_menu]
    headings = [slot for slot in slots if slot.tag in ("h1", "h2")]
    containers = _find_article_containers(slots)
    slots = _remove_boilerplate(slots, containers)
    slots = [slot for slot in slots if slot.within(MAIN)] or slots
    article_slots = [slot for slot in slots if slot.within(ARTICLE)]
    if any(slot.tag == "h1" for slot in article_slots):
        selected = _remove_template_text(_remove_teasers(article_slots))
    else:
        variable_slots = _remove_template_text(slots)
        use_article = _expected_text_length(
            article_slots
        ) >= _ARTICLE_SHARE * _expected_text_length(variable_slots)
        body = (
            _remove_template_text(article_slots)
            if use_article
            else _select_dominant_subtree(variable_slots)
        )
        selected = body + _find_preceding_headline(body, headings, containers)
    return [
        text for _, text in sorted(block for slot in selected for block in slot.blocks)
    ]


def _iter_slots(
    page: Term, wrapper: Term, path: tuple[Term, ...] = ()
) -> Iterator[_Slot]:
    for wrapper_term, term in align(wrapper.children, page.children):
        if term and term.label == TEXT:
            yield _Slot(path, term.blocks, wrapper_term or term)
        elif term:
            yield from _iter_slots(
                term, wrapper_term or term, path if term.is_group else (*path, term)
            )


def _expected_text_length(slots: list[_Slot]) -> float:
    return sum(slot.usual_chars for slot in slots)


def _find_article_containers(slots: list[_Slot]) -> set[Term]:
    """Return the elements that contain the article, even if their names suggest boilerplate.

    Prefer the containers of the main element or of an article with an ``h1``. Without such markup,
    use the containers of an ``h1`` if most of the variable text would otherwise be removed.
    """
    semantic_containers = {
        element
        for slot in slots
        for depth, ancestor in enumerate(slot.path)
        if ancestor.role == MAIN or (ancestor.role == ARTICLE and slot.tag == "h1")
        for element in slot.path[: depth + 1]
        if element.tag in _CONTAINER_TAGS or element is ancestor
    }
    if semantic_containers:
        return semantic_containers
    headline_containers = {
        element
        for slot in slots
        if slot.tag == "h1"
        for element in slot.path
        if element.tag in _CONTAINER_TAGS or element.tag == "article"
    }
    baseline_chars, total_chars = (
        _expected_text_length(
            [
                slot
                for slot in _remove_boilerplate(slots, containers)
                if slot.is_changing_body
            ]
        )
        for containers in (set(), headline_containers)
    )
    return (
        headline_containers
        if total_chars - baseline_chars > _DOMINANT_SHARE * total_chars
        else set()
    )


def _remove_boilerplate(slots: list[_Slot], containers: set[Term]) -> list[_Slot]:
    def is_boilerplate(slot: _Slot) -> bool:
        in_content = False
        for element in slot.path:
            is_page_header = element.role == HEADER and not in_content
            if (
                element.role == FURNITURE or is_page_header
            ) and element not in containers:
                return True
            in_content |= element.role in (ARTICLE, MAIN)
        # Treat nested articles as comments on the outer article.
        return in_content and len(slot.articles) > 1

    return [slot for slot in slots if not is_boilerplate(slot)]


def _remove_teasers(slots: list[_Slot]) -> list[_Slot]:
    """Drop articles without an ``h1``; when another article has one, they are just teasers."""
    titled_articles = {
        element for slot in slots if slot.tag == "h1" for element in slot.articles
    }
    return [slot for slot in slots if titled_articles.issuperset(slot.articles)]


def _find_preceding_headline(
    body: list[_Slot], headings: list[_Slot], containers: set[Term]
) -> list[_Slot]:
    """If the body has no headline, return the nearest preceding one that varies across pages."""
    first_slot = min(
        (slot for slot in body if slot.blocks),
        key=lambda slot: slot.start,
        default=None,
    )
    if (
        first_slot is None
        or first_slot.tag in HEADINGS
        or any(slot.tag == "h1" for slot in body)
    ):
        return []
    candidates = [
        slot
        for slot in headings
        if slot.evidence.varies
        and len(slot.blocks) == 1
        and slot.start < first_slot.start
        and (slot.tag == "h1" or slot.path[0] in first_slot.path)
        and all(
            element.role != FURNITURE or element in containers for element in slot.path
        )
    ]
    return sorted(candidates, key=lambda slot: slot.start)[-1:]


def _remove_template_text(slots: list[_Slot]) -> list[_Slot]:
    """Remove text shared by most pages with the same layout, unless no body would remain."""
    body_stats = [slot.evidence for slot in slots if slot.is_changing_body]
    if not body_stats:
        return slots
    content_slots = []
    layout_page_count = max(body_stats, key=lambda term: term.chars).pages
    for slot in slots:
        stats, in_article = slot.evidence, slot.within(ARTICLE)
        min_pages = (
            _MIN_TEMPLATE_PAGES_IN_CONTENT
            if in_article or stats.varies
            else _MIN_TEMPLATE_PAGES
        )
        is_article_prose = in_article and (stats.varies or slot.tag in HEADINGS)
        if stats.pages < min_pages or is_article_prose:
            content_slots.append(slot)
        elif stats.pages <= _TEMPLATE_SHARE * layout_page_count:
            # Static text may belong to the article, but should carry no weight in locating it.
            adjusted_stats = stats if stats.varies else replace(stats, chars=0)
            content_slots.append(_Slot(slot.path, slot.blocks, adjusted_stats))
        elif stats.varies:
            content_blocks = [
                block
                for block in slot.blocks
                if checksum(block[1]) not in stats.literals
            ]
            content_slots.append(_Slot(slot.path, content_blocks, stats))
    return content_slots


def _select_dominant_subtree(slots: list[_Slot], depth: int = 0) -> list[_Slot]:
    """Descend while one child contains most of the text and no child is a paragraph."""
    slots_by_child = defaultdict(list)
    for slot in slots:
        if len(slot.path) > depth:
            slots_by_child[slot.path[depth]].append(slot)
    if not slots_by_child or any(element.tag == "p" for element in slots_by_child):
        return slots
    largest_subtree = max(slots_by_child.values(), key=_expected_text_length)
    if _expected_text_length(largest_subtree) < _DOMINANT_SHARE * _expected_text_length(
        slots
    ):
        return slots
    selected = _select_dominant_subtree(largest_subtree, depth + 1)
    if any(slot.tag == "h1" for slot in selected):
        return selected
    return selected + [slot for slot in slots if slot.tag == "h1"]
