"""Wrapper induction: infer a union-free regular expression over the tokens of a site's pages.

Each page starts as its own wrapper. Merging two wrappers generalises them to match both: unmatched
terms become optional, recurring terms become repeated groups, and differing text becomes a slot
(Crescenzi, Mecca and Merialdo, "RoadRunner", VLDB 2001). The result is also a wrapper, so a site's
pages can be aligned across any number of tasks and the partial results merged.
"""

from __future__ import annotations

import heapq
import json
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import count

from tillhouse.llm.html_tokens import StartToken, TextToken, Token

TEXT = "#text"
MAX_TERMS = 400
# Terms found on at least this fraction of a site's pages are never pruned, even beyond the limit.
_COMMON_SHARE = 0.1
_MAX_LITERALS = 16
_LOOKAHEAD = 32
_GROUP_SIZES = (2, 3, 4)
# Adjacent siblings with these bare tags are often distinct layout sections rather than repeats.
_LAYOUT_LABELS = frozenset("div section table td tr".split())


@dataclass(slots=True, eq=False)
class Term:
    """An element, group or text node, with statistics from the ``pages`` that contain it.

    For a text node, ``literals`` holds checksums of the blocks common to all those pages, and
    ``varies`` is true if any page also has another block. Only single-page wrappers populate
    ``blocks``, a list of (token position, text) pairs.
    """

    label: str
    role: str = ""
    optional: bool = False
    repeated: bool = False
    pages: int = 0
    chars: int = 0
    link_chars: int = 0
    varies: bool = False
    literals: frozenset[int] = frozenset()
    children: list[Term] = field(default_factory=list)
    blocks: list[tuple[int, str]] = field(default_factory=list)

    @property
    def tag(self) -> str:
        """The element's HTML tag name."""
        return self.label.partition(".")[0]

    @property
    def is_group(self) -> bool:
        """Whether this term only groups its children."""
        return self.label.startswith("(")

    def __str__(self) -> str:
        """Format the term as a regular expression, e.g. ``<h1>#slot</h1> (<p>#slot</p>)+``."""
        pattern = " ".join(map(str, self.children))
        if self.label == TEXT:
            pattern = "#slot" if self.varies else "#fixed"
        elif not self.is_group:
            pattern = f"<{self.label}>{pattern}</{self.tag}>"
        quantifier = ["", "?", "+", "*"][self.optional + 2 * self.repeated]
        return f"({pattern}){quantifier}" if quantifier else pattern

    def walk(self) -> Iterator[Term]:
        """Yield this term and its descendants in breadth-first order."""
        queue = [self]
        for term in queue:
            yield term
            queue += term.children


def checksum(block: str) -> int:
    """Return the CRC-32 checksum that identifies a text block in ``Term.literals``."""
    return zlib.crc32(block.encode())


def build_page_wrapper(tokens: list[Token], keep_blocks: bool) -> Term:
    """Build the wrapper for a single page, collapsing repeated terms."""
    stack = [Term("()")]
    for position, token in enumerate(tokens):
        if isinstance(token, StartToken):
            stack.append(Term(*token))
        elif isinstance(token, TextToken):
            text_term = Term(TEXT, chars=len(token.text), link_chars=token.link_chars)
            text_term.blocks.append((position, token.text))
            _append(stack[-1].children, text_term)
        elif (element := stack.pop()).children:
            element.children = _collapse_repeats(element.children)
            _append(stack[-1].children, element)
    root = stack[0]
    root.children = _collapse_repeats(root.children)
    for term in root.walk():
        term.pages = 1
        if term.blocks:
            sample = (
                term.blocks[: _MAX_LITERALS // 2] + term.blocks[-_MAX_LITERALS // 2 :]
            )
            full_text = "\n".join(block for _, block in term.blocks)
            term.literals = frozenset(
                map(checksum, {full_text, *(block for _, block in sample)})
            )
            term.blocks = term.blocks if keep_blocks else []
    return root


def merge_term(term: Term, other: Term) -> None:
    """Merge ``other`` into ``term`` in place so it matches both. Do not reuse ``other``."""
    term.optional |= other.optional
    term.repeated |= other.repeated
    term.pages += other.pages
    if term.label == TEXT:
        term.chars += other.chars
        term.link_chars += other.link_chars
        term.varies |= other.varies or term.literals != other.literals
        term.literals &= other.literals
        term.blocks += other.blocks
        return
    pairs = align(term.children, other.children)
    for left, right in pairs:
        if left and right:
            merge_term(left, right)
        else:
            (left or right).optional = True
    term.children = [left or right for left, right in pairs]


def align(left: list[Term], right: list[Term]) -> list[tuple[Term | None, Term | None]]:
    """Greedily align two sequences, skipping the fewest terms needed to reach the next match."""
    if _term_signatures(left) == _term_signatures(right):
        return list(zip(left, right, strict=True))
    left, right = _apply_matching_groups(left, right), _apply_matching_groups(
        right, left
    )
    left_signatures = _term_signatures(left)
    right_signatures = _term_signatures(right)
    pairs: list[tuple[Term | None, Term | None]] = []
    i = j = 0
    while i < len(left) and j < len(right):
        lookahead = right_signatures[j : j + _LOOKAHEAD]
        matches = [
            (offset, lookahead.index(signature))
            for offset, signature in enumerate(left_signatures[i : i + _LOOKAHEAD])
            if signature in lookahead
        ]
        skip_left, skip_right = min(matches, key=sum, default=(1, 1))
        pairs += [(term, None) for term in left[i : i + skip_left]]
        pairs += [(None, term) for term in right[j : j + skip_right]]
        i, j = i + skip_left, j + skip_right
        if matches:
            pairs.append((left[i], right[j]))
            i, j = i + 1, j + 1
    return (
        pairs
        + [(term, None) for term in left[i:]]
        + [(None, term) for term in right[j:]]
    )


def prune_wrapper(wrapper: Term, limit: int = MAX_TERMS) -> None:
    """Prune the least frequent terms beyond ``limit`` in place, always retaining common terms.

    At least half the limit is reserved for rarer terms so that they can still become common.
    """
    common_count = sum(
        term.pages >= _COMMON_SHARE * wrapper.pages for term in wrapper.walk()
    )
    limit = max(limit, common_count + limit // 2)
    retained, tiebreaker = set(), count()
    frontier = [(0, next(tiebreaker), wrapper)]
    while frontier and len(retained) < limit:
        term = heapq.heappop(frontier)[-1]
        retained.add(term)
        for child in term.children:
            heapq.heappush(frontier, (-child.pages, next(tiebreaker), child))
    for term in retained if frontier else ():
        term.children = [child for child in term.children if child in retained]


def to_json(wrapper: Term) -> str:
    """Serialize a wrapper to JSON."""

    def encode_term(term: Term) -> list:
        structure = [term.label, term.role, term.optional, term.repeated]
        stats = [
            term.pages,
            term.chars,
            term.link_chars,
            term.varies,
            sorted(term.literals),
        ]
        return [*structure, *stats, [encode_term(child) for child in term.children]]

    return json.dumps(encode_term(wrapper), separators=(",", ":"))


def from_json(text: str) -> Term:
    """Deserialize a wrapper written by ``to_json``."""

    def decode_term(data: list) -> Term:
        return Term(
            *data[:-2], frozenset(data[-2]), [decode_term(child) for child in data[-1]]
        )

    return decode_term(json.loads(text))


def _term_signatures(terms: list[Term]) -> list[tuple[str, str]]:
    return [(term.label, term.role) for term in terms]


def _is_same_structure(term: Term, other: Term) -> bool:
    if term.label != other.label or term.role != other.role:
        return False
    return term.label not in _LAYOUT_LABELS or _term_signatures(
        term.children
    ) == _term_signatures(other.children)


def _append(terms: list[Term], term: Term) -> None:
    if terms and _is_same_structure(terms[-1], term):
        merge_term(terms[-1], term)
        terms[-1].repeated = True
    else:
        terms.append(term)


def _make_group(terms: list[Term]) -> Term:
    label = f"({checksum(repr(_term_signatures(terms))):x})"
    return Term(label, pages=max(term.pages for term in terms), children=terms)


def _collapse_repeats(terms: list[Term]) -> list[Term]:
    """Collapse consecutive repeats of a short term sequence into one repeated group."""
    for size in _GROUP_SIZES:
        if len(terms) < 2 * size:
            break
        collapsed, start = [], 0
        while start < len(terms):
            pattern = terms[start : start + size]
            end = start + size
            while end + size <= len(terms) and all(
                map(_is_same_structure, pattern, terms[end : end + size])
            ):
                end += size
            if end == start + size:
                collapsed.append(terms[start])
                start += 1
                continue
            for i in range(start + size, end):
                merge_term(pattern[(i - start) % size], terms[i])
            collapsed.append(_make_group(pattern))
            collapsed[-1].repeated, start = True, end
        terms = collapsed
    return terms


def _apply_matching_groups(terms: list[Term], other_terms: list[Term]) -> list[Term]:
    """Group sequences matching a group in ``other_terms``, so single occurrences align with it."""
    groups = (other.children for other in other_terms if other.is_group)
    for pattern in dict.fromkeys(
        tuple(_term_signatures(group)) for group in groups if len(group) > 1
    ):
        signatures = tuple(_term_signatures(terms))
        grouped = []
        i = 0
        while i < len(terms):
            size = len(pattern) if signatures[i : i + len(pattern)] == pattern else 1
            grouped.append(_make_group(terms[i : i + size]) if size > 1 else terms[i])
            i += size
        terms = grouped
    return terms
