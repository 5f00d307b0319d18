"""Tokenize HTML, even if malformed, into a well-nested stream of block tags and block text.

Inline elements are merged into the surrounding text, and hidden content is dropped.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from functools import lru_cache
from typing import NamedTuple

ARTICLE = "article"
MAIN = "main"
HEADER = "header"
FURNITURE = "furniture"
_HIDDEN = "hidden"
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# HTML tags by category.
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup li main menu nav ol p pre section summary table "
    "td th tr ul".split()
)
_BREAKING_TAGS = frozenset("body head hr html tbody tfoot thead".split())
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object select svg template video".split()
)
_LENIENT_END_TAGS = HEADINGS | {"p"}
# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Maps tag names, ARIA roles and itemprop values to an element's role.
_ROLES = {
    **dict.fromkeys(["article", "articlebody"], ARTICLE),
    "main": MAIN,
    "header": HEADER,
    **dict.fromkeys(
        "alert alertdialog aside banner complementary contentinfo dialog footer form menu nav "
        "navigation search".split(),
        FURNITURE,
    ),
}
# Keywords in class names and ids that indicate adverts and other boilerplate.
_ADVERT_WORDS = frozenset("ad ads advert advertisement promo sponsor sponsored".split())
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    "banner breadcrumb breadcrumbs comment comments consent cookie cookies footer masthead menu "
    "modal nav navbar navigation newsletter notice pagination popup related share sidebar social "
    "subscribe".split()
)
# A class such as "has-sidebar" or "tag-cookies" describes the page, not the element.
_QUALIFIERS = frozenset("category has is no tag with without".split())
_MAX_DEPTH = 64

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|textarea|title)(?=[\s/>]) .*? (?:</\1\s*>|\Z)
           | (/?) ([a-z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) (?:>|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_RELEVANT_ATTRIBUTE = re.compile(
    r"class|id\s*=|role|itemprop|hidden|style", re.IGNORECASE
)
_ATTRIBUTE = re.compile(r"""([\w-]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


class StartToken(NamedTuple):
    """The start of a block element. The label is its tag and the words of its first class or id."""

    label: str
    role: str


class TextToken(NamedTuple):
    """A block's whitespace-normalized text and the number of its characters inside links."""

    text: str
    link_chars: int


END = None
Token = StartToken | TextToken | None


def tokenize(page: str) -> list[Token]:
    """Tokenize an HTML page. Every ``StartToken`` has a matching ``END``."""
    tokenizer = _HtmlTokenizer()
    parts = _MARKUP.split(page)
    tokenizer.read_text(parts[0])
    for slash, tag, attributes, text in zip(
        *(parts[i::5] for i in range(2, 6)), strict=True
    ):
        if slash:
            tokenizer.end(tag.lower())
        elif tag:
            tokenizer.start(tag.lower(), attributes)
        if text:
            tokenizer.read_text(text)
    return tokenizer.finish()


class _OpenElement(NamedTuple):
    tag: str
    shown: bool
    mutes: bool


class _HtmlTokenizer:
    def __init__(self) -> None:
        self._tokens: list[Token] = []
        self._open: list[_OpenElement] = []
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = self._muted = 0
        self._in_link = False

    def read_text(self, text: str) -> None:
        if not self._muted:
            if "&" in text:
                text = html.unescape(_OVERLONG_REFERENCE.sub("�", text))
            self._pieces.append(text)
            if self._in_link:
                self._link_chars += len(text.strip())

    def start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.read_text(" ")
        elif tag in _BREAKING_TAGS:
            self._end_block()
        elif tag in _BLOCK_TAGS:
            self._start_block(tag, _make_start_token(tag, attributes))
        elif tag not in _VOID_TAGS:
            self._in_link |= tag == "a" and "href" in attributes.lower()
            may_be_hidden = tag in _HIDDEN_TAGS or _RELEVANT_ATTRIBUTE.search(
                attributes
            )
            is_hidden = (
                bool(may_be_hidden)
                and _make_start_token(tag, attributes).role == _HIDDEN
            )
            if (is_hidden or self._open_tags[tag]) and not attributes.endswith("/"):
                self._push(_OpenElement(tag, shown=False, mutes=is_hidden))

    def end(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass
        elif tag in _BLOCK_TAGS or tag in _BREAKING_TAGS:
            self._end_block()

    def finish(self) -> list[Token]:
        while self._open:
            self._pop()
        self._end_block()
        return self._tokens

    def _start_block(self, tag: str, token: StartToken) -> None:
        tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
        while self._open and (
            self._open[-1].tag in _LENIENT_END_TAGS
            or self._open[-1].tag in tags_to_close
        ):
            self._pop()
        self._end_block()
        # Blocks nested beyond the depth limit are attached to the deepest emitted element.
        too_deep = len(self._open) >= _MAX_DEPTH
        suppresses_text = token.role == _HIDDEN or (
            too_deep and token.role == FURNITURE
        )
        is_emitted = not (suppresses_text or too_deep or self._muted)
        if is_emitted:
            self._tokens.append(token)
        self._push(_OpenElement(tag, is_emitted, suppresses_text))

    def _push(self, element: _OpenElement) -> None:
        self._open.append(element)
        self._open_tags[element.tag] += 1
        self._muted += element.mutes

    def _pop(self) -> str:
        tag, is_emitted, suppresses_text = self._open.pop()
        self._open_tags[tag] -= 1
        if tag in _BLOCK_TAGS:
            self._end_block()
            self._in_link = False
        self._muted -= suppresses_text
        if is_emitted:
            self._tokens.append(END)
        return tag

    def _end_block(self) -> None:
        if self._pieces and not self._muted:
            if text := " ".join("".join(self._pieces).split()):
                self._tokens.append(TextToken(text, self._link_chars))
            self._pieces, self._link_chars = [], 0


@lru_cache(maxsize=1024)
def _make_start_token(tag: str, attributes: str) -> StartToken:
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    # Ignore the id of a heading or paragraph, since it is usually derived from the element's text.
    names = (
        attrs.get("class", "")
        + " "
        + ("" if tag in _LENIENT_END_TAGS else attrs.get("id", ""))
    )
    split_names = (
        [word.lower() for word in _NAME_WORD.findall(name)] for name in names.split()
    )
    relevant_names = [
        words for words in split_names if words and words[0] not in _QUALIFIERS
    ]
    words = {word for name in relevant_names for word in name}
    role_hints = (attrs.get("role", "").lower(), attrs.get("itemprop", "").lower(), tag)
    role = next((_ROLES[name] for name in role_hints if name in _ROLES), "")
    if (
        tag in _HIDDEN_TAGS
        or "hidden" in attrs
        or _INVISIBLE_STYLE.search(attrs.get("style", ""))
        or (tag not in _BLOCK_TAGS and words & _ADVERT_WORDS)
    ):
        role = _HIDDEN
    elif role != MAIN and words & _BOILERPLATE_WORDS:
        role = FURNITURE
    elif not role and "header" in words:
        role = HEADER
    return StartToken(
        ".".join([tag, *relevant_names[0]])[:48] if relevant_names else tag, role
    )
