"""Parse HTML, including malformed markup, into a tree of block elements and their text blocks."""

import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from functools import lru_cache
from html import unescape
from typing import NamedTuple


def _parse_names(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tags grouped by their role in the page layout.
HEADING_TAGS = _parse_names("h1 h2 h3 h4 h5 h6")
CONTAINER_TAGS = _parse_names("article main section div td center form")
BLOCK_TAGS = (
    HEADING_TAGS
    | CONTAINER_TAGS
    | _parse_names(
        "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer "
        "header hgroup hr legend li menu nav ol p pre search summary table tbody tfoot th thead tr ul"
    )
)
CONTENTLESS_TAGS = _parse_names(
    "area base body br col embed head hr html img input link meta param source track wbr"
)
NON_TEXT_TAGS = _parse_names(
    "aside audio button canvas datalist dialog footer iframe label menu nav noscript object "
    "search select svg template video"
)
# Maps a start tag to the open elements that it implicitly closes.
IMPLIED_END_TAGS = {
    "li": _parse_names("li"),
    "dt": _parse_names("dt dd"),
    "dd": _parse_names("dt dd"),
    "td": _parse_names("td th"),
    "th": _parse_names("td th"),
    "tr": _parse_names("td th tr"),
}

# Keywords in class, id and role attributes that identify boilerplate around the main content.
ADVERT_WORDS = _parse_names(
    "ad adbox ads adsbygoogle adslot adunit adv advert advertisement advertising adverts promo "
    "promotion sponsor sponsored"
)
COMMENT_WORDS = _parse_names(
    "comment commentlist comments discussion disqus feedback replies reply respond responses"
)
HEADER_WORDS = _parse_names("hdr header masthead")
BOILERPLATE_WORDS = ADVERT_WORDS | _parse_names(
    "alert aside banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookiebar "
    "cookies copyright dialog disclaimer foot footer ftr gdpr login mainmenu menu menubar modal "
    "nav navbar navigation newsletter notice overlay pager pagination paywall popular popup "
    "recommended related search share sharing sidebar sidenav signup social submenu subscribe "
    "toolbar topbar topnav trending widget widgets"
)
# Classes that start with one of these words describe a state or topic and vary between pages.
MODIFIER_WORDS = _parse_names(
    "active category current even first has is last no odd tag with without"
)

MAX_PATH_STEPS = 40

MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
          | (script|style|textarea|title)(?=[\s/>]).*?(?:</\1\s*>|\Z)
          | (/?)([a-z][^\s/>]*+) ((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+) (?:>|\Z)
          | [!?/][^>]*+(?:>|\Z) )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
RELEVANT_ATTRIBUTE = re.compile(r"(?:class|id|role|style)\s*=|hidden", re.IGNORECASE)
INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
NAME_PART = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z0-9]+")
OVERLONG_REFERENCE = re.compile(r"&#[0-9]{64,};?")


class Role(IntEnum):
    """An element's category inferred from its markup, from most to least likely main content."""

    CONTENT = 0
    HEADER = 1
    FURNITURE = 2
    COMMENTS = 3
    NEVER = 4


class Tag(NamedTuple):
    """A parsed start tag.

    ``step`` is its path segment: the tag name plus the classes and id that are stable across pages.
    """

    name: str
    step: str
    role: Role
    is_block: bool


@dataclass(slots=True, eq=False)
class Element:
    """A block element. The counts cover only its own text, excluding nested blocks."""

    tag: Tag
    parent: int
    path: str
    depth: int
    chars: int = 0
    link_chars: int = 0
    links: int = 0


class Page:
    """A parsed HTML page.

    ``elements`` lists parents before their children, with the body at index 0. ``blocks`` holds
    (element index, text) pairs in document order. Text in scripts, styles, controls and hidden
    elements is dropped.
    """

    def __init__(self, html: str):
        self.elements = [Element(Tag("body", "body", Role.CONTENT, True), 0, "body", 0)]
        self.blocks: list[tuple[int, str]] = []
        # Stack of open tags: (name, index of the element that owns its text, whether to skip text).
        self._open = [("body", 0, False)]
        self._open_names: Counter[str] = Counter()
        self._runs: list[str] = []
        self._last_break = 0
        parts = MARKUP.split(html.removeprefix("\ufeff"))
        self._text(parts[0])
        for slash, name, attributes, text in zip(*(parts[k::5] for k in (2, 3, 4, 5))):
            if slash:
                self._end(name.lower())
            elif name:
                self._start(name.lower(), attributes)
            if text:
                self._text(text)
        self._end_block()

    def _text(self, text: str) -> None:
        _, element_index, skip_text = self._open[-1]
        if not skip_text:
            if "&" in text:
                text = unescape(OVERLONG_REFERENCE.sub("\ufffd", text))
            self._runs.append(text)
            if self._open_names["a"]:
                self.elements[element_index].link_chars += len(text.strip())

    def _start(self, name: str, attributes: str) -> None:
        tag = _parse_tag(
            name, attributes if RELEVANT_ATTRIBUTE.search(attributes) else ""
        )
        if tag.is_block:
            self._end_block()
            tags_to_close = IMPLIED_END_TAGS.get(name, ())
            while (
                current := self.elements[self._open[-1][1]].tag.name
            ) == "p" or current in tags_to_close:
                self._end(current)
        elif name == "br":
            self._line_break()
        elif name == "a":
            self._end("a")
            if "href" not in attributes.lower():
                return
            self.elements[self._open[-1][1]].links += 1
        if (
            name in CONTENTLESS_TAGS
            or attributes.endswith(('"/', "'/", " /"))
            or attributes == "/"
        ):
            return
        _, element_index, skip_text = self._open[-1]
        if tag.is_block:
            parent = self.elements[element_index]
            path = (
                f"{parent.path}>{tag.step}"
                if parent.depth < MAX_PATH_STEPS
                else parent.path
            )
            self.elements.append(Element(tag, element_index, path, parent.depth + 1))
            element_index = len(self.elements) - 1
        self._open.append((name, element_index, skip_text or tag.role is Role.NEVER))
        self._open_names[name] += 1

    def _line_break(self) -> None:
        """Treat a single ``<br>`` as whitespace and end the block on a second consecutive one."""
        if self._last_break and not "".join(self._runs[self._last_break :]).strip():
            self._end_block()
        else:
            self._text(" ")
            self._last_break = len(self._runs)

    def _end(self, name: str) -> None:
        while self._open_names[name]:
            closed_name, element_index, _ = self._open[-1]
            if element_index != self._open[-2][1]:
                self._end_block()
            self._open.pop()
            self._open_names[closed_name] -= 1
            if closed_name == name:
                break

    def _end_block(self) -> None:
        if self._runs:
            if text := " ".join("".join(self._runs).split()):
                element_index = self._open[-1][1]
                self.blocks.append((element_index, text))
                self.elements[element_index].chars += len(text)
            self._runs.clear()
            self._last_break = 0


@lru_cache(maxsize=4096)
def _parse_tag(name: str, attributes: str) -> Tag:
    attr_values = {
        key.lower(): "".join(groups) for key, *groups in ATTRIBUTE.findall(attributes)
    }
    labels = f"{attr_values.get('class', '')} {attr_values.get('id', '')}".split()
    tokenized_labels = [
        parts for parts in map(_extract_stable_name_parts, labels) if parts
    ]
    stable_labels = [
        parts for parts in tokenized_labels if parts[0] not in MODIFIER_WORDS
    ]
    step = ".".join([name, *sorted({"-".join(parts) for parts in stable_labels})])
    words = {attr_values.get("role", "").lower()}.union(*stable_labels)
    is_block = name in BLOCK_TAGS or "-" in name
    is_hidden = (
        "hidden" in attr_values
        or attr_values.get("aria-hidden") == "true"
        or INVISIBLE_STYLE.search(attr_values.get("style", "").lower())
    )
    if is_hidden or name in NON_TEXT_TAGS or (not is_block and words & ADVERT_WORDS):
        role = Role.NEVER
    elif not is_block or name in HEADING_TAGS:
        role = Role.CONTENT
    elif words & COMMENT_WORDS:
        role = Role.COMMENTS
    elif name == "form" or words & BOILERPLATE_WORDS:
        role = Role.FURNITURE
    else:
        role = Role.HEADER if name == "header" or words & HEADER_WORDS else Role.CONTENT
    return Tag(name, step, role, is_block)


def _extract_stable_name_parts(label: str) -> list[str]:
    """Split a class name or id into lowercase words, dropping counters and generated suffixes."""
    parts = (part.rstrip("0123456789").lower() for part in NAME_PART.findall(label))
    return [part for part in parts if part.isalpha()]
