"""Lenient HTML parser that splits a possibly malformed page into layout boxes and text blocks."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# Elements that always create a layout box. Other block elements do so only if they have a class, an id or a role.
_CONTAINER_TAGS = frozenset(
    "article aside details dialog div fieldset footer form header main menu nav ol section table td ul".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset(
    "address blockquote caption center dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr legend li p pre summary "
    "th tr".split()
)
_VOID_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)

# Maps elements with an optional end tag to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Elements that are skipped because their content is not readable page text.
_SKIPPED_TAGS_PATTERN = "script|style|title|noscript|template|textarea|select|button|iframe|svg|object|canvas|audio|video"

_TOKEN_PATTERN = re.compile(
    rf"""([^<]+)
    | <!--.*?(?:-->|\Z)
    | <({_SKIPPED_TAGS_PATTERN})(?=[\s>])[^>]*+(?<!/)>.*?(?:</\2\s*>|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*"[^"]*+"|=\s*'[^']*+'|=)*+)>?
    | <[!?/][^>]*>?
    | (<)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

HIDDEN = "hidden"


@dataclass
class LayoutBox:
    """A layout element. ``names`` holds its classes, id and role, normalised to kebab-case with digits removed."""

    tag: str
    names: tuple[str, ...]
    parent: int
    children: list[int] = field(default_factory=list)

    @property
    def label(self) -> str:
        return ".".join((self.tag, *self.names))


class TextBlock(NamedTuple):
    """A paragraph, heading or other run of text, with its innermost box and block tag."""

    box: int
    tag: str
    text: str
    link_chars: int


class _OpenElement(NamedTuple):
    tag: str
    box: int
    block_depth: int
    is_link: bool
    is_hidden: bool


class Page:
    """A parsed HTML page, with ``boxes`` in pre-order starting at the body and ``blocks`` in document order."""

    def __init__(self, html: str):
        self.boxes = [LayoutBox("body", (), -1)]
        self.blocks: list[TextBlock] = []
        self._stack = [_OpenElement("body", 0, 0, False, False)]
        self._depths: dict[str, list[int]] = {}
        self._pieces: list[str] = []
        self._link_chars = 0
        for (
            text,
            _,
            closing_slash,
            tag,
            attributes,
            literal_bracket,
        ) in _TOKEN_PATTERN.findall(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", html)):
            if closing_slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            elif not self._stack[-1].is_hidden:
                self._pieces.append(unescape(text or literal_bracket))
                self._link_chars += (
                    len(self._pieces[-1].strip()) if self._stack[-1].is_link else 0
                )
        self._finish_block()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._finish_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(
                self._stack[depth := self._stack[-1].block_depth].tag, ()
            ):
                self._close(depth)
        if tag in _VOID_TAGS or attributes.endswith((" /", '"/')) or attributes == "/":
            self._pieces.append(" " if tag == "br" else "")
            return
        _, box_index, block_depth, is_link, is_hidden = self._stack[-1]
        names = _extract_element_names(attributes) if attributes else ()
        if tag in _CONTAINER_TAGS or (names and tag in _BLOCK_TAGS):
            self.boxes[box_index].children.append(len(self.boxes))
            self.boxes.append(LayoutBox(tag, names, box_index))
            box_index = len(self.boxes) - 1
        self._depths.setdefault(tag, []).append(len(self._stack))
        block_depth = len(self._stack) if tag in _BLOCK_TAGS else block_depth
        is_link = is_link or (tag == "a" and "href" in attributes.lower())
        self._stack.append(
            _OpenElement(
                tag, box_index, block_depth, is_link, is_hidden or HIDDEN in names
            )
        )

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._finish_block()
        if depths := self._depths.get(tag):
            # A misnested inline end tag must not close nested blocks. Links are exempt because they can wrap blocks.
            if (
                tag in _BLOCK_TAGS
                or tag == "a"
                or depths[-1] > self._stack[-1].block_depth
            ):
                self._close(depths[-1])

    def _close(self, depth: int) -> None:
        if depth <= self._stack[-1].block_depth:
            self._finish_block()
        while len(self._stack) > depth:
            self._depths[self._stack.pop().tag].pop()

    def _finish_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            innermost = self._stack[-1]
            tag = self._stack[innermost.block_depth].tag
            self.blocks.append(
                TextBlock(innermost.box, tag, text, min(self._link_chars, len(text)))
            )
        self._pieces, self._link_chars = [], 0


def _extract_element_names(attributes: str) -> tuple[str, ...]:
    names = set()
    for attribute, *value_groups in _ATTRIBUTE_PATTERN.findall(attributes):
        attribute, value = attribute.lower(), "".join(value_groups)
        if attribute in ("class", "id", "role"):
            names.update(
                "-".join(_NAME_WORD_PATTERN.findall(name)).lower()
                for name in value.split()
            )
        elif attribute == HIDDEN or (
            attribute == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            names.add(HIDDEN)
    return tuple(sorted(names - {""}))
