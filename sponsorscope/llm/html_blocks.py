"""Leaf blocks of web pages: runs of text between block-level tags, with the elements around them."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

# Elements whose content is never read as text.
UNREAD = "script style noscript template title svg iframe object canvas".split()
INLINE = "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split()
VOID = "area base br col embed hr img input link meta param source track wbr".split()
# An opening tag of these ends an open paragraph.
ENDS_PARAGRAPH = "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"|<(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<attrs>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|</?[a-zA-Z][^>]*>",
    re.DOTALL,
)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)


@dataclass
class Block:
    """``around`` holds tag names and class, id and role words of the open elements; ``parent`` the innermost block tag."""

    text: str
    around: frozenset[str]
    parent: str
    linked: int


@dataclass
class _Open:
    name: str
    around: frozenset[str]


@dataclass
class _Page:
    stack: list[_Open] = field(default_factory=lambda: [_Open("body", frozenset())])
    blocks: list[Block] = field(default_factory=list)
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    links: int = 0

    def add(self, text: str) -> None:
        if text:
            self.parts.append(text)
            self.linked += len(text) if self.links else 0

    def end_block(self) -> None:
        text = " ".join(html.unescape("".join(self.parts)).split()) if self.parts else ""
        if text:
            self.blocks.append(Block(text, self.stack[-1].around, self.stack[-1].name, self.linked))
        self.parts, self.linked = [], 0

    def close(self, name: str) -> None:
        for depth in range(len(self.stack) - 1, 0, -1):
            if self.stack[depth].name == name:
                del self.stack[depth:]
                return


def leaf_blocks(page: str) -> list[Block]:
    """The blocks of a page in order, white space collapsed and character references decoded.

    Unclosed and misplaced tags are taken as browsers do in the common cases:
    a block tag ends an open paragraph, and a stray end tag means nothing.
    """
    state, at = _Page(), 0
    while token := TOKEN.search(page, at):
        state.add(page[at : token.start()])
        at = token.end()
        name = (token["name"] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if name == "a":
                state.links = 0 if token["close"] else 1
            continue
        if name == "br":
            state.add(" ")
            continue
        state.end_block()
        state.links = 0
        if token["close"]:
            state.close(name)
        elif name in UNREAD:
            end = re.compile(rf"</{name}\b[^>]*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
        elif name not in VOID:
            if name in ENDS_PARAGRAPH and state.stack[-1].name == "p":
                state.close("p")
            elif name == "li" and state.stack[-1].name == "li":
                state.close("li")
            words = {name}
            for found in NAMED.findall(token["attrs"]):
                words.update("." + w for w in re.findall(r"[a-z]+", "".join(found).lower()))
            state.stack.append(_Open(name, state.stack[-1].around | words))
    state.add(page[at:])
    state.end_block()
    return state.blocks
