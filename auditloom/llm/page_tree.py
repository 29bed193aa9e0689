"""Parse a web page into a tree of blocks, with the counts needed to compute text density."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

# From the HTML standard: block-level elements, void elements, and elements that render no body text.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup li main menu nav ol p pre search
    section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Python raises an error when converting a very long digit string to an int.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Block:
    """A block element, or a run of ``text`` between blocks. Inline markup other than links is ignored."""

    def __init__(self, tag: str, parent: Block | None, names: str = "", text: str = ""):
        self.tag = tag
        self.parent = parent
        self.names = names
        self.text = text
        self.children: list[Block] = []
        self.in_article = tag == "article" or (parent is not None and parent.in_article)
        self.chars = len(text)
        self.link_chars = 0
        self.tags = 0
        self.links = 0
        self.holds_main = self.holds_headline = False
        if parent:
            parent.children.append(self)

    def measured(self) -> list[Block]:
        """Compute subtree totals and return this block and its descendants in breadth-first order."""
        blocks = [self]
        for block in blocks:
            blocks += block.children
        for block in reversed(blocks):
            if not block.text:
                block._add_up()
        return blocks

    def _add_up(self) -> None:
        self.chars, self.link_chars, self.tags, self.links = 0, 0, 1, 0
        self.holds_main, self.holds_headline = self.tag == "main", self.tag == "h1"
        for child in self.children:
            self.chars += child.chars
            self.link_chars += child.link_chars
            self.tags += child.tags
            self.links += child.links
            self.holds_main |= child.holds_main
            self.holds_headline |= child.holds_headline


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.body = self._block = Block("body", None)
        self._open: list[tuple[str, bool]] = []
        self._open_count: Counter[str] = Counter()
        self._unread_depth = 0
        self._pieces: list[str] = []
        self._links = self._link_chars = 0
        self._in_link = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            if tag in ("br", "hr"):
                self._end_run()
            return
        attributes = {name: value or "" for name, value in attrs}
        if tag in _BLOCK_TAGS and not self._hides_inline():
            while self._block.tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self.handle_endtag(self._block.tag)
        if tag in _BLOCK_TAGS:
            self._end_run()
            names = " ".join(
                attributes[name]
                for name in ("class", "id", "role")
                if name in attributes
            )
            self._block = Block(tag, self._block, names)
        elif tag == "a" and "href" in attributes:
            self._in_link = True
            self._links += 1
        is_ignored = (
            tag in _IGNORED_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
        )
        self._open.append((tag, is_ignored))
        self._open_count[tag] += 1
        self._unread_depth += is_ignored

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None
        while self._open_count[tag] and closed_tag != tag:
            closed_tag, is_ignored = self._open.pop()
            self._open_count[closed_tag] -= 1
            self._unread_depth -= is_ignored
            self._in_link &= closed_tag != "a"
            if closed_tag in _BLOCK_TAGS:
                self._end_run()
                self._block = self._block.parent

    def handle_data(self, data: str) -> None:
        if not self._unread_depth:
            self._pieces.append(data)
            self._link_chars += len(" ".join(data.split())) if self._in_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![...>`` as a comment, as browsers do. The standard parser may raise on it."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        # Unparsed input starting with "<" is a tag or comment truncated by the end of the page.
        if not re.match("<[a-zA-Z/!]", self.rawdata):
            super().close()
        self._end_run()

    def _hides_inline(self) -> bool:
        """Return whether the innermost tag is ignored (e.g. ``<button>``), so its blocks close no outer element."""
        return bool(self._open) and self._open[-1][0] in _IGNORED_TAGS

    def _end_run(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            text_node = Block("", self._block, text=text)
            text_node.links = max(self._links, int(self._link_chars > 0))
            text_node.link_chars, text_node.tags = (
                min(self._link_chars, text_node.chars),
                text_node.links,
            )
        self._pieces, self._links, self._link_chars = [], 0, 0


def parse_blocks(html: str) -> Block:
    """Parse HTML and return the body block, decoding character references and skipping hidden content."""
    builder = _TreeBuilder()
    builder.feed(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", html.removeprefix("\ufeff")))
    builder.close()
    return builder.body
