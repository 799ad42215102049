"""A lenient single-pass HTML parser that builds a tree of block elements and text nodes."""

import html
import re
from collections import Counter
from dataclasses import dataclass

from ridelake.llm.page_names import get_region_flags

TEXT = "#text"
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Block-level elements. All other elements are treated as inline.
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary
    table td th tr ul""".split()
)
# Blocks that contain other blocks rather than inline text.
_CONTAINER_TAGS = frozenset("article body div main section".split())
# Raw text elements (not parsed as markup), elements excluded from the text, and void elements.
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADINGS | {"p"}, HEADINGS),
}

_MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass
class Node:
    """An element or text node. ``names`` joins an element's class, role, itemprop and ``#id``."""

    parent: int
    tag: str
    names: str = ""
    text: str = ""
    link_chars: int = 0


@dataclass
class _OpenElement:
    """A block element that has not been closed yet.

    ``muted`` is the nesting depth of a hidden or ignored inline element. ``inner`` counts open
    inline elements with the same tag as the block.
    """

    node: int
    tag: str
    hidden: bool = False
    in_link: bool = False
    muted_tag: str = ""
    muted: int = 0
    inner: int = 0


def parse(page: str) -> list[Node]:
    """Parse HTML into nodes in document order, under a root whose parent is -1.

    Character references are decoded, whitespace is collapsed to single spaces, and only visible
    text is kept. Unclosed and unmatched tags are tolerated. Runs in linear time.
    """
    builder, pos = _TreeBuilder(), 0
    while markup := _MARKUP_PATTERN.search(page, pos):
        builder.add_text(page[pos : markup.start()])
        pos = markup.end()
        closing, tag, attributes = markup.groups("")
        tag = tag.lower()
        if closing:
            builder.end(tag)
        elif tag in _RAW_TEXT_TAGS and not attributes.endswith("/"):
            pos = _RAW_TEXT_END_PATTERNS[tag].search(page, pos).end()
        elif tag:
            builder.start(tag, attributes)
    builder.add_text(page[pos:])
    builder.end_run()
    return builder.nodes


class _TreeBuilder:
    def __init__(self):
        self.nodes = [Node(-1, "body")]
        self.stack = [_OpenElement(0, "body")]
        self.open_tags: Counter[str] = Counter()
        self.run: list[str] = []
        self.link_chars = 0
        self.is_blank = True

    def add_text(self, text: str) -> None:
        block = self.stack[-1]
        if not text or block.hidden or block.muted:
            return
        if "&" in text:
            text = html.unescape(_OVERLONG_CHARREF_PATTERN.sub(r"&#\1", text))
        self.run.append(text)
        self.is_blank = self.is_blank and text.isspace()
        if block.in_link:
            self.link_chars += len(text.strip())

    def end_run(self) -> None:
        if self.run and (text := " ".join("".join(self.run).split())):
            link_chars = min(self.link_chars, len(text))
            self.nodes.append(Node(self.stack[-1].node, TEXT, "", text, link_chars))
        self.run, self.link_chars, self.is_blank = [], 0, True

    def start(self, tag: str, attributes: str) -> None:
        names, hidden = _parse_attributes(attributes) if attributes else ("", False)
        if tag in _BLOCK_TAGS:
            self._start_block(tag, names, hidden)
        elif tag == "hr":
            self.end_run()
        elif tag == "br":
            self.add_text(" ")
        elif tag in _VOID_TAGS or attributes.endswith("/") and tag != "a":
            return
        elif self._stands_apart(tag, names):
            self._start_block(tag, names, hidden)
        else:
            self._start_inline(tag, attributes, hidden)

    def end(self, tag: str) -> None:
        block = self.stack[-1]
        if block.inner and tag == block.tag:
            block.inner -= 1
        elif self.open_tags[tag]:
            self.end_run()
            while self._pop() != tag:
                pass
            return
        if block.muted:
            block.muted -= tag == block.muted_tag
        elif tag == "a":
            block.in_link = False

    def _stands_apart(self, tag: str, names: str) -> bool:
        """Return whether an inline or custom element is boilerplate located between blocks."""
        is_between_blocks = self.is_blank and self.stack[-1].tag in _CONTAINER_TAGS
        return (
            is_between_blocks
            and tag != "a"
            and tag not in _IGNORED_TAGS
            and get_region_flags(tag, names).furniture
        )

    def _start_inline(self, tag: str, attributes: str, hidden: bool) -> None:
        block = self.stack[-1]
        block.inner += tag == block.tag
        if block.muted:
            block.muted += tag == block.muted_tag
        elif hidden or tag in _IGNORED_TAGS:
            block.muted_tag, block.muted = tag, 1
        elif tag == "a":
            block.in_link = "href" in attributes.lower()

    def _start_block(self, tag: str, names: str, hidden: bool) -> None:
        self.end_run()
        while self.stack[-1].tag == "p" or self.stack[-1].tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._pop()
        parent = self.stack[-1]
        hidden = hidden or parent.hidden or parent.muted > 0
        self.stack.append(_OpenElement(len(self.nodes), tag, hidden, parent.in_link))
        self.nodes.append(Node(parent.node, tag, names))
        self.open_tags[tag] += 1

    def _pop(self) -> str:
        tag = self.stack.pop().tag
        self.open_tags[tag] -= 1
        return tag


def _parse_attributes(text: str) -> tuple[str, bool]:
    """Return an element's ``names`` string (see :class:`Node`) and whether it is hidden."""
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(text)
    }
    names = " ".join(
        attrs[key] for key in ("class", "role", "itemprop") if key in attrs
    )
    names += f" #{attrs['id']}" if "id" in attrs else ""
    return names, "hidden" in attrs or bool(
        _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
