"""Parse a web page into a tree of text blocks, annotated with layout hints from their tags and attributes."""

import re
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

# In a labelled page, this attribute marks whether an element contains main text ("yes") or not.
LABEL = "data-main"

# HTML elements grouped by text handling: skipped (text ignored), inline (no block break) and void (no content).
SKIPPED_TAGS = frozenset(
    "script style template noscript title svg iframe object canvas video audio select textarea button".split()
)
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
CONTROL_TAGS = frozenset("input select textarea button".split())
HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
# Inside these tags, class names describe syntax highlighting rather than page layout.
CODE_TAGS = ("pre", "code")

# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Page part -> (tags and ARIA roles that declare it, class or id keywords that suggest it).
PARTS = {
    "main": ("article main", "article body content entry main post prose story text"),
    "menu": (
        "nav menu navigation menubar",
        "breadcrumb crumb links menu nav navbar navigation pager pagination skip tags toc",
    ),
    "header": ("header banner", "brand hdr header logo masthead topbar"),
    "footer": ("footer contentinfo", "colophon copyright foot footer ftr legal"),
    "sidebar": (
        "aside complementary",
        "aside popular rail recommended related share side sidebar social trending widget",
    ),
    "form": ("form search", "form login newsletter search signup subscribe"),
    "notice": (
        "dialog alert alertdialog",
        "alert consent cookie disclaimer gdpr modal notice notification overlay popup",
    ),
    "advert": (
        "",
        "ad adsbygoogle adv advert advertisement advertising banner promo promotion sponsor sponsored",
    ),
    "comments": (
        "",
        "comment discussion disqus feedback replies reply respond responses",
    ),
}
_PART_BY_TAG_OR_ROLE = {
    name: part for part, (names, _) in PARTS.items() for name in names.split()
}
_PART_BY_KEYWORD = {
    word + suffix: part
    for part, (_, words) in PARTS.items()
    for word in words.split()
    for suffix in ("", "s")
}
# These words are rare in article section titles but common in boilerplate.
_RARE_IN_TITLES = re.compile(
    "comment|repl(y|ies)|respon|advert|sponsor|newsletter|subscribe|cookie",
    re.IGNORECASE,
)
_ATTRIBUTE_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_IGNORED_CLASS_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python rejects integers with thousands of digits; eight digits already exceed the largest code point.
_OVERLONG_REFERENCE = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Block:
    """An element, or a ``#text`` node for the direct text of an element with child blocks. Counts cover the subtree.

    ``titled`` is true if the element's id (``anchor``) only repeats its heading text (``wording``).
    """

    tag: str
    parent: "Block | None"
    declared: str | None = None
    suggested: frozenset[str] = frozenset()
    classes: str = ""
    anchor: str = ""
    wording: list[str] | None = None
    titled: bool = False
    hidden: bool = False
    labelled_main: bool = False
    children: list["Block"] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    marks: int = 0
    tags: int = 1
    controls: int = 0
    index: int = -1


class Page(NamedTuple):
    """Non-empty blocks (parents before children) and text runs in document order. Only leaf blocks own runs."""

    blocks: list[Block]
    runs: list[tuple[Block | None, str]]

    def text(self, keep_mask: list[bool]) -> str:
        """Return the text of the blocks selected by ``keep_mask``, space-separated and with whitespace collapsed."""
        return " ".join(
            "".join(
                run if block is None or keep_mask[block.index] else " "
                for block, run in self.runs
            ).split()
        )


def read_page(html: str) -> Page:
    """Parse any string as HTML, closing unclosed elements as a browser would."""
    parser = _PageParser()
    parser.feed(
        _OVERLONG_REFERENCE.sub(r"&#\1", html.removeprefix("\N{BYTE ORDER MARK}"))
    )
    parser.close()

    text_nodes = {}
    for block in reversed(parser.blocks):
        if block.chars and block.children:
            text_node = Block("#text", block, labelled_main=block.labelled_main)
            text_node.chars, text_node.link_chars, text_node.marks = (
                block.chars,
                block.link_chars,
                block.marks,
            )
            text_nodes[block] = text_node
        for child in block.children:
            block.chars += child.chars
            block.link_chars += child.link_chars
            block.marks += child.marks
        block.children = [
            *filter(None, [text_nodes.get(block)]),
            *reversed(block.children),
        ]
        if block.parent:
            block.parent.tags += block.tags
            block.parent.controls += block.controls
            block.parent.children += [block] if block.chars else []

    blocks = [
        node
        for block in parser.blocks
        if block.chars
        for node in (block, text_nodes.get(block))
        if node
    ]
    for index, block in enumerate(blocks):
        block.index = index
    _ignore_heading_ids([block for block in blocks if block.anchor])
    return Page(
        blocks, [(text_nodes.get(block, block), run) for block, run in parser.runs]
    )


def _ignore_heading_ids(blocks_with_id: list[Block]) -> None:
    """Discard layout hints from ids derived from headings, which papers and manuals add to every section.

    An id such as "comments" still counts as a hint unless another titled section follows it.
    """
    has_titled_child = set()
    for block in reversed(blocks_with_id):
        heading = next(
            (
                candidate
                for candidate in (block, *block.children[:1])
                if candidate.wording
            ),
            None,
        )
        words = {word.lower() for word in _ATTRIBUTE_WORD.findall(block.anchor)} - {
            "sec",
            "section",
        }
        if (
            heading
            and words
            and words.issubset(
                map(str.lower, _ATTRIBUTE_WORD.findall("".join(heading.wording)))
            )
        ):
            block.titled = (
                block.parent in has_titled_child
                or not _RARE_IN_TITLES.search(block.anchor)
            )
        if block.titled:
            block.suggested = _suggested_parts(block.classes)
            has_titled_child.add(block.parent)


@lru_cache(maxsize=4096)
def _suggested_parts(names: str) -> frozenset[str]:
    words = _ATTRIBUTE_WORD.findall(_IGNORED_CLASS_PATTERN.sub("", names))
    return frozenset(
        filter(None, (_PART_BY_KEYWORD.get(word.lower()) for word in words))
    )


class _OpenElement(NamedTuple):
    """An open element, the block that owns its text, and the stack depth of the nearest block-level element."""

    tag: str
    block: Block
    block_depth: int
    in_link: bool
    silent: bool


class _PageParser(HTMLParser):
    _BREAK = (None, " ")

    def __init__(self):
        super().__init__()
        self.blocks = [Block("body", None)]
        self.runs: list[tuple[Block | None, str]] = []
        self._open = [_OpenElement("body", self.blocks[0], 0, False, False)]
        self._depths: dict[str, list[int]] = {}

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        top = self._open[-1]
        top.block.controls += tag in CONTROL_TAGS
        if tag in VOID_TAGS:
            top.block.tags += 1
            self.runs += [self._BREAK] if tag in ("br", "hr") else []
            return
        skip_text = top.silent or tag in SKIPPED_TAGS
        is_block = not skip_text and tag not in INLINE_TAGS
        if is_block:
            while (
                enclosing_tag := self._open[top.block_depth].tag
            ) == "p" or enclosing_tag in IMPLIED_END_TAGS.get(tag, ()):
                self._close_from(top.block_depth)
                top = self._open[-1]
            self.runs.append(self._BREAK)

        if attrs and (tag in CODE_TAGS or any(map(self._depths.get, CODE_TAGS))):
            attrs = [
                (name, value) for name, value in attrs if name not in ("class", "id")
            ]
        block = (
            self._block(tag, dict(attrs), top.block)
            if is_block or attrs and not skip_text
            else top.block
        )
        if block is not top.block and (
            is_block or block.hidden or block.suggested - {"main"}
        ):
            self.blocks.append(block)
        else:
            block = top.block
            block.tags += 1
        depth = len(self._open)
        self._depths.setdefault(tag, []).append(depth)
        in_link = top.in_link or tag == "a" and any(name == "href" for name, _ in attrs)
        self._open.append(
            _OpenElement(
                tag, block, depth if is_block else top.block_depth, in_link, skip_text
            )
        )

    def handle_endtag(self, tag: str) -> None:
        depths = self._depths.get(tag)
        if depths and (
            tag not in INLINE_TAGS or depths[-1] > self._open[-1].block_depth
        ):
            self._close_from(depths[-1])
        elif tag in ("p", "br"):
            self.runs.append(self._BREAK)

    def handle_data(self, data: str) -> None:
        top = self._open[-1]
        if top.silent:
            return
        chars = len(data.strip())
        self.runs.append((top.block if chars else None, data))
        if top.block.wording is not None:
            top.block.wording.append(data)
        top.block.chars += chars
        top.block.link_chars += chars * top.in_link
        top.block.marks += data.count(".") + data.count(",") + data.count("。")

    def close(self) -> None:
        """Skip unterminated tags and comments, which the base class would emit as text."""
        while (remaining := self.rawdata).startswith("<") and not self.cdata_elem:
            self.rawdata = ""
            self.feed(
                "" if remaining.startswith("<!--") else remaining.partition(">")[2]
            )
        super().close()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![`` as a comment ending at the next ``>``, since HTML has no marked sections."""
        return self.parse_bogus_comment(i, report)

    def _close_from(self, depth: int) -> None:
        if self._open[-1].block_depth >= depth:
            self.runs.append(self._BREAK)
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()

    @staticmethod
    def _block(tag: str, attributes: dict[str, str | None], parent: Block) -> Block:
        block = Block(
            tag,
            parent,
            _PART_BY_TAG_OR_ROLE.get(tag),
            labelled_main=parent.labelled_main,
        )
        block.wording = [] if tag in HEADING_TAGS else parent.wording
        if attributes:
            block.declared = _PART_BY_TAG_OR_ROLE.get(
                attributes.get("role"), block.declared
            )
            block.classes = " ".join(
                attributes.get(name) or "" for name in ("class", "itemprop")
            )
            block.anchor = attributes.get("id") or ""
            block.suggested = _suggested_parts(f"{block.classes} {block.anchor}")
            block.hidden = (
                "hidden" in attributes
                or _INVISIBLE.search(attributes.get("style") or "") is not None
            )
            block.labelled_main = (
                attributes[LABEL] == "yes"
                if LABEL in attributes
                else parent.labelled_main
            )
        return block
