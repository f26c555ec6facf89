"""Per-block features for the HTML content extractor. All features are language-independent."""

from typing import NamedTuple

from guildbook.llm.dom import HEADING_TAGS, PARTS, Block, Page

_TEXT_TAGS = frozenset("p blockquote pre figure figcaption caption".split())
_LIST_TAGS = frozenset("ul ol li dl dt dd".split())
_TABLE_TAGS = frozenset("table thead tbody tfoot tr td th".split())
_NO_CUES = (0,) * len(PARTS)


def block_features(page: Page) -> list[tuple[float, ...]]:
    """Build one feature row per block from its tag, attributes, subtree, ancestors, siblings and position."""
    blocks = page.blocks
    if not blocks:
        return []
    outline = _Outline(blocks)
    total_chars = blocks[0].chars
    rows = [()] * len(blocks)
    for parent, siblings in [
        (blocks[0], blocks[:1]),
        *((block, block.children) for block in blocks if block.children),
    ]:
        max_sibling_chars = max(block.chars for block in siblings)
        chars_by_tag, leaf_chars = {}, 0
        for block in siblings:
            chars_by_tag[block.tag] = chars_by_tag.get(block.tag, 0) + block.chars
            leaf_chars += 0 if block.children else block.chars
        parent_features = (
            parent.chars / total_chars,
            _link_density(parent),
            leaf_chars / parent.chars,
            parent.controls,
        )
        shared_features = (*parent_features, len(siblings), _heading_level(siblings[0]))
        for position, block in enumerate(siblings):
            rows[block.index] = (
                *_local_features(block),
                block.chars / total_chars,
                *outline.features(block),
                *shared_features,
                position / len(siblings),
                block.chars / parent.chars,
                block.chars / max_sibling_chars,
                chars_by_tag[block.tag] / parent.chars,
                _link_density(siblings[position - 1]) if position else -1,
                (
                    _link_density(siblings[position + 1])
                    if position + 1 < len(siblings)
                    else -1
                ),
            )
    return rows


def _local_features(block: Block) -> tuple[float, ...]:
    return (
        _heading_level(block),
        _heading_level(block.children[0]) if block.children else -1,
        block.tag in _TEXT_TAGS,
        block.tag in _LIST_TAGS,
        block.tag in _TABLE_TAGS,
        block.tag == "#text",
        block.hidden,
        block.titled,
        *(
            [_cue_strength(block, part) for part in PARTS]
            if block.declared or block.suggested
            else _NO_CUES
        ),
        block.chars,
        block.chars / block.tags,
        _link_density(block),
        block.marks / block.chars,
        block.controls,
        len(block.children),
    )


def _heading_level(block: Block) -> int:
    """Return 6 for ``h1`` down to 1 for ``h6``, or 0 if the block is not a heading."""
    return (
        len(HEADING_TAGS) - HEADING_TAGS.index(block.tag)
        if block.tag in HEADING_TAGS
        else 0
    )


def _cue_strength(block: Block, part: str) -> int:
    """Score from 0 to 3 how strongly a block's markup identifies it as the given page region."""
    return 2 * (block.declared == part) + (part in block.suggested)


def _link_density(block: Block) -> float:
    return block.link_chars / block.chars


def _looks_peripheral(block: Block) -> bool:
    return (
        block.hidden
        or block.declared not in (None, "main")
        or not block.suggested <= {"main"}
    )


class _Ancestry(NamedTuple):
    """Cumulative counts over a block and its ancestors."""

    depth: int
    fences: int
    firm_fences: int
    declared_mains: int
    named_mains: int


class _Outline:
    """Structural features that locate each block relative to the page's landmarks.

    ``fences`` counts blocks that look like boilerplate, and ``firm_fences`` counts definite boilerplate, which excludes
    possible article wrappers. ``_core`` is the block whose children contain the most non-link text outside definite
    boilerplate, and ``_headline`` is the highest-level heading that does not come after it. ``_story`` is their lowest
    common ancestor, and ``_lead`` is the smallest block that contains the headline plus any other text.
    """

    def __init__(self, blocks: list[Block]):
        self._look_down(blocks)
        self._look_up(blocks)
        self._core = max(
            blocks,
            key=lambda block: self._plain_chars[block.index]
            * (1 + self._holds_h1[block.index]),
        )
        headings = [
            block
            for block in blocks[: self._ends[self._core.index]]
            if block.tag in HEADING_TAGS[:2]
        ]
        self._headline = self._story = self._lead = min(
            headings, key=self._rank_as_headline, default=self._core
        )
        while not self._contains(self._story, self._core):
            self._story = self._story.parent
        while (
            self._lead.parent and self._lead.chars == self._headline.chars and headings
        ):
            self._lead = self._lead.parent
        self._of_page = (
            self._holds_main[0],
            self._story.index == 0,
            self._lead.index == 0,
            self._lead.chars - self._headline.chars,
            self._headline.tag == "h1",
        )

    def features(self, block: Block) -> tuple[float, ...]:
        index, core = block.index, self._core
        ancestry = self._ancestry[index]
        core_ancestry = self._ancestry[core.index]
        core_plain_chars = self._plain_chars[core.index] + 1
        return (
            *self._of_page,
            *ancestry,
            ancestry.depth - core_ancestry.depth,
            ancestry.declared_mains - core_ancestry.declared_mains,
            _looks_peripheral(block),
            self._holds_h1[index],
            self._holds_main[index],
            self._plain_chars[index] / core_plain_chars,
            self._plain_chars[(block.parent or block).index] / core_plain_chars,
            self._contains(core, block),
            self._contains(block, core),
            self._contains(self._story, block),
            self._contains(self._lead, block),
            self._contains(block, self._headline),
            index < self._headline.index,
            index >= self._ends[core.index],
        )

    def _look_down(self, blocks: list[Block]) -> None:
        """Record the end index of each subtree and the landmarks it contains."""
        self._ends = list(range(1, len(blocks) + 1))
        self._holds_h1 = [block.tag == "h1" for block in blocks]
        self._holds_main = [
            0 if _looks_peripheral(block) else _cue_strength(block, "main")
            for block in blocks
        ]
        for block in reversed(blocks[1:]):
            index = block.index
            parent_index = block.parent.index
            self._ends[parent_index] = max(self._ends[parent_index], self._ends[index])
            self._holds_h1[parent_index] |= self._holds_h1[index]
            self._holds_main[index] *= "comments" not in block.suggested
            self._holds_main[parent_index] = max(
                self._holds_main[parent_index], self._holds_main[index]
            )

    def _look_up(self, blocks: list[Block]) -> None:
        """Record each block's ancestry, and attribute non-link text to the nearest ancestor with multiple children."""
        self._ancestry, self._plain_chars, containers = [], [0] * len(blocks), []
        for block in blocks:
            parent = block.parent
            depth, boilerplate, definite_boilerplate, declared, named = (
                self._ancestry[parent.index] if parent else (0,) * 5
            )
            if _looks_peripheral(block):
                may_wrap = self._may_wrap(
                    block, block.chars / blocks[0].chars, declared + named
                )
                boilerplate = boilerplate + 1
                definite_boilerplate = definite_boilerplate + (not may_wrap)
            declared = declared + (block.declared == "main")
            named = named + ("main" in block.suggested)
            self._ancestry.append(
                _Ancestry(depth + 1, boilerplate, definite_boilerplate, declared, named)
            )
            containers.append(
                0
                if not parent
                else (
                    containers[parent.index]
                    if len(parent.children) == 1
                    else parent.index
                )
            )
            if not block.children and not definite_boilerplate:
                self._plain_chars[containers[-1]] += (
                    block.chars - block.link_chars
                ) * 3 ** min(declared, 2)

    def _may_wrap(self, block: Block, text_ratio: float, in_main: int) -> bool:
        """Check whether a boilerplate-like block may wrap the article. Weaker landmarks need a higher text ratio."""
        if self._holds_h1[block.index] or self._holds_main[block.index] > 1:
            return not block.hidden and (
                text_ratio > 0.2 or bool(in_main and self._holds_h1[block.index])
            )
        return (
            not block.hidden
            and bool(self._holds_main[block.index])
            and text_ratio > 0.6
        )

    def _contains(self, outer: Block, inner: Block) -> bool:
        return outer.index <= inner.index < self._ends[outer.index]

    def _rank_as_headline(self, heading: Block) -> tuple:
        in_boilerplate = self._ancestry[heading.index].firm_fences > 0
        return (
            in_boilerplate,
            heading.link_chars == heading.chars,
            heading.tag,
            abs(heading.index - self._core.index),
        )
