"""Layout features for the block labeller, describing each block's position in its page.

Blocks that share an innermost boilerplate element form a *region*, as do blocks that have none.
Boilerplate names are only a hint: a container with the class ``ad-free`` may wrap the whole page.
Each block therefore gets features that compare its region with the rest of the page.
"""

from collections import Counter

from starsift.llm.html_blocks import ROLE_BITS, Block, Element

NUM_LAYOUT_FEATURES = 28

_ARTICLE = ROLE_BITS["article"]
_MAIN = ROLE_BITS["main"]
# Prose length in characters, roughly one sentence, at which the prose score reaches 0.5.
_PROSE_HALF_SATURATION = 60
# Names are usually accurate, so a boilerplate region needs several times the prose of the
# unmarked region to outrank it.
_PLAIN_BONUS = 4


def layout_measures(blocks: list[Block]) -> list[list[float]]:
    """Return ``NUM_LAYOUT_FEATURES`` block, region and page features in [0, 1] for each block."""
    page = _PageLayout(blocks)
    region_features = {
        mark: page.measures_of(region) for mark, region in page.regions.items()
    }
    densest_containers = {
        mark: region.densest_box() for mark, region in page.regions.items()
    }
    top_container = densest_containers[page.leader.mark]
    link_block_counts = Counter(
        block.element.container for block in blocks if block.link_share > 0.5
    )

    def is_content_heading(element: Element) -> bool:
        """Check for a heading in a header inside the enclosing region's densest container."""
        mark = element.mark
        if mark is None or mark.roles != ROLE_BITS["header"]:
            return False
        container = densest_containers.get(mark.outer_mark)
        return (
            container is not None
            and container.holds(mark)
            and bool(element.path & ROLE_BITS["heading"])
        )

    def get_block_features(block: Block) -> list[float]:
        element = block.element
        is_link = block.link_share > 0.5
        return [
            _prose_score(len(block.text)),
            block.link_share,
            is_link and (block.n_links > 1 or link_block_counts[element.container] > 1),
            densest_containers[element.mark].holds(element),
            top_container is not None and top_container.holds(element),
            is_content_heading(element),
        ]

    return [
        get_block_features(block) + region_features[block.element.mark]
        for block in blocks
    ]


def in_densest_container(blocks: list[Block]) -> list[bool]:
    """Return whether each block is inside the container with the most non-boilerplate prose."""
    container = _PageLayout(blocks).regions[None].densest_box()
    return [
        container is not None and container.holds(block.element) for block in blocks
    ]


class _Region:
    def __init__(self, mark: Element | None):
        self.mark = mark
        self.prose = 0.0
        self.paths = 0
        self.has_headline = False
        self._by_box = Counter()

    def add(self, block: Block) -> None:
        prose_chars = len(block.text) * (1 - block.link_share)
        self.prose += prose_chars
        self.paths |= block.element.path
        self.has_headline |= block.element.tag == "h1"
        self._by_box[block.element.box] += prose_chars

    def densest_box(self) -> Element | None:
        return max(self._by_box, key=self._by_box.get, default=None)


class _PageLayout:
    """A page's regions. ``leader`` is the highest-scoring candidate for the main content."""

    def __init__(self, blocks: list[Block]):
        marks = dict.fromkeys([None, *(block.element.mark for block in blocks)])
        self.regions = {mark: _Region(mark) for mark in marks}
        self._n_blocks = len(blocks)
        for block in blocks:
            self.regions[block.element.mark].add(block)
        self._framing = {mark.outer_mark for mark in marks if mark}
        self._articles = [
            block.element.mark for block in blocks if block.element.path & _ARTICLE
        ]
        self._has_plain_article = bool(self.regions[None].paths & (_ARTICLE | _MAIN))
        candidates = list(filter(self._is_rival, self.regions.values()))
        self.leader = max(
            candidates,
            key=lambda region: region.prose * (1 if region.mark else _PLAIN_BONUS),
        )
        self._contested = (
            sum(region.prose for region in candidates) + _PROSE_HALF_SATURATION
        )

    def _is_rival(self, region: _Region) -> bool:
        """Return whether the region is a candidate for the main content.

        Any name can be misleading, but ``form`` is the only boilerplate tag used to wrap a page.
        """
        if (mark := region.mark) is None or self._has_plain_article:
            return mark is None
        is_wrapper = mark in self._framing or bool(region.paths & _ARTICLE)
        is_wrapper_form = mark.tag == "form" and (
            is_wrapper or mark.n_blocks == self._n_blocks
        )
        return is_wrapper_form or not mark.has_role_tag

    def measures_of(self, region: _Region) -> list[float]:
        is_candidate = self._is_rival(region)
        mark = region.mark
        candidate_chars = is_candidate * region.prose
        region_features = [
            _prose_score(self.regions[None].prose),
            self._has_plain_article,
            bool(self._articles),
            self._articles[:1] == [mark],
            _prose_score(region.prose),
            region.has_headline,
            is_candidate,
            candidate_chars / self._contested,
            region is self.leader,
            _prose_score(candidate_chars)
            * _PROSE_HALF_SATURATION
            / (self._contested - candidate_chars),
            is_candidate and bool(region.paths & _ARTICLE),
            mark is None,
        ]
        if mark is None:
            return region_features + [0] * 10
        parent_path = mark.container.path
        return region_features + [
            mark.has_role_tag,
            mark.roles == ROLE_BITS["header"],
            mark.tag == "article",
            mark.n_blocks / self._n_blocks,
            mark.n_blocks == self._n_blocks,
            mark in self._framing,
            mark.outer_mark is self.leader.mark,
            bool(parent_path & mark.roles),
            bool(parent_path & (_ARTICLE | _MAIN)),
            bool(region.paths & ~parent_path & _ARTICLE),
        ]


def _prose_score(prose_chars: float) -> float:
    return prose_chars / (prose_chars + _PROSE_HALF_SATURATION)
