"""Extract DOM node features for separating a page's main text from boilerplate."""

import math
import re
from collections import Counter

from ridelake.llm.dom import HEADINGS, TEXT, Node
from ridelake.llm.page_names import (
    RegionFlags,
    is_boilerplate_id,
    get_region_flags,
    id_matches_heading,
    hash_name_words,
)

# Prior weights as (text node, element) pairs. Training starts from them and regularises towards
# them, so they cover cases that are missing from the labelled pages.
PRIOR_WEIGHTS = {
    "bias": (-2.0, -1.0),
    "in_furniture": (-12.0, -4.0),
    "doubtful_id": (0.0, -2.0),
    "in_article": (3.0, 1.0),
    "beside_article": (-4.0, -1.0),
    "in_densest": (3.0, 2.0),
    "under_headline": (2.5, 1.0),
    "in_repeated_box": (-3.5, -1.5),
    "mostly_links": (-8.0, -2.0),
    "length": (1.0, 0.0),
    "paragraph": (0.5, 0.0),
    "title": (3.5, 0.0),
    "heading": (1.0, 0.0),
    "ends_sentence": (0.5, 0.0),
    "notice": (-4.0, 0.0),
}

# Tags that sites use to wrap an entire page, regardless of class or id.
_WRAPPER_TAGS = frozenset("article div form main section table td tr".split())
_TEXT_LEVEL_TAGS = frozenset("blockquote dd dl figure li ol p ul".split())
_PROSE_START_TAGS = HEADINGS | {"p"}
_DIGITS = re.compile(r"[-_]\d+")
_NOTICE_PATTERN = re.compile(
    r"©|all rights reserved|uses? cookies|privacy policy|terms of (?:use|service)|advertisement"
    r"|sponsored|our newsletter|leave a (?:comment|reply)"
)
# Headings that introduce a comment section or related content.
_BOILERPLATE_HEADING_PATTERN = re.compile(
    r"[\d\W]*(?:(?:reader )?comments?|replies|responses|kommentare|commentaires|comentarios"
    r"|related(?: (?:articles?|content|links|news|pages|posts?|reading|stories|topics|videos))?"
    r"|recommended|most (?:read|popular))[\d\W]*",
    re.IGNORECASE,
)
_SENTENCE_ENDS = tuple('.!?:…。"”')
_LONG_TEXT_LENGTH = 300
# Fraction of a container's prose score that propagates to its parent.
_PROSE_DECAY = 0.6
# Score multiplier for prose directly under a headline.
_HEADLINE_BOOST = 3
# Score multiplier for prose that shares its container with a menu, as in a sidebar.
_NEAR_MENU_FACTOR = 0.5


class PageOutline:
    """A page's DOM nodes, annotated with subtree sizes and page regions.

    If ``blind`` is set, class, id and role names and landmark tags are ignored, as if the page used
    only generic containers.
    """

    def __init__(self, nodes: list[Node], blind: bool = False):
        self.nodes = nodes
        self.blind = blind
        self.chars = self.sum_up([len(node.text) for node in nodes])
        self.link_chars = self.sum_up([node.link_chars for node in nodes])
        self.titles = self._count("h1")
        self.is_line = self._lines()
        self.in_story = self._in_story(blind)
        self.is_repeated = self._repeated_boxes()
        self.doubtful_ids: set[int] = set()
        self.in_furniture = [False] * len(nodes)
        self.in_article = [False] * len(nodes)
        self._find_regions(blind)

    def sum_up(self, values: list) -> list:
        """Accumulate per-node values into subtree totals, in place."""
        for idx in range(len(values) - 1, 0, -1):
            values[self.nodes[idx].parent] += values[idx]
        return values

    def below(self, root_idx: int) -> list[bool]:
        """Flag the node at ``root_idx`` and all its descendants."""
        in_subtree: list[bool] = []
        for idx, node in enumerate(self.nodes):
            in_subtree.append(
                idx == root_idx or idx > root_idx and in_subtree[node.parent]
            )
        return in_subtree

    def mostly_links(self, idx: int) -> float:
        """Score a node's link density from 0 (at most 50% link text) to 1 (at least 80%)."""
        return min(
            max((self.link_chars[idx] / (self.chars[idx] or 1) - 0.5) / 0.3, 0.0), 1.0
        )

    def marked_text(self) -> list[int]:
        """Return the indices of text nodes that the page's markup identifies as article content."""
        return [
            idx
            for idx, node in enumerate(self.nodes)
            if node.text and self.in_article[idx] and self.mostly_links(idx) < 1
        ]

    def features(self) -> list[tuple]:
        """Return one feature vector per node, in ``PRIOR_WEIGHTS`` order."""
        densest_idx, with_headline = self._centres()
        has_article = bool(self.marked_text())
        in_densest = self.below(densest_idx)
        under_headline = [False] * len(self.nodes)
        in_repeated = [False] * len(self.nodes)
        rows = []
        for idx, node in enumerate(self.nodes):
            tag = self.nodes[node.parent].tag if node.tag == TEXT else node.tag
            under_headline[idx] = (
                idx in with_headline
                or self.is_line[idx]
                and under_headline[node.parent]
            )
            in_repeated[idx] = idx != densest_idx and (
                self.is_repeated[idx] or in_repeated[node.parent]
            )
            rows.append(
                (
                    1.0,
                    self.in_furniture[idx],
                    idx in self.doubtful_ids,
                    self.in_article[idx],
                    has_article and not self.in_article[idx],
                    in_densest[idx],
                    under_headline[idx],
                    in_repeated[idx],
                    0.0 if tag == "h1" else self.mostly_links(idx),
                    min(math.log(self.chars[idx] + 1, _LONG_TEXT_LENGTH), 1.0),
                    tag == "p",
                    tag == "h1",
                    tag in HEADINGS,
                    node.text.endswith(_SENTENCE_ENDS),
                    0 < len(node.text) < _LONG_TEXT_LENGTH
                    and bool(_NOTICE_PATTERN.search(node.text.lower())),
                )
            )
        return rows

    def name_words(self, idx: int) -> list[int]:
        """Return the hashed words of a node's names, excluding an id derived from its heading."""
        all_names = "" if self.blind else self.nodes[idx].names
        names, _, element_id = all_names.partition(" #")
        heading = element_id and (self._heading(idx, 0) or self._heading(idx, 1))
        return hash_name_words(
            names if heading and id_matches_heading(element_id, heading) else all_names
        )

    def _count(self, *tags: str) -> list[int]:
        return self.sum_up([int(node.tag in tags) for node in self.nodes])

    def _find_regions(self, blind: bool) -> None:
        landmark_counts = self._count("article", "main")
        remaining_titles = self.titles[0]
        for idx, node in enumerate(self.nodes[1:], 1):
            is_boilerplate = self.in_furniture[node.parent]
            is_article = self.in_article[node.parent]
            if node.tag != TEXT and not is_boilerplate:
                flags = RegionFlags() if blind else self._marks(idx)
                is_article = is_article or flags.article
                is_article_header = is_article and (
                    self.titles[idx] or not remaining_titles
                )
                has_boilerplate_hint = (
                    flags.furniture
                    or (flags.header and not is_article_header)
                    or (
                        not self.titles[idx]
                        and bool(
                            _BOILERPLATE_HEADING_PATTERN.fullmatch(
                                self._heading(idx, 1)
                            )
                        )
                    )
                )
                is_boilerplate = has_boilerplate_hint and not self._wraps_page(
                    idx, landmark_counts[idx] > 0
                )
            remaining_titles -= node.tag == "h1"
            self.in_furniture[idx] = is_boilerplate
            self.in_article[idx] = (
                is_article and not is_boilerplate and not self.is_repeated[idx]
            )
        if not blind:
            self._narrow_to_lead()

    def _wraps_page(self, idx: int, has_landmark: bool) -> bool:
        tag = self.nodes[idx].tag
        text_ratio = self.chars[idx] / (self.chars[0] or 1)
        if self.titles[idx] or tag == "form" and has_landmark:
            return tag in _WRAPPER_TAGS and text_ratio > 0.5
        return tag in _WRAPPER_TAGS and text_ratio > 0.9 and not self.titles[0]

    def _narrow_to_lead(self) -> None:
        """Restrict the article region to the main ``<article>`` element, if there is one.

        An ``<article>`` with its own title and paragraphs takes precedence over other article
        markup. Sibling articles are treated as teasers, and nested articles as comments.
        """
        enclosing_articles = [0] * len(self.nodes)
        prose_chars: Counter[int] = Counter()
        titled_articles = set()
        for idx, node in enumerate(self.nodes[1:], 1):
            article_idx = enclosing_articles[idx] = (
                idx if node.tag == "article" else enclosing_articles[node.parent]
            )
            if article_idx and self.in_article[idx] and node.tag == "h1":
                titled_articles.add(article_idx)
            elif self.in_article[idx] and node.tag == "p":
                prose_chars[article_idx] += self.chars[idx]
        main_idx = max(sorted(titled_articles), key=prose_chars.__getitem__, default=0)
        if prose_chars[main_idx] <= prose_chars[0]:
            return
        for idx, article_idx in enumerate(enclosing_articles):
            self.in_article[idx] &= article_idx == main_idx
            self.in_furniture[idx] |= article_idx > main_idx

    def _marks(self, idx: int) -> RegionFlags:
        """Return an element's region flags, allowing for article section ids that name a topic.

        Such an id is ignored if it matches the heading. If it mixes a boilerplate keyword with
        other words, it is only recorded as ambiguous in ``doubtful_ids``.
        """
        node = self.nodes[idx]
        flags, (names, _, element_id) = get_region_flags(
            node.tag, node.names
        ), node.names.partition(" #")
        heading = (
            flags != RegionFlags()
            and element_id
            and (self._heading(idx, 0) or self._heading(idx, 1))
        )
        if not heading or not self.in_story[node.parent]:
            return flags
        if not id_matches_heading(element_id, heading):
            if not flags.furniture or is_boilerplate_id(element_id):
                return flags
            self.doubtful_ids.add(idx)
        return get_region_flags(node.tag, names)

    def _heading(self, idx: int, depth: int) -> str:
        """Return the heading text of an element (depth 0) or its first child (depth 1), if any."""
        match self.nodes[idx + depth : idx + depth + 2]:
            case [heading, text_node] if heading.tag in HEADINGS and (
                heading.parent == idx or not depth
            ):
                return text_node.text
        return ""

    def _lines(self) -> list[bool]:
        """Flag text nodes, text-level elements and their single-child wrappers."""
        child_counts = Counter(node.parent for node in self.nodes)
        is_text_level = [
            node.tag == TEXT or node.tag in _TEXT_LEVEL_TAGS for node in self.nodes
        ]
        for idx in range(len(self.nodes) - 1, 0, -1):
            parent = self.nodes[idx].parent
            is_text_level[parent] |= (
                is_text_level[idx] and parent > 0 and child_counts[parent] == 1
            )
        return is_text_level

    def _repeated_boxes(self) -> list[bool]:
        """Flag repeated sibling containers that have no headline, such as comments."""
        headline_counts = self._count("h1", "h2")
        paragraph_counts = self._count("p")
        in_content = self.in_story

        def is_candidate(idx: int, node: Node) -> bool:
            if not self.chars[idx] or headline_counts[idx]:
                return False
            starts_with_prose = self.nodes[idx + 1].tag in _PROSE_START_TAGS
            if node.tag == "li":
                return (
                    paragraph_counts[idx] > 0
                    and not starts_with_prose
                    and not in_content[idx]
                )
            is_section = node.tag == "div" and starts_with_prose and in_content[idx]
            return not self.is_line[idx] and not is_section

        signatures = {
            idx: (node.parent, node.tag, _DIGITS.sub("", node.names))
            for idx, node in enumerate(self.nodes)
            if node.tag in ("article", "div", "li") and is_candidate(idx, node)
        }
        signature_counts = Counter(signatures.values())
        return [
            signature_counts[signatures.get(idx)] >= 3 for idx in range(len(self.nodes))
        ]

    def _in_story(self, blind: bool) -> list[bool]:
        """Flag nodes within an element that is marked as an article or headed by a title."""
        in_content = [
            not blind and get_region_flags(node.tag, node.names).article
            for node in self.nodes
        ]
        for idx, node in enumerate(self.nodes[1:], 1):
            in_content[node.parent] |= self.is_line[idx] and self.titles[idx] > 0
        for idx, node in enumerate(self.nodes[1:], 1):
            in_content[idx] |= in_content[node.parent]
        return in_content

    def _centres(self) -> tuple[int, set[int]]:
        """Return the container with the highest prose score and the containers with a headline.

        Prose held directly by a container scores higher than nested prose.
        """
        direct_scores = [0.0] * len(self.nodes)
        nested_scores = [0.0] * len(self.nodes)
        with_headline, with_menu = set(), set()
        for idx in range(len(self.nodes) - 1, 0, -1):
            node = self.nodes[idx]
            if self.in_furniture[idx]:
                continue
            if node.tag == "h1" or self.is_line[idx] and idx in with_headline:
                with_headline.add(node.parent)
            if node.tag == "ul" and self.mostly_links(idx) == 1:
                with_menu.add(node.parent)
            if self.is_line[idx] and not self.is_repeated[idx]:
                direct_scores[node.parent] += (
                    direct_scores[idx] + len(node.text) - node.link_chars
                )
                nested_scores[node.parent] += nested_scores[idx]
            else:
                if idx in with_menu and idx not in with_headline:
                    direct_scores[idx] *= _NEAR_MENU_FACTOR
                decay = _PROSE_DECAY ** (3 if self.is_repeated[idx] else 1)
                nested_scores[node.parent] += decay * (
                    direct_scores[idx] + nested_scores[idx]
                )

        def score_prose(idx: int) -> float:
            return nested_scores[idx] + direct_scores[idx] * (
                _HEADLINE_BOOST if idx in with_headline else 1
            )

        return (
            max(
                (
                    idx
                    for idx, is_text_level in enumerate(self.is_line)
                    if not is_text_level
                ),
                key=score_prose,
            ),
            with_headline,
        )
