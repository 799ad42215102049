"""Extract the main text of web pages with a graphical model over each page's DOM tree.

Each block element and text node is labelled as content or boilerplate. Node features score the
labels and parent-child potentials favour agreement, so a short line in an article is kept and a
long one among adverts is dropped. Text is kept if its marginal content probability exceeds 0.5.

Training also learns a weight for each word in a class, id or role attribute. The feature applies
only to that element; message passing propagates its effect to descendant text at any depth.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, lit, shiftrightunsigned, xxhash64

from ridelake.llm.corpus import apply_arrow_udf, sanitise_text
from ridelake.llm.dom import TEXT, parse
from ridelake.llm.page_features import PRIOR_WEIGHTS, PageOutline
from ridelake.llm.page_names import WORD_HASH_BUCKETS, WORDS_PER_NAME
from ridelake.llm.tree_model import Forest, TreeModel

BLOCK_SEPARATOR = "\n\n"

# Node row layout: backward offset to the parent, text node flag, features, attribute word hashes.
_NODE_ROW_WIDTH = 2 + len(PRIOR_WEIGHTS) + WORDS_PER_NAME
_PRIOR_MODEL = TreeModel(
    np.array(list(PRIOR_WEIGHTS.values())).T[::-1],
    np.array([0.5 * np.eye(2)] * 2),
    np.zeros(WORD_HASH_BUCKETS),
)
# Markup labels are weaker evidence than ground-truth text, as the features already reflect markup.
_MARKUP_REGULARISATION = 50.0
_TEXT_REGULARISATION = 1.0


@dataclass(frozen=True)
class MainTextExtractor:
    """Extracts the main text from HTML using a model of the DOM tree."""

    model: TreeModel = _PRIOR_MODEL

    def main_text(self, html_col: str = "html") -> Column:
        """Return all of a page's content blocks in document order, separated by blank lines.

        Returns an empty string if the page is null or has no content. Malformed HTML is parsed on
        a best-effort basis. Rows are processed independently.
        """
        return apply_arrow_udf(self._extract, "string", sanitise_text(html_col))

    def _extract(self, pages: pa.Array) -> pa.Array:
        outlines = [PageOutline(parse(page)) for page in pages.to_pylist()]
        rows = np.vstack(
            [np.empty((0, _NODE_ROW_WIDTH)), *map(_build_node_rows, outlines)]
        )
        content_flags = iter(
            (self.model.marginals(_build_forest(rows))[0] > 0.5).tolist()
        )
        texts = [
            _join_blocks(
                node.text
                for node, is_content in zip(outline.nodes, content_flags)
                if is_content
            )
            for outline in outlines
        ]
        return pa.array(texts, pa.string())


def train_extractor(
    pages: DataFrame,
    label_col: str | None = None,
    max_pages: int = 200,
    pull: float | None = None,
) -> MainTextExtractor:
    """Fit on a deterministic sample of up to ``max_pages`` labelled (``page_id``, ``html``) rows.

    ``label_col`` names the ground-truth text column. If omitted, labels come from pages with
    semantic markup such as ``<article>``. Each page is used twice, once with that markup masked,
    so the model generalises to pages without it.

    ``pull`` is the regularisation strength towards the prior weights: 1 by default, or 50 without
    ``label_col``. Enough labels outweigh the prior; with none, the prior weights are unchanged.
    Rows are not deduplicated, and other columns are ignored.
    """
    if pull is None:
        pull = _TEXT_REGULARISATION if label_col else _MARKUP_REGULARISATION
    sample = sample_labelled_pages(pages, label_col, max_pages)
    rows = (
        np.frombuffer(b"".join(sample), np.float32)
        .reshape(-1, _NODE_ROW_WIDTH + 1)
        .astype(float)
    )
    return MainTextExtractor(
        _PRIOR_MODEL.fitted(_build_forest(rows[:, :-1]), rows[:, -1].astype(int), pull)
    )


def sample_labelled_pages(
    pages: DataFrame, label_col: str | None, size: int
) -> list[bytes]:
    """Return serialised node rows for up to ``size`` labelled pages.

    The sampling fraction grows until there are enough pages or all have been scanned.
    """
    fraction = 2 * size / max(pages.count(), 1)
    hashed_pages = pages.select(
        sanitise_text("html").alias("html"),
        (col(label_col) if label_col else lit(None)).cast("string").alias("truth"),
        (shiftrightunsigned(xxhash64("page_id"), 1) / 2.0**63).alias("draw"),
    )
    candidates = hashed_pages.filter("truth IS NOT NULL") if label_col else hashed_pages
    while True:
        examples = candidates.filter(col("draw") <= fraction).select(
            "draw",
            apply_arrow_udf(_build_training_examples, "binary", "html", "truth").alias(
                "nodes"
            ),
        )
        top_rows = examples.orderBy(length("nodes") == 0, "draw", "nodes").take(size)
        sample = [row.nodes for row in top_rows if row.nodes]
        if len(sample) == size or fraction >= 1:
            return sample
        fraction *= 2 * size / max(len(sample), 1)


def _build_training_examples(pages: pa.Array, truths: pa.Array) -> pa.Array:
    return pa.array(
        map(_build_training_example, pages.to_pylist(), truths.to_pylist()), pa.binary()
    )


def _build_training_example(page: str, truth: str | None) -> bytes:
    """Serialise a page's labelled node rows, once as is and once with semantic markup masked."""
    outline = PageOutline(parse(page))
    if truth is None:
        content_indices = set(outline.marked_text())
        if not content_indices:
            return b""
    else:
        blocks = set(truth.split(BLOCK_SEPARATOR)) - {""}
        content_indices = {
            i for i, node in enumerate(outline.nodes) if node.text in blocks
        }
    # Label elements that contain content, from the content nodes' lowest common ancestor down.
    content_counts = outline.sum_up(
        [int(i in content_indices) for i in range(len(outline.nodes))]
    )
    common_ancestor = max(
        i
        for i, count in enumerate(content_counts)
        if count == content_counts[0] and i not in content_indices
    )
    labels = [
        in_subtree and count > 0
        for in_subtree, count in zip(outline.below(common_ancestor), content_counts)
    ]
    views = [
        _build_node_rows(outline),
        _build_node_rows(PageOutline(outline.nodes, blind=True)),
    ]
    return np.column_stack([np.vstack(views), labels * 2]).astype(np.float32).tobytes()


def _build_node_rows(outline: PageOutline) -> np.ndarray:
    rows = [
        (
            i - node.parent if i else 0,
            node.tag == TEXT,
            *features,
            *outline.name_words(i),
        )
        for i, (node, features) in enumerate(zip(outline.nodes, outline.features()))
    ]
    return np.array(rows, float)


def _build_forest(rows: np.ndarray) -> Forest:
    parent_offsets = rows[:, 0].astype(int)
    parents = np.where(parent_offsets > 0, np.arange(len(rows)) - parent_offsets, -1)
    features, word_hashes = np.hsplit(rows[:, 2:], [len(PRIOR_WEIGHTS)])
    return Forest(parents, rows[:, 1].astype(int), features, word_hashes.astype(int))


def _join_blocks(blocks: Iterable[str]) -> str:
    return BLOCK_SEPARATOR.join(filter(None, blocks))
