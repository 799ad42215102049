"""Tests for main-text extraction on synthetic pages and for tree model inference."""

import html
import re
import subprocess
import sys
from itertools import product

import numpy as np
import pytest
from pyspark import cloudpickle

from ridelake.llm import queries
from ridelake.llm.corpus import read_table
from ridelake.llm.dom import parse
from ridelake.llm.main_text import (
    MainTextExtractor,
    sample_labelled_pages,
    train_extractor,
)
from ridelake.llm.tree_model import Forest, TreeModel
from tests.llm.corpora import generate_words, with_conflicting_columns
from tests.support import rows_of
from tests.tables import create_df

# Each layout has placeholders for the article, a menu and boilerplate text.
LAYOUTS = [
    """<header><h1>Site</h1>{menu}</header><div class="cookie-bar">{other}</div><main><article>
    {article}<section id="comments"><h3>Replies</h3>{comments}</section></article></main>
    <aside><p>{other}</aside><footer><p>{other}</footer>""",
    """<div id=top>{menu}</div><div class="wrap has-sidebar"><div class="postBody">{article}
    <div class="share-tools">{other}</div></div><div class="sideBar"><p>{other}</p></div></div>""",
    """<form><div class="c1">{menu}</div><div class="c2"><div class="c3">{article}</div>
    <div class="c4"><h4>More</h4>{menu}<div>{other}</div></div></div>
    <div class="c5">&copy; Site</div></form>""",
    "<table><tr><td>{menu}<td>{article}<td>{other}<tr><td>All rights reserved.</table>",
    """<article>{article}<div class="ad-slot">{other}</div>{menu}<form><label>Mail</label><input>
    <button>Send</button></form><p hidden>{other}</p></article><div><p>{other}</p></div>""",
    """<div class=k>{menu}</div><div class=q><div class=x>{article}</div><div class=y>{comments}
    </div></div><div class=z>{other}</div>""",
    "<div>{other}</div><div>{article}</div><div><h3>2 Comments</h3><p>{other}<p>{other}</div>",
]


def generate_sentence(rng, num_words):
    return " ".join(generate_words(rng, num_words)).capitalize() + "."


def generate_page(rng, layout):
    """Return the HTML of a synthetic page and its expected main text."""
    tags = ["h1", "p", "p", "h2", "li", "li", "blockquote", "p"]
    blocks = [
        generate_sentence(rng, num_words) for num_words in (4, 60, 1, 2, 3, 5, 12, 40)
    ]
    article = "".join(f"<{tag}>{text}</{tag}>" for tag, text in zip(tags, blocks))
    body = layout.format(
        article=re.sub("<li>.*</li>", r"<ul>\g<0></ul>", article),
        menu="<ul>"
        + "".join(f"<li><a href=/{w}>{w}</a>" for w in generate_words(rng, 6))
        + "</ul>",
        other=generate_sentence(rng, 15),
        comments="".join(
            f"<article>Sam<p>{generate_sentence(rng, 50)}</article>" for _ in range(12)
        ),
    )
    return (
        f"<!DOCTYPE html><html><head><title>T</title></head><body>{body}",
        "\n\n".join(blocks),
    )


def create_pages_df(spark, pages):
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    return with_conflicting_columns(
        create_df(spark, "page_id bigint, html string, truth string", rows)
    )


def extract_texts(extractor, pages_df):
    return [
        text for _, text in rows_of(pages_df.select("page_id", extractor.main_text()))
    ]


def test_marginals_match_brute_force_enumeration():
    np_rng = np.random.default_rng(3)
    parents = np.array([-1, 0, 1, 1, 0, -1, 5])
    kinds = np_rng.integers(0, 2, 7)
    forest = Forest(parents, kinds, np_rng.normal(size=(7, 3)))
    model = TreeModel(np_rng.normal(size=(2, 3)), np_rng.normal(size=(2, 2, 2)))

    def log_potential(labels, node):
        unary = labels[node] * forest.features[node] @ model.weights[kinds[node]]
        pairwise = model.couplings[kinds[node], labels[parents[node]], labels[node]]
        return unary + pairwise * (parents[node] >= 0)

    states = list(product((0, 1), repeat=7))
    weights = np.exp(
        [sum(log_potential(labels, node) for node in range(7)) for labels in states]
    )
    assert model.marginals(forest)[0] == pytest.approx(np.average(states, 0, weights))


@pytest.mark.parametrize(
    "markup, blocks",
    [
        ("<p>a&amp;lt;<b>b</b>&#233;&nbsp;\n c<br>d<P>e", ["a&lt;bé c d", "e"]),
        ('<script>x="</p>"</SCRIPT>a<!-- <p>b -->c<style>p{}', ["ac"]),
        ('<div title="a>b">1 < 2</div></i></div>x<![if y]>', ["1 < 2", "x"]),
        (
            "a<span hidden><span>b</span>c</span>d<svg><text>e</text></svg><svg/>f",
            ["adf"],
        ),
        ("&#" + "9" * 5000 + ";<a href='x", ["\ufffd"]),
    ],
)
def test_parses_text_blocks_from_malformed_html(markup, blocks):
    assert [node.text for node in parse(markup) if node.text] == blocks


def test_page_texts_extracts_corpus_articles_exactly(spark, corpus_dir):
    pages = dict(
        read_table(spark, corpus_dir, "pages").select("page_id", "html").collect()
    )
    result = queries.page_texts(spark, corpus_dir).collect()
    assert len(result) == len(pages)
    for row in result:
        article = re.search("<article>(.*)</article>", pages[row.page_id], re.DOTALL)[1]
        blocks = (
            re.sub("<.*?>", "", block) for block in re.split("</?(?:p|h1)>", article)
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        assert (row.text, row.n_chars) == (text, len(text))


def test_handles_unseen_layouts_and_edge_case_pages(spark, corpus_dir, rng):
    long_text = generate_sentence(rng, 50_000)
    pages = [generate_page(rng, layout) for layout in LAYOUTS * 4]
    pages += [
        (None, ""),
        ("", ""),
        ("<nav><a href=/>Home</a></nav><footer>Bye.</footer>", ""),
    ]
    pages += [("<div>" * 5000 + long_text, long_text), ("Only text.", "Only text.")]
    extractor = train_extractor(read_table(spark, corpus_dir, "pages"))
    assert extract_texts(extractor, create_pages_df(spark, pages)) == [
        text for _, text in pages
    ]


def test_labelled_pages_override_the_prior(spark, rng):
    def generate_page_labelled_without_title():
        markup, text = generate_page(rng, rng.choice(LAYOUTS))
        return markup, text.split("\n\n", 1)[1]

    labelled_df = create_pages_df(
        spark, [generate_page_labelled_without_title() for _ in range(20)]
    )
    extractor = train_extractor(labelled_df, "truth", pull=0.4)
    held_out = [generate_page_labelled_without_title() for _ in range(10)]
    assert extract_texts(extractor, create_pages_df(spark, held_out)) == [
        text for _, text in held_out
    ]


def test_keeps_topic_named_sections_and_drops_boilerplate_sections(
    spark, corpus_dir, rng
):
    content_sections = {
        "discussion": "Discussion",
        "side-effects": "Side effects",
        "binary-search": "2.1 Halving the range",
        "Social_life": "Social life",
        "comments-in-python": "Comments in Python",
        "s4": "Related Work",
    }
    boilerplate_sections = {
        "comments": "Join in",
        "discussion-box": "Your turn",
        "s5": "Related posts",
    }
    markup, blocks = "<h1>Title</h1>", ["Title"]
    for section_id, heading in (content_sections | boilerplate_sections).items():
        text = generate_sentence(rng, 40)
        markup += (
            f'<section id="{section_id}"><h2>{heading}</h2><p>{text}</p></section>'
        )
        blocks += [heading, text] * (section_id in content_sections)
    pages = [(f"<nav>Home</nav><{tag}>{markup}</{tag}>",) for tag in ("article", "div")]
    extractor = train_extractor(read_table(spark, corpus_dir, "pages"))
    assert (
        extract_texts(extractor, create_pages_df(spark, pages))
        == ["\n\n".join(blocks)] * 2
    )


def test_sample_reaches_requested_size_with_sparse_labels(spark):
    labelled_page = ("<article><p>Marked.</p></article>", "Marked.")
    pages_df = create_pages_df(
        spark, [("<p>Unmarked.",) if n % 100 else labelled_page for n in range(3000)]
    )
    assert [
        len(sample_labelled_pages(pages_df, column, 20)) for column in ("truth", None)
    ] == [20, 20]


def test_empty_training_set_falls_back_to_prior(spark, rng):
    markup, text = generate_page(rng, LAYOUTS[0])
    extractor = train_extractor(create_pages_df(spark, []))
    assert extract_texts(extractor, create_pages_df(spark, [])) == []
    assert (
        extract_texts(extractor, create_pages_df(spark, [(markup,)] * 2)) == [text] * 2
    )


def test_task_unpickles_without_package_installed(tmp_path):
    pickled_task = cloudpickle.dumps(MainTextExtractor()._extract)
    script = "import pickle, sys; sys.modules['ridelake'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=pickled_task, cwd=tmp_path, check=True
    )
