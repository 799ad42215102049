"""Tests for main-text extraction on synthetic pages covering a range of site layouts.

In a layout template, ``[[n]]`` is an article block of n words, ``((n))`` is n words of boilerplate
and ``@`` is a menu.
"""

import re

import pytest

from ridelake.llm.corpus import read_table
from ridelake.llm.main_text import train_extractor
from tests.llm.corpora import generate_words
from tests.support import rows_of
from tests.tables import create_df

UNAMBIGUOUS_LAYOUTS = {
    "three_parts": (
        "<nav>@</nav><article><h1>[[5]]</h1><div class=part><p>[[40]]<p>[[30]]</div>"
        "<div class=ad>((12))</div><div class=part><p>[[40]]<p>[[30]]</div><div class=ad>((12))"
        "</div><div class=part><p>[[40]]<p>[[30]]</div><div class=ad>((12))</div></article>"
        "<footer>((9))</footer>"
    ),
    "three_parts_plain": (
        "<div>@</div><div><h1>[[5]]</h1><div class=b><p>[[40]]<p>[[30]]</div><div class=b>"
        "<p>[[40]]<p>[[30]]</div><div class=b><p>[[40]]<p>[[30]]</div><div class=b><p>[[40]]"
        "<p>[[30]]</div></div><div>&copy; ((9))</div>"
    ),
    "h3_sections": (
        "<nav>@</nav><main><h1>[[5]]</h1><div><h3>[[3]]</h3><p>[[40]]</div><div><h3>[[3]]</h3>"
        "<p>[[40]]</div><div><h3>[[3]]</h3><p>[[40]]</div><div><h3>[[3]]</h3><p>[[40]]</div>"
        "</main><footer>((9))</footer>"
    ),
    "content_wraps_header": (
        "<div id=content><div class=header><p>((10))</p>@</div><div class=text><h1>[[5]]</h1>"
        "<p>[[50]]<p>[[40]]</div><div class=footer>((9))</div></div>"
    ),
    "main_wraps_header": (
        "<div class=main-wrapper><header><h2>((2))</h2><p>((8))</p></header><article><h1>[[5]]"
        "</h1><p>[[50]]<p>[[40]]</article><div class=box><p>((25))</p></div></div>"
    ),
    "list_comments": (
        "<div>@</div><div><div><h1>[[5]]</h1><p>[[50]]<p>[[40]]</div><ol><li><b>((1))</b>"
        "<p>((40))</p></li><li><b>((1))</b><p>((40))</p></li><li><b>((1))</b><p>((40))</p></li>"
        "<li><b>((1))</b><p>((40))</p></li><li><b>((1))</b><p>((40))</p></li><li><b>((1))</b>"
        "<p>((40))</p></li></ol></div>"
    ),
    "section_comments": (
        "<div>@</div><div><div><h1>[[5]]</h1><p>[[50]]<p>[[40]]</div><div><section><div>((2))"
        "</div><p>((40))</p></section><section><div>((2))</div><p>((40))</p></section><section>"
        "<div>((2))</div><p>((40))</p></section><section><div>((2))</div><p>((40))</p></section>"
        "<section><div>((2))</div><p>((40))</p></section><section><div>((2))</div><p>((40))</p>"
        "</section></div></div>"
    ),
    "two_teasers": (
        "<article><h1>[[5]]</h1><p>[[50]]<p>[[40]]</article><div><article><h2><a href=/x>((5))"
        "</a></h2><p>((20))</p></article><article><h2><a href=/x>((5))</a></h2><p>((20))</p>"
        "</article></div>"
    ),
    "main_teasers": (
        "<main><article><h1>[[5]]</h1><p>[[50]]<p>[[40]]</article><section><article><h2>"
        "<a href=/x>((5))</a></h2><p>((20))</p></article><article><h2><a href=/x>((5))</a></h2>"
        "<p>((20))</p></article><article><h2><a href=/x>((5))</a></h2><p>((20))</p></article>"
        "<article><h2><a href=/x>((5))</a></h2><p>((20))</p></article><article><h2>"
        "<a href=/x>((5))</a></h2><p>((20))</p></article></section></main>"
    ),
    "tagged_article": (
        "<nav>@</nav><article class='post tag-social category-legal'><h1>[[5]]</h1><p>[[30]]"
        "</article><div id=comments><div><p>((50))</div><div><p>((50))</div><div><p>((50))</div>"
        "<div><p>((50))</div><div><p>((50))</div></div>"
    ),
    "has_sidebar_no_h1": (
        "<header><h1>((2))</h1>@</header><div class='layout with-sidebar'><div class=entry>"
        "<h2>[[5]]</h2><p>[[50]]<p>[[40]]</div><div class=sidebar><p>((30))</div></div>"
        "<footer>((9))</footer>"
    ),
    "data_table": (
        "<nav>@</nav><article><h1>[[5]]</h1><p>[[50]]<table><tr><td>[[1]]<td>[[2]]<tr><td>[[1]]"
        "<td>[[2]]<tr><td>[[1]]<td>[[2]]</table><pre>[[8]]</pre><figure><img src=x>"
        "<figcaption>[[6]]</figcaption></figure><p>[[20]]</article>"
    ),
    "foreign_names": (
        "<div class=kopf>@</div><div><h1>[[5]]</h1><p>[[50]]<div class=werbung>((14))</div>"
        "<p>[[40]]<div class=publicidad>((14))</div><div class=commentaires><p>((40))</div></div>"
    ),
    "joined_names": (
        "<div><h1>[[5]]</h1><p>[[50]]<div class=adbox>((14))</div><p>[[40]]"
        "<div class=cookiebar>((14))</div><div id=usercomments><p>((40))</div>"
        "<div class=pagefooter>((12))</div></div>"
    ),
    "inline_ad": (
        "<article><h1>[[5]]</h1><p>[[50]]</p><span class=ad>((10))</span><p>[[40]]</p>"
        "<ins class='sponsor'>((9))</ins></article>"
    ),
    "custom_elements": (
        "<site-header>((6))</site-header><article><h1>[[5]]</h1><p>[[50]]</p><ad-slot>((10))"
        "</ad-slot><p>[[40]]</p></article><site-footer>((9))</site-footer>"
    ),
    "article_header": (
        "<header>@</header><article><header><h1>[[5]]</h1></header><div class=body><p>[[50]]"
        "<p>[[3]]</div><footer>((7))</footer></article>"
    ),
    "title_outside": (
        "<nav>@</nav><div><h1>[[5]]</h1><div class=entry-content><p>[[50]]<p>[[30]]</div></div>"
        "<footer>((9))</footer>"
    ),
    "div_paragraphs": (
        "<div>@</div><div><div>[[50]]</div><div>[[40]]</div><div>[[6]]</div><div>[[30]]</div>"
        "</div><div><div>((8))</div>@</div>"
    ),
    "two_plain_comments": (
        "<div>@</div><div><div><h1>[[5]]</h1><p>[[50]]<p>[[40]]</div><div><div><span>((2))</span>"
        "<p>((30))</p></div><div><span>((2))</span><p>((30))</p></div></div></div>"
    ),
    "comments_in_article": (
        "<article><h1>[[5]]</h1><p>[[50]]<p>[[40]]<section><article><p>((30))</p></article>"
        "<article><p>((30))</p></article></section></article>"
    ),
    "link_paragraph": (
        "<article><h1>[[5]]</h1><p>[[50]]<p><a href=/x>[[12]]</a><p>[[30]]</article>"
    ),
    "blog": (
        "<div id=page class=site><header id=masthead><p class=site-title>((2))</p><nav>@</nav>"
        "</header><div id=content class=site-content><main>"
        "<article class='post-12 post type-post hentry'><header class=entry-header>"
        "<h1 class=entry-title>[[6]]</h1></header><div class=entry-content><p>[[50]]<h2>[[3]]"
        "</h2><p>[[30]]<ul><li>[[4]]<li>[[5]]</ul></div><footer class=entry-footer>((6))</footer>"
        "</article><nav>@</nav><div class=comments-area><ol><li><article><footer>((2))</footer>"
        "<div class=comment-content><p>((30))</div></article><li><article><footer>((2))</footer>"
        "<div class=comment-content><p>((30))</div></article><li><article><footer>((2))</footer>"
        "<div class=comment-content><p>((30))</div></article></ol></div></main><aside><section>"
        "<h2>((2))</h2><p>((20))</section></aside></div></div>"
    ),
    "wiki": (
        "<div id=content><h1 id=firstHeading>[[2]]</h1><div id=bodyContent>"
        "<div class=parser-output><p>[[60]]<h2>[[1]]</h2><p>[[40]]<dl><dt>[[1]]<dd>[[9]]</dl>"
        "</div><div id=catlinks>@</div></div></div><div id=panel>@</div><div id=footer>((12))"
        "</div>"
    ),
    "docs": (
        "<div class=wrapper><div class=toc>@</div><div class=document><div role=main><section>"
        "<h1>[[3]]</h1><p>[[30]]<section><h2>[[2]]</h2><p>[[25]]<pre>[[6]]</pre></section>"
        "<section><h2>[[2]]</h2><p>[[25]]<pre>[[6]]</pre></section><section><h2>[[2]]</h2>"
        "<p>[[25]]<pre>[[6]]</pre></section></section></div></div></div>"
    ),
    "grid": (
        "<div class=container><div class=row><div class=col-12>@</div></div><div class=row>"
        "<div class=col-8><h1>[[5]]</h1><p>[[45]]<p>[[35]]</div><div class=col-4><div class=card>"
        "<h5>((2))</h5><p>((18))</div></div></div><div class=row><div class=col-12>"
        "<p>&copy; ((5))</div></div></div>"
    ),
    "news": (
        "<div role=banner>((4))</div><div role=dialog><p>((25))</div><main><div class=headline>"
        "<h1>[[8]]</h1></div><article><p>[[30]]<aside><p>((15))</aside><p>[[35]]"
        "<div class=newsletterSignup><p>((14))</div><p>[[20]]</article></main>"
    ),
    "split_body": (
        "<nav>@</nav><div class=story><div class=story-top><h1>[[6]]</h1><p>[[15]]</div>"
        "<div class=story-body><div class=column><p>[[35]]<p>[[25]]</div><div class=column>"
        "<p>[[35]]<p>[[25]]</div><div class=column><p>[[35]]<p>[[25]]</div><div class=column>"
        "<p>[[35]]<p>[[25]]</div></div></div><footer>((8))</footer>"
    ),
    "old_table": (
        "<center><table><tr><td colspan=2><font size=5>((2))</font><tr><td>@<td><h2>[[4]]"
        "</h2>[[70]]<p>[[50]]</table></center>"
    ),
    "utility": (
        "<div class='flex p-4'>@</div><div class='mx-auto'><h1 class=text-xl>[[5]]</h1>"
        "<div class='prose'><p>[[45]]<p>[[25]]</div></div><div class='mt-8 text-sm'><p>((12))"
        "</div>"
    ),
    "spanish": (
        "<div id=cabecera>((4))</div><div id=contenido><h1>[[5]]</h1><p>[[45]]<p>[[25]]</div>"
        "<div id=lateral><p>((25))</div><div id=comentarios><p>((40))<p>((40))<p>((40))<p>((40))"
        "<p>((40))</div>"
    ),
    "steps": (
        "<nav>@</nav><div class=post><h2>[[4]]</h2><p>[[30]]<ol><li><b>[[2]]</b><p>[[20]]</p>"
        "</li><li><b>[[2]]</b><p>[[20]]</p></li><li><b>[[2]]</b><p>[[20]]</p></li><li><b>[[2]]"
        "</b><p>[[20]]</p></li></ol></div><footer>((6))</footer>"
    ),
}
# Layouts where one unmarked boilerplate block, such as the site name, may be classified as main text.
AMBIGUOUS_LAYOUTS = {
    "form_wrap_h1_outside": (
        "<div class=top><h1>((2))</h1>@</div><form id=page><article><h2>[[5]]</h2><p>[[50]]"
        "<p>[[40]]</article></form><footer>((9))</footer>"
    ),
    "short_article": (
        "<div>@</div><div><h1>[[3]]</h1><p>[[6]]</div><div><h3>((2))</h3><p>((20))</p>@</div>"
        "<div>&copy; ((4))</div>"
    ),
    "bare": (
        "<body>@<hr><h1>[[4]]</h1><p>[[50]]<p>[[30]]<hr><address>&copy; ((4))</address>"
    ),
    "long_thread": (
        "<div class=a1><h1>[[5]]</h1><p>[[25]]</div><div class=a2><h3>((2))</h3><div class=a3>"
        "<div class=a4>((2))</div><div class=a5><p>((60))<p>((20))</div></div><div class=a3>"
        "<div class=a4>((2))</div><div class=a5><p>((60))<p>((20))</div></div><div class=a3>"
        "<div class=a4>((2))</div><div class=a5><p>((60))<p>((20))</div></div><div class=a3>"
        "<div class=a4>((2))</div><div class=a5><p>((60))<p>((20))</div></div><div class=a3>"
        "<div class=a4>((2))</div><div class=a5><p>((60))<p>((20))</div></div><div class=a3>"
        "<div class=a4>((2))</div><div class=a5><p>((60))<p>((20))</div></div><div class=a3>"
        "<div class=a4>((2))</div><div class=a5><p>((60))<p>((20))</div></div><div class=a3>"
        "<div class=a4>((2))</div><div class=a5><p>((60))<p>((20))</div></div><div class=a3>"
        "<div class=a4>((2))</div><div class=a5><p>((60))<p>((20))</div></div></div>"
    ),
}


@pytest.fixture(scope="module")
def extractor(spark, corpus_dir):
    return train_extractor(read_table(spark, corpus_dir, "pages"))


def render_layout(rng, layout):
    """Fill a layout with random text and return the page HTML and its article blocks."""
    blocks = []

    def fill_placeholder(match):
        if match[0] == "@":
            return (
                "<ul>"
                + "".join(f"<li><a href=/{w}>{w}</a>" for w in generate_words(rng, 6))
                + "</ul>"
            )
        text = (
            " ".join(generate_words(rng, int(match[1] or match[2]))).capitalize() + "."
        )
        if match[1]:
            blocks.append(text)
        return text

    return re.sub(r"\[\[(\d+)\]\]|\(\((\d+)\)\)|@", fill_placeholder, layout), blocks


def get_actual_and_expected_blocks(spark, extractor, rng, layout):
    pages, expected = zip(*(render_layout(rng, layout) for _ in range(5)))
    pages_df = create_df(spark, "page_id bigint, html string", enumerate(pages))
    texts = rows_of(pages_df.select("page_id", extractor.main_text()))
    return zip((text.split("\n\n") for _, text in texts), expected, strict=True)


@pytest.mark.parametrize("name", UNAMBIGUOUS_LAYOUTS)
def test_extracts_exact_article_from_unambiguous_layout(spark, extractor, rng, name):
    for actual, expected in get_actual_and_expected_blocks(
        spark, extractor, rng, UNAMBIGUOUS_LAYOUTS[name]
    ):
        assert actual == expected


@pytest.mark.parametrize("name", AMBIGUOUS_LAYOUTS)
def test_keeps_all_article_blocks_in_ambiguous_layout(spark, extractor, rng, name):
    for actual, expected in get_actual_and_expected_blocks(
        spark, extractor, rng, AMBIGUOUS_LAYOUTS[name]
    ):
        assert [block for block in actual if block in expected] == expected
        assert len(actual) <= len(expected) + 1
