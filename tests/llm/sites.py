"""Synthetic web pages with random layouts and known main content."""

import random
import re

from tests.llm.corpora import generate_words

# CSS class and ID names for page sections. The library's keyword lists cover only the English ones.
CLASS_NAMES = {
    "English": {
        "story": ["post", "entry", "story"],
        "insert": ["factbox", "explainer"],
        "advert": ["ad", "promo"],
        "comments": ["comments", "replies"],
        "margin": ["sidebar", "footer"],
    },
    "Dutch": {
        "story": ["verhaal", "bericht", "inhoud"],
        "insert": ["kader", "uitleg"],
        "advert": ["reclame", "aanbieding"],
        "comments": ["reacties", "lezers"],
        "margin": ["zijbalk", "voettekst"],
    },
    "Polish": {
        "story": ["artykul", "wpis", "tresc"],
        "insert": ["ramka", "objasnienie"],
        "advert": ["reklama", "oferta"],
        "comments": ["opinie", "czytelnicy"],
        "margin": ["boczny", "stopka"],
    },
}
_NEUTRAL_CLASS_NAMES = ["row", "col", "inner", "wrap", "grid", "wide"]


def generate_site_page(rng: random.Random) -> tuple[str, str]:
    """Return a page with random sections, names, tags, nesting and order, plus its main text."""
    class_names = CLASS_NAMES[rng.choice(sorted(CLASS_NAMES))]
    expected_texts = []

    def build_text_block(
        tag: str, min_words: int, max_words: int, is_main_content: bool = False
    ) -> str:
        text = " ".join(
            generate_words(rng, rng.randint(min_words, max_words))
        ).capitalize() + "." * (tag == "p")
        expected_texts.extend([text] * is_main_content)
        return f"<{tag}>{text}</{tag}>"

    def wrap_in_divs(inner_html: str) -> str:
        for name in rng.sample(_NEUTRAL_CLASS_NAMES, rng.randint(0, 2)):
            inner_html = f'<div class="{name}">{inner_html}</div>'
        return inner_html

    def build_section(section_type: str, inner_html: str) -> str:
        tag = rng.choice(["div", "section"])
        attribute = rng.choice(["class", "id"])
        name = rng.choice(["{}", "{}-{}", "{1}_{0}"])
        name = name.format(
            rng.choice(class_names[section_type]), rng.choice(_NEUTRAL_CLASS_NAMES)
        )
        return f'<{tag} {attribute}="{name}">{wrap_in_divs(inner_html)}</{tag}>'

    story = build_text_block(
        rng.choice(["h1", "h1", "h2"]), 4, 8, True
    ) + build_text_block("p", 20, 70, True)
    for section_type in rng.choices(
        ["text", "text", "heading", "insert", "advert"], k=rng.randint(1, 6)
    ):
        if section_type == "heading":
            story += build_text_block("h2", 3, 5, True)
        paragraph = build_text_block("p", 8, 50, section_type != "advert")
        story += (
            build_section(section_type, paragraph)
            if section_type in class_names
            else paragraph
        )
    comments = "".join(
        wrap_in_divs(build_text_block("p", 8, 60)) for _ in range(rng.randint(0, 4))
    )
    if rng.random() < 0.3:
        content = build_section("story", story + build_section("comments", comments))
    else:
        content = build_section("story", story) + build_section("comments", comments)
    menu = (
        "<ul>"
        + "".join(f"<li><a href=/>{word}</a>" for word in generate_words(rng, 6))
        + "</ul>"
    )
    boilerplate = [
        build_section("margin", build_text_block("p", 6, 30))
        for _ in range(rng.randint(0, 2))
    ]
    sections = [wrap_in_divs(content), wrap_in_divs(menu), *boilerplate]
    rng.shuffle(sections)
    return f"<html><body>{wrap_in_divs(''.join(sections))}</body></html>", "\n\n".join(
        expected_texts
    )


def extract_layout(html: str) -> str:
    """Return a page's tag sequence without attributes or text."""
    return "".join(re.findall(r"</?\w+", html))
