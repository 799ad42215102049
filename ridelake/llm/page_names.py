"""Infer an element's page region from its tag, class, id and role."""

import re
import zlib
from typing import NamedTuple

# Feature hashing for element names: the number of buckets and the number of words per element.
WORD_HASH_BUCKETS = 2**14
WORDS_PER_NAME = 6

# Boilerplate keywords in English, followed by German, French and Spanish.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adv alert aside banner complementary consent contentinfo copyright dialog discussion
    foot form gdpr legal login masthead menu modal nav navbar navigation notice pager pagination
    popup promo recommended related replies reply respond responses search share sharing side
    signup social subscribe toolbar topbar widget
    anzeige fusszeile kopfzeile seitenleiste werbung entete pied publicite anuncio cabecera
    publicidad""".split()
)
# Stems that indicate boilerplate even when concatenated with other words.
_BOILERPLATE_STEM_PATTERN = re.compile(
    r"\bads?(?:box|bygoogle|sense|slot|unit)|advert|breadcrumb|comentario|comment(?!ary)|cookie"
    r"|footer|kommentar|newsletter|sidebar|sponsor"
)
# Generic container words that do not change the meaning of a boilerplate name.
_CONTAINER_WORDS = frozenset(
    "area articles bar block box container links list panel posts section tools wrapper".split()
)
_HEADER_WORDS = frozenset({"head", "header"})
_ARTICLE_WORDS = frozenset("article content entry main post prose story".split())
# Classes such as ``has-sidebar`` and ``tag-social`` describe a state or topic, not the element.
_MODIFIER_PATTERN = re.compile(
    r"(?<![a-z])(?:category|has|no|tag|topic|with|without)[-_]\S*"
)
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_WORD_WITH_DIGITS_PATTERN = re.compile(r"[A-Z]?[^\W\d_A-Z][^\W_A-Z]*|[A-Z]+")
_LETTER_PATTERN = re.compile(r"[^\W\d_]")


class RegionFlags(NamedTuple):
    """Page regions indicated by an element's tag and names. ``furniture`` flags boilerplate."""

    furniture: bool = False
    header: bool = False
    article: bool = False


# Use a dict: a ``functools.lru_cache`` wrapper can't be unpickled on executors lacking the package.
_REGION_FLAGS_CACHE: dict[tuple[str, str], RegionFlags] = {}
_MAX_CACHE_SIZE = 4096


def get_region_flags(tag: str, names: str) -> RegionFlags:
    """Return the region flags of a tag and its ``names``, which may be hyphenated or camel case."""
    if (tag, names) not in _REGION_FLAGS_CACHE:
        if len(_REGION_FLAGS_CACHE) >= _MAX_CACHE_SIZE:
            _REGION_FLAGS_CACHE.clear()
        _REGION_FLAGS_CACHE[tag, names] = _parse_region_flags(tag, names)
    return _REGION_FLAGS_CACHE[tag, names]


def _parse_region_flags(tag: str, names: str) -> RegionFlags:
    words = [
        word.lower()
        for word in _WORD_PATTERN.findall(f"{tag} {_MODIFIER_PATTERN.sub('', names)}")
    ]
    return RegionFlags(
        not _BOILERPLATE_WORDS.isdisjoint(words)
        or bool(_BOILERPLATE_STEM_PATTERN.search(" ".join(words))),
        not _HEADER_WORDS.isdisjoint(words),
        not _ARTICLE_WORDS.isdisjoint(words),
    )


def hash_name_words(names: str) -> list[int]:
    """Hash the words in ``names`` to a fixed-length, zero-padded list of feature indices."""
    words = (
        _WORD_WITH_DIGITS_PATTERN.findall(_MODIFIER_PATTERN.sub("", names))
        if names
        else ()
    )
    hashes = dict.fromkeys(zlib.crc32(word.lower().encode()) for word in words)
    buckets = [1 + word_hash % (WORD_HASH_BUCKETS - 1) for word_hash in hashes]
    return (buckets + [0] * WORDS_PER_NAME)[:WORDS_PER_NAME]


def id_matches_heading(element_id: str, heading: str) -> bool:
    """Check whether an id is a slug of the heading, and so names a topic rather than a region."""
    return _LETTER_PATTERN.findall(element_id.lower()) == _LETTER_PATTERN.findall(
        heading.lower()
    )


def is_boilerplate_id(element_id: str) -> bool:
    """Check whether an id is unambiguously boilerplate, like ``side-nav`` but not ``side-dish``."""
    words = {word.lower() for word in _WORD_PATTERN.findall(element_id)}
    return words <= _BOILERPLATE_WORDS | _CONTAINER_WORDS or bool(
        _BOILERPLATE_STEM_PATTERN.search(" ".join(words))
    )
