"""String normalization and address formatting."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    initcap,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    trim,
)

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
# The lookbehind keeps matching linear on strings with long runs of internal whitespace.
_OUTER_WHITESPACE_PATTERN = (
    rf"\A{_WHITESPACE_PATTERN}++|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z"
)
_CASED_LETTER_PATTERN = r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"

# A four-digit postcode followed by the city name.
_POSTCODE_AND_CITY_PATTERN = "[0-9]{4} ([A-Za-z ]+)"


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace, including tabs and non-breaking spaces."""
    return regexp_replace(text, _OUTER_WHITESPACE_PATTERN, "")


def title_case(text: Column | str) -> Column:
    """Capitalise every run of letters: ``SINT-ÉLO 48a`` becomes ``Sint-Élo 48A``.

    ``initcap`` only splits words on spaces, so a temporary space is inserted before each run.
    """
    spaced = regexp_replace(text, f"{_CASED_LETTER_PATTERN}+", " $0")
    return regexp_replace(initcap(spaced), f" (?={_CASED_LETTER_PATTERN})", "")


def default_if_empty(text: Column | str, default: str) -> Column:
    """Replace nulls and empty strings with ``default``. Whitespace-only strings are preserved."""
    return coalesce(nullif(text, lit("")), lit(default))


def format_postal_address(street: str, number: str, zipcode: str, city: str) -> Column:
    """Format a two-line address from the named columns. Null parts keep their inner separators."""
    space = lit(" ")
    return strip(concat_ws("", street, space, number, lit("\n"), zipcode, space, city))


def format_street_address(street: str, number: str) -> Column:
    """Concatenate the street and house number columns; return null if the street is null."""
    return concat(street, lit(" "), coalesce(number, lit("")))


def extract_city(address: Column | str) -> Column:
    """Extract the city (ASCII letters and spaces) after the first postcode, or null if absent."""
    return trim(nullif(regexp_extract(address, _POSTCODE_AND_CITY_PATTERN, 1), lit("")))
