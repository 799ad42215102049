"""Strict parsers for JSON and CSV string columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    from_json,
    json_array_length,
    length,
    lit,
    regexp_extract_all,
    replace,
    schema_of_variant,
    substring,
    to_json,
    transform,
    try_element_at,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Possessive quantifiers prevent the regex engine from recursing per character on long fields.
_CSV_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^,"]*+'


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression so that it is evaluated once per row.

    The optimizer inlines ordinary expressions into every downstream filter that references them,
    but it does not inline generator output.
    """
    return explode(array(value))


def parse_json(text: Column | str, data_type: str) -> Column:
    """Parse exactly one well-formed JSON value as ``data_type``; return null otherwise.

    ``from_json`` alone ignores trailing content, returns partial results for malformed input and
    accepts an object as an array. The input is therefore parsed as the first element of a
    null-padded array, which only parses to the end if the input is valid. Two padding lengths are
    used because crafted input could pass a single check.
    """
    pair, triple = (
        concat(lit("["), text, lit(",null" * count + "]")) for count in (1, 2)
    )
    value = try_element_at(
        from_json(triple, f"array<{data_type}>", _STRICT_JSON_OPTIONS), lit(-3)
    )
    return when(json_array_length(pair) == 2, value)


def get_json_number(variant: Column | str) -> Column:
    """Return a variant's value if it is a JSON number, else null. Numeric strings return null."""
    return to_json(variant).try_cast("double")


def get_json_string(variant: Column) -> Column:
    """Return a variant's value if it is a JSON string, else null."""
    return when(schema_of_variant(variant) == "STRING", variant.cast("string"))


def parse_csv_fields(line: Column | str) -> Column:
    """Parse a CSV record into an array of fields, or return null if its quoting is malformed.

    Unquoted empty fields become null and quoted ones become empty strings. Whitespace is preserved.
    """
    delimited = concat(lit(","), line)
    raw_fields = regexp_extract_all(delimited, lit(f",({_CSV_FIELD_PATTERN})"))
    return when(
        delimited.rlike(rf"\A(?:,(?:{_CSV_FIELD_PATTERN}))++\z"),
        transform(raw_fields, _unquote),
    )


def _unquote(field: Column) -> Column:
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).when(field != "", field)
