"""Document fingerprinting with closed syncmers (Edgar, "Syncmers are more sensitive...", 2021).

A k-mer is a sequence of k tokens, usually words. It is a closed syncmer if its minimum-hash s-mer
is its first or last. Selected k-mers are called anchors. Selection depends only on the k-mer, so a
copied passage yields the same anchors in any context, and every shared sequence of ``2k - s - 1``
tokens contains one. About 2 in ``k - s + 1`` k-mers are anchors, so by default an encoded
fingerprint of prose is about a third the size of its text. Fingerprinting uses only row-level
array expressions, with no Python UDFs or shuffles.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_max,
    base64,
    col,
    concat,
    conv,
    exists,
    flatten,
    get,
    greatest,
    lead,
    least,
    lit,
    lpad,
    octet_length,
    regexp_extract_all,
    repeat,
    replace,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    unbase64,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from ridelake.llm.corpus import sanitise_text, split_words

# An anchor is packed into a long: a 32-bit hash, a left/right flag for matching, and the position.
_HASH_SHIFT = 32
_SIDE_BIT = 2**31
_HASH_DIGITS = 8
_MAX_WORD_BYTES = 48

K, S = 8, 2


def characters_of(text: Column) -> Column:
    """Split text into code points, for scripts without word separators."""
    return split(text, "")


def symbols_of(text: Column) -> Column:
    """Tokenise text in any script into words, splitting overlong words into code points."""

    def is_too_long(word: Column) -> Column:
        return octet_length(word) > _MAX_WORD_BYTES

    def split_if_long(word: Column) -> Column:
        return when(is_too_long(word), characters_of(word)).otherwise(array(word))

    def split_long_words(words: Column) -> Column:
        tokens = flatten(transform(words, split_if_long))
        return when(exists(words, is_too_long), tokens).otherwise(words)

    return _let(split_words(text), split_long_words)


def extract_anchors(
    text: Column,
    k: int = K,
    s: int = S,
    symbols: Callable[[Column], Column] = symbols_of,
) -> Column:
    """Return the first occurrence of each closed syncmer of ``k`` tokens, with s-mer length ``s``.

    A text too short to contain one, including an empty text, gets one anchor for the whole text.
    """
    if not 0 < s < k:
        raise ValueError("The inner length s must lie between 0 and k")

    def hash_ngram(hashes: Column, start: Column, length: int) -> Column:
        return xxhash64(*(hashes[start + step] for step in range(length)))

    def is_closed_syncmer(smer_hashes: Column, start: Column) -> Column:
        values = [smer_hashes[start + step] for step in range(k - s + 1)]
        return least(values[0], values[-1]) == least(*values)

    def select_anchors(hashes: Column) -> Column:
        count = size(hashes)
        smer_hashes = transform(
            sequence(lit(0), count - s), lambda i: hash_ngram(hashes, i, s)
        )
        starts = sequence(lit(0), count - k)
        syncmer_starts = _let(
            smer_hashes,
            lambda smers: F.filter(starts, lambda i: is_closed_syncmer(smers, i)),
        )
        syncmers = when(
            count >= k,
            transform(
                syncmer_starts, lambda i: _pack_anchor(hash_ngram(hashes, i, k), i)
            ),
        )
        fallback = array(_pack_anchor(xxhash64(hashes), lit(0)))
        return _let(
            syncmers,
            lambda selected: when(size(selected) > 0, selected).otherwise(fallback),
        )

    anchors = _let(
        transform(symbols(text), lambda token: xxhash64(token)), select_anchors
    )
    return _let(sort_array(anchors), _deduplicate_by_hash)


def aligned_jaccard_similarity(left: Column, right: Column) -> Column:
    """Compute the Jaccard similarity of two anchor sets, counting only aligned matches.

    A match is aligned if another has the same offset between the two texts, as in a shared
    passage. If there are matches but none is aligned, one is counted. Identical texts score 1.
    """
    match_count = _let(
        _match_anchors(
            left, right, lambda left_anchor, right_anchor: right_anchor - left_anchor
        ),
        _count_aligned_matches,
    )
    return _let(
        match_count, lambda overlap: overlap / (size(left) + size(right) - overlap)
    )


def find_shared_passages(left: Column, right: Column, k: int = K) -> Column:
    """Locate shared passages from anchors alone, as ``start``, ``other_start`` and ``length``.

    Values are in tokens, positions are zero-based, and passages are sorted by start. A passage is
    a chain of two or more overlapping or adjacent matches with the same offset, so it may miss up
    to ``k - s - 1`` shared tokens at each end. Repeated content matches only at its first
    occurrence. A text with only the whole-text fallback anchor has no shared passages.
    """

    def locate_match(left_anchor: Column, right_anchor: Column) -> Column:
        start = _unpack_position(left_anchor)
        return struct(
            (_unpack_position(right_anchor) - start).alias("offset"),
            start.alias("start"),
        )

    def build_passage(first: Column, last: Column) -> Column:
        return struct(
            first["start"].alias("start"),
            (first["start"] + first["offset"]).alias("other_start"),
            (last["start"] - first["start"] + k).alias("length"),
        )

    def chain_matches(matches: Column) -> Column:
        def is_chain_boundary(i: Column) -> Column:
            current = get(matches, i)
            previous = get(matches, i - 1)
            is_contiguous = (current["offset"] == previous["offset"]) & (
                current["start"] <= previous["start"] + k
            )
            return ~is_contiguous.eqNullSafe(True)

        chain_starts = F.filter(matches, lambda _, i: is_chain_boundary(i))
        chain_ends = F.filter(matches, lambda _, i: is_chain_boundary(i + 1))
        return zip_with(chain_starts, chain_ends, build_passage)

    passages = _let(_match_anchors(left, right, locate_match), chain_matches)
    return sort_array(F.filter(passages, lambda passage: passage["length"] > k))


def encode_fingerprint(anchors: Column) -> Column:
    """Serialise anchors as a width digit ``w`` followed by a Base64 payload.

    Each anchor takes 32 hash bits and ``4w`` position bits, where ``w`` is the minimum width that
    fits every position. The last byte is zero-padded.
    """

    def encode(width: Column) -> Column:
        def to_hex(anchor: Column) -> Column:
            return concat(
                lpad(F.hex(_unpack_hash(anchor)), _HASH_DIGITS, "0"),
                lpad(F.hex(_unpack_position(anchor)), width, "0"),
            )

        padding = repeat(lit("0"), size(anchors) % 2 * (width % 2))
        packed = unhex(concat(array_join(transform(anchors, to_hex), ""), padding))
        return concat(width.cast("string"), replace(base64(packed), lit("\r\n")))

    return _let(
        F.length(F.hex(array_max(transform(anchors, _unpack_position)))), encode
    )


def decode_fingerprint(fingerprint: Column) -> Column:
    """Decode a fingerprint into anchors for comparison without the source text. Preserves nulls."""

    def parse_anchor(digits: Column) -> Column:
        parts = F.left(digits, lit(_HASH_DIGITS)), substr(digits, lit(_HASH_DIGITS + 1))
        return _pack_anchor(*(conv(part, 16, 10).cast("long") for part in parts))

    width = F.left(fingerprint, lit(1)).cast("int")
    hex_payload = F.hex(unbase64(substr(fingerprint, lit(2))))
    anchor_pattern = concat(lit(".{"), (width + _HASH_DIGITS).cast("string"), lit("}"))
    return transform(regexp_extract_all(hex_payload, anchor_pattern, 0), parse_anchor)


def compare_texts(
    rows: DataFrame,
    text: str,
    other_cols: Sequence[str] = (),
    k: int = K,
    s: int = S,
    in_order: WindowSpec | None = None,
) -> DataFrame:
    """Fingerprint one text column and compare it with other text columns in the same row.

    Adds ``fingerprint`` and, for each other column, ``<name>_fingerprint`` and ``near_<name>``,
    replacing any existing columns with those names. Nulls are treated as empty strings. Empty
    input returns an empty DataFrame.

    Rows are independent unless an ``in_order`` window is given, such as each page's crawls ordered
    by time. This adds ``near_next``, the similarity to the next row's text (null for the last
    row), reusing that row's anchors. Each window partition is processed by a single task.
    """
    # Make temporary column names longer than any input column name to avoid collisions.
    prefix = "anchors".ljust(max(map(len, rows.columns)), "_")
    anchor_cols = {name: f"{prefix}{i}" for i, name in enumerate([text, *other_cols])}
    anchors_df = rows.withColumns(
        {
            anchor_cols[name]: extract_anchors(sanitise_text(name), k, s)
            for name in anchor_cols
        }
    )
    text_anchors = col(anchor_cols[text])
    output_cols = {"fingerprint": encode_fingerprint(text_anchors)}
    for name in other_cols:
        output_cols[f"{name}_fingerprint"] = encode_fingerprint(col(anchor_cols[name]))
        output_cols[f"near_{name}"] = aligned_jaccard_similarity(
            text_anchors, col(anchor_cols[name])
        )
    next_anchors_col = f"{prefix}_next"
    if in_order is not None:
        anchors_df = anchors_df.withColumn(
            next_anchors_col, lead(text_anchors).over(in_order)
        )
        output_cols["near_next"] = aligned_jaccard_similarity(
            text_anchors, col(next_anchors_col)
        )
    return anchors_df.withColumns(output_cols).drop(
        next_anchors_col, *anchor_cols.values()
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. Inlined in a lambda, it would run for every element."""
    return transform(array(value), lambda bound: body(bound))[0]


def _pack_anchor(hash_value: Column, position: Column) -> Column:
    return shiftleft(hash_value, _HASH_SHIFT).bitwiseOR(position)


def _unpack_hash(anchor: Column) -> Column:
    return shiftrightunsigned(anchor, _HASH_SHIFT)


def _unpack_position(anchor: Column) -> Column:
    return anchor.bitwiseAND(_SIDE_BIT - 1)


def _deduplicate_by_hash(ordered: Column) -> Column:
    return F.filter(
        ordered,
        lambda anchor, i: ~_unpack_hash(anchor).eqNullSafe(
            _unpack_hash(get(ordered, i - 1))
        ),
    )


def _match_anchors(
    left: Column, right: Column, map_pair: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``map_pair`` to each left/right anchor pair with equal hashes and sort the results."""

    def match_adjacent(merged: Column) -> Column:
        def match_next(anchor: Column, i: Column) -> Column:
            next_anchor = get(merged, i + 1)
            return when(
                _unpack_hash(anchor) == _unpack_hash(next_anchor),
                map_pair(anchor, next_anchor),
            )

        return array_compact(transform(merged, match_next))

    flagged_right = transform(right, lambda anchor: anchor + _SIDE_BIT)
    return sort_array(_let(sort_array(concat(left, flagged_right)), match_adjacent))


def _count_aligned_matches(offsets: Column) -> Column:
    def is_duplicated(offset: Column, i: Column) -> Column:
        return (offset == get(offsets, i - 1)) | (offset == get(offsets, i + 1))

    return greatest(
        size(F.filter(offsets, is_duplicated)), least(size(offsets), lit(1))
    )
