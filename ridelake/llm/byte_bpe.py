"""Byte-level BPE encoding and decoding with ``tiktoken`` and a local rank file.

Text is pre-tokenised with a regex and BPE merges are applied to each match independently. Long
texts are first chunked at guaranteed match boundaries, which bounds the input to ``tiktoken``
without changing the token ids. This also handles inputs it would fail on, such as a million spaces.
"""

import base64
import re
from collections.abc import Iterator, Mapping
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession

from ridelake.llm.corpus import apply_arrow_udf, sanitise_text

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Binary format of packed token ids: little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

# Characters with the Unicode White_Space property, which \s matches in SPLIT_PATTERN.
_WHITESPACE_CHARS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# A match never crosses from non-whitespace to whitespace, or from letters or digits to punctuation.
# The letter ranges are limited to ones whose category is the same in every Unicode version.
_SAFE_BOUNDARY_PATTERN = re.compile(
    rf"(?<=[^{_WHITESPACE_CHARS}])[{_WHITESPACE_CHARS}]|(?<=[0-9A-Za-zぁ-ん一-龥])[!,.:;?、。，]"
)
# A long whitespace run is exactly one match, excluding its last character if more text follows.
_LONG_WHITESPACE_PATTERN = re.compile(
    rf"(?<![{_WHITESPACE_CHARS}])([{_WHITESPACE_CHARS}]{{1024,}})(?![^{_WHITESPACE_CHARS}])"
)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read token ranks from a ``.tiktoken`` file, which has a Base64 token and its id per line."""
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def split_at_safe_boundaries(text: str, min_chars: int) -> Iterator[str]:
    """Yield chunks that each end at the first safe boundary after ``min_chars`` characters."""
    start = 0
    while boundary := _SAFE_BOUNDARY_PATTERN.search(text, start + min_chars):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


class ByteBpe:
    """Encodes and decodes columns using a broadcast copy of ``ranks``.

    Special token strings are treated as ordinary text. Rows are processed independently with no
    shuffle, so duplicate rows, extra columns and empty tables need no special handling. Texts of
    any length are encoded without truncation, in chunks of about ``chunk_chars`` characters.
    """

    def __init__(
        self, spark: SparkSession, ranks: Mapping[bytes, int], chunk_chars: int = 2**16
    ):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        if not 0 < chunk_chars <= 2**18:
            raise ValueError("chunk_chars must lie between 1 and 262,144")
        self.chunk_chars = chunk_chars
        self._shared = spark.sparkContext.broadcast(
            (ranks, _build_encoding(ranks, SPLIT_PATTERN))
        )

    def encode(self, text_column: str = "text", packed: bool = False) -> Column:
        """Encode a text column as an array of token ids or, more cheaply, ``packed`` as binary.

        Null is treated as empty text and yields no ids. Invalid UTF-8 is replaced with U+FFFD.
        """

        def encode_batch(texts: pa.Array) -> pa.Array:
            encoded = list(map(self.ids_of, texts.to_pylist()))
            if packed:
                return pa.array([ids.tobytes() for ids in encoded], pa.binary())
            return pa.array(
                [ids.astype(np.int32) for ids in encoded], pa.list_(pa.int32())
            )

        return apply_arrow_udf(
            encode_batch,
            "binary" if packed else "array<int>",
            sanitise_text(text_column),
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode array or packed token ids to raw bytes, even if they start or end mid-character.

        Returns null if the input is null, or if any id is null or out of vocabulary. Spark
        recomputes an :meth:`encode` whose ids are both selected and decoded, unless it is wrapped
        in ``functions.parsing.evaluate_once``.
        """

        def decode_batch(batch: pa.Array) -> pa.Array:
            return pa.array(map(self._bytes_of, batch.to_pylist()), pa.binary())

        return apply_arrow_udf(decode_batch, "binary", ids)

    def ids_of(self, text: str) -> np.ndarray:
        """Return the token ids of a single text. Intended for code running on executors."""
        _, encoding = self._shared.value
        if len(text) <= self.chunk_chars:
            return encoding.encode_to_numpy(text).astype(TOKEN_ID_DTYPE, copy=False)
        id_chunks = []
        for index, segment in enumerate(_LONG_WHITESPACE_PATTERN.split(text)):
            if index % 2:
                id_chunks.append(self._unsplit.encode_to_numpy(segment))
            else:
                id_chunks += map(
                    encoding.encode_to_numpy,
                    split_at_safe_boundaries(segment, self.chunk_chars),
                )
        return np.concatenate(id_chunks, dtype=TOKEN_ID_DTYPE)

    def _bytes_of(self, ids: bytes | list[int] | None) -> bytes | None:
        _, encoding = self._shared.value
        try:
            id_list = (
                np.frombuffer(ids, TOKEN_ID_DTYPE).tolist()
                if isinstance(ids, bytes)
                else ids
            )
            return encoding.decode_bytes(id_list)
        except (KeyError, OverflowError, TypeError, ValueError):
            return None

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        """An encoding that skips pre-tokenisation by treating the whole input as one match."""
        ranks, _ = self._shared.value
        return _build_encoding(ranks, r"(?s).+")


def _build_encoding(ranks: Mapping[bytes, int], pattern: str) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
