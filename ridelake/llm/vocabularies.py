"""A common interface over tokenizer formats for encoding text to ids and decoding ids to bytes."""

import json
from collections.abc import Callable, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor

from ridelake.llm.byte_bpe import TOKEN_ID_DTYPE, ByteBpe, read_ranks
from ridelake.llm.tokens import byte_level_ranks

_SPACE = ord(" ")
# True for bytes that never end a whitespace character, so a following space must start a new word.
_ENDS_WORD = ~np.isin(
    range(256), [chr(c).encode()[-1] for c in range(0x3001) if chr(c).isspace()]
)
# Per-call overhead exceeds the cost of encoding a word, but BPE merging slows down on long inputs.
_WORDS_PER_CALL = 128


class WordBatch:
    """A batch of space-prefixed UTF-8 texts, split into words that keep their leading space.

    Words are dictionary-encoded: ``distinct`` holds the unique words, and ``order`` the dictionary
    index of each occurrence. Text n has the words from ``bounds[n]`` up to ``bounds[n + 1]``.
    """

    def __init__(self, texts: Sequence[str]):
        self.texts = [f" {text}".encode() for text in texts]
        data = np.frombuffer(b"".join(self.texts), np.uint8)
        text_offsets = np.cumsum([0, *map(len, self.texts)])
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-2] = (
            _ENDS_WORD[data[:-2]] & (data[1:-1] == _SPACE) & (data[2:] > _SPACE)
        )
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)
        encoded = words.dictionary_encode()
        self.distinct = encoded.dictionary
        self.order = encoded.indices
        self.bounds = np.searchsorted(word_offsets, text_offsets)


class Vocabulary:
    """A tokenizer wrapper for use on executors.

    ``encode`` returns the token ids of a text as if it had a leading space, and ``token_bytes``
    holds the bytes of each id. If no token crosses a word boundary, each distinct word in a batch
    is encoded only once, which produces the same ids in half the time.
    """

    def __init__(
        self,
        spark: SparkSession,
        encode: Callable[[str], Sequence],
        token_bytes: Sequence[bytes],
    ):
        self.size = len(token_bytes)
        self._encode = encode
        self._by_word = not any(map(_crosses_word_boundary, token_bytes))
        self._spellings = spark.sparkContext.broadcast(
            pa.array(token_bytes, pa.large_binary())
        )

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> "Vocabulary":
        """Load a SentencePiece ``.model``, ``.tiktoken`` ranks or byte-level BPE ``.json`` file."""
        if path.endswith(".model"):
            model = SentencePieceProcessor(model_file=path)
            broadcast_model = spark.sparkContext.broadcast(model)
            pieces = [_piece_bytes(model, piece_id) for piece_id in range(len(model))]
            return cls(spark, lambda text: broadcast_model.value.encode(text), pieces)
        if path.endswith(".tiktoken"):
            ranks = read_ranks(path)
        elif (ranks := byte_level_ranks(json.loads(Path(path).read_bytes()))) is None:
            raise ValueError(
                f"{path} is not a plain byte-level BPE, so its tokens have no bytes"
            )
        bpe = ByteBpe(spark, ranks)
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        token_bytes = [
            tokens_by_rank.get(rank, b"") for rank in range(max(tokens_by_rank) + 1)
        ]
        return cls(spark, lambda text: bpe.ids_of(f" {text}"), token_bytes)

    def ids_of(self, batch: WordBatch) -> list[np.ndarray]:
        """Return the token ids of each text in the batch."""
        if not (self._by_word and batch.texts):
            return list(map(self._ids_of_text, batch.texts))
        data, word_offsets = _to_bytes_and_offsets(batch.distinct)
        # A word that may end in whitespace must be the last one in its encoder call.
        may_end_in_whitespace = ~_ENDS_WORD[
            np.frombuffer(data, np.uint8)[word_offsets[1:] - 1]
        ]
        fixed_bounds = [
            *range(0, len(word_offsets), _WORDS_PER_CALL),
            len(word_offsets) - 1,
        ]
        chunks = pairwise(
            np.union1d(fixed_bounds, np.flatnonzero(may_end_in_whitespace) + 1)
        )
        ids, counts = zip(
            *(
                self._ids_of_words(data, word_offsets[start : end + 1])
                for start, end in chunks
            )
        )
        id_offsets = np.cumsum(np.concatenate([[0], *counts]))
        ids_per_word = pa.LargeListArray.from_arrays(
            id_offsets, np.concatenate(ids)
        ).take(batch.order)
        return np.split(
            ids_per_word.values.to_numpy(),
            ids_per_word.offsets.to_numpy()[batch.bounds[1:-1]],
        )

    def spell(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Decode token ids, returning the bytes and offsets (0, then the end of each token)."""
        return _to_bytes_and_offsets(self._spellings.value.take(ids))

    def _ids_of_text(self, prefixed_text: bytes) -> np.ndarray:
        return np.asarray(self._encode(prefixed_text[1:].decode()), TOKEN_ID_DTYPE)

    def _ids_of_words(
        self, data: bytes, word_offsets: np.ndarray
    ) -> tuple[np.ndarray, Sequence[int]]:
        """Encode the words at ``word_offsets``, returning their ids and per-word token counts."""
        text = data[word_offsets[0] : word_offsets[-1]]
        ids = self._ids_of_text(text)
        decoded, token_offsets = self.spell(ids)
        if decoded == text:
            return ids, np.diff(
                np.searchsorted(token_offsets, word_offsets - word_offsets[0])
            )
        ids_per_word = [
            self._ids_of_text(data[start:end]) for start, end in pairwise(word_offsets)
        ]
        return np.concatenate(ids_per_word), list(map(len, ids_per_word))


def _crosses_word_boundary(spelling: bytes) -> bool:
    return any(
        byte == _SPACE and _ENDS_WORD[prev_byte]
        for prev_byte, byte in pairwise(spelling)
    )


def _to_bytes_and_offsets(values: pa.LargeBinaryArray) -> tuple[bytes, np.ndarray]:
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(values) + 1)
    return data[: offsets[-1]].to_pybytes(), offsets


def _piece_bytes(model: SentencePieceProcessor, piece_id: int) -> bytes:
    piece = model.id_to_piece(piece_id)
    if model.is_byte(piece_id):
        return bytes([int(piece.strip("<>"), 16)])
    return piece.replace("▁", " ").encode()
