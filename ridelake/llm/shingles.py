"""Compute the word shingle set of a text as sorted 64-bit hashes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from ridelake.llm.corpus import apply_arrow_udf

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(
    text: Column, shingle_size: int, sample_fraction: float = 1.0
) -> Column:
    """Return a struct with the ``size``, ``digest`` and ``shingles`` of a text's shingle set.

    ASCII letters are lowercased. A text with fewer than ``shingle_size`` words yields one shingle,
    and a text with no words yields an empty set. ``shingles`` only includes hashes in the lowest
    ``sample_fraction`` of the hash range; ``size`` and ``digest`` always cover the full set.
    """
    max_hash = np.uint64(min(int(sample_fraction * 2**64), 2**64 - 1))

    def shingle_batch(texts: pa.Array) -> pa.Array:
        sets = list(_hash_shingle_sets(texts, shingle_size))
        sampled = [
            hashes[: hashes.searchsorted(max_hash, "right")].view(np.int64)
            for hashes in sets
        ]
        columns = {
            "size": pa.array(map(len, sets), pa.int64()),
            "digest": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            "shingles": pa.array(sampled, pa.list_(pa.int64())),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    return apply_arrow_udf(
        shingle_batch, "struct<size:bigint,digest:binary,shingles:array<bigint>>", text
    )


def sort_sets_by_size(table: pa.Table) -> tuple[pa.Table, list[np.ndarray]]:
    """Return the table sorted by ``size`` and ``node``, and each row's shingles as an array.

    The ``shingles`` column must hold full, unsampled sets.
    """
    table = table.sort_by([("size", "ascending"), ("node", "ascending")])
    shingles = table["shingles"].combine_chunks().flatten().to_numpy()
    return table, np.split(shingles, np.cumsum(table["size"].to_numpy())[:-1])


def _hash_shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    hashes, row_indices = _hash_words(texts)
    word_counts = np.bincount(row_indices, minlength=len(texts))
    # Zero padding after each text stops shingles from spanning two texts and fills out short ones.
    padded = np.zeros(len(hashes) + shingle_size * (len(texts) + 1), np.uint64)
    padded[np.arange(len(hashes)) + shingle_size * row_indices] = hashes
    shingles = np.zeros(len(padded) - shingle_size, np.uint64)
    for offset in range(shingle_size):
        shingles += padded[offset : offset + len(shingles)]
        shingles *= _HASH_MULTIPLIER
        shingles ^= shingles >> np.uint64(32)
    start = 0
    for count in word_counts.tolist():
        row_hashes = np.sort(
            shingles[start : start + min(count, max(count - shingle_size + 1, 1))]
        )
        yield np.concatenate(
            [row_hashes[:1], row_hashes[1:][row_hashes[1:] != row_hashes[:-1]]]
        )
        start += count + shingle_size


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and row index of every word."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = words.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    indices = encoded.indices.to_numpy()
    is_word = indices != encoded.dictionary.index("").as_py()
    return hashes[indices[is_word]], pc.list_parent_indices(words).to_numpy()[is_word]
