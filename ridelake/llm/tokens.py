"""Encode text as token ids using a Hugging Face ``tokenizers`` file."""

import json
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# Pre-tokenization regex that byte-level BPE applies before merging.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"(?>'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)
# Bytes that a byte-level vocabulary maps to themselves. The rest map to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def build_text_encoder(spark: SparkSession, path: str) -> Callable[[str], np.ndarray]:
    """Return a function that encodes text on executors without adding special tokens.

    The file is read on the driver and broadcast; its size is bounded by the vocabulary. Plain
    byte-level BPE uses ``tiktoken``, which produces the same ids four times as fast.
    """
    config_json = Path(path).read_text(encoding="utf-8")
    broadcast_tokenizer = spark.sparkContext.broadcast(
        (config_json, _build_tiktoken_encoding(json.loads(config_json)))
    )
    fallback_tokenizer = None

    def encode(text: str) -> np.ndarray:
        nonlocal fallback_tokenizer
        tokenizer_json, tiktoken_encoding = broadcast_tokenizer.value
        if tiktoken_encoding is not None:
            try:
                return tiktoken_encoding.encode_to_numpy(text, allowed_special="all")
            except ValueError:
                pass  # tiktoken's regex fails on about a million consecutive whitespace characters.
        if fallback_tokenizer is None:
            fallback_tokenizer = Tokenizer.from_str(tokenizer_json)
            fallback_tokenizer.no_truncation()
            fallback_tokenizer.no_padding()
        return np.array(
            fallback_tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
        )

    return encode


def byte_level_ranks(config: dict) -> dict[bytes, int] | None:
    """Map each non-special token's bytes to its id, or return None if not plain byte-level BPE."""
    if not _is_plain_byte_level(config):
        return None
    non_printable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    byte_decoder = {0x100 + i: byte for i, byte in enumerate(non_printable_bytes)}
    special_tokens = {token["content"] for token in config["added_tokens"]}
    return {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in config["model"]["vocab"].items()
        if token not in special_tokens
    }


def _build_tiktoken_encoding(config: dict) -> tiktoken.Encoding | None:
    if (ranks := byte_level_ranks(config)) is None:
        return None
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    return tiktoken.Encoding(
        "byte-level",
        pat_str=_BYTE_LEVEL_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether this is byte-level BPE with no extra processing and ids in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or config["normalizer"]
    ):
        return False
    unsupported_options = [
        pre_tokenizer["add_prefix_space"],
        not pre_tokenizer.get("use_regex", True),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        *(
            t["lstrip"] or t["rstrip"] or t["single_word"]
            for t in config["added_tokens"]
        ),
    ]
    if any(unsupported_options):
        return False
    merge_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    return merge_ids == sorted(set(merge_ids))
