"""Tokenization with a pretrained vocabulary in the JSON format of the `tokenizers` library."""

from __future__ import annotations

import json
import os
import re
from functools import cached_property
from pathlib import Path
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import tokenizers

from orderloom.llm.batches import (
    lengths_to_offsets,
    bytes_isin,
    pack_binary,
    unpack_binary,
)

DEFAULT_FILE = "byte_bpe_50k.json"
ID_TYPE = "<u4"
ENCODE_BYTES = 2**22

# The byte-level BPE pre-tokenization pattern for plain words, and the bytes that map to themselves.
_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_ALPHANUMERIC = (ascii_letters + digits).encode()
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# A space or newline, then a short word in the scripts below U+0800, where Unicode versions agree.
_PLAIN_WORD = r"\A[ \n][!-~\x{A1}-\x{7FF}]{1,64}\z"


class Tokenizer:
    """Produces the same token ids as the `tokenizers` library, without adding special tokens.

    `path` is read on the driver. It defaults to `DEFAULT_FILE` in the directory given by the
    TOKENIZER_DIR environment variable.

    Byte-level BPE never merges across word boundaries, so for these vocabularies texts are split
    at those boundaries and each distinct chunk is encoded once. Plain words use `tiktoken` with the
    same merges, which is several times faster. All other chunks fall back to `tokenizers`.
    """

    def __init__(self, path: str | None = None):
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "pass a tokenizer file, or set TOKENIZER_DIR to the folder of one"
            )
        file = Path(path or f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_FILE}")
        self._definition = file.read_text(encoding="utf-8")
        definition = json.loads(self._definition)
        self._added = [token["content"] for token in definition["added_tokens"]]
        self._by_words = _is_byte_level_bpe(definition)
        self.size = tokenizers.Tokenizer.from_str(self._definition).get_vocab_size()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null `texts` into a flat array of token ids with per-text offsets."""
        if not self._by_words:
            return unpack_binary(self._encode_each(texts), ID_TYPE)
        data, offsets = unpack_binary(texts)
        split_points = _find_split_points(data, offsets)
        chunks = pc.dictionary_encode(pack_binary(data, split_points))
        distinct_chunks = chunks.dictionary.cast(pa.string())
        is_plain = pc.match_substring_regex(distinct_chunks, _PLAIN_WORD)
        if self._added:
            has_added_token = pc.match_substring_regex(
                distinct_chunks, "|".join(map(re.escape, self._added))
            )
            is_plain = pc.and_not(is_plain, has_added_token)
        is_plain = is_plain.to_numpy(zero_copy_only=False)
        words = distinct_chunks.filter(is_plain)
        fallback_chunks = distinct_chunks.filter(~is_plain)
        encoded = pa.concat_arrays(
            [self._encode_words(words), self._encode_each(fallback_chunks)]
        )
        positions = (
            np.where(is_plain, np.cumsum(is_plain), len(words) + np.cumsum(~is_plain))
            - 1
        )
        ids, id_offsets = unpack_binary(
            encoded.take(positions).take(chunks.indices), ID_TYPE
        )
        return ids, id_offsets[np.searchsorted(split_points, offsets)]

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        encodings = (
            self._library.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array(
            [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings],
            pa.binary(),
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode all words in one call. Tokens cover every byte, so their lengths give word offsets."""
        encoder, token_lengths = self._merger
        data, offsets = unpack_binary(words)
        ids = np.array(encoder.encode_ordinary(data.tobytes().decode()), ID_TYPE)
        return pack_binary(
            ids, np.searchsorted(lengths_to_offsets(token_lengths[ids]), offsets)
        )

    @cached_property
    def _library(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _merger(self) -> tuple[tiktoken.Encoding, np.ndarray]:
        """A `tiktoken` encoder using the vocabulary as merge ranks, and each token's byte length."""
        codepoint_to_byte = dict(
            enumerate(sorted(set(range(256)) - set(_PRINTABLE)), 256)
        )
        ranks = {
            token.translate(codepoint_to_byte).encode("latin-1"): rank
            for token, rank in self._library.get_vocab().items()
            if token not in self._added
        }
        token_lengths = np.zeros(self.size, np.int64)
        token_lengths[list(ranks.values())] = list(map(len, ranks))
        settings = {
            "pat_str": _SPLIT_PATTERN,
            "mergeable_ranks": ranks,
            "special_tokens": {},
        }
        return tiktoken.Encoding("words", **settings), token_lengths


def _is_byte_level_bpe(definition: dict) -> bool:
    """Check for byte-level BPE with only standard pre-tokenization and token ids in merge order."""
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    if model.get("type") != "BPE" or pre_tokenizer.get("type") != "ByteLevel":
        return False
    merged_ids = [
        model["vocab"].get("".join(pair).replace(" ", ""), -1)
        for pair in model["merges"]
    ]
    unsupported_options = (
        definition.get("normalizer"),
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        *(
            token["lstrip"] or token["rstrip"] or set(token["content"]) & set(" \n.,")
            for token in definition["added_tokens"]
        ),
    )
    return not any(unsupported_options) and merged_ids == sorted(set(merged_ids))


def _find_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets that no token spans.

    These are text boundaries and any space, newline, period or comma directly after a word.
    """
    after_word = data[:-1] > 0x20
    maybe_whitespace = bytes_isin(data, _SPACE_LEAD_BYTES)
    after_word[1:] &= ~maybe_whitespace[:-2]
    after_word[2:] &= ~maybe_whitespace[:-3]
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = bytes_isin(data[1:], b" \n") & after_word
    is_split[1:-1] |= bytes_isin(data[1:], b".,") & bytes_isin(data[:-1], _ALPHANUMERIC)
    is_split[offsets] = True
    return np.flatnonzero(is_split)
