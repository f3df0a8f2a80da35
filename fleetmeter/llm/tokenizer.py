"""Run a tokenizer once per distinct word instead of once per occurrence.

Most tokenizers pre-tokenize with a regex and never merge across the resulting boundaries. When a
tokenizer's config guarantees this, texts are split into *pieces* at positions where the regex
always splits, and a text's tokens are the concatenated tokens of its pieces. For any other
tokenizer each text is a single piece, which is slower but produces the same tokens.
"""

import json
import os
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

# The word-level pre-tokenizer that keeps contractions, letters, digits and symbols.
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
# Normalizers that can safely be applied piece by piece, provided whitespace is dropped afterwards.
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
# Characters that terminate the preceding word.
_WORD_END_CHARS = '\n\r\t!"#$%&()*,-./:;?'
# UTF-8 lead bytes of all whitespace characters; some other characters share them.
_WHITE_SPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]

_MAX_CACHE_BYTES = 96 << 20
_BYTES_PER_ENTRY = 140


class TokenizerFile:
    """A ``tokenizers`` JSON file, read once on the driver and serialized with each task.

    Relative paths are resolved against the ``TOKENIZER_DIR`` environment variable, if set.
    """

    def __init__(self, path: str):
        self.json = Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(
            encoding="utf-8"
        )
        self.cuts_at_words = _splits_at_word_boundaries(json.loads(self.json))

    def load(self) -> Tokenizer:
        """Load the tokenizer with no truncation or padding, single-threaded as a task has one core."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self.json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def pieces(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Dictionary-encode texts as distinct pieces, piece indices and per-text offsets."""
        texts = texts.cast(pa.large_string())
        _, offsets_buffer, data_buffer = texts.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        raw = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]

        is_boundary = np.zeros(len(raw) + 1, bool)
        is_boundary[offsets] = True
        if self.cuts_at_words and len(raw) > 1:
            is_boundary[:-2] |= (raw[:-1] == ord(" ")) & ~_isin_bytes(
                raw[1:], _WHITE_SPACE_LEAD_BYTES
            )
            after_letter = _isin_bytes(raw[:-1], string.ascii_letters.encode())
            is_boundary[1:-1] |= after_letter & _isin_bytes(
                raw[1:], _WORD_END_CHARS.encode()
            )
        boundaries = np.flatnonzero(is_boundary)
        buffers = pa.py_buffer(boundaries), pa.py_buffer(raw)
        encoded = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, *buffers
        ).dictionary_encode()
        distinct_pieces = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        return (
            distinct_pieces,
            encoded.indices.to_numpy(),
            np.searchsorted(boundaries, offsets),
        )


class PieceCache:
    """Memoizes a function's result per piece, clearing the cache when it exceeds its size limit."""

    def __init__(self, compute: Callable[[list[str]], list]):
        self._compute = compute
        self._known = {}
        self._bytes = 0

    def __call__(self, pieces: list[str]) -> list:
        """Return the results for a list of distinct pieces, computing only the cache misses."""
        if self._bytes > _MAX_CACHE_BYTES:
            self._known, self._bytes = {}, 0
        cache = self._known
        if misses := [piece for piece in pieces if piece not in cache]:
            cache.update(zip(misses, self._compute(misses)))
            self._bytes += _BYTES_PER_ENTRY * len(misses) + 4 * sum(map(len, misses))
        return list(map(cache.__getitem__, pieces))


def _isin_bytes(raw: np.ndarray, values: bytes | list[int]) -> np.ndarray:
    table = bytes(byte in values for byte in range(256))
    return np.frombuffer(raw.tobytes().translate(table), bool)


def _splits_at_word_boundaries(config: dict) -> bool:
    def get_steps(section: str, key: str) -> list[dict]:
        return (
            config[section].get(key, [config[section]]) if config.get(section) else []
        )

    def is_byte_level(step: dict, use_regex: bool) -> bool:
        is_unprefixed_byte_level = (
            step["type"] == "ByteLevel" and not step["add_prefix_space"]
        )
        return is_unprefixed_byte_level and step.get("use_regex", True) == use_regex

    for token in config.get("added_tokens", []):
        is_context_sensitive = any(
            token[flag] for flag in ("single_word", "lstrip", "rstrip")
        )
        if is_context_sensitive or set(token["content"]) & set(f" {_WORD_END_CHARS}"):
            return False
    normalizers = get_steps("normalizer", "normalizers")
    match get_steps("pre_tokenizer", "pretokenizers"):
        case [pre_tokenizer]:
            return is_byte_level(pre_tokenizer, use_regex=True) and not normalizers
        case [split, last] if split == _WORD_SPLIT and is_byte_level(
            last, use_regex=False
        ):
            return all(step in _LOCAL_NORMALIZERS for step in normalizers)
    return False
