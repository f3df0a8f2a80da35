"""Vectorized 64-bit hashing of words and word shingles.

An *alphabet* is a lookup table that maps every Unicode code point to a code. Characters with the
same code are treated as equal, and code 0 marks a word separator.
"""

import re
import sys
import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np
import regex

from fleetmeter.llm.batches import lengths_to_offsets, concat_ranges

# Texts are processed in chunks of about this many characters, which fit in the CPU cache.
_CHUNK_SIZE = 1 << 16
_SPACE_PATTERN = re.compile(r"[ \t-\r]")

# Added to the code of a character that is a word by itself, in scripts written without spaces.
_SINGLE_CHAR_WORD_FLAG = 1 << 31


def build_white_space_alphabet() -> np.ndarray:
    """Build an alphabet that splits on ASCII whitespace and lowercases A to Z."""
    codes = np.arange(1, sys.maxunicode + 2, dtype=np.uint32)
    codes[ord("A") : ord("Z") + 1] += ord("a") - ord("A")
    codes[list(b" \t\n\v\f\r")] = 0
    return codes


def build_alphabet(letters: str, alone: str | None = None) -> np.ndarray:
    """Build an alphabet from regex character classes.

    A word is a run of characters matching ``letters``, or a single character matching ``alone``.
    """
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_chars = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    codes = np.zeros_like(code_points)
    for char_class, flag in ((letters, 0), (alone, _SINGLE_CHAR_WORD_FLAG)):
        for match in regex.finditer(f"{char_class}+", all_chars) if char_class else ():
            codes[match.start() : match.end()] = (
                code_points[match.start() : match.end()] + flag
            )
    return codes


def normalize_text(text: str) -> str:
    """Apply NFKC and case folding to remove differences in case, width and accent composition."""
    return unicodedata.normalize("NFKC", text).casefold()


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values in place with the SplitMix64 finalizer."""
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def iter_code_chunks(
    texts: Sequence[str], alphabet: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the texts' character codes in chunks, along with each code's text index.

    Every chunk starts and ends with a separator, and adjacent texts are delimited by one.
    """
    joined = f" {' '.join(texts)} "
    offsets = lengths_to_offsets([len(text) + 1 for text in texts] + [1])
    start = 0
    while start < len(joined) - 1:
        end = _SPACE_PATTERN.search(
            joined, min(start + _CHUNK_SIZE, len(joined) - 1)
        ).start()
        code_points = np.frombuffer(joined[start : end + 1].encode("utf-32-le"), "<u4")
        chars_per_text = np.diff(offsets.clip(start, end + 1))
        yield alphabet.take(code_points), np.repeat(
            np.arange(len(chars_per_text), dtype=np.uint32), chars_per_text
        )
        start = end


def word_hashes(
    texts: Sequence[str], alphabet: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word in one or more texts, and each text's offsets into them."""
    hashes = []
    counts = np.zeros(len(texts), np.int64)
    for codes, text_indices in iter_code_chunks(texts, alphabet):
        positions = np.flatnonzero(codes != 0)
        letters = codes[positions]
        is_single_char_word = letters >= _SINGLE_CHAR_WORD_FLAG
        is_word_start = (np.diff(positions, prepend=-1) > 1) | is_single_char_word
        is_word_start[1:] |= is_single_char_word[:-1]
        word_starts = np.flatnonzero(is_word_start)
        index_in_word = concat_ranges(0, np.diff(word_starts, append=len(positions)))
        char_hashes = splitmix64((index_in_word << 32 | letters).view(np.uint64))
        hashes.append(splitmix64(np.add.reduceat(char_hashes, word_starts)))
        counts += np.bincount(
            text_indices[positions[word_starts]], minlength=len(texts)
        )
    return np.concatenate(hashes), lengths_to_offsets(counts)


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash every ``width``-word shingle of a text. A shorter, non-empty text is one shingle."""
    count = max(len(words) - width + 1, min(len(words), 1))
    hashes = words[:count].copy()
    for shift in range(1, min(width, len(words))):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += words[shift : shift + count]
    return hashes.view(np.int64)
