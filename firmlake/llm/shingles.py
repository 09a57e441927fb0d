"""Word tokenization and shingling, with words and shingles represented as 64-bit hashes.

The collision probability for two distinct shingles is about 1e-19.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from firmlake.llm.arrays import GOLDEN_GAMMA, Ragged, mix64, spans

_SPACE = ord(" ")


def _build_translation_table(separators: str) -> bytes:
    """Build a ``bytes.translate`` table that lowercases A-Z and maps separators to spaces."""
    source_chars = string.ascii_uppercase + separators
    return bytes.maketrans(
        source_chars.encode(), string.ascii_lowercase.ljust(len(source_chars)).encode()
    )


_WHITESPACE_TABLE = _build_translation_table(string.whitespace)
_PUNCTUATION_TABLE = _build_translation_table(
    "".join(c for c in map(chr, range(128)) if not c.isalnum())
)


def tokenize_whitespace(texts: pa.Array) -> Ragged:
    """Split on ASCII whitespace, lowercase A-Z and return the word hashes."""
    return _hash_words(texts, _WHITESPACE_TABLE)


def tokenize_alphanumeric(texts: pa.Array) -> Ragged:
    """Hash each lowercased run of Unicode letters and digits, ignoring punctuation."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    return _hash_words(normalized, _PUNCTUATION_TABLE)


def _hash_words(texts: pa.Array, translation_table: bytes) -> Ragged:
    raw = Ragged.of_bytes(texts)
    # Pad with spaces so an 8-byte read from any position in a word stays in bounds.
    normalized = b" ".join([b"", *raw, b" " * 8]).translate(translation_table)
    in_word = np.frombuffer(normalized, np.uint8) != _SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    uint64_view = np.ndarray(len(normalized) - 7, "<u8", normalized, strides=1)

    def hash_chunks(offsets: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        bytes_left = bytes_left.astype(np.uint64)
        return mix64(
            (uint64_view[offsets] << (64 - 8 * np.minimum(bytes_left, 8)))
            + bytes_left * GOLDEN_GAMMA
        )

    hashes = hash_chunks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, extra_chunks)
    chunk_offsets = 8 * spans(np.ones_like(extra_chunks), extra_chunks)
    np.add.at(
        hashes,
        word_idx,
        hash_chunks(
            starts[word_idx] + chunk_offsets, lengths[word_idx] - chunk_offsets
        ),
    )
    return Ragged(
        hashes, np.searchsorted(starts, raw.offsets + np.arange(len(raw) + 1))
    )


def shingles(words: Ragged, width: int) -> Ragged:
    """Hash each n-gram of ``width`` words in order. A shorter, non-empty row yields one shingle."""
    hashes = np.zeros_like(words.values)
    for position in range(width):
        shifted = words.values[position:]
        hashes *= GOLDEN_GAMMA
        hashes[: len(shifted)] += shifted
    starts = words.offsets[:-1]
    lengths = words.lengths
    short_rows = np.flatnonzero((lengths > 0) & (lengths < width))
    short_hashes = np.zeros(len(short_rows), np.uint64)
    for position in range(width - 1):
        has_word = lengths[short_rows] > position
        short_hashes[has_word] = (
            short_hashes[has_word] * GOLDEN_GAMMA
            + words.values[starts[short_rows[has_word]] + position]
        )
    hashes[starts[short_rows]] = short_hashes
    counts = np.maximum(lengths - width + 1, lengths > 0)
    return Ragged.of(hashes[spans(starts, counts)], counts)


def distinct(rows: Ragged) -> Ragged:
    """Return the distinct values of each row in ascending order."""
    sorted_rows = Ragged(rows.values.copy(), rows.offsets)
    for row in sorted_rows:
        row.sort()
    is_first = np.ones(len(sorted_rows.values) + 1, bool)
    is_first[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
    is_first[rows.offsets] = True
    return sorted_rows.keep(np.flatnonzero(is_first[:-1]))
