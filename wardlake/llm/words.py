"""Vectorized tokenization of UTF-8 texts into word hashes, without a Python object per word."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardlake.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    chunk_by_weight,
    concat_ranges,
)

# Bytes of text to tokenize per batch, sized so that the working arrays stay in the CPU cache.
SPLIT_BYTES = 2**17

_SPACE = ord(" ")
_WHITESPACE_TRANSLATION = bytes(
    _SPACE if bytes([byte]).isspace() else byte for byte in range(256)
).lower()
_PUNCTUATION_TRANSLATION = bytes(
    byte if byte > 127 or bytes([byte]).isalnum() else _SPACE for byte in range(256)
).lower()
_PREFIX_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class TokenizedTexts(NamedTuple):
    """The concatenated words of several texts. Text ``i`` spans the words from ``bounds[i]`` to ``bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    byte_spans: np.ndarray
    text_offsets: np.ndarray

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def of_text(self, text_idx: int) -> np.ndarray:
        """Return the word hashes of one text."""
        return self.hashes[self.bounds[text_idx] : self.bounds[text_idx + 1]]

    def spans_in(self, text_idx: int) -> np.ndarray:
        """Return the ``[start, end)`` byte offsets of each word in one text, relative to the start of that text."""
        return (
            self.byte_spans[self.bounds[text_idx] : self.bounds[text_idx + 1]]
            - self.text_offsets[text_idx]
        )


def slice_by_text_bytes(
    batch: pa.RecordBatch, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield slices with about ``max_bytes`` of ``text`` each, to bound working memory. Texts are never split."""
    for chunk in chunk_by_weight(pc.binary_length(batch["text"]).to_numpy(), max_bytes):
        yield batch[chunk]


def split_words(texts: Sequence[bytes], at_punctuation: bool = False) -> TokenizedTexts:
    """Tokenize on ASCII whitespace, and optionally on punctuation. ASCII letters are lowercased."""
    joined = b" ".join([b"", *texts, b" " * 8]).translate(
        _PUNCTUATION_TRANSLATION if at_punctuation else _WHITESPACE_TRANSLATION
    )
    data = np.frombuffer(joined, np.uint8)
    in_word = data != _SPACE
    if at_punctuation:
        in_word[_multibyte_punctuation_bytes(data)] = False
    spans = (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2)
    starts = np.ascontiguousarray(spans[:, 0])
    offsets = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
    return TokenizedTexts(
        _hash_words(joined, starts, spans[:, 1] - starts),
        np.searchsorted(starts, offsets),
        spans,
        offsets,
    )


def _multibyte_punctuation_bytes(data: np.ndarray) -> np.ndarray:
    """Return the byte positions of U+0080-U+00BF and U+2000-U+203F: typographic spaces, quotes, dashes and symbols."""
    latin = np.flatnonzero(data == 0xC2)
    general = np.flatnonzero(data == 0xE2)
    general = general[data[general + 1] == 0x80]
    return np.concatenate([latin, latin + 1, general, general + 1, general + 2])


def _hash_words(joined: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash words in eight-byte chunks. Most words fit in one, and all remaining chunks are hashed in a single pass."""
    uint64_windows = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))

    def hash_chunks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        chunks = (
            uint64_windows[offsets] & _PREFIX_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        return mix64(chunks + remaining_bytes.view(np.uint64) * GOLDEN_GAMMA)

    hashes = hash_chunks(starts, lengths)
    long_word_idx = np.flatnonzero(lengths > 8)
    tail_chunk_counts = (lengths[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, tail_chunk_counts)
    chunk_offsets = 8 * concat_ranges(1, tail_chunk_counts)
    tail_hashes = np.add.reduceat(
        hash_chunks(
            starts[word_idx] + chunk_offsets, lengths[word_idx] - chunk_offsets
        ),
        lengths_to_offsets(tail_chunk_counts)[:-1],
    )
    hashes[long_word_idx] = mix64(hashes[long_word_idx] + tail_hashes)
    return hashes
