"""Vectorized word tokenization that avoids creating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quarterbook.llm.arrays import random_at, mix64, lengths_to_offsets, concat_ranges

# Lookup tables of the UTF-8 bytes that count as word characters, including all non-ASCII bytes.
LETTERS = bytes(byte > 127 or chr(byte).isalpha() for byte in range(256))
LETTERS_AND_DIGITS = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
NOT_WHITE_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and value offsets of an array, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a byte buffer and offsets. The inverse of `flat_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def surround(texts: pa.Array, before: bytes = b"", after: bytes = b"") -> pa.Array:
    """Prepend `before` and append `after` to each value."""
    before, after, separator = (
        pa.scalar(part, pa.large_binary()) for part in (before, after, b"")
    )
    return pc.binary_join_element_wise(
        before, texts.cast(pa.large_binary()), after, separator
    )


def distinct(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode `values`, returning the distinct values and each value's index in them."""
    encoded = values.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each `data[start:end]`, reading it in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = random_at(
        blocks[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"), lengths
    )
    long_spans = np.flatnonzero(lengths > 8)
    n_extra = (lengths[long_spans] - 1) >> 3
    block_ids = concat_ranges(1, n_extra)
    pos = np.repeat(starts[long_spans], n_extra) + 8 * block_ids
    tail = blocks[pos] & _LOW_BYTE_MASKS.take(
        np.repeat(ends[long_spans], n_extra) - pos, mode="clip"
    )
    hashes[long_spans] += np.add.reduceat(
        random_at(mix64(tail), block_ids), lengths_to_offsets(n_extra)[:-1]
    )
    return hashes


@dataclass
class Words:
    """Word spans for a batch of texts, stored in `data` with a newline after each text."""

    data: np.ndarray
    text_offsets: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes = LETTERS_AND_DIGITS) -> "Words":
        """Tokenize texts into maximal runs of `word_bytes`. Null texts produce no words."""
        data, text_offsets = flat_bytes(surround(texts.fill_null(""), after=b"\n"))
        is_word_byte = np.frombuffer(data.tobytes().translate(word_bytes), bool)
        return cls(
            data, text_offsets, np.flatnonzero(np.diff(is_word_byte, prepend=False))
        )

    @property
    def starts(self) -> np.ndarray:
        return self.edges[0::2]

    @property
    def ends(self) -> np.ndarray:
        return self.edges[1::2]

    def offsets(self) -> np.ndarray:
        """Return each text's starting word offset, followed by the total word count."""
        return np.searchsorted(self.edges, self.text_offsets) // 2

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets())

    def spellings(self) -> pa.Array:
        words_and_gaps = unflatten_bytes(
            self.data, np.append(self.edges, len(self.data))
        )
        return words_and_gaps.take(np.arange(0, len(self.edges), 2))

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def code_points(self, text_indices: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in `data` to code point offsets within the given texts."""
        continuations = np.flatnonzero((self.data & 0xC0) == 0x80)
        starts = self.text_offsets[text_indices]
        skipped = np.searchsorted(continuations, offsets) - np.searchsorted(
            continuations, starts
        )
        return offsets - starts - skipped
