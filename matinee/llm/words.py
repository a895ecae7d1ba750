"""Vectorized word tokenization and rolling window hashes for a chunk of texts."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from matinee.llm.batches import lengths_to_offsets, segment_sums

# Lookup tables that flag which UTF-8 byte values belong to a word.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
NOT_PUNCTUATION = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))


class TokenizedTexts:
    """The words of a chunk of texts as flat arrays. Text ``i`` spans ``bounds[i]:bounds[i + 1]``.

    ``data`` holds the concatenated bytes of the texts. ``starts`` and ``ends`` are the words' byte
    offsets into it, and ``text_starts`` are the texts'. ``lower`` lowercases ASCII letters only.
    """

    def __init__(
        self, texts: pa.Array, word_byte_table: bytes = NOT_SPACE, lower: bool = False
    ):
        data = b"".join(texts.cast(pa.large_binary()).to_pylist())
        self.data = data.lower() if lower else data
        self.text_starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())
        self._inside = np.frombuffer(data.translate(word_byte_table), bool)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = self._inside[:-1] & self._inside[1:]
        continues_word[self.text_starts] = False
        self.starts = np.flatnonzero(self._inside & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._inside & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def rows(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @property
    def distinct(self) -> pa.Array:
        """The distinct words across all texts."""
        return self._encoded.dictionary.cast(pa.large_string())

    @cached_property
    def codes(self) -> np.ndarray:
        """Each word's index into ``distinct``."""
        return self._encoded.indices.to_numpy()

    @cached_property
    def hashes(self) -> np.ndarray:
        """Each word's 64-bit hash."""
        vocabulary = self._encoded.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            self.codes
        ]

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word flags or counts for each text."""
        return segment_sums(word_values, self.bounds)

    def windows(self, width: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every ``width``-word window within a single text."""
        hashes = rolling_hashes(self.hashes + np.uint64(seed), width)
        window_starts = np.flatnonzero(
            self.rows[: len(hashes)] == self.rows[width - 1 :]
        )
        return window_starts, hashes[window_starts]

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        offsets = pa.py_buffer(lengths_to_offsets(self.ends - self.starts))
        word_data = pa.py_buffer(np.frombuffer(self.data, np.uint8)[self._inside])
        words = pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, offsets, word_data]
        )
        return words.dictionary_encode()


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every window of ``width`` consecutive values by repeatedly doubling the window size."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = mix64(hashes[:-step]) + hashes[step:]
        current_width += step
    return mix64(hashes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to 64-bit values."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return a mask of the values that are in ``value_set``, using a hash lookup."""
    return pc.is_in(values, value_set=pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )


def is_duplicated(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that occur more than once."""
    ordered = np.sort(values)
    return is_in(values, ordered[1:][ordered[1:] == ordered[:-1]])
