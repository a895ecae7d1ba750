"""Shingle sets and their SuperMinHash signatures (Ertl, 2017), computed per chunk of texts."""

import numpy as np
import pyarrow as pa

from matinee.llm.words import TokenizedTexts, mix64, rolling_hashes

# Memory budget for the permutations of one batch of shingles.
_PERMUTATION_BYTES = 8 << 20
_UNSET = np.iinfo(np.uint64).max
_ODD_STEP = 0x9E3779B97F4A7C15


def hash_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes.

    A text with at least one but fewer than ``width`` words yields a single shingle.
    """
    words = TokenizedTexts(texts, lower=True)
    # Zero-pad each text so that short texts still fill one shingle.
    padded = np.zeros(len(words) + (width - 1) * len(texts), np.uint64)
    padded[np.arange(len(words)) + (width - 1) * words.rows] = words.hashes
    hashes = rolling_hashes(padded, width)
    starts = words.bounds[:-1] + (width - 1) * np.arange(len(texts))
    sizes = np.maximum(words.counts - width + 1, words.counts > 0)
    return [
        _sorted_unique(hashes[start : start + size])
        for start, size in zip(starts, sizes)
    ]


def compute_signatures(shingle_sets: list[np.ndarray], length: int) -> np.ndarray:
    """Return one signature per set. The fraction of equal slots estimates Jaccard similarity.

    Each element visits the slots in its own random order and generates a value between ``j`` and
    ``j + 1`` for the slot of rank ``j``; each slot keeps its minimum. An element that sets the
    minimum of one slot is thus unlikely to set another, which gives lower variance than plain
    MinHash. Once all slots of a set are below ``j``, no value of that rank can lower them, so the
    set's elements stop early.
    """
    elements = np.concatenate(shingle_sets)
    set_ids = np.repeat(
        np.arange(len(shingle_sets)), [len(shingles) for shingles in shingle_sets]
    )
    lowest = np.full((len(shingle_sets), length), _UNSET, np.uint64)
    batch_size = _PERMUTATION_BYTES // length
    for i in range(0, len(elements), batch_size):
        _update_min_hashes(
            elements[i : i + batch_size], set_ids[i : i + batch_size], lowest
        )
    return lowest


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one LSH key per signature and band, hashing the band's index and values."""
    bands = signatures.reshape(len(signatures), n_bands, -1)
    keys = np.arange(n_bands, dtype=np.uint64)
    for row in range(bands.shape[2]):
        keys = mix64(keys) + bands[:, :, row]
    return mix64(keys).view(np.int64)


def _update_min_hashes(
    elements: np.ndarray, set_ids: np.ndarray, lowest: np.ndarray
) -> None:
    """Update ``lowest`` in place, running all elements' Fisher-Yates shuffles in lockstep."""
    length = lowest.shape[1]
    permutations = np.tile(
        np.arange(length, dtype=np.min_scalar_type(length)), len(elements)
    )
    starts = np.arange(len(elements)) * length
    for rank in range(length):
        random_bits = mix64(elements + np.uint64(_ODD_STEP * (rank + 1) % 2**64))
        swap_indices = (
            starts + rank + ((random_bits >> 32) * (length - rank) >> 32).view(np.int64)
        )
        slots = permutations[swap_indices]
        permutations[swap_indices] = permutations[starts + rank]
        # Fixed-point values: the rank is the integer part, and 48 random bits are the fraction.
        candidates = mix64(random_bits) >> 16 | np.uint64(rank << 48)
        np.minimum.at(lowest.reshape(-1), set_ids * length + slots, candidates)
        can_improve = lowest[set_ids[0] : set_ids[-1] + 1].max(axis=1) >> 48 > rank
        is_active = can_improve[set_ids - set_ids[0]]
        if not is_active.any():
            return
        elements = elements[is_active]
        set_ids = set_ids[is_active]
        starts = starts[is_active]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
