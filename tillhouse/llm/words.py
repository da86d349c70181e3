"""Vectorized word splitting and hashing for batches of texts. Words are delimited by ASCII whitespace."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tillhouse.llm.batches import (
    BATCH_BYTES,
    balanced_ranges,
    sizes_to_offsets,
    expand_ranges,
)

WORD = r"[^\x20\x09-\x0D]+"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: ``codes`` index ``vocabulary``, and text ``i`` is ``codes[bounds[i]:bounds[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into words. The texts must not be null."""
        split_texts = pc.ascii_split_whitespace(texts)
        parts = split_texts.flatten()
        non_empty = pc.binary_length(parts).to_numpy() > 0
        encoded = parts.filter(non_empty).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            sizes_to_offsets(non_empty)[split_texts.offsets.to_numpy()],
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word, stable across batches."""
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )[self.codes]

    def respelled(self, replacements: pa.Array) -> "Words":
        """Return a copy with each vocabulary entry replaced by the zero or more words in its replacement."""
        parts = Words.of(replacements)
        sizes = parts.counts[self.codes]
        codes = parts.codes[expand_ranges(parts.bounds[self.codes], sizes)]
        return Words(parts.vocabulary, codes, sizes_to_offsets(sizes)[self.bounds])

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start positions of all ``width``-word windows that fit within a single text."""
        return expand_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def shingle_sets(
        self, width: int, starts: np.ndarray, stops: np.ndarray
    ) -> list[np.ndarray]:
        """Return sorted, distinct shingle hashes per word range. A range shorter than ``width`` is one shingle."""
        shingles = hash_windows(self.hashes, width)
        sets = []
        for start, stop in zip(starts.tolist(), stops.tolist()):
            if stop - start >= width:
                sorted_hashes = np.sort(shingles[start : stop - width + 1])
                is_duplicate = sorted_hashes[1:] == sorted_hashes[:-1]
                sets.append(
                    sorted_hashes[np.append(True, ~is_duplicate)]
                    if is_duplicate.any()
                    else sorted_hashes
                )
            else:
                sets.append(hash_windows(self.hashes[start:stop], max(stop - start, 1)))
        return sets


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the shingle set of each full text after ASCII lowercasing."""
    sets = []
    for start, stop in balanced_ranges(pc.binary_length(texts).to_numpy(), BATCH_BYTES):
        words = Words.of(pc.ascii_lower(texts[start:stop]))
        sets += words.shingle_sets(width, words.bounds[:-1], words.bounds[1:])
    return sets


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` values. The result is indexed by window start."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:num_windows].copy()
    for offset in range(1, width):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + num_windows]
    return mix64(combined)


def hash_ranges(
    hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Hash each range of values in constant time per range, using polynomial prefix sums."""
    inverse = pow(int(GOLDEN_GAMMA), -1, 1 << 64)
    powers, inverses = (
        np.full(len(hashes) + 1, factor, np.uint64).cumprod()
        for factor in (GOLDEN_GAMMA, inverse)
    )
    prefix_sums = np.cumsum(np.append(np.uint64(0), hashes) * powers)
    return mix64((prefix_sums[stops] - prefix_sums[starts]) * inverses[starts]).view(
        np.int64
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def build_coverage_mask(
    starts: np.ndarray, stops: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of size ``length`` marking the positions covered by at least one range."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        stops, minlength=length + 1
    )
    return np.cumsum(deltas[:length]) > 0
