"""Text shingling and MinHash half-keys for tensored LSH banding."""

from dataclasses import dataclass
from math import comb

import numpy as np
from pyspark.sql import Column
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from ebbwatch.llm.texts import TextWorker, map_texts

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class MinHash:
    """Near-duplicate threshold and LSH settings for candidate generation.

    Text is split on ASCII whitespace, with A to Z lowercased. Its shingle set holds the 64-bit
    hashes of its distinct shingles. A text shorter than a shingle yields one shingle, and a text
    with no words yields none.

    Attributes:
        shingle_words: number of words per shingle.
        percent: minimum Jaccard similarity, as a percentage, for two sets to be linked.
        half_keys: number of minhash groups. Each pair of groups forms the key of one LSH table,
            so 28 groups of 3 give 378 tables from 84 minhashes, whereas standard bands of 6
            would need 2,268.
        hashes_per_half: number of minhashes per group.
    """

    shingle_words: int = 5
    percent: int = 75
    half_keys: int = 28
    hashes_per_half: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if not 2 <= self.half_keys <= 64:
            raise ValueError("there must be between 2 and 64 half-keys")

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets share no table key (under two half-keys match)."""
        p_match = similarity**self.hashes_per_half
        n_keys = self.half_keys
        return sum(
            comb(n_keys, n) * p_match**n * (1 - p_match) ** (n_keys - n) for n in (0, 1)
        )

    def links(self, overlap, left_size, right_size):
        """Check whether two sets meet the Jaccard threshold. Accepts columns or arrays."""
        return 100 * overlap >= self.percent * (left_size + right_size - overlap)

    def shingles(self, text: Column | str) -> Column:
        """Return the text's shingle hashes as a sorted array."""

        def shingle_batch(texts: list[bytes]) -> list[np.ndarray]:
            return [self._shingle_set(text) for text in texts]

        return map_texts(text, lambda: shingle_batch, "array<long>")

    def sketch(self, text: Column | str) -> Column:
        """Return a struct of the set's ``size``, 128-bit ``digest`` and half-keys (``halves``)."""

        def create_worker() -> TextWorker:
            shape = (self.half_keys * self.hashes_per_half, 1)
            multipliers = np.random.default_rng(self.seed).integers(
                2**32, size=shape, dtype=np.uint32
            )
            return lambda texts: [self._sketch(text, multipliers | 1) for text in texts]

        return map_texts(
            text,
            create_worker,
            "struct<size: long, digest: binary, halves: array<long>>",
        )

    def _shingle_set(self, text: bytes) -> np.ndarray:
        words = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
        if not len(words):
            return words.view(np.int64)
        width = min(self.shingle_words, len(words))
        count = len(words) - width + 1
        hashes = _combine_hashes(
            np.zeros(count, np.uint64), (words[n : n + count] for n in range(width))
        )
        hashes.sort()
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]

    def _sketch(
        self, text: bytes, multipliers: np.ndarray
    ) -> tuple[int, bytes, np.ndarray]:
        shingles = self._shingle_set(text)
        minhashes = np.full(len(multipliers), 2**32 - 1, np.uint32)
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            # Multiplying by an odd number is a permutation of the 32-bit integers.
            permuted = multipliers * shingles[
                start : start + _SHINGLE_BATCH_SIZE
            ].astype(np.uint32)
            minhashes = np.minimum(minhashes, permuted.min(axis=1))
        # Seed each group's hash with its index to avoid key collisions between groups.
        seeds = np.arange(self.half_keys, dtype=np.uint64) << np.uint64(32)
        half_keys = _combine_hashes(seeds, minhashes.reshape(self.hashes_per_half, -1))
        return len(shingles), xxh3_128_digest(shingles.tobytes()), half_keys


def _combine_hashes(state: np.ndarray, parts) -> np.ndarray:
    """Combine the parts element-wise, in order, into signed 64-bit hashes."""
    for part in parts:
        state = (state ^ part) * _HASH_MULTIPLIER
        state ^= state >> np.uint64(32)
    return state.view(np.int64)
