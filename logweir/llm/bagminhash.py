"""Word shingle multisets (bags) and their BagMinHash signatures (Ertl, 2018), computed per batch of texts.

Each shingle's hash seeds a Poisson point process over time and weight levels. A shingle that occurs `w` times
contributes the points on levels 1 to `w`. Each point maps to one signature slot, and each slot keeps the point with
the earliest arrival time. The probability that two bags match in a slot is then exactly their weighted Jaccard
similarity: the sum of the minimum counts divided by the sum of the maximum counts.

Levels are grouped into the dyadic ranges 1, 2, 3-4, 5-8 and so on. Each range has one process with a rate equal to
its width, and its points are assigned to a level by random bisection. The cost is therefore logarithmic in the
weight, and a process stops as soon as its arrival time exceeds the current minimum of every slot.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from logweir.llm.words import (
    GOLDEN_GAMMA,
    TokenizedTexts,
    hash_strings,
    mix64,
    run_positions,
    run_sums,
)

# When few processes remain active, each draws several points per step, up to this many in total.
_POINTS_PER_STEP = 1 << 15
_MAX_POINTS_PER_BATCH = 256


class ShingleBags:
    """The lowercased shingles of each text, sorted by hash.

    A text with fewer words than the shingle size yields a single shingle, or none if it has no words.
    `weights` is each text's shingle count, including duplicates, and `starts` is its offset into `shingles`.
    `repeats` is the zero-based occurrence index of each shingle within its text.
    """

    def __init__(self, texts: pa.Array, shingle_size: int):
        words = TokenizedTexts(texts)
        hashes = hash_strings(pc.utf8_lower(words.vocabulary))[words.codes]
        self.weights = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
        self.starts = np.cumsum(self.weights) - self.weights

        word_offsets = np.repeat(words.starts, self.weights) + run_positions(
            self.weights
        )
        n_words = np.repeat(words.counts, self.weights)
        shingles = np.zeros(len(word_offsets), np.uint64)
        for shift in range(shingle_size):
            shingles = shingles * GOLDEN_GAMMA + hashes.take(
                word_offsets + shift, mode="clip"
            ) * (shift < n_words)
        self.shingles = mix64(shingles)
        for start, weight in zip(self.starts.tolist(), self.weights.tolist()):
            self.shingles[start : start + weight].sort()

        is_run_start = np.ones(len(word_offsets), bool)
        is_run_start[1:] = self.shingles[1:] != self.shingles[:-1]
        is_run_start[self.starts[self.weights > 0]] = True
        self.repeats = run_positions(
            np.diff(np.flatnonzero(is_run_start), append=len(is_run_start))
        )

    def elements(self) -> np.ndarray:
        """Return a hash per shingle occurrence, which reduces multiset intersection to set intersection."""
        return (self.shingles + self.repeats.astype(np.uint64) * GOLDEN_GAMMA).view(
            np.int64
        )

    def signatures(self, size: int) -> np.ndarray:
        """Return each text's signature: the hash of the earliest point in each of its `size` slots.

        A text with no words gets an all-zero signature.
        """
        text_ids, seeds, widths, level_limits = self._processes()
        times = np.zeros(len(seeds))
        min_times = np.full((len(self.weights), size), np.inf)
        signatures = np.zeros(min_times.shape, np.uint64)
        n_drawn = 0
        while len(seeds):
            n_points = min(
                max(1, _POINTS_PER_STEP // len(seeds)), _MAX_POINTS_PER_BATCH
            )
            points = mix64(
                seeds
                + np.arange(n_drawn + 1, n_drawn + n_points + 1, dtype=np.uint64)[
                    :, None
                ]
                * GOLDEN_GAMMA
            )
            arrivals = -np.log(((points >> np.uint64(11)) + 0.5) / 2**53) / widths
            arrivals[0] += times
            np.cumsum(arrivals, axis=0, out=arrivals)

            # Each low bit of a second hash bisects the level range; the high bits select the slot.
            random_bits = mix64(points)
            is_accepted = (random_bits & (widths - np.uint64(1))) < level_limits
            slots = (
                (random_bits >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)
            ).view(np.int64) + text_ids * size
            slots = slots[is_accepted]
            candidate_times = arrivals[is_accepted]
            np.minimum.at(min_times.ravel(), slots, candidate_times)
            is_min = min_times.ravel()[slots] == candidate_times
            signatures.ravel()[slots[is_min]] = points[is_accepted][is_min]

            active = np.flatnonzero(arrivals[-1] < min_times.max(axis=1)[text_ids])
            text_ids = text_ids[active]
            seeds = seeds[active]
            widths = widths[active]
            level_limits = level_limits[active]
            times = arrivals[-1, active]
            n_drawn = n_drawn + n_points
        return signatures

    def _processes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, seed, width and remaining weight for each level range that a shingle reaches."""
        counts = np.diff(np.flatnonzero(self.repeats == 0), append=len(self.repeats))
        range_starts = np.flatnonzero(self.repeats & (self.repeats - 1) == 0)
        lower_bounds = self.repeats[range_starts].astype(np.uint64)
        return (
            np.repeat(np.arange(len(self.weights)), self.weights)[range_starts],
            mix64(self.shingles[range_starts] + lower_bounds),
            np.maximum(lower_bounds, np.uint64(1)),
            np.repeat(counts, counts)[range_starts].astype(np.uint64) - lower_bounds,
        )


class WeightedJaccard:
    """Computes exact weighted Jaccard similarities between bags in the same batch."""

    def __init__(self, bags: ShingleBags):
        unique_elements, self._codes = np.unique(bags.elements(), return_inverse=True)
        self._is_marked = np.zeros(len(unique_elements), np.int32)
        self._starts = bags.starts
        self._weights = bags.weights

    def similarities(self, query: int, candidates: np.ndarray) -> np.ndarray:
        query_codes = self._codes[
            self._starts[query] : self._starts[query] + self._weights[query]
        ]
        weights = self._weights[candidates]
        candidate_codes = self._codes[
            np.repeat(self._starts[candidates], weights) + run_positions(weights)
        ]
        self._is_marked[query_codes] = 1
        intersection_sizes = run_sums(self._is_marked[candidate_codes], weights)
        self._is_marked[query_codes] = 0
        union_sizes = len(query_codes) + weights - intersection_sizes
        return np.divide(
            intersection_sizes,
            union_sizes,
            out=np.ones(len(candidates)),
            where=union_sizes > 0,
        )


def hash_bands(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature. A point maps to only one slot, so an order-independent sum suffices."""
    return (
        signatures.reshape(len(signatures), n_bands, -1)
        .sum(axis=2, dtype=np.uint64)
        .view(np.int64)
    )
