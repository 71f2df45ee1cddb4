"""Vectorized word tokenization. Batches of texts are stored as flat arrays to avoid per-word Python code."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# An odd constant (2^64 divided by the golden ratio) used to advance hash streams and combine hashes in order.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts:
    """A batch of texts split on ASCII whitespace and dictionary-encoded. Null texts have no words.

    `vocabulary` holds the distinct words. For each word in order, `codes` holds its vocabulary index and `owners`
    the index of its text. For each text, `counts` holds its word count and `starts` the offset of its first word.
    """

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        # Leading or trailing whitespace produces an empty token.
        is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
        self.vocabulary = encoded.dictionary
        self.codes = codes[is_word]
        self.owners = tokens.value_parent_indices().to_numpy()[is_word]
        self.counts = np.bincount(self.owners, minlength=len(texts))
        self.starts = np.cumsum(self.counts) - self.counts

    def positions(self) -> np.ndarray:
        """Return the index of each word within its text."""
        return np.arange(len(self.codes)) - self.starts[self.owners]

    def total(self, vocab_values: pa.Array) -> np.ndarray:
        """Sum the values of each text's words, given one value per vocabulary entry."""
        return run_sums(
            np.asarray(vocab_values).astype(np.int64)[self.codes], self.counts
        )


def run_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive runs of integers with the given lengths. Runs may be empty; unsigned sums wrap on overflow."""
    prefix_sums = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, out=prefix_sums[1:])
    ends = np.cumsum(lengths)
    return prefix_sums[ends] - prefix_sums[ends - lengths]


def run_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, for consecutive runs of the given lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute 64-bit hashes that are deterministic across processes."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit integers."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed
