"""Statistical tests for whether a token was drawn at random from the alphabet of its encoding.

Failing to reject randomness proves little for a short token. The combined test statistic is therefore compared with
simulated human-written strings of the same alphabet and length, giving the probability that such a string looks at
least as random. A small p-value is evidence of a generated secret and can be used for false discovery rate control.

A simulation of N strings cannot resolve p-values below 1 / N, yet finding one key among a million human-written
tokens needs far smaller ones. In that tail, the p-value comes from the token's likelihood ratio under the same
human text model, which decreases with each additional random character.
"""

import math
import string
from functools import cache

import numpy as np

_DIGITS = string.digits
_LOWER = string.ascii_lowercase
_UPPER = string.ascii_uppercase

# The character classes of each encoding, from the smallest alphabet to the largest.
ENCODINGS = {
    "base16": (_DIGITS, "abcdef"),
    "base16_upper": (_DIGITS, "ABCDEF"),
    "base32": ("234567", _UPPER),
    "base36": (_DIGITS, _LOWER),
    "base36_upper": (_DIGITS, _UPPER),
    "base52": (_UPPER, _LOWER),
    "base62": (_DIGITS, _UPPER, _LOWER),
    "base64": (_DIGITS, _UPPER, _LOWER, "+/"),
    "base64url": (_DIGITS, _UPPER, _LOWER, "-_"),
}

# P-values are expressed in units of 1 / MONTE_CARLO_SAMPLES, the resolution of a simulation of this size.
MONTE_CARLO_SAMPLES = 10_000

# Percentages of the letters a to z in English text.
_LETTER_FREQUENCIES = (
    *(8.2, 1.5, 2.8, 4.3, 12.7, 2.2, 2.0, 6.1, 7.0, 0.15, 0.77, 4.0, 2.4),
    *(6.7, 7.5, 1.9, 0.1, 6.0, 6.3, 9.1, 2.8, 0.98, 2.4, 0.15, 2.0, 0.07),
)
# Range of the probability that consecutive characters of a human-written string share a character class.
_CLASS_PERSISTENCE = (0.6, 0.95)
# Longer tokens are ranked against strings of this length, which is conservative: shorter strings look more random.
_MAX_COMPARISON_LENGTH = 64
# About one random token in ten thousand has a combined statistic above this.
_NON_RANDOM_THRESHOLD = 45.0
# Rare letters alone do not imply a secret, so the likelihood ratio applies only if the combined test is
# significant at this level.
_SIGNIFICANCE_LEVEL = 0.05
# Tail p-values are rounded up to this many bins per power of two, to keep their histogram small.
_BINS_PER_HALVING = 4

_ALPHABETS = {name: frozenset("".join(classes)) for name, classes in ENCODINGS.items()}
_erfc = np.vectorize(math.erfc, otypes=[float])


def infer_encoding(token: str) -> str | None:
    """Return the encoding with the smallest alphabet that contains all of the token's characters."""
    characters = set(token)
    return next(
        (name for name, alphabet in _ALPHABETS.items() if characters <= alphabet), None
    )


def estimate_human_text_likelihood(tokens: list[str], encoding: str) -> np.ndarray:
    """Estimate how many of `MONTE_CARLO_SAMPLES` human-written strings look at least as random as each token.

    All tokens must have the same length. Each result is a whole number, or a positive fraction when the p-value is
    below the simulation's resolution.
    """
    symbol_lookup = np.zeros(128, np.int64)
    alphabet = list("".join(ENCODINGS[encoding]).encode())
    symbol_lookup[alphabet] = np.arange(len(alphabet))
    symbols = symbol_lookup[np.frombuffer("".join(tokens).encode(), np.uint8)].reshape(
        len(tokens), -1
    )
    statistic = _fisher_statistic(symbols, encoding)
    simulated = _simulate_human_text_statistics(
        encoding, min(symbols.shape[1], _MAX_COMPARISON_LENGTH)
    )
    rank = np.where(
        statistic > _NON_RANDOM_THRESHOLD,
        MONTE_CARLO_SAMPLES,
        1 + np.searchsorted(simulated, statistic, "right"),
    )

    exponent = np.clip(
        _log2_likelihood_ratio(symbols, encoding) + math.log2(MONTE_CARLO_SAMPLES),
        np.finfo(float).minexp,
        0,
    )
    tail_estimate = np.exp2(np.ceil(exponent * _BINS_PER_HALVING) / _BINS_PER_HALVING)
    in_tail = (tail_estimate < 1) & (rank <= _SIGNIFICANCE_LEVEL * MONTE_CARLO_SAMPLES)
    # Tail estimates occupy the first rank, so shift the ranks by one to keep the combined result a valid p-value.
    return np.where(in_tail, tail_estimate, np.minimum(rank + 1, MONTE_CARLO_SAMPLES))


def run_randomness_tests(symbols: np.ndarray, encoding: str) -> dict[str, np.ndarray]:
    """Return each test's p-values under an i.i.d. uniform null, for rows of indices into the encoding's alphabet."""
    class_sizes = np.array([len(characters) for characters in ENCODINGS[encoding]])
    class_probs = class_sizes / class_sizes.sum()
    classes = np.repeat(np.arange(len(class_sizes)), class_sizes)[symbols]
    return {
        "symbol_uniformity": _chi_squared_test(
            symbols, np.full(class_sizes.sum(), 1 / class_sizes.sum())
        ),
        # A short token has few observations per symbol, so the same test has more power on pooled classes.
        "class_uniformity": _chi_squared_test(classes, class_probs),
        "runs": _runs_test(classes, class_probs),
        "serial_correlation": _serial_correlation_test(symbols),
    }


def _fisher_statistic(symbols: np.ndarray, encoding: str) -> np.ndarray:
    """Combine the tests' p-values with Fisher's method. Larger values indicate less randomness."""
    return -2 * sum(
        np.log(np.maximum(p, 1e-300))
        for p in run_randomness_tests(symbols, encoding).values()
    )


def _chi_squared_test(categories: np.ndarray, probs: np.ndarray) -> np.ndarray:
    n_rows, length = categories.shape
    flat_indices = (np.arange(n_rows)[:, None] * len(probs) + categories).ravel()
    observed = np.bincount(flat_indices, minlength=n_rows * len(probs)).reshape(
        n_rows, -1
    )
    statistic = ((observed - length * probs) ** 2 / (length * probs)).sum(axis=1)
    # Wilson-Hilferty approximation: the cube root of a chi-squared variable is approximately normal.
    dof = len(probs) - 1
    variance = 2 / (9 * dof)
    return _upper_tail(
        (np.cbrt(statistic / dof) - (1 - variance)) / math.sqrt(variance)
    )


def _runs_test(classes: np.ndarray, class_probs: np.ndarray) -> np.ndarray:
    """Return the two-sided p-value for the number of character class runs in each row."""
    n_pairs = classes.shape[1] - 1
    p_same_pair = (class_probs**2).sum()
    p_same_triple = (class_probs**3).sum()
    variance = n_pairs * p_same_pair * (1 - p_same_pair) + 2 * (n_pairs - 1) * (
        p_same_triple - p_same_pair**2
    )
    n_changes = (classes[:, 1:] != classes[:, :-1]).sum(axis=1)
    return 2 * _upper_tail(
        np.abs(n_changes - n_pairs * (1 - p_same_pair)) / math.sqrt(variance)
    )


def _serial_correlation_test(symbols: np.ndarray) -> np.ndarray:
    length = symbols.shape[1]
    centred = symbols - symbols.mean(axis=1, keepdims=True)
    sum_squares = (centred**2).sum(axis=1)
    sum_lag_products = (centred * np.roll(centred, 1, axis=1)).sum(axis=1)
    correlation = np.divide(
        sum_lag_products, sum_squares, out=np.ones(len(symbols)), where=sum_squares > 0
    )
    # The Fisher z-transformation makes the coefficient approximately normal, even near 1.
    fisher_z = np.arctanh(np.clip(correlation + 1 / (length - 1), -0.999999, 0.999999))
    return 2 * _upper_tail(np.abs(fisher_z) * math.sqrt(length))


def _upper_tail(z: np.ndarray) -> np.ndarray:
    return _erfc(z / math.sqrt(2)) / 2


@cache
def _simulate_human_text_statistics(encoding: str, length: int) -> np.ndarray:
    return np.sort(
        _fisher_statistic(
            _simulate_human_text_symbols(
                encoding, (MONTE_CARLO_SAMPLES - 1, length), seed=length
            ),
            encoding,
        )
    )


def _simulate_human_text_symbols(
    encoding: str, shape: tuple[int, int], seed: int
) -> np.ndarray:
    """Simulate strings resembling identifiers and paths, with character class runs, common letters and low digits."""
    rng = np.random.default_rng(seed)
    n_classes = len(ENCODINGS[encoding])
    changes_class = rng.random(shape) > rng.uniform(*_CLASS_PERSISTENCE, (shape[0], 1))
    class_shifts = changes_class * rng.integers(1, n_classes, shape)
    classes = (
        rng.integers(n_classes, size=(shape[0], 1)) + np.cumsum(class_shifts, axis=1)
    ) % n_classes

    symbols, offset = np.zeros(shape, np.int64), 0
    for class_index, characters in enumerate(ENCODINGS[encoding]):
        mask = classes == class_index
        symbols[mask] = offset + rng.choice(
            len(characters), mask.sum(), p=_human_text_probabilities(characters)
        )
        offset += len(characters)
    return symbols


def _log2_likelihood_ratio(symbols: np.ndarray, encoding: str) -> np.ndarray:
    """Return each row's log2 likelihood ratio of human text, at its best-fit class persistence, to random text.

    By Markov's inequality, a human-written string of any length has a ratio of `r` or less with probability at most `r`.
    """
    char_classes = ENCODINGS[encoding]
    length = symbols.shape[1]
    symbol_probs = np.concatenate(
        [_human_text_probabilities(characters) for characters in char_classes]
    )
    classes = np.repeat(
        np.arange(len(char_classes)), [len(characters) for characters in char_classes]
    )[symbols]
    n_same_class = (classes[:, 1:] == classes[:, :-1]).sum(axis=1)
    persistence = np.clip(n_same_class / (length - 1), *_CLASS_PERSISTENCE)
    transition_log_prob = n_same_class * np.log2(persistence) + (
        length - 1 - n_same_class
    ) * np.log2((1 - persistence) / (len(char_classes) - 1))
    return (
        np.log2(symbol_probs * len(symbol_probs))[symbols].sum(axis=1)
        + transition_log_prob
        - math.log2(len(char_classes))
    )


@cache
def _human_text_probabilities(characters: str) -> np.ndarray:
    weights = np.array([_human_text_weight(character) for character in characters])
    return weights / weights.sum()


def _human_text_weight(character: str) -> float:
    if character.isalpha():
        return _LETTER_FREQUENCIES[_LOWER.index(character.lower())]
    return 1 / (1 + int(character)) if character.isdigit() else 1.0
