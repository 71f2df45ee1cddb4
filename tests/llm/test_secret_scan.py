"""All keys, tokens and passwords in this file are fake test data."""

import hashlib
import itertools
import random
import re
import string

import numpy as np
import pytest

from logweir.llm import queries, randomness

NON_SECRET_STRINGS = [
    "AbstractSingletonProxyFactoryBean",
    "getUserByIdAndTypeOrName",
    "XMLHttpRequestUploadV2Handler",
    "MAX_CONNECTION_POOL_SIZE_V2",
    "com/example/v2/UserService",
    "2024-01-15-release-notes-v2",
    "Donaudampfschifffahrtsgesellschaft",
    "00000000000000000001",
    "a1b2c3d4e5f6g7h8i9j0",
    string.ascii_letters + string.digits,
]


def find_pattern_matches(text: str) -> list[str]:
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", f"(?ai){assign}", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    matches = [
        (match.start(), priority, f"{kind}:{match.start()}:{match.end()}")
        for priority, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


@pytest.mark.parametrize("encoding", randomness.ENCODINGS)
def test_random_token_rejection_rate_is_near_significance_level(encoding):
    symbols = np.random.default_rng(0).integers(
        len("".join(randomness.ENCODINGS[encoding])), size=(5_000, 64)
    )
    for name, p_values in randomness.run_randomness_tests(symbols, encoding).items():
        assert 0.02 < np.mean(p_values < 0.05) < 0.09, name


def test_each_randomness_test_detects_its_target_pattern():
    rng = np.random.default_rng(0)
    cases = {
        "symbol_uniformity": rng.choice([0, 3, 7, 11, 15], 64),
        "class_uniformity": rng.integers(10, size=64),
        "runs": np.r_[rng.integers(10, size=40), rng.integers(10, 16, size=24)],
        "serial_correlation": np.repeat(rng.permutation(16), 4),
    }
    for name, symbols in cases.items():
        assert (
            randomness.run_randomness_tests(symbols[None], "base16")[name] < 1e-5
        ), name


def test_human_text_likelihood_decreases_with_key_length():
    key = "".join(
        random.Random(0).choices(string.ascii_letters + string.digits, k=5_000)
    )
    likelihoods = [
        randomness.estimate_human_text_likelihood([key[:length]], "base62")[0]
        for length in (40, 64, 128, 512, 5_000)
    ]
    assert all(
        1 > shorter > longer > 0 for shorter, longer in itertools.pairwise(likelihoods)
    )


@pytest.mark.parametrize("encoding", randomness.ENCODINGS)
def test_likelihood_ratio_bounds_false_positive_rate_on_human_text(encoding):
    human_text_symbols = randomness._simulate_human_text_symbols(
        encoding, (50_000, 24), seed=0
    )
    ratios = np.exp2(randomness._log2_likelihood_ratio(human_text_symbols, encoding))
    assert all(np.mean(ratios <= alpha) <= alpha for alpha in (1e-1, 1e-2, 1e-3, 1e-4))
