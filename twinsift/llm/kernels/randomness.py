"""Statistical tests of whether a token was drawn at random from its alphabet (Knuth, volume 2, section 3.3.2)."""

import math
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa

from twinsift.llm.kernels.texts import to_utf8_bytes

# Alphabets used to encode secret keys, smallest first. A token's encoding is the first with all its characters.
ALPHABETS = {
    "decimal": digits,
    "hex": digits + "abcdef",
    "upper hex": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "upper base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": "+/" + digits + ascii_uppercase + ascii_lowercase,
    "base64url": "-_" + digits + ascii_uppercase + ascii_lowercase,
}

# Cap on a token's surprise score, defined as -10 log10 of the combined p-value of the randomness tests.
MAX_SURPRISE = 60

# Maps each byte to a bitmask of the alphabets that contain it.
_MEMBERSHIP = sum(
    np.isin(np.arange(256), list(alphabet.encode())) << i
    for i, alphabet in enumerate(ALPHABETS.values())
)


def run_randomness_tests(tokens: pa.Array) -> pa.Array:
    """Return each token's ``encoding`` (null if none matches) and ``surprise``. Tokens need at least two characters."""
    data, offsets = to_utf8_bytes(tokens)
    alphabet_masks = np.bitwise_and.reduceat(_MEMBERSHIP.take(data), offsets[:-1])
    encodings = np.full(len(tokens), len(ALPHABETS))
    surprises = np.full(len(tokens), MAX_SURPRISE, np.int32)
    for i, alphabet in enumerate(ALPHABETS.values()):
        if (uses_alphabet := alphabet_masks & -alphabet_masks == 1 << i).any():
            p_values = _fisher_combined_p_value(
                _p_values(*to_utf8_bytes(tokens.filter(uses_alphabet)), alphabet)
            )
            encodings[uses_alphabet] = i
            surprises[uses_alphabet] = -10 * np.log10(
                np.maximum(p_values, 10 ** (-MAX_SURPRISE / 10))
            )
    encoding_names = pa.array([*ALPHABETS, None]).take(encodings)
    return pa.StructArray.from_arrays(
        [encoding_names, surprises], ["encoding", "surprise"]
    )


def _p_values(data: np.ndarray, offsets: np.ndarray, alphabet: str) -> list[np.ndarray]:
    n_symbols = len(alphabet)
    lengths = np.diff(offsets)
    ranks = np.zeros(256, np.int64)
    ranks[list(alphabet.encode())] = np.arange(n_symbols)
    values = ranks.take(data)
    bins = (np.arange(len(lengths)) * n_symbols).repeat(lengths) + values
    counts = (
        np.bincount(bins, minlength=len(lengths) * n_symbols)
        .reshape(-1, n_symbols)
        .astype(float)
    )

    def run_uniformity_test(
        observed: np.ndarray, expected_probs: np.ndarray
    ) -> np.ndarray:
        """Return Pearson's chi-squared p-values for binned symbol counts, using the Wilson-Hilferty approximation."""
        statistic = observed**2 @ (1 / expected_probs) / lengths - lengths
        variance = 2 / (9 * max(len(expected_probs) - 1, 1))
        return (
            _erfc(
                (np.cbrt(statistic * variance * 4.5) - 1 + variance)
                / math.sqrt(2 * variance)
            )
            / 2
        )

    def run_independence_test(scores: np.ndarray) -> np.ndarray:
        """Return two-sided p-values for lag-1 autocorrelation. Symbol scores must have mean 0 and variance 1."""
        products = scores.take(values)
        products[:-1] *= products[1:]
        products[offsets[1:] - 1] = 0
        return _erfc(
            np.abs(np.add.reduceat(products, offsets[:-1])) / np.sqrt(2 * (lengths - 1))
        )

    # Per-symbol counts are sparse for short tokens, so also pool them into character classes that natural text skews.
    classes = [(char.isalpha(), char.isupper(), char in "aeiou") for char in alphabet]
    in_class = np.array(
        [
            [char_class == label for char_class in classes]
            for label in sorted(set(classes))
        ],
        float,
    ).T
    return [
        run_uniformity_test(counts, np.full(n_symbols, 1 / n_symbols)),
        run_uniformity_test(counts @ in_class, in_class.mean(axis=0)),
        # Runs test around the alphabet's midpoint: the product of adjacent signs is -1 exactly where a run ends.
        run_independence_test(
            np.where(np.arange(n_symbols) < n_symbols // 2, -1.0, 1.0)
        ),
        # Serial correlation.
        run_independence_test(
            (np.arange(n_symbols) - (n_symbols - 1) / 2)
            / math.sqrt((n_symbols**2 - 1) / 12)
        ),
    ]


def _fisher_combined_p_value(p_values: list[np.ndarray]) -> np.ndarray:
    """Combine p-values using Fisher's method."""
    neg_log_sum = -np.log(np.maximum(p_values, 1e-300)).sum(axis=0)
    return np.exp(-neg_log_sum) * sum(
        neg_log_sum**i / math.factorial(i) for i in range(len(p_values))
    )


def _erfc(values: np.ndarray) -> np.ndarray:
    """Evaluate ``erfc`` once per distinct value, since test statistics of short tokens have low cardinality."""
    distinct, inverse = np.unique(values, return_inverse=True)
    return np.fromiter(map(math.erfc, distinct.tolist()), float, len(distinct))[inverse]
