"""Byte-level and word-level text classifiers, with their input encodings and network configurations."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from twinsift.llm.kernels.convnet import PADDING, ConvNet, ConvNetConfig, Sequences
from twinsift.llm.kernels.texts import (
    PUNCTUATION_TRANSLATION,
    TokenizedBatch,
    iter_chunk_slices,
    to_utf8_bytes,
)

_WORD_NET_CONFIG = ConvNetConfig(
    dimensions=8,
    widths=(1, 2, 3) * 4,
    chunk=64,
    overlap=0,
    mean_dropout=0.2,
    embedding_rate=0.3,
    rate=0.01,
    label_trust=4.0,
)
_BYTE_NET_CONFIG = ConvNetConfig(
    dimensions=8,
    widths=(5,) * 16,
    chunk=256,
    overlap=32,
    mean_dropout=0.0,
    embedding_rate=1.0,
    rate=0.02,
)

# Non-ASCII punctuation blocks: Latin-1 symbols, general punctuation and CJK symbols.
_UNICODE_PUNCTUATION = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"

# Word prefixes also get embeddings, shared across inflected forms. Stems vary in length, so two lengths are used.
_STEM_BYTES = (5, 7)

_HASH_SLOTS = 2**20

# For each word's log-count ratio: the minority class's smoothing pseudo-count, and the standard errors to subtract.
_PRIOR_USES, _STANDARD_ERRORS = 0.3, 2.5


class TextClassifier:
    """Base class that pairs a network with a text encoding."""

    network: ConvNet

    def sequences(self, texts: pa.Array) -> Sequences:
        """Encode the texts as symbol sequences for the network."""
        raise NotImplementedError

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return the probability of label 1 for each text. Nulls are treated as empty strings."""
        return pa.array(self.network.probabilities(self.sequences(texts)))


class ByteClassifier(TextClassifier):
    """Classifier over raw UTF-8 bytes, sensitive to case, markup and punctuation."""

    def __init__(
        self, texts: pa.Array, labels: np.ndarray, positive_prior: float
    ) -> None:
        embeddings = np.random.default_rng(1).normal(
            scale=0.1, size=(257, _BYTE_NET_CONFIG.dimensions)
        )
        self.network = ConvNet(_BYTE_NET_CONFIG, embeddings)
        self.network.fit(self.sequences(texts), labels, positive_prior)

    def sequences(self, texts: pa.Array) -> Sequences:
        data, offsets = to_utf8_bytes(texts)
        return Sequences(data.astype(np.int16)[:, None] + 1, offsets)


class WordClassifier(TextClassifier):
    """Classifier over lowercased words, with embeddings looked up by hash.

    Lookups check the full hash to detect slot collisions. With max pooling, one unknown word colliding with a
    predictive word would determine the whole document's score. Out-of-vocabulary words, including those seen in only
    one training text, therefore map to padding.
    """

    def __init__(
        self, texts: pa.Array, labels: np.ndarray, positive_prior: float
    ) -> None:
        batches = [texts[rows] for rows in iter_chunk_slices(texts)]
        self._owners = np.concatenate(([np.uint64(0)], _find_recurring_hashes(batches)))
        self._symbols = np.zeros(_HASH_SLOTS, np.int32)
        np.maximum.at(
            self._symbols,
            _hashes_to_slots(self._owners),
            np.arange(len(self._owners), dtype=np.int32),
        )
        examples = Sequences.joined([self.sequences(batch) for batch in batches])

        embeddings = np.random.default_rng(1).normal(
            scale=0.01, size=(len(self._owners), _WORD_NET_CONFIG.dimensions)
        )
        doc_freqs, term_freqs = np.zeros((2, 2, len(self._owners)))
        for label, (symbols, counts) in zip(
            labels, _count_values_per_text(examples.symbols, examples.offsets)
        ):
            doc_freqs[label, symbols] += 1
            term_freqs[label, symbols] += 1 + np.log2(counts)
        embeddings[PADDING + 1 :, 0] = _log_ratio_lower_bound(
            doc_freqs, term_freqs, np.bincount(labels)
        )[PADDING + 1 :]
        self.network = ConvNet(_WORD_NET_CONFIG, embeddings)
        # Initialize every filter to respond to the log-count ratio dimension and contribute toward label 1.
        ratio_weights = self.network.filters[:, :: _WORD_NET_CONFIG.dimensions]
        ratio_weights[:], self.network.output[:] = np.abs(ratio_weights), 0.3
        self.network.fit(examples, labels, positive_prior)

    def sequences(self, texts: pa.Array) -> Sequences:
        hashes, offsets = _hash_words(texts)
        symbols = self._symbols[_hashes_to_slots(hashes)]
        return Sequences(
            np.where(self._owners[symbols] == hashes, symbols, PADDING), offsets
        )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each word and its stems, and the text offsets."""
    words = TokenizedBatch(
        pc.replace_substring_regex(pc.utf8_lower(texts), _UNICODE_PUNCTUATION, " "),
        PUNCTUATION_TRANSLATION,
    )
    stems = (words.stem_hashes(length) + length for length in _STEM_BYTES)
    return np.stack((words.hashes(), *stems), axis=1), words.offsets


def _count_values_per_text(
    values: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the distinct values and their counts for each text."""
    return (
        np.unique(text_values, return_counts=True)
        for text_values in np.split(values, offsets[1:-1])
    )


def _find_recurring_hashes(batches: list[pa.Array]) -> np.ndarray:
    """Return the word and stem hashes that occur in more than one text, sorted by ascending document frequency."""
    batch_counts = [
        np.unique(
            np.concatenate(
                [
                    text_hashes
                    for text_hashes, _ in _count_values_per_text(*_hash_words(batch))
                ]
            ),
            return_counts=True,
        )
        for batch in batches
    ]
    hashes, counts = map(np.concatenate, zip(*batch_counts))
    unique_hashes, inverse = np.unique(hashes, return_inverse=True)
    doc_freqs = np.bincount(inverse, counts)
    return unique_hashes[doc_freqs > 1][
        np.argsort(doc_freqs[doc_freqs > 1], kind="stable")
    ]


def _hashes_to_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes & (_HASH_SLOTS - 1)).view(np.int64)


def _log_ratio_lower_bound(
    doc_freqs: np.ndarray, term_freqs: np.ndarray, class_counts: np.ndarray
) -> np.ndarray:
    """Return a lower confidence bound on the log ratio of each word's mean term frequency in label 1 to label 0.

    Initializing one embedding dimension with this value (Wang and Manning, 2012) steers max pooling toward predictive
    words. With few examples of hundreds of words each, it would not find them from a random initialization.
    """
    prior = _PRIOR_USES * class_counts[:, None] / class_counts.min()
    rates = (term_freqs + prior) / class_counts[:, None]
    standard_error = np.sqrt((1 / (doc_freqs + prior)).sum(axis=0))
    return np.maximum(
        np.log(rates[1] / rates[0]) - _STANDARD_ERRORS * standard_error, 0
    )
