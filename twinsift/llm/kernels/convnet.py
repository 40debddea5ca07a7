"""A one-layer convolutional network over sequences of symbols, with max pooling (Kim, 2014)."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from twinsift.llm.kernels.texts import lengths_to_offsets, positions_within_segments

# Symbol 0 pads the positions before the start and after the end of a text.
PADDING = 0

# Number of positions convolved at a time, small enough for the working arrays to fit in the CPU cache.
_POSITIONS_PER_BLOCK = 4096

# Training schedule: average number of times each example is sampled, batch size, and minimum number of steps.
_EPOCHS = 3
_TEXTS_PER_STEP = 32
_FEWEST_STEPS = 200


@dataclass(frozen=True)
class Sequences:
    """Integer-encoded texts. Each position has one row of ``symbols``, whose embeddings are summed."""

    symbols: np.ndarray
    offsets: np.ndarray

    @classmethod
    def joined(cls, batches: list["Sequences"]) -> "Sequences":
        """Concatenate the batches in order."""
        lengths = np.concatenate([np.diff(batch.offsets) for batch in batches])
        return cls(
            np.concatenate([batch.symbols for batch in batches]),
            lengths_to_offsets(lengths),
        )


@dataclass(frozen=True)
class ConvNetConfig:
    """Network architecture and training hyperparameters.

    Attributes:
        dimensions: Embedding size.
        widths: Kernel width of each filter, in positions.
        chunk: Chunk length in positions. Texts are split into chunks, and each filter is max-pooled per chunk.
        overlap: Number of positions shared by adjacent chunks.
        mean_dropout: Fraction of training examples whose mean-pooled features are dropped. The output layer uses each
            filter's maximum and mean over chunks; dropping the means trains it to classify a long text from one
            short passage.
        embedding_rate: Learning rate for embeddings. They use plain SGD, so frequent symbols accumulate large updates
            while a symbol seen once barely changes.
        rate: Learning rate for all other weights, which use Adam.
        label_trust: Log odds that a label is correct. Examples that the network contradicts with higher confidence
            are down-weighted, which avoids overfitting to spurious features of mislabelled texts.
    """

    dimensions: int
    widths: tuple[int, ...]
    chunk: int
    overlap: int
    mean_dropout: float
    embedding_rate: float
    rate: float
    label_trust: float = np.inf


class ConvNet:
    """An embedding layer, convolutional filters and a logistic output layer. Training is deterministic."""

    def __init__(self, config: ConvNetConfig, embeddings: np.ndarray) -> None:
        self.design = config
        self.embeddings = embeddings.astype(np.float32)
        widths = np.array(config.widths)
        self._reach = int(widths.max())
        # Filters of all widths share one matrix. This mask keeps the unused weights of narrower filters at zero.
        self._taps = np.repeat(
            np.arange(self._reach) < widths[:, None], config.dimensions, axis=1
        )
        initial_weights = (
            np.random.default_rng(0).normal(size=self._taps.shape)
            / np.sqrt(widths * config.dimensions)[:, None]
        )
        self.filters = (initial_weights * self._taps).astype(np.float32)
        self.biases = np.zeros(len(widths))
        self.output = np.zeros((2, len(widths)))
        self.intercept = np.zeros(1)

    def probabilities(self, texts: Sequences) -> np.ndarray:
        """Return the probability of label 1 for each full text."""
        return _logistic(self._logits(texts))

    def fit(self, texts: Sequences, labels: np.ndarray, positive_prior: float) -> None:
        """Minimize the log loss, weighting the classes so that label 1 has a total weight of ``positive_prior``."""
        rng = np.random.default_rng(0)
        samples_per_class = _TEXTS_PER_STEP // 2
        class_indices = np.flatnonzero(labels == 0), np.flatnonzero(labels == 1)
        sample_weights = (
            np.repeat([1 - positive_prior, positive_prior], samples_per_class)
            / samples_per_class
        )
        # Initialize the intercept so that the midpoint of the two classes' mean logits equals the prior log odds.
        initial_logits = self._logits(texts)
        midpoint = np.mean(
            [initial_logits[indices].mean() for indices in class_indices]
        )
        self.intercept += np.log(positive_prior / (1 - positive_prior)) - midpoint
        dense_params = self.filters, self.biases, self.output, self.intercept
        moments = [np.zeros((2, *param.shape)) for param in dense_params]
        num_steps = max(_EPOCHS * len(labels) // _TEXTS_PER_STEP, _FEWEST_STEPS)
        for step in range(1, num_steps + 1):
            batch = np.concatenate(
                [rng.choice(indices, samples_per_class) for indices in class_indices]
            )
            mean_mask = rng.random(len(batch)) >= self.design.mean_dropout
            dense_grads, symbols, embedding_grads = self.gradients(
                texts, batch, labels[batch], sample_weights, mean_mask
            )
            lr_scale = min(1.0, 2 - 2 * (step - 1) / num_steps)
            np.subtract.at(
                self.embeddings,
                symbols,
                lr_scale * self.design.embedding_rate * embedding_grads,
            )
            for param, grad, (first_moment, second_moment) in zip(
                dense_params, dense_grads, moments
            ):
                first_moment += 0.1 * (grad - first_moment)
                second_moment += 0.001 * (grad**2 - second_moment)
                grad_rms = np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8
                param -= (
                    lr_scale
                    * self.design.rate
                    * first_moment
                    / (1 - 0.9**step)
                    / grad_rms
                )

    def _logits(self, texts: Sequences) -> np.ndarray:
        starts, text_bounds, counts = self._chunks(
            texts.offsets[:-1], texts.offsets[1:]
        )
        pooled = [
            feature_maps.max(axis=2).T
            for _, feature_maps in self._convolved(texts, starts, text_bounds)
        ]
        return self._combined(np.concatenate(pooled), counts, 1 / counts)[2]

    def _chunks(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each chunk's start offset, the bounds of its text, and the number of chunks per text."""
        stride = self.design.chunk - self.design.overlap
        padded_starts = starts - (self._reach - 1)
        counts = np.maximum(
            -(-(ends - padded_starts - self.design.overlap) // stride), 1
        )
        # Align the last chunk with the end of its text, so that it is as full as the others.
        last_starts = np.repeat(
            np.maximum(ends - self.design.chunk, padded_starts), counts
        )
        chunk_starts = np.minimum(
            np.repeat(padded_starts, counts)
            + stride * positions_within_segments(counts),
            last_starts,
        )
        return (
            chunk_starts,
            np.repeat(np.stack((starts, ends), axis=1), counts, axis=0),
            counts,
        )

    def _convolved(
        self, texts: Sequences, starts: np.ndarray, text_bounds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the symbols for each block of chunks, and its feature maps with shape (filter, chunk, position)."""
        source = (
            texts.symbols
            if len(texts.symbols)
            else np.full((1, texts.symbols.shape[1]), PADDING)
        )
        chunk_size = self.design.chunk
        dimensions = self.design.dimensions
        block_size = max(_POSITIONS_PER_BLOCK // chunk_size, 1)
        for offset in range(0, len(starts), block_size):
            positions = starts[offset : offset + block_size, None] + np.arange(
                chunk_size + self._reach - 1
            )
            text_starts, text_ends = text_bounds[offset : offset + block_size].T
            symbols = source.take(positions, axis=0, mode="clip")
            symbols[
                (positions < text_starts[:, None]) | (positions >= text_ends[:, None])
            ] = PADDING
            embedded = self._embedded(symbols).reshape(len(symbols), -1)
            windows = sliding_window_view(embedded, self._reach * dimensions, axis=1)[
                :, ::dimensions
            ]
            feature_maps = (
                self.filters
                @ np.ascontiguousarray(windows).reshape(-1, self._reach * dimensions).T
            )
            yield symbols, feature_maps.reshape(
                len(self.filters), len(symbols), chunk_size
            )

    def _embedded(self, symbols: np.ndarray) -> np.ndarray:
        first, *rest = (
            self.embeddings.take(column, axis=0)
            for column in np.moveaxis(symbols, -1, 0)
        )
        return sum(rest, first)

    def _combined(
        self, pooled: np.ndarray, counts: np.ndarray, chunk_weights: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the activations per chunk, their maximum and mean per text, and each text's logit."""
        activations = np.maximum(pooled + self.biases, 0)
        chunk_offsets = lengths_to_offsets(counts)[:-1]
        means = np.add.reduceat(activations, chunk_offsets) * chunk_weights[:, None]
        features = np.stack(
            (np.maximum.reduceat(activations, chunk_offsets), means), axis=1
        )
        return (
            activations,
            features,
            (features * self.output).sum(axis=(1, 2)) + self.intercept,
        )

    def gradients(
        self,
        texts: Sequences,
        batch: np.ndarray,
        labels: np.ndarray,
        sample_weights: np.ndarray,
        mean_mask: np.ndarray,
    ) -> tuple[tuple[np.ndarray, ...], np.ndarray, np.ndarray]:
        """Return the dense parameter gradients, the symbols selected by max pooling, and their embedding gradients."""
        starts, text_bounds, counts = self._chunks(
            texts.offsets[batch], texts.offsets[batch + 1]
        )
        pooled, argmax_symbols = [], []
        for symbols, feature_maps in self._convolved(texts, starts, text_bounds):
            positions = feature_maps.argmax(axis=2).T[:, :, None] + np.arange(
                self._reach
            )
            argmax_symbols.append(
                symbols[np.arange(len(symbols))[:, None, None], positions]
            )
            pooled.append(feature_maps.max(axis=2).T)
        activations, features, logits = self._combined(
            np.concatenate(pooled), counts, mean_mask / counts
        )
        soft_labels = _logistic(
            logits + np.where(labels, 1, -1) * self.design.label_trust
        )
        errors = (_logistic(logits) - soft_labels) * sample_weights

        text_indices = np.repeat(np.arange(len(batch)), counts)
        is_max = activations == features[text_indices, 0]
        max_pool_weights = (
            is_max
            / np.add.reduceat(is_max, lengths_to_offsets(counts)[:-1], dtype=np.int64)[
                text_indices
            ]
        )
        activation_weights = (
            max_pool_weights * self.output[0]
            + self.output[1] * (mean_mask / counts)[text_indices, None]
        )
        chunk_grads = (
            errors[text_indices, None] * activation_weights * (activations > 0)
        )
        chunks, filters = np.nonzero(chunk_grads)
        grads = chunk_grads[chunks, filters, None].astype(np.float32)
        symbols = np.concatenate(argmax_symbols)[chunks, filters]
        inputs = self._embedded(symbols).reshape(-1, self.filters.shape[1])
        filter_grads = (
            ((filters == np.arange(len(self.filters))[:, None]) * grads.T)
            @ inputs
            * self._taps
        )
        dense_grads = (
            filter_grads,
            chunk_grads.sum(axis=0),
            np.tensordot(errors, features, 1),
            errors.sum(keepdims=True),
        )
        return (
            dense_grads,
            symbols,
            (grads * self.filters[filters]).reshape(
                -1, self._reach, 1, self.design.dimensions
            ),
        )


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
