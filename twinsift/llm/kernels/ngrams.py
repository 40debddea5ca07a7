"""Count and score n-grams per *slab*: a block of a few megabytes of documents stored as packed arrays of word IDs."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from twinsift.kernels.packing import packed as _packed
from twinsift.kernels.packing import unpack_columns as _unpacked
from twinsift.llm.kernels.texts import (
    WHITESPACE_TRANSLATION,
    TokenizedBatch,
    to_list_array,
    splitmix64,
    lengths_to_offsets,
    iter_chunk_slices,
)

# Reserved IDs precede the vocabulary: the text boundary (both start and end) and out-of-vocabulary words.
_BOUNDARY, _UNKNOWN, _FIRST_WORD = 1, 2, 3

# Sentinel slab ID for rows that hold the vocabulary tail. Never assigned to a real slab.
VOCABULARY = -1

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class SmoothingParams:
    """Smoothing parameters for the two language models. Tuples are ordered (target, background)."""

    order: int
    symbols: int
    tokens: tuple[int, int]
    prior_weight: float


def word_counts(batches: Batches, slab_bytes: int) -> Batches:
    """Yield each ``word`` hash and its ``count`` per slab-sized chunk of texts."""
    for batch in batches:
        for rows in iter_chunk_slices(batch["text"], slab_bytes):
            words, counts = np.unique(
                TokenizedBatch(batch["text"][rows], WHITESPACE_TRANSLATION).hashes(),
                return_counts=True,
            )
            yield pa.record_batch({"word": words.view(np.int64), "count": counts})


def slabs(
    batches: Batches, head: np.ndarray, has_tail: bool, slab_bytes: int
) -> Batches:
    """Yield one row per slab: document ``ids``, packed ``contents``, and the ``tokens`` and ``of_target`` counts.

    If the vocabulary has a tail, words missing from the head are listed in ``pending`` and assigned temporary IDs
    that follow the head IDs, in list order.
    """
    head_words = pa.array(head)
    for batch in batches:
        for rows in iter_chunk_slices(batch["text"], slab_bytes):
            words = TokenizedBatch(batch["text"][rows], WHITESPACE_TRANSLATION)
            hashes = words.hashes().view(np.int64)
            word_ids = (
                pc.index_in(hashes, head_words)
                .fill_null(_UNKNOWN - _FIRST_WORD)
                .to_numpy()
                + _FIRST_WORD
            )
            is_pending = (word_ids == _UNKNOWN) & has_tail
            pending, pending_indices = np.unique(
                hashes[is_pending], return_inverse=True
            )
            word_ids[is_pending] = _FIRST_WORD + len(head) + pending_indices
            tokens = np.insert(word_ids, words.offsets[1:], _BOUNDARY)
            in_target = (
                batch["in_target"][rows]
                .to_numpy(zero_copy_only=False)
                .repeat(np.diff(words.offsets) + 1)
            )
            ids = to_list_array(batch["id"][rows], [0, len(words.offsets) - 1])
            contents = [_packed(tokens, in_target)]
            sizes = {
                "tokens": [len(tokens)],
                "of_target": [int(in_target.sum())],
                "n_pending": [len(pending)],
            }
            yield pa.record_batch(
                {
                    "ids": ids,
                    "contents": contents,
                    "pending": [_packed(pending)],
                    **sizes,
                }
            )


def assign_tail_word_ids(words: pa.Table, head_size: int, shards: int) -> pa.Table:
    """Assign a globally unique ID to each ``word`` in one ``shard`` of the vocabulary tail, as one packed row."""
    shard = words["shard"][0].as_py()
    word_ids = _FIRST_WORD + head_size + np.arange(len(words)) * shards + shard
    contents = _packed(
        np.sort(words["word"].to_numpy()), word_ids, np.ones_like(word_ids)
    )
    return pa.table({"slab": [VOCABULARY], "shard": [shard], "contents": [contents]})


def pending_words(batches: Batches, shards: int) -> Batches:
    """Yield each slab's ``pending`` words with zero counts, so their totals come from ``assign_tail_word_ids``."""
    for batch in batches:
        for slab_id, pending in zip(batch["slab"].to_pylist(), batch["pending"]):
            (words,) = _unpacked(pending.as_py())
            if len(words):
                yield _build_shard_requests(
                    slab_id,
                    np.stack((words, np.zeros_like(words), np.zeros_like(words))),
                    words % shards,
                )


def remap_pending_words(
    slab: pa.Table, responses: pa.Table, head_size: int, shards: int
) -> pa.Table:
    """Remap a slab's pending words to their tail IDs or the unknown ID, and record the maximum ID as ``greatest``."""
    tokens, in_target = _unpacked(slab["contents"][0].as_py())
    (pending,) = _unpacked(slab["pending"][0].as_py())
    word_ids, in_tail = _unpack_shard_responses(responses, pending % shards)
    tokens = np.concatenate(
        (np.arange(_FIRST_WORD + head_size), np.where(in_tail, word_ids, _UNKNOWN))
    )[tokens]
    contents = [_packed(tokens, in_target)]
    return pa.table(
        {
            "slab": slab["slab"],
            "ids": slab["ids"],
            "contents": contents,
            "greatest": [int(tokens.max())],
        }
    )


def partial_counts(
    batches: Batches, order: int, word_bits: int, shards: int
) -> Batches:
    """Yield packed n-grams with their target and background counts, one row per ``slab`` and ``shard``."""
    for batch in batches:
        for slab_id, contents in zip(batch["slab"].to_pylist(), batch["contents"]):
            tokens, in_target = _unpacked(contents.as_py())
            keys, ngram_indices = _extract_ngrams(tokens, order, word_bits)
            target_counts = np.bincount(
                ngram_indices[:, in_target > 0].ravel(), minlength=keys.shape[1]
            )
            yield _build_shard_requests(
                slab_id,
                np.stack((*keys, target_counts, np.bincount(ngram_indices.ravel()))),
                _assign_shards(keys, shards),
            )


def total_counts(parcels: pa.Table) -> pa.Table:
    """Aggregate one shard's requests and return the n-gram totals for each request, preserving its key order."""
    _, totals, request_indices = _sum_ngram_counts(parcels)
    return _build_shard_responses(parcels, totals, request_indices)


def relayed_counts(parcels: pa.Table) -> pa.Table:
    """Pre-aggregate the requests for one ``relay`` and shard into one request, using the relay ID as the slab ID."""
    keys, sums, _ = _sum_ngram_counts(parcels)
    return pa.table(
        {
            "slab": parcels["relay"][:1],
            "shard": parcels["shard"][:1],
            "contents": [_packed(*keys, *sums)],
        }
    )


def relayed_totals(parcels: pa.Table, answer: pa.Table) -> pa.Table:
    """Split the response to a ``relayed_counts`` request into one response per original request."""
    *_, request_indices = _sum_ngram_counts(parcels)
    return _build_shard_responses(
        parcels, _unpacked(answer["contents"][0].as_py()), request_indices
    )


def cross_entropies(
    slab: pa.Table,
    responses: pa.Table,
    smoothing: SmoothingParams,
    word_bits: int,
    shards: int,
) -> pa.Table:
    """Return each document's ``n_tokens`` and leave-one-out cross-entropy, in bits per token, under both models."""
    tokens, in_target = _unpacked(slab["contents"][0].as_py())
    keys, ngram_indices = _extract_ngrams(tokens, smoothing.order, word_bits)
    totals = _unpack_shard_responses(responses, _assign_shards(keys, shards))

    ends = np.flatnonzero(tokens == _BOUNDARY)
    lengths = np.diff(ends, prepend=-1)
    starts = ends - lengths + 1
    doc_indices = np.arange(len(ends)).repeat(lengths)
    in_doc_counts = np.stack(
        [
            _multiplicities(indices * len(ends) + doc_indices)
            for indices in ngram_indices
        ]
    )

    def compute_cross_entropy(
        model_index: int, is_member: np.ndarray | int
    ) -> np.ndarray:
        # Scale the background counts to the target size so the same prior smooths both models equally.
        scale = max(smoothing.tokens[0], 1) / max(smoothing.tokens[model_index], 1)
        counts = (
            totals[model_index][ngram_indices] - in_doc_counts * is_member
        ) * scale
        corpus_size = (
            smoothing.tokens[model_index] - lengths[doc_indices] * is_member
        ) * scale
        probs = (counts[0] + 1) / (corpus_size + smoothing.symbols)
        for lower_order_counts, ngram_counts in zip(counts, counts[1:]):
            context_counts = np.roll(lower_order_counts, 1)
            context_counts[starts] = counts[0, ends]
            probs = (ngram_counts + smoothing.prior_weight * probs) / (
                context_counts + smoothing.prior_weight
            )
        return np.add.reduceat(-np.log2(probs), starts) / lengths

    entropies = {
        "target_entropy": compute_cross_entropy(0, in_target),
        "background_entropy": compute_cross_entropy(1, 1),
    }
    return pa.table(
        {"id": pc.list_flatten(slab["ids"]), "n_tokens": lengths, **entropies}
    )


def _sum_ngram_counts(
    parcels: pa.Table,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the sorted distinct n-grams, their target and background sums, and each request's indices into them."""
    unpacked = [_unpacked(contents.as_py()) for contents in parcels["contents"]]
    offsets = lengths_to_offsets([request.shape[1] for request in unpacked])
    unpacked = np.concatenate(unpacked, axis=1)
    distinct, inverse = _factorize_keys(unpacked[:-2])
    sums = np.stack(
        [np.bincount(inverse, counts).astype(np.int64) for counts in unpacked[-2:]]
    )
    return distinct, sums, np.split(inverse, offsets[1:-1])


def _build_shard_requests(
    slab_id: int, columns: np.ndarray, shard_ids: np.ndarray
) -> pa.RecordBatch:
    sort_indices = _argsort_by_shard(shard_ids)
    distinct_shards, starts = np.unique(shard_ids[sort_indices], return_index=True)
    contents = [
        _packed(*request)
        for request in np.split(columns[:, sort_indices], starts[1:], axis=1)
    ]
    return pa.record_batch(
        {
            "slab": np.full(len(distinct_shards), slab_id),
            "shard": distinct_shards,
            "contents": contents,
        }
    )


def _build_shard_responses(
    parcels: pa.Table, totals: np.ndarray, request_indices: list[np.ndarray]
) -> pa.Table:
    contents = [_packed(*totals[:, indices]) for indices in request_indices]
    return pa.table(
        {"slab": parcels["slab"], "shard": parcels["shard"], "contents": contents}
    )


def _unpack_shard_responses(responses: pa.Table, shard_ids: np.ndarray) -> np.ndarray:
    """Return both totals for each key a slab requested, in the original key order."""
    totals = np.empty((2, len(shard_ids)), np.int64)
    if len(shard_ids):
        sorted_responses = responses.sort_by("shard")["contents"].to_pylist()
        totals[:, _argsort_by_shard(shard_ids)] = np.concatenate(
            [_unpacked(response) for response in sorted_responses], axis=1
        )
    return totals


def _extract_ngrams(
    tokens: np.ndarray, order: int, word_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams up to ``order`` and, per length, the index of the n-gram ending at each token.

    An n-gram's key is its word IDs bit-packed into as many 64-bit columns as needed.
    """
    is_text_start = np.roll(tokens, 1) == _BOUNDARY
    words_per_column = 63 // word_bits
    ngrams = np.zeros((math.ceil(order / words_per_column), len(tokens)), np.int64)
    word_ids, keys, ngram_indices = tokens, [], []
    for lag in range(order):
        column, slot = divmod(lag, words_per_column)
        ngrams[column] |= word_ids << (slot * word_bits)
        word_ids = np.where(is_text_start, _BOUNDARY, np.roll(word_ids, 1))
        distinct, inverse = _factorize_keys(ngrams)
        ngram_indices.append(
            inverse + sum(lower_order_keys.shape[1] for lower_order_keys in keys)
        )
        keys.append(distinct)
    return np.concatenate(keys, axis=1), np.stack(ngram_indices)


def _factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and their inverse indices. Keys may span multiple columns."""
    uniques, inverse = np.unique(keys[0], return_inverse=True)
    for column in keys[1:]:
        values, ranks = np.unique(column, return_inverse=True)
        uniques, inverse = np.unique(inverse * len(values) + ranks, return_inverse=True)
    distinct = np.empty((len(keys), len(uniques)), np.int64)
    distinct[:, inverse] = keys
    return distinct, inverse


def _multiplicities(values: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse]


def _assign_shards(keys: np.ndarray, shards: int) -> np.ndarray:
    """Hash-partition n-gram keys and return the shard ID of each."""
    return (
        reduce(
            lambda hashes, column: splitmix64(hashes ^ column), keys.view(np.uint64), 0
        )
        % shards
    ).view(np.int64)


def _argsort_by_shard(shard_ids: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort keys by shard ID."""
    return np.sort(shard_ids * len(shard_ids) + np.arange(len(shard_ids))) % len(
        shard_ids
    )
