"""Kernels that count and sort tokens by frequency, one batch (``slab``) of a few megabytes of sets at a time."""

import numpy as np
import pyarrow as pa

from twinsift.kernels.packing import packed, unpack_columns

# Must be odd so that multiplicative hashing distributes tokens evenly and without collisions.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def partial_counts(batch: pa.Table, shards: int, cross_table: bool) -> pa.Table:
    """Partition the batch's token keys by ``shard`` and pack each shard's keys with their per-table counts."""
    _, row_indices, keys, key_bits = _flatten_tokens(batch)
    unique_keys, counts = np.unique(keys, return_counts=True)
    counts_by_table = [counts]
    if cross_table:
        right_keys = np.sort(keys[batch["node"].to_numpy()[row_indices] < 0])
        right_counts = np.bincount(
            np.searchsorted(unique_keys, right_keys), minlength=len(unique_keys)
        )
        counts_by_table = [counts - right_counts, right_counts]
    # Range-partition the keys so their deltas stay small and the totals are returned in the same order.
    shard_ids, starts = np.unique(
        (unique_keys >> (key_bits - 32)) * shards >> 32, return_index=True
    )
    shard_blocks = np.split(
        np.stack((unique_keys.view(np.int64), *counts_by_table)), starts[1:], axis=1
    )
    payloads = [
        packed(np.diff(block[0], prepend=0), *block[1:]) for block in shard_blocks
    ]
    batch_ids = np.full(len(shard_ids), batch["slab"][0].as_py())
    return pa.table(
        {"slab": batch_ids, "shard": shard_ids.view(np.int64), "contents": payloads}
    )


def total_counts(partials: pa.Table, min_count: int) -> pa.Table:
    """Return token totals for each partial count in a shard: 0 if below ``min_count`` or missing from any table."""
    blocks = [unpack_columns(payload.as_py()) for payload in partials["contents"]]
    _, inverse = np.unique(
        np.concatenate([block[0].cumsum() for block in blocks]), return_inverse=True
    )
    counts = np.concatenate([block[1:] for block in blocks], axis=1)
    counts_by_table = np.stack(
        [np.bincount(inverse, table_counts).astype(np.int64) for table_counts in counts]
    )
    totals = counts_by_table.sum(axis=0)
    totals[(totals < min_count) | ~counts_by_table.all(axis=0)] = 0
    batch_totals = np.split(
        totals[inverse], np.cumsum([block.shape[1] for block in blocks])[:-1]
    )
    return pa.table(
        {
            "slab": partials["slab"],
            "shard": partials["shard"],
            "contents": list(map(packed, batch_totals)),
        }
    )


def select_rarest_tokens(
    batch: pa.Table, shard_totals: pa.Table, keep_rare: bool
) -> pa.Table:
    """Return each set's ``tokens`` and ``frequencies`` by descending frequency, dropping the first ``skipped``."""
    tokens, row_indices, keys, _ = _flatten_tokens(batch)
    totals = np.concatenate(
        [
            unpack_columns(payload.as_py())[0]
            for payload in shard_totals.sort_by("shard")["contents"]
        ]
    )
    frequencies = totals[np.unique(keys, return_inverse=True)[1]]
    is_eligible = (frequencies > 0) | keep_rare
    skip_counts = batch["skipped"].to_numpy()
    lengths = np.maximum(
        np.bincount(row_indices[is_eligible], minlength=len(batch)) - skip_counts, 0
    )

    eligible_indices = np.flatnonzero(is_eligible & (lengths > 0)[row_indices])
    row_indices = row_indices[eligible_indices]
    sort_order = eligible_indices[
        np.lexsort(
            (tokens[eligible_indices], -frequencies[eligible_indices], row_indices)
        )
    ]
    ranks = (
        np.arange(len(row_indices))
        - np.searchsorted(row_indices, np.arange(len(batch)))[row_indices]
    )
    selected_indices = sort_order[ranks >= skip_counts[row_indices]]

    offsets = pa.array(np.concatenate(([0], lengths.cumsum())), pa.int32())
    sets = batch.drop_columns(["slab", "salt", "tokens"])
    for name, values in (("tokens", tokens), ("frequencies", frequencies)):
        sets = sets.append_column(
            name, pa.ListArray.from_arrays(offsets, values[selected_indices])
        )
    return sets.filter(lengths > 0)


def _flatten_tokens(batch: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Return the flattened tokens, their row indices, their hash keys (salted by scope) and the key width in bits."""
    sets = batch["tokens"].combine_chunks()
    tokens = sets.flatten().fill_null(0).to_numpy()
    row_indices = np.arange(len(sets)).repeat(sets.value_lengths().to_numpy())
    key_bits = 8 * tokens.itemsize
    keys = (tokens ^ batch["salt"].to_numpy()[row_indices]).view(
        np.uint64
    ) * _HASH_MULTIPLIER & (2**key_bits - 1)
    return tokens, row_indices, keys, key_bits
