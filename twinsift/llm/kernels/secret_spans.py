"""Detect secrets in a batch of texts and measure the randomness of the surrounding prose."""

import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from twinsift.llm.kernels.randomness import run_randomness_tests
from twinsift.llm.kernels.texts import (
    CHUNK_SIZE,
    lengths_to_offsets,
    positions_within_segments,
    iter_chunk_slices,
    release_memory,
)

# Known secret formats as (regex, capture group containing the secret, minimum length of that group).
KNOWN_KINDS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}

# The kind assigned to secrets that match no known format but look too random to be natural text.
RANDOM_KIND = "random"

# Lower bounds of the length bands. Tokens are compared with others of similar length.
LENGTH_BANDS = (20, 24, 32, 48, 64)

# Matches a run of characters from the encoding alphabets that is long enough to test.
TOKEN_PATTERN = rf"[A-Za-z0-9+/_-]{{{LENGTH_BANDS[0]},}}"

# Maps (encoding, length band) to the maximum surprise score at which a token is classified as random.
Cutoffs = dict[tuple[str, int], int]

_SEPARATORS = bytes(byte for byte in range(256) if not bytes([byte]).isalnum())

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


def find_secrets(
    texts: pa.Array, cutoffs: Cutoffs, mask: str, whole_matches: bool = False
) -> pa.Array:
    """Return each text's ``secrets`` spans and a ``redacted`` copy with them masked (null if it has no secrets).

    With ``whole_matches``, spans for known formats cover the full regex match rather than just the secret.
    """
    spans_by_row = defaultdict(list)
    for kind, (pattern, group, min_length) in KNOWN_KINDS.items():
        for row, match in _matches(texts, pattern):
            if len(match[group]) >= min_length:
                spans_by_row[row].append(
                    (kind, *match.span(0 if whole_matches else group))
                )

    tokens = list(_matches(texts, f"({TOKEN_PATTERN})={{0,2}}"))
    results = run_randomness_tests(
        pa.array([match[1] for _, match in tokens], pa.string())
    ).to_pylist()
    for (row, match), result in zip(tokens, results):
        if result["surprise"] <= cutoffs.get(
            (result["encoding"], _get_length_band(match[1])), -1
        ):
            spans_by_row[row].append((RANDOM_KIND, *match.span()))

    secrets = [[]] * len(texts)
    redacted = [None] * len(texts)
    for row, spans in spans_by_row.items():
        spans.sort(key=lambda span: span[1])
        max_ends = accumulate((end for _, _, end in spans), max, initial=0)
        secrets[row] = [
            span
            for span, max_end in zip(spans, max_ends)
            if span[0] != RANDOM_KIND or span[2] > max_end
        ]
        redacted[row] = _mask_spans(texts[row].as_py(), spans, mask)
    columns = pa.array(secrets, _SPANS_TYPE), pa.array(redacted, pa.string())
    return pa.StructArray.from_arrays(columns, ["secrets", "redacted"])


def surprise_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one histogram per task with the ``count`` of tokens and decoys by ``band`` and ``surprise``.

    Tokens are also grouped by ``encoding``, which is null for ``is_decoy`` rows.
    """
    counts = Counter()
    for batch in batches:
        for rows in iter_chunk_slices(batch["text"]):
            texts = batch["text"][rows]
            tokens = [match[0] for _, match in _matches(texts, TOKEN_PATTERN)]
            for token, result in zip(
                tokens, run_randomness_tests(pa.array(tokens, pa.string())).to_pylist()
            ):
                counts[
                    False,
                    result["encoding"],
                    _get_length_band(token),
                    result["surprise"],
                ] += 1
            for band, decoys in _generate_decoys(texts):
                surprises, frequencies = np.unique(
                    run_randomness_tests(decoys).field("surprise"), return_counts=True
                )
                for surprise, count in zip(surprises.tolist(), frequencies.tolist()):
                    counts[True, None, band, surprise] += count
        release_memory()
    if counts:
        key_fields = {
            "is_decoy": pa.bool_(),
            "encoding": pa.string(),
            "band": pa.int32(),
            "surprise": pa.int32(),
        }
        yield pa.record_batch(
            [*zip(*counts), list(counts.values())],
            schema=pa.schema(key_fields | {"count": pa.int64()}),
        )


def _generate_decoys(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Strip tokens and non-alphanumeric bytes from each text and split the rest into windows of each band's length.

    Trailing partial windows are dropped. Windows are yielded in bounded chunks regardless of text length.
    """
    prose = (
        pc.replace_substring_regex(texts.drop_null(), TOKEN_PATTERN, "")
        .cast(pa.large_binary())
        .to_pylist()
    )
    alnum_texts = [text.translate(None, _SEPARATORS) for text in prose]
    data = np.frombuffer(b"".join(alnum_texts), np.uint8)
    lengths = np.fromiter(map(len, alnum_texts), np.int64)
    for band in LENGTH_BANDS:
        starts = (
            lengths_to_offsets(lengths)[:-1].repeat(lengths // band)
            + positions_within_segments(lengths // band) * band
        )
        windows_per_chunk = CHUNK_SIZE // band
        for offset in range(0, len(starts), windows_per_chunk):
            windows = np.lib.stride_tricks.sliding_window_view(data, band)[
                starts[offset : offset + windows_per_chunk]
            ]
            yield band, pa.array(windows.view(f"S{band}").ravel(), pa.binary())


def _get_length_band(token: str) -> int:
    return LENGTH_BANDS[bisect_right(LENGTH_BANDS, len(token)) - 1]


def _matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    """Yield (row index, match) pairs. Rows are prefiltered with Arrow's regex engine, which is much faster than ``re``."""
    compiled = re.compile(pattern, re.ASCII)
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        for match in compiled.finditer(texts[row].as_py()):
            yield row, match


def _mask_spans(text: str, spans: list[tuple[str, int, int]], mask: str) -> str:
    """Replace spans with ``mask``, merging overlapping or adjacent spans."""
    unmasked_parts = [text[: spans[0][1]]]
    max_end = spans[0][2]
    for _, start, end in spans:
        if start > max_end:
            unmasked_parts.append(text[max_end:start])
        max_end = max(max_end, end)
    return mask.join([*unmasked_parts, text[max_end:]])
