"""Detect and redact credentials using known patterns and randomness tests.

A long word can pass the randomness tests by chance, and shorter ones are more likely to. To estimate the null
distribution, the same tests are run on *decoys*: windows over all of the corpus's prose with separators removed. A
token's p-value is the fraction of decoys of its length that look at least as random. For each encoding and length
band, the Benjamini-Hochberg procedure (1995) then sets a cutoff that controls the false discovery rate (FDR).
"""

from collections import Counter, defaultdict
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinsift.functions.evaluation import with_materialized_column
from twinsift.llm.kernels.secret_spans import Cutoffs, find_secrets, surprise_counts
from twinsift.llm.rows import (
    apply_in_chunks,
    unused_column_name,
    to_valid_utf8,
    with_struct_fields,
)

# Tokens with a higher surprise score are never reported, regardless of the decoys. One random token in 10,000 exceeds it.
_REJECTED_SURPRISE = 40

_HISTOGRAM_SCHEMA = (
    "is_decoy boolean, encoding string, band int, surprise int, count bigint"
)
_FINDINGS_SCHEMA = (
    "secrets array<struct<kind: string, start: int, end: int>>, redacted string"
)


def calibrate_cutoffs(
    docs: DataFrame, text_col: str = "text", false_discovery_rate: float = 0.05
) -> Cutoffs:
    """Calibrate cutoffs by scoring every long token in the corpus against decoys of each length from all of its text.

    Each task holds only a histogram of a few thousand bins, and only the merged histogram is collected to the driver.
    A band with fewer than about ``1 / false_discovery_rate`` decoys cannot reach significance and gets no cutoffs.
    For a corpus that small, use cutoffs calibrated on a larger one.
    """
    counts_df = docs.select(to_valid_utf8(text_col).alias("text")).mapInArrow(
        surprise_counts, _HISTOGRAM_SCHEMA
    )
    histogram_df = counts_df.groupBy("is_decoy", "encoding", "band", "surprise").agg(
        F.sum("count")
    )

    token_counts = defaultdict(Counter)
    decoy_counts = defaultdict(Counter)
    for is_decoy, encoding, band, surprise, count in histogram_df.collect():
        (decoy_counts[band] if is_decoy else token_counts[encoding, band])[
            surprise
        ] += count
    cutoffs = {
        group: _compute_fdr_cutoff(counts, decoy_counts[group[1]], false_discovery_rate)
        for group, counts in token_counts.items()
    }
    return {group: cutoff for group, cutoff in cutoffs.items() if cutoff is not None}


def scan_secrets(
    docs: DataFrame,
    text_col: str = "text",
    cutoffs: Cutoffs | None = None,
    *,
    whole_matches: bool = False,
) -> DataFrame:
    """Add ``secrets``, listing each finding's ``kind``, ``start`` and exclusive ``end`` in code points of the full text.

    The kinds are ``assign`` (a value assigned to a name such as ``password``), ``access`` (a cloud access key),
    ``hex`` (32 or more hexadecimal digits) and ``random`` (any other token within the cutoffs, which by default are
    calibrated on ``docs``). Spans are sorted by start, then by kind in the order above. Spans of different kinds may
    overlap. Null and empty texts have no findings. Every row is scanned, including duplicates.

    With ``whole_matches``, an ``assign`` span starts at the name instead of the value.
    """
    findings = _findings_column(docs, text_col, cutoffs, "", whole_matches)
    return with_struct_fields(docs, F.struct(findings["secrets"].alias("secrets")))


def redact_secrets(
    docs: DataFrame,
    text_col: str = "text",
    cutoffs: Cutoffs | None = None,
    *,
    mask: str = "[REDACTED]",
    length_col: str | None = None,
) -> DataFrame:
    """Replace every ``scan_secrets`` finding with ``mask``. Nulls and texts without findings are unchanged.

    ``length_col`` names an optional character count column, which is recomputed for redacted rows.
    """
    temp_col = unused_column_name(docs, "_redacted")
    updates = {text_col: F.coalesce(temp_col, text_col)}
    if length_col is not None:
        updates[length_col] = F.coalesce(F.length(temp_col), length_col)
    redacted = _findings_column(docs, text_col, cutoffs, mask)["redacted"]
    return (
        with_materialized_column(docs, temp_col, redacted)
        .withColumns(updates)
        .drop(temp_col)
    )


def _findings_column(
    docs: DataFrame,
    text_col: str,
    cutoffs: Cutoffs | None,
    mask: str,
    whole_matches: bool = False,
) -> Column:
    cutoffs = calibrate_cutoffs(docs, text_col) if cutoffs is None else cutoffs
    kernel = partial(
        find_secrets, cutoffs=cutoffs, mask=mask, whole_matches=whole_matches
    )
    return apply_in_chunks(kernel, _FINDINGS_SCHEMA, to_valid_utf8(text_col))


def _compute_fdr_cutoff(
    token_counts: Counter, decoy_counts: Counter, fdr: float
) -> int | None:
    """Return the highest surprise score whose p-value is at most ``fdr`` times the fraction of tokens it accepts."""
    scores = range(_REJECTED_SURPRISE + 1)
    cumulative_tokens, cumulative_decoys = (
        accumulate([counts[score] for score in scores])
        for counts in (token_counts, decoy_counts)
    )
    valid_cutoffs = (
        score
        for score, num_tokens, num_decoys in zip(
            scores, cumulative_tokens, cumulative_decoys
        )
        if (1 + num_decoys) / (1 + decoy_counts.total())
        <= fdr * num_tokens / token_counts.total()
    )
    return max(valid_cutoffs, default=None)
