"""Every credential here is made up for the tests."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    assert_clashing_columns_preserved,
    create_docs_df,
    generate_text,
    text,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows
from twinsift.llm.kernels.randomness import ALPHABETS, run_randomness_tests
from twinsift.llm.kernels.secret_spans import LENGTH_BANDS, surprise_counts
from twinsift.llm.queries import secret_spans
from twinsift.llm.secret_scan import calibrate_cutoffs, redact_secrets, scan_secrets

HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "MADEUP" * 2


def collect_secrets(df, **options):
    return {
        row.doc_id: list(map(tuple, row.secrets))
        for row in scan_secrets(df, **options).collect()
    }


@pytest.mark.parametrize("encoding", ALPHABETS)
def test_random_tokens_pass_randomness_tests_at_expected_rate(encoding):
    rng = random.Random(1)
    results = run_randomness_tests(
        pa.array(
            [
                "".join(rng.choices(ALPHABETS[encoding], k=n))
                for n in [24, 40, 300] * 1000
            ]
        )
    )
    assert results.field("encoding").to_pylist()[2::3].count(encoding) > 990
    assert 0.03 < np.mean(results.field("surprise").to_numpy() >= 10) < 0.2
    assert np.mean(results.field("surprise").to_numpy() > 40) < 0.005


def test_patterned_tokens_fail_randomness_tests():
    skewed = "00000000000000000000deadbeef"
    sequential = ALPHABETS["base62"]
    alternating = "0f1e2d3c4b5a6978" * 4
    results = run_randomness_tests(
        pa.array(
            [
                skewed,
                sequential,
                alternating,
                "internationalizationandlocalization",
                "a+b-" * 9,
            ]
        )
    )
    assert min(results.field("surprise").to_pylist()) > 40
    assert results.field("encoding").to_pylist() == [
        "hex",
        "base62",
        "hex",
        "base36",
        None,
    ]


def test_detects_known_secret_formats(spark):
    cases = [
        ('😀 My_PassWord"  =  "hunter2.hunter2"', [("assign", 20, 35)]),
        (
            "token=7letters api_key:seven77 APIKEY: token=abcdefgh",
            [("assign", 6, 14), ("assign", 39, 53)],
        ),
        ("token=\tabcdefgh to\N{KELVIN SIGN}en=abcdefgh token=secret: abcdefgh", []),
        (f"secret={HEX}", [("assign", 7, 39), ("hex", 7, 39)]),
        (f"passwd:{ACCESS} {ACCESS[:-1]}", [("assign", 7, 23), ("access", 7, 23)]),
        (f"{HEX[1:]} {HEX.upper()} x{HEX}ax", [("hex", 66, 99)]),
        ("word " * 200_000 + ACCESS, [("access", 1_000_000, 1_000_016)]),
        ("", []),
        (None, []),
    ]
    actual = collect_secrets(
        create_docs_df(spark, enumerate(body for body, _ in cases)), cutoffs={}
    )
    assert actual == dict(enumerate(spans for _, spans in cases))


def test_reported_assignment_span_starts_at_key_name(spark, tmp_path):
    cases = [
        ('😀 My_PassWord"  =  "hunter2.hunter2"', (1, 0, 0), "assign:5:35"),
        (
            f"secret={HEX} passwd:{ACCESS}",
            (2, 1, 1),
            "assign:0:39,hex:7:39,assign:40:63,access:47:63",
        ),
        ("token=secret: abcdefgh", (0, 0, 0), ""),
        (None, (0, 0, 0), ""),
    ]
    create_docs_df(spark, enumerate(body for body, *_ in cases)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_sorted_rows(secret_spans(spark, str(tmp_path)).drop("n_random")) == [
        (i, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for i, (_, counts, spans) in enumerate(cases)
    ]


def test_detects_random_tokens_among_long_words_with_few_false_positives(spark):
    rng = random.Random(2)
    docs = []
    injected_spans = set()
    for i in range(1500):
        body = f"{text(i, 40)} {''.join(generate_text(-i, 30))[: rng.randint(20, 40)].capitalize()} {text(i + 1, 40)} "
        if i % 10 == 0:
            alphabet = ALPHABETS[
                rng.choice(["base32", "base36", "base62", "base64url"])
            ]
            token = "".join(rng.choices(alphabet, k=rng.choice([24, 32, 43, 88])))
            injected_spans.add((i, "random", len(body), len(body + token)))
            body += token
        docs.append((i, body))
    detected_spans = {
        (i, *span)
        for i, spans in collect_secrets(create_docs_df(spark, docs)).items()
        for span in spans
    }
    assert len(detected_spans & injected_spans) >= 0.95 * len(injected_spans)
    assert len(detected_spans - injected_spans) <= 0.1 * len(detected_spans)


def test_single_long_text_provides_enough_decoys_to_detect_key(spark):
    fake_key = "".join(random.Random(3).choices(ALPHABETS["base62"], k=43))
    assert collect_secrets(
        create_docs_df(spark, [(1, f"{fake_key} {text(1, 5000)}")])
    ) == {1: [("random", 0, 43)]}


def test_histogram_counts_every_window_of_every_text():
    rng = random.Random(4)
    random_texts = [
        " ".join("".join(rng.choices(alphabet, k=7)) for _ in range(60))
        for alphabet in ALPHABETS.values()
    ]
    texts = [
        None,
        "",
        "é 😀",
        f"{text(1, 30)} {HEX} café, {text(2, 30)}",
        text(3, 130_000),
        *random_texts,
        "a " * 64,
        None,
    ]
    expected = Counter(
        {
            (
                False,
                "hex",
                32,
                run_randomness_tests(pa.array([HEX]))[0]["surprise"].as_py(),
            ): 1
        }
    )
    decoy_texts = [
        re.sub("[A-Za-z0-9+/_-]{20,}|[^A-Za-z0-9]", "", body or "") for body in texts
    ]
    for band in LENGTH_BANDS:
        windows = [
            decoy_text[end - band : end]
            for decoy_text in decoy_texts
            for end in range(band, len(decoy_text) + 1, band)
        ]
        expected.update(
            (True, None, band, result["surprise"])
            for result in run_randomness_tests(pa.array(windows)).to_pylist()
        )
    for batch_size in (1, 100):
        (histogram,) = surprise_counts(pa.table({"text": texts}).to_batches(batch_size))
        assert {
            tuple(bin_key): count
            for *bin_key, count in map(dict.values, histogram.to_pylist())
        } == expected


def test_tiny_or_empty_corpus_yields_no_cutoffs(spark):
    docs_df = create_docs_df(spark, [(1, "Zq8Lm3Xv0Tp7Kd2Rw9Bn5Hs1 " + text(1, 50))])
    assert calibrate_cutoffs(docs_df) == calibrate_cutoffs(docs_df.limit(0)) == {}
    assert collect_secrets(docs_df, cutoffs={("base62", 24): 40}) == {
        1: [("random", 0, 24)]
    }


def test_redaction_masks_all_detected_secrets_and_preserves_other_data(spark):
    docs = [
        (1, f'é token = "{HEX}" and {ACCESS}'),
        (2, "clean"),
        (2, "clean"),
        (None, None),
    ]
    docs_df = with_clashing_columns(create_docs_df(spark, docs)).withColumn(
        "n_chars", F.lit(7)
    )
    redacted_df = redact_secrets(docs_df, length_col="n_chars")
    masked_text = 'é token = "[REDACTED]" and [REDACTED]'
    expected = [
        (None, None, 7),
        (1, masked_text, len(masked_text)),
        (2, "clean", 7),
        (2, "clean", 7),
    ]
    assert (
        collect_sorted_rows(redacted_df.select("doc_id", "text", "n_chars")) == expected
    )
    assert redacted_df.columns == docs_df.columns and not any(
        collect_secrets(redacted_df, cutoffs={}).values()
    )
    assert_clashing_columns_preserved(redacted_df)
