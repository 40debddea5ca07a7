import random
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tests.llm.support import (
    assert_clashing_columns_preserved,
    create_docs_df,
    get_query_plan,
    text,
    with_clashing_columns,
)
from tests.support import frame, sort_rows, collect_sorted_rows
from twinsift.llm.kernels.pieces import load_codec
from twinsift.llm.pieces import decode_pieces, encode_pieces
from twinsift.llm.tables import get_sentencepiece_model_path

MODEL_TYPES = ["byte pairs", "unigram", "no byte pieces"]


@cache
def library_and_ours(kind):
    """Return the reference SentencePiece processor and our encoder and decoder.

    `kind` selects the public BPE model, a variant with random unigram scores, or one without byte fallback.
    """
    model = ModelProto.FromString(Path(get_sentencepiece_model_path()).read_bytes())
    rng = random.Random(0)
    if kind == "unigram":
        model.trainer_spec.model_type = TrainerSpec.UNIGRAM
        for piece in model.pieces:
            piece.score = -rng.randint(2**9, 2**11) / 2**8
    elif kind == "no byte pieces":
        model.trainer_spec.byte_fallback = False
        del model.pieces[3:259]
    return SentencePieceProcessor(model_proto=model.SerializeToString()), *load_codec(
        model.SerializeToString()
    )


@pytest.mark.parametrize("kind", MODEL_TYPES)
@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.text(max_size=30) | st.text("theinrs  \n.=-é▁𓀀", max_size=80),
        min_size=1,
        max_size=8,
    )
)
def test_encoding_and_decoding_match_sentencepiece(kind, texts):
    reference, encoder, decoder = library_and_ours(kind)
    ids = encoder(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts)
    assert decoder(ids).to_pylist() == [
        reference.decode(token_ids) for token_ids in ids.to_pylist()
    ]


def test_sample_document_encoding_matches_sentencepiece(sample_dir):
    reference, encoder, _ = library_and_ours("byte pairs")
    texts = pq.read_table(f"{sample_dir}/documents.parquet")["text"].combine_chunks()
    assert encoder(texts).to_pylist() == reference.encode(texts.to_pylist())


def test_edge_case_rows_round_trip(spark, capsys):
    texts = [
        None,
        "",
        " ",
        "  a  b\r\n\t",
        "<s> <0x41> \0",
        "𓀀😀",
        text(1, 60_000),
        "a" * 100_000,
        " " * 1000,
    ]
    docs = [*enumerate(texts), (None, "twice"), (None, "twice")]
    docs_df = with_clashing_columns(create_docs_df(spark, docs)).withColumn(
        "ids", F.lit(0)
    )
    encoded_df = encode_pieces(docs_df, get_sentencepiece_model_path())
    reference = library_and_ours("byte pairs")[0]
    for row in encoded_df.collect():
        assert row.ids == (None if row.text is None else reference.encode(row.text))
        assert row.round_trips and row.n_tokens == len(row.ids or [])
    assert "Exchange" not in get_query_plan(encoded_df, capsys)

    decoded_df = decode_pieces(encoded_df.drop("text"), get_sentencepiece_model_path())
    assert collect_sorted_rows(decoded_df.select("doc_id", "text")) == sort_rows(docs)
    assert_clashing_columns_preserved(decoded_df)


def test_whitespace_marker_does_not_round_trip_and_invalid_utf8_is_replaced(spark):
    docs_df = spark.sql("SELECT 'a▁b' AS text UNION ALL SELECT CAST(X'61FF' AS STRING)")
    decoded_df = decode_pieces(
        encode_pieces(docs_df, get_sentencepiece_model_path()),
        get_sentencepiece_model_path(),
    )
    assert collect_sorted_rows(decoded_df.select("text", "round_trips")) == [
        ("a b", False),
        ("a\N{REPLACEMENT CHARACTER}", True),
    ]


def test_decodes_control_tokens_invalid_ids_and_incomplete_utf8(spark):
    word_id = library_and_ours("byte pairs")[0].piece_to_id("▁word")
    ids_df = frame(
        spark,
        "n int, ids array<int>",
        [(1, [1, word_id, word_id, 2]), (2, [word_id, None, -4]), (3, [3 + 0xE2])],
    )
    decoded = collect_sorted_rows(
        decode_pieces(ids_df, get_sentencepiece_model_path()).select("n", "text")
    )
    assert decoded == [
        (1, "word word"),
        (2, "word ⁇  ⁇ "),
        (3, "\N{REPLACEMENT CHARACTER}"),
    ]
